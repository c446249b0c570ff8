"""Reading script folders and containers whole, hidden and empty files included, and snapshots."""

from __future__ import annotations

import os

import pytest
from lakemap.streaming.objects import blob_stream_ingest


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_a_stream_takes_each_version_of_an_object_once(spark, scratch):
    store, table, checkpoint = (os.path.join(scratch, name) for name in ("store", "table", "checkpoint"))

    def arrive(name, text, at):
        _write(store, f"ddl/p/Gold/{name}.sql", text)
        os.utime(os.path.join(store, f"ddl/p/Gold/{name}.sql"), (at, at))

    def ingest():
        rows = blob_stream_ingest(spark, store, table, checkpoint).collect()
        assert len(rows) == len({r["path"] for r in rows})
        return {r["name"]: r["sql_text"] for r in rows}

    arrive("m", b"1", 1000)
    assert ingest() == {"m": "1"}
    arrive("a", b"2", 1000)  # as old as the last one taken, with an earlier name
    arrive("z", b"3", 500)  # older than all taken before
    assert ingest() == {"m": "1", "a": "2", "z": "3"}
    arrive("m", b"new", 2000)
    assert ingest() == {"m": "new", "a": "2", "z": "3"}
    assert ingest() == {"m": "new", "a": "2", "z": "3"}
    assert spark.read.parquet(table).count() == 4
