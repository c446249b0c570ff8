"""Streaming jobs survive restarts and end where the batch jobs end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakemap.operators import changes, lineage
from lakemap.streaming import changes as streams


def _feed_in_slices(spark, data_root, scratch, slices=3):
    feed = spark.read.parquet(f"{data_root}/sf0.001/script_changes.parquet")
    rows = feed.orderBy("landed_at", "change_id").collect()
    size = len(rows) // slices + 1
    parts = []
    for i in range(slices):
        part = rows[i * size:(i + 1) * size]
        path = os.path.join(scratch, f"slice{i}")
        spark.createDataFrame(part, feed.schema).coalesce(1).write.parquet(path)
        parts.append(path)
    return feed, parts


def _publish(slice_dir, feed_dir, i):
    for name in os.listdir(slice_dir):
        if name.endswith(".parquet"):
            os.replace(os.path.join(slice_dir, name), os.path.join(feed_dir, f"c{i:03d}-{name}"))


def test_streams_with_restart_equal_batch(spark, data_root, scratch):
    feed, parts = _feed_in_slices(spark, data_root, scratch)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    for i, p in enumerate(parts):
        _publish(p, feed_dir, i)
        current = streams.current_scripts_stream(
            spark, feed_dir, f"{scratch}/current", f"{scratch}/ck_current", files_per_batch=1
        )
        edges = streams.incremental_lineage_stream(
            spark, feed_dir, f"{scratch}/lineage", f"{scratch}/ck_lineage", files_per_batch=1
        )
    expected_current = changes.current_scripts(feed)
    cols = list(changes.CURRENT_COLUMNS)
    assert {tuple(r) for r in current.select(*cols).collect()} == {tuple(r) for r in expected_current.collect()}
    expected_edges = lineage.table_lineage(changes.scripts_of_state(expected_current))
    assert {tuple(r) for r in edges.collect()} == {tuple(r) for r in expected_edges.collect()}
    # Running again on a drained feed changes nothing.
    again = streams.current_scripts_stream(spark, feed_dir, f"{scratch}/current", f"{scratch}/ck_current")
    assert again.count() == current.count()


def test_hourly_counts(spark, data_root, scratch):
    feed, parts = _feed_in_slices(spark, data_root, scratch, slices=2)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    for i, p in enumerate(parts):
        _publish(p, feed_dir, i)
        hourly = streams.change_activity_hourly(spark, feed_dir, f"{scratch}/hourly", f"{scratch}/ck", files_per_batch=1)
    deduped = changes.dedup_changes(feed)
    expected = deduped.groupBy(F.date_trunc("hour", "changed_at").alias("window_start"), "layer").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("path").alias("n_paths"),
        F.count_if(F.col("op") == "delete").alias("n_deletes"),
    )
    assert {tuple(r) for r in hourly.collect()} == {tuple(r) for r in expected.collect()}
