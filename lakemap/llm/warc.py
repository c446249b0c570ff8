"""Web archives: pages written as WARC records, read back, and indexed in global capture order.

Writing: every page becomes one WARC 1.1 record.  Of large equal payloads one
page keeps the bytes (a ``response``); the others are ``revisit`` records that
name it and carry only headers.  A WARC record ends with two line breaks, so
Spark's text writer with that separator produces valid archives, compressed as
a whole, in any folder Spark can write.

Reading: every archive yields its captures sorted by URL key and time, one
sorted run per archive.  Ranges of the key space are then merged: each task
takes its range's part of all runs and merges them through a loser tree, so
the whole index is in order and no task holds more than one range.
"""

from __future__ import annotations

import gzip
import io
import math
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.session import materialize

SHARED_PAYLOAD_BYTES = 1000  # equal payloads from this size on are stored once
BREAK = "\r\n"


def url_key(url: Column) -> Column:
    """A sortable key: the host's labels from the last to the first, then the path; lower case, no scheme or ``www``."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r"^[^@]*@|:\d*$", "")
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(labels, F.lit(")"), F.regexp_replace(bare, r"^[^/?]*", ""))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks inside a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(BREAK)), F.lit(""))


def _with_originals(pages: DataFrame, shared_bytes: int) -> DataFrame:
    """``pages`` with payload, digest and ``original``: the largest id among large equal payloads."""
    hashed = pages.withColumn("payload", F.coalesce("html", F.lit(""))).withColumns(
        {"digest": F.sha1(F.encode("payload", "utf-8")), "bytes": F.octet_length("payload")}
    )
    shared = (
        hashed.where(F.col("bytes") >= shared_bytes)
        .groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    same = (F.col("digest") == F.col("shared_digest")) & (F.col("bytes") >= shared_bytes)
    return hashed.join(shared, same, "left")


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: Column | None = None,
    shared_bytes: int = SHARED_PAYLOAD_BYTES,
    records_per_file: int = 2000,
) -> None:
    """Write one WARC record per row of ``pages`` to gzip archives in the new ``folder``.

    A null html is an empty payload, a null url leaves the header out, a null
    key gives an id without a number and is never an original that others
    name; a null time is the start of 1970.  Rows repeated whole stay separate responses or revisits, as their
    key tells.  Other columns are not read.
    """
    when = captured_at if captured_at is not None else F.current_timestamp()
    rows = _with_originals(
        pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), F.coalesce(when, F.timestamp_seconds(F.lit(0))).alias("at")),
        shared_bytes,
    )
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        _header("Content-Length", F.col("bytes")),
        F.lit(BREAK),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))

    def page_uri(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", page_uri(F.col("id"))),
        _header("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, page_uri(F.col("original")))),
        _header(
            "WARC-Profile",
            F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        _header("Content-Length", F.octet_length(block)),
        F.lit(BREAK),
        block,
    )
    rows.select(record.alias("value")).write.options(
        lineSep=BREAK * 2, compression="gzip", maxRecordsPerFile=records_per_file
    ).text(folder)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _captures(archive: str, content: bytes) -> Iterator[tuple]:
    """Every record of one archive, payload checked against its digest."""
    import hashlib

    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        at = stream.tell()
        while stream.readline():
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            block.readline()
            payload_bytes = int(_headers(block)["content-length"])
            payload = block.read()
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            kind = head["warc-type"]
            if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (payload_bytes, digest):
                raise ValueError(f"damaged record {head['warc-record-id']} in {archive}")
            page, refers = (head.get(h, "")[10:-1] or None for h in ("warc-record-id", "warc-refers-to"))
            yield (
                archive, at, page, head.get("warc-target-uri"), head["warc-date"], payload_bytes, digest, kind, refers
            )
            stream.read(4)
            at = stream.tell()


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, without the payload, each archive's rows sorted."""
    columns = ["archive", "offset", "page", "url", "date", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(_captures(archive, content), columns=columns)

    captures = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "content")
        .mapInPandas(
            parse,
            "archive string, offset long, page string, url string, date string, payload_bytes long, "
            "payload_digest string, record_type string, refers_to string",
        )
    )
    keyed = captures.withColumn("url_key", F.coalesce(url_key(F.col("url")), F.lit("")))
    return keyed.sortWithinPartitions("archive", "url_key", "date", "offset")


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next item costs one path."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes before ``b``; an ended run loses."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a] <= self.heads[b]

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = run
                return
            if self._beats(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.losers[0]] is not None:
            run = self.losers[0]
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def merge_index(captures: DataFrame, per_range: int = 100_000) -> DataFrame:
    """All captures in order of URL key and time; ``position`` grows along that order.

    ``captures`` holds the sorted runs of :func:`read_captures`.  Ties go by
    archive and offset, so a URL captured any number of times can be split
    between ranges.
    """
    stored = materialize(captures)
    ranges = max(1, math.ceil(stored.count() / per_range))
    order = ["url_key", "date", "archive", "offset"]
    columns = order + [c for c in stored.columns if c not in order]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        rows = pd.concat(parts)
        # a run's rows arrive in order unless the exchange spilled; sorting a sorted run costs one look
        runs = [iter(sorted(run.itertuples(index=False, name=None))) for _, run in rows.groupby("archive")]
        merged = pd.DataFrame(LoserTree(runs), columns=columns)
        first = TaskContext.get().partitionId() << 33
        yield merged.assign(position=range(first, first + len(merged)))

    dealt = stored.select(columns).repartitionByRange(ranges, *order)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.mapInPandas(merge, f"{fields}, position long")
