"""Removes long passages that occur elsewhere in the corpus, byte for byte.

A byte goes if it lies in any string of ``length`` bytes that also starts at
another place, in the same text or another.  Equal strings must meet to be
compared, and a text is far too long to send whole to each of its partners:

1. Every window of ``length`` bytes names an anchor, its least-hashed short
   piece; equal windows name equal anchors.  Neighbouring windows mostly share
   one, so a text falls into a few spans, each with one anchor.
2. Only spans whose anchor occurs again can hold a repeat.  Spans equal as a
   whole are repeats at once; one of each kind goes on.
3. Spans with the same anchor but different bytes meet in one task, which sorts
   all their suffixes and compares neighbours.  Two-stage sorting compares only
   suffixes smaller than their successor; the others fall into place in one
   scan over the buckets of first bytes.
4. An anchor inside a passage that very many different texts quote would fill
   a task.  Its windows are dealt out one by one and counted by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemap.llm.sift import sieve, with_partner_chance
from lakemap.session import materialize

GRAM = 64  # bytes of an anchor
CROWD = 2000  # an anchor with more different spans than this has its windows counted one by one
SORT_BYTES = 300_000  # spans are sorted together up to about this size
_PLACE = np.uint64((1 << 24) - 1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, built by doubling."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    reach = 1
    while reach < GRAM:
        hashes = (hashes[:-reach] ^ (hashes[:-reach] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + hashes[reach:]
        reach *= 2
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def spans_of(body: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, content hash, first window, number of windows) of each run of windows with one anchor."""
    step = int(_PLACE) - length
    for offset in range(0, max(0, len(body) - length + 1), step):
        part = body[offset : offset + step + length - 1]
        hashes = _gram_hashes(np.frombuffer(part, dtype=np.uint8))
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = length - GRAM + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach :])
        places = (least & _PLACE).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
        sizes = np.diff(np.append(starts, len(places)))
        anchors = hashes[places[starts]].view(np.int64)
        for anchor, start, size in zip(anchors.tolist(), starts.tolist(), sizes.tolist()):
            content = xxhash.xxh3_64_intdigest(part[start : start + size + length - 1])
            yield anchor, content - (1 << 63), offset + start, size


def suffix_array(text: bytes, depth: int) -> list[int]:
    """The suffixes of ``text`` in order of their first ``depth`` bytes, by two-stage sorting."""
    n = len(text)
    if not n:
        return []
    data = np.frombuffer(text, dtype=np.uint8)
    # A suffix is smaller than its successor if the next different byte is larger; the last suffix is not.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[change[:-1] + 1] > data[change[:-1]], False)
    small = np.repeat(rises, np.diff(change, prepend=-1))
    direct = sorted(np.flatnonzero(small).tolist(), key=lambda i: text[i : i + depth])
    ends = np.cumsum(np.bincount(data, minlength=256))
    begins = ends - np.bincount(data, minlength=256)
    order = np.full(n, -1, dtype=np.int64)
    smalls = np.bincount(data[small], minlength=256)
    first = np.repeat(ends - smalls, smalls) + np.arange(len(direct)) - np.repeat(np.cumsum(smalls) - smalls, smalls)
    order[first] = direct
    found, free, is_small = order.tolist(), begins.tolist(), small.tolist()
    found[free[text[n - 1]]] = n - 1
    free[text[n - 1]] += 1
    for at in range(n):  # each place is filled by the time the scan reaches it
        before = found[at] - 1
        if before >= 0 and not is_small[before]:
            byte = text[before]
            found[free[byte]] = before
            free[byte] += 1
    return found


def repeated_windows(spans: list[bytes], length: int) -> list[np.ndarray]:
    """For each span, the places where a string of ``length`` bytes starts that starts elsewhere in ``spans`` too."""
    text = b"".join(spans)
    sizes = np.array([len(s) for s in spans])
    begins = np.cumsum(sizes) - sizes
    whole = np.zeros(len(text), dtype=bool)  # where a whole window lies inside one span
    for begin, size in zip(begins, sizes):
        whole[begin : begin + max(0, size - length + 1)] = True
    order = np.array(suffix_array(text, length), dtype=np.int64)
    order = order[whole[order]].tolist()
    repeated = np.zeros(len(text), dtype=bool)
    for one, other in zip(order, order[1:]):  # neighbours with a common prefix of at least the length
        if text[one : one + length] == text[other : other + length]:
            repeated[one] = repeated[other] = True
    return [np.flatnonzero(repeated[begin : begin + size]) for begin, size in zip(begins, sizes)]


def _ranges(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of consecutive places as (first, number)."""
    if len(places):
        cuts = np.flatnonzero(np.diff(places) > 1) + 1
        for run in np.split(places, cuts):
            yield int(run[0]), len(run)


def _sorted_repeats(spans: DataFrame, length: int) -> DataFrame:
    """(anchor, content, first, windows) of the repeats among spans (anchor, content, bytes) of one anchor."""

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[int, int, bytes]] = []
        size = 0

        def found() -> pd.DataFrame:
            places = repeated_windows([span[2] for span in waiting], length)
            rows = [(*span[:2], *run) for span, at in zip(waiting, places) for run in _ranges(at)]
            return pd.DataFrame(rows, columns=["anchor", "content", "first", "windows"])

        for batch in batches:
            for span in batch[["anchor", "content", "bytes"]].itertuples(index=False, name=None):
                if size >= SORT_BYTES and span[0] != waiting[-1][0]:
                    yield found()
                    waiting, size = [], 0
                waiting.append(span)
                size += len(span[2])
        if waiting:
            yield found()

    together = spans.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInPandas(sort, "anchor long, content long, first int, windows int")


def _counted_repeats(spans: DataFrame, length: int) -> DataFrame:
    """The same for crowded anchors: every window is a row, and rows with equal hashes are repeats."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, content, span in zip(batch["anchor"], batch["content"], batch["bytes"]):
                digests = [xxhash.xxh3_128_digest(span[i : i + length]) for i in range(len(span) - length + 1)]
                yield pd.DataFrame({"anchor": anchor, "content": content, "first": range(len(digests)), "window": digests})

    dealt = materialize(spans.mapInPandas(windows, "anchor long, content long, first int, window binary"))
    again = dealt.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return dealt.join(again, "window").select("anchor", "content", "first", F.lit(1).alias("windows"))


def find_repeats(rows: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """Where repeats start: (key, text_hash, runs of (first, windows)) for rows (key, text_hash, body)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for key, text_hash, body in zip(batch["key"], batch["text_hash"], batch["body"]):
                found += [(key, text_hash, *span) for span in spans_of(body, length)]
                if len(found) > 20_000:  # a whole batch can have a million
                    yield pd.DataFrame(found, columns=["key", "text_hash", "anchor", "content", "start", "size"])
                    found = []
        yield pd.DataFrame(found, columns=["key", "text_hash", "anchor", "content", "start", "size"])

    kind = rows.schema["key"].dataType.simpleString()
    long_rows = rows.where(F.octet_length("body") >= length)
    runs = materialize(
        long_rows.mapInPandas(cut, f"key {kind}, text_hash long, anchor long, content long, start int, size int")
    )
    again = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    likely = with_partner_chance(runs, sieve(again, "anchor"), "anchor").where("maybe").drop("maybe")
    runs = materialize(likely.join(again, "anchor"))
    spans = materialize(
        runs.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "text_hash", "start", "size")).alias("at")
        )
    )
    several = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    unclear = spans.join(several, "anchor").select("anchor", "content", "copies", "contents", "at")
    with_bytes = materialize(
        long_rows.join(
            unclear, F.col("key").eqNullSafe(F.col("at.key")) & (F.col("text_hash") == F.col("at.text_hash"))
        )
        .select(
            "anchor", "content", "contents",
            F.substring("body", F.col("at.start") + 1, F.col("at.size") + F.lit(length - 1)).alias("bytes"),
        )
        .dropDuplicates(["anchor", "content"])
    )
    repeats = (
        _sorted_repeats(with_bytes.where(F.col("contents") <= crowd), length)
        .unionByName(_counted_repeats(with_bytes.where(F.col("contents") > crowd), length))
        .unionByName(
            spans.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"), F.col("at.size").alias("windows"))
        )
    )
    return (
        runs.join(repeats, ["anchor", "content"])
        .groupBy("key", "text_hash")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), "windows")).alias("repeats"))
    )


def _character_edge(body: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on, in steps of 1 or -1, that is not inside a UTF-8 character."""
    while 0 < at < len(body) and body[at] & 0xC0 == 0x80:
        at += step
    return at


def remove_repeats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 400,
    crowd: int = CROWD,
    carry: Sequence[str] = (),
    min_words: int = 0,
    enough_bytes: int = 400,
    whole_characters: bool = False,
) -> DataFrame:
    """Every document without the bytes of repeated strings: rows (key, n_bytes, removed, kept).

    ``removed`` lists the maximal removed runs as (start, end) in the UTF-8
    bytes, ``kept`` holds the remaining bytes.  All strings are judged on the
    input, so all copies of a passage go.  A null text is empty; texts shorter
    than ``length`` stay; rows repeated whole are copies of each other; a null
    key is a key.  Columns named in ``carry`` come along in a struct ``carried``.
    Runs of fewer than ``min_words`` words stay unless they have ``enough_bytes``,
    as text without spaces is a single word.  With ``whole_characters`` a
    character that a run cuts in half goes with it.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    carried = [F.struct(*carry).alias("carried")] if carry else []
    with_all = documents.select(
        F.col(key).alias("key"), F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8").alias("body"), *carried
    ).withColumn("text_hash", F.xxhash64("body"))
    found = find_repeats(with_all.select("key", "body", "text_hash"), length, crowd)
    found = found.withColumnsRenamed({"key": "found_key", "text_hash": "found_hash"})

    @F.pandas_udf("removed array<struct<start: int, end: int>>, kept binary")
    def cut(bodies: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        done = []
        for body, runs in zip(bodies, repeats):
            removed: list[tuple[int, int]] = []
            for first, windows in sorted((r["first"], r["windows"]) for r in (() if runs is None else runs)):
                end = first + windows + length - 1
                if removed and first <= removed[-1][1]:
                    removed[-1] = (removed[-1][0], max(end, removed[-1][1]))
                else:
                    removed.append((first, end))
            if min_words:
                removed = [(a, b) for a, b in removed if b - a >= enough_bytes or len(body[a:b].split()) >= min_words]
            if whole_characters:
                removed = [(_character_edge(body, a, -1), _character_edge(body, b, 1)) for a, b in removed]
            edges = [0, *(edge for run in removed for edge in run), len(body)]
            done.append((removed, b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(done, columns=["removed", "kept"])

    same = F.col("key").eqNullSafe(F.col("found_key")) & (F.col("text_hash") == F.col("found_hash"))
    return (
        with_all.join(found, same, "left")
        .withColumn("cut", cut("body", "repeats"))
        .select(
            F.col("key").alias(key),
            F.octet_length("body").cast("long").alias("n_bytes"),
            "cut.removed",
            "cut.kept",
            *(["carried"] if carry else []),
        )
    )
