"""Selects documents that read like a target corpus, by importance resampling.

Two models of hashed word n-grams are counted: one over target documents, one
over all documents.  A document's weight is the logarithm of how much likelier
the target model makes it.  Adding Gumbel noise to the weights and keeping the
largest ``k`` draws ``k`` documents without replacement in proportion to their
weights.  Weights add up over a document, so the noise only decides between
documents that are nearly alike.

A few words can make a long document unwanted, such as insults, and would drown
in that sum.  So beginnings of words that are much more common in documents
known to be unwanted are weighed apart, and enough of them outweigh the rest.
"""

from __future__ import annotations

import ctypes
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemap.session import materialize

BUCKETS = 1 << 14
LABELLED_SAMPLE = 20_000  # target documents that the target model is counted on, at most
EVIDENCE = 5.0  # a document is only unlike the target if the raw model is e^5 times likelier to make it
TOLERANCE = 0.15  # what an n-gram may be less likely in the target on average, as languages and topics mix anew
PRIOR = 10.0  # what every bucket's count starts from
SURPRISE = 4.0  # standard deviations by which a word is more often in unwanted documents than chance has it, to tell them
COMMONER = 2.0  # a word only tells unwanted documents if it is e^2 times commoner there: slight leanings add up in long texts
STEM = range(4, 13)  # letters in the beginnings of words that are weighed like words, so that all forms of a word tell
_WORDS = re.compile(r"\w+|[^\w\s]+")


def ngram_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """The buckets of a text's words, see :func:`buckets_of`."""
    return buckets_of(_WORDS.findall(text), buckets)


def buckets_of(found: list[str], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and word pair; runs of marks count as words, the case of letters matters.

    Bucket 0 counts words that equal one of the two before them, so that
    stuttering text shows whatever its words are.
    """
    words = np.array([zlib.crc32(w.encode("utf-8")) for w in found], dtype=np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]
    mixed = np.concatenate([words, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    repeats = np.count_nonzero(words[1:] == words[:-1]) + np.count_nonzero(words[2:] == words[:-2])
    return np.concatenate([(mixed >> np.uint64(40)).astype(np.int64) % buckets, np.zeros(repeats, dtype=np.int64)])


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    """The batch's texts one at a time; as Python strings all at once they would take several times their size.

    Then the memory they took goes back to the system, as Spark keeps workers for later stages.
    """
    for text in batch.column("text"):
        yield text.as_py()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts`` (column ``text``): each task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                total += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share in the target over its share in the raw text, plus ``TOLERANCE``.

    Both counts are taken at the target's size and start from ``PRIOR``, so a
    bucket of which the target should hold only a few says little either way.
    """
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    return np.log((target + PRIOR) / (expected + PRIOR)) + TOLERANCE


@dataclass(frozen=True)
class Known:
    """What is known of some documents: frames with the ids of the good, the unwanted and all that aren't unwanted."""

    good: DataFrame
    unwanted: DataFrame
    harmless: DataFrame


def by_labels(labels: DataFrame) -> Known:
    """From ``labels`` (doc_id, quality, toxic): good ones aren't toxic, toxic ones are unwanted however they read."""
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    harmless = labels.where(~toxic)
    return Known(
        harmless.where(F.col("quality") == 1).select("doc_id"), labels.where(toxic).select("doc_id"), harmless.select("doc_id")
    )


def beginnings(word: str) -> Iterator[str]:
    """The word's beginnings of :data:`STEM` letters, or the word if it is shorter."""
    return (word[:n] for n in range(min(len(word), STEM.start), min(len(word), STEM.stop - 1) + 1))


def telling_beginnings(unwanted: DataFrame, harmless: DataFrame) -> dict[str, float]:
    """Beginnings of lower-case words that tell unwanted texts from harmless ones, with the logarithm of how much commoner they are there.

    Harmless texts that read badly count too, so that only what makes a text
    unwanted tells, not what makes it bad.  A word counts once for each word it
    follows: a text with many copies, near ones as well, says no more than one.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                seen = set()
                for text in _texts(batch.slice(start, 256)):
                    words = _WORDS.findall(text.lower())
                    seen.update(zip(words, ["", *words]))
                columns = {"word": [w for w, _ in seen], "before": [zlib.crc32(b.encode("utf-8")) for _, b in seen]}
                yield pa.RecordBatch.from_pydict(columns, pa.schema({"word": pa.string(), "before": pa.int64()}))

    counted = [
        texts.mapInArrow(follow, "word string, before long").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        for texts in (unwanted, harmless)
    ]
    letters = F.sequence(F.least(F.char_length("word"), F.lit(STEM.start)), F.least(F.char_length("word"), F.lit(STEM.stop - 1)))
    words = materialize(
        counted[0]
        .select("word", F.col("n").alias("bad"), F.lit(0).alias("good"))
        .unionByName(counted[1].select("word", F.lit(0).alias("bad"), F.col("n").alias("good")))
        .select(F.explode(F.transform(letters, lambda n: F.left("word", n))).alias("word"), "bad", "good")
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    total = words.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not total["bad"] or not total["good"]:
        return {}
    expected = (F.col("bad") + F.col("good")) * (total["bad"] / (total["bad"] + total["good"]))
    ratio = F.log((F.col("bad") + 0.5) / (total["bad"] + 1.0)) - F.log((F.col("good") + 0.5) / (total["good"] + 1.0))
    telling = words.where((ratio > COMMONER) & (F.col("bad") - expected > SURPRISE * F.sqrt(expected + 1)))
    return dict(telling.select("word", ratio).collect())


def weigh(
    documents: DataFrame, ratios: np.ndarray, key: str, telling: dict[str, float] | None = None, evidence: float = EVIDENCE
) -> DataFrame:
    """(key, log_weight, n_grams) of each document (columns key and ``text``).

    Each word tells as much as the most ``telling`` of its beginnings.  A
    document whose words add up to more than ``evidence`` weighs at most the
    negative of their sum.
    """
    against = telling or {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told_by(word: str) -> float:
            return max(against.get(part, 0.0) for part in beginnings(word))

        def weight(words: list[str], buckets: np.ndarray) -> float:
            likeness = float(ratios[buckets].sum())
            unlike = sum(map(told_by, {w.lower() for w in set(words)})) if against else 0.0
            return min(likeness, -unlike) if unlike > evidence else likeness

        for batch in batches:
            weights, sizes = [], []
            for text in _texts(batch):
                words = _WORDS.findall(text)
                found = buckets_of(words)
                weights.append(weight(words, found))
                sizes.append(len(found))
            found = [batch.column(key), pa.array(weights, pa.float64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(found, [key, "log_weight", "n_grams"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(score, f"`{key}` {kind}, log_weight double, n_grams long")


def largest(scores: DataFrame, column: str, k: int) -> DataFrame:
    """The rows with the ``k`` largest values of a double column, and any tied with the last of them.

    The k-th value is found by counting ever finer ranges of values, so no
    task sorts or holds all rows.
    """
    if k <= 0:
        return scores.limit(0)
    low, high = scores.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / 4096
        step = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(4095)) if width else F.lit(0)
        ranges = (
            scores.where(F.col(column).between(low, high))
            .groupBy(step.alias("step"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("step"))
            .collect()
        )
        for found in ranges:
            low, high = found["low"], found["high"]
            if above + found["n"] >= k:
                break
            above += found["n"]
        else:
            break  # fewer than k rows: all stay
    return scores.where(F.col(column) >= F.lit(low)) if low is not None else scores


def resample(
    documents: DataFrame,
    known: Known,
    key: str = "doc_id",
    text: str = "text",
    k: int | None = None,
    seed: int = 1,
    labelled: int = LABELLED_SAMPLE,
    evidence: float = EVIDENCE,
) -> DataFrame:
    """Draw the ``k`` documents most like the target: rows (key, log_weight, n_grams, draw).

    The target are the documents ``known`` to be good (ids in a column named as
    the key); the ``labelled`` of them that come first in hash order are counted.  Without ``k`` the sample has as many documents as have a weight
    of at least ``-evidence``, so that short texts, whose few words prove
    little, are not left out.  A null text is
    empty and weighs 0.  Rows of equal key and text are drawn alike.  Without
    any target every document weighs 0 and stays.  Other columns are not read.

    Documents known to be unwanted are never drawn, however well they read, and
    documents with the words that tell them from harmless ones hardly ever.
    """
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def texts_of(ids: DataFrame) -> DataFrame:
        chosen = ids.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(labelled)
        return rows.join(F.broadcast(chosen), key, "left_semi").select("text")

    target = bucket_counts(texts_of(known.good))
    ratios = log_ratios(target, bucket_counts(rows.select("text"))) if target.any() else np.zeros(BUCKETS)
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    telling = telling_beginnings(texts_of(known.unwanted), texts_of(known.harmless))
    weighed = weigh(rows, ratios, key, telling, evidence).join(known.unwanted.select(key).distinct(), key, "left_anti")
    scores = materialize(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    size = scores.where(F.col("log_weight") >= -evidence).count() if k is None else k
    return largest(scores, "draw", size)
