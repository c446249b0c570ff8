"""Joins documents whose sets of word n-grams are alike, through a forest of MinHash prefix tries.

Each text has one label per tree: a sequence of short MinHash values.  Sorted,
the labels of a tree form a trie, in which texts below one node share a prefix.
The join starts at long prefixes, where nearly all texts that meet are alike,
and compares them exactly.  The similarities it finds tell how many links of
each kind must have been missed, and so how short prefixes have to become.  The
join goes on there, with only the pairs that have not met yet, until the
expected share of links found reaches the wanted recall.

The texts below a node are compared as blocks of a matrix, with only counts and
one link per text leaving the task: a group of a thousand near copies has half
a million links, but a thousand rows.  A pair that meets in several trees
counts in the first.  Exact copies are compared once, as one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemap.operators.graph import components
from lakemap.session import materialize

TREES = 24
LONGEST = 8  # values of a label; the first prefix that texts are joined by
VALUE_BYTES = 2
RECALL = 0.99999
BANDS = 10  # into which links are counted by similarity
BLOCK = 512  # texts of one node compared at once; a larger node is compared block by block
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in text.split()], dtype=np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for at in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _ODD + hashes[at : at + len(runs)]
    return np.unique((runs ^ (runs >> np.uint64(32))) * _ODD)


def labels(runs: np.ndarray) -> bytes:
    """The text's labels, one tree after another: ``LONGEST`` MinHash values each, of which 16 bits are kept."""
    if not len(runs):
        return b""
    dice = np.random.default_rng(20)
    factors = dice.integers(0, 1 << 32, TREES * LONGEST, dtype=np.uint32) | np.uint32(1)
    offsets = dice.integers(0, 1 << 32, TREES * LONGEST, dtype=np.uint32)
    values = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * LONGEST, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 1024):
        least = np.minimum(least, (factors[:, None] * values[start : start + 1024] + offsets[:, None]).min(axis=1))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16).tobytes()


def _met(similarity: np.ndarray | float, length: int) -> np.ndarray | float:
    """The probability that texts of this similarity share a prefix of ``length`` values in some tree."""
    return 1 - (1 - similarity**length) ** TREES


def next_length(found: list[int], length: int, similarity: float, recall: float = RECALL) -> int | None:
    """The prefix length to go on with after ``length``, or None if the links found are enough.

    ``found`` counts the links by bands of similarity from the threshold to 1.
    Divided by the probability of being found, they estimate all links; one
    more, right at the threshold, stands for those that no count shows.
    """
    bands = similarity + (1 - similarity) * np.arange(len(found)) / len(found)
    links = np.array(found) / _met(bands, length)
    links[0] += 1
    for shorter in range(length, 0, -1):
        if (links * _met(bands, shorter)).sum() >= recall * links.sum():
            return shorter if shorter < length else None
    return 1 if length > 1 else None


def common_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each set on the right."""
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    values, column = np.unique(np.concatenate(left + right), return_inverse=True)
    sides = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    order = np.argsort(column, kind="stable")
    column, sides = column[order], sides[order]
    for start in range(0, len(values), 4096):
        some = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(left) + len(right), 4096), dtype=np.float32)
        has[sides[some], column[some] - start] = 1
        shared += has[: len(left)] @ has[len(left) :].T
    return shared


def _prefixes(texts: list[tuple], length: int) -> np.ndarray:
    """One hash per text and tree of the first ``length`` values of its label."""
    values = np.frombuffer(b"".join(text[3] for text in texts), dtype=np.uint16).reshape(len(texts), TREES, LONGEST)
    hashes = np.zeros((len(texts), TREES), dtype=np.uint64)
    for at in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _ODD + values[:, :, at] + np.uint64(1)
    return hashes


def _not_yet_met(left: list[tuple], right: list[tuple], tree: int, length: int, before: int | None) -> np.ndarray:
    """Which pairs share no longer prefix compared before, nor one of this length in an earlier tree."""
    new = np.ones((len(left), len(right)), dtype=bool)
    for size, trees in ((length, range(tree)), (before, range(tree, TREES if before else tree))):
        if trees:
            ours, theirs = _prefixes(left, size), _prefixes(right, size)
            for other in trees:
                new &= ours[:, other][:, None] != theirs[:, other]
    return new


def _links(
    texts: list[tuple], tree: int, low: int, high: int, length: int, before: int | None, similarity: float
) -> Iterator[tuple[bytes, list[int], bytes]]:
    """(text, its links by band of similarity, the smallest text connected to it) among one node's texts, or between two of its blocks.

    Each text is (text_id, block, shingles, labels).
    """
    texts = sorted(texts, key=lambda text: text[0])
    left = [text for text in texts if text[1] == low]
    right = [text for text in texts if text[1] == high]
    if not left or not right:
        return
    new = _not_yet_met(left, right, tree, length, before)
    if low == high:
        np.fill_diagonal(new, False)
    rows, columns = np.flatnonzero(new.any(axis=1)), np.flatnonzero(new.any(axis=0))
    if not len(rows):
        return
    left, right, new = [left[i] for i in rows], [right[i] for i in columns], new[np.ix_(rows, columns)]
    shared = common_sizes([text[2] for text in left], [text[2] for text in right])
    sizes = [np.array([len(text[2]) for text in side], dtype=np.float32) for side in (left, right)]
    union = sizes[0][:, None] + sizes[1] - shared
    alike = new & (shared >= similarity * union - 1e-3)
    band = np.clip((shared / union - similarity) / max(1 - similarity, 1e-9) * BANDS, 0, BANDS - 1).astype(int)
    counts = [np.stack([(alike & (band == b)).sum(axis=axis) for b in range(BANDS)], axis=1) for axis in (1, 0)]
    place = {text[0]: at for at, text in enumerate(texts)}
    own, others = (np.array([place[text[0]] for text in side]) for side in (left, right))
    roots, other_roots = own, others
    while True:  # every text takes the smallest text it is connected to here
        further = np.minimum(roots, np.where(alike, other_roots, len(texts)).min(axis=1))
        other_further = further if low == high else np.minimum(other_roots, np.where(alike.T, further, len(texts)).min(axis=1))
        if (further == roots).all() and (other_further == other_roots).all():
            break
        roots, other_roots = further, other_further
    for side, links, ends in ((left, counts[0], roots), (right, counts[1], other_roots))[: 1 if low == high else 2]:
        for at in np.flatnonzero(links.any(axis=1)):
            yield side[at][0], links[at].tolist(), texts[ends[at]][0]


def similar_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, words: int = 5
) -> DataFrame:
    """One row per document: (key, class_id, n_links, n_copies).

    ``n_links`` counts the different texts whose sets of ``words``-word runs
    have at least this Jaccard similarity to the document's; ``n_copies`` the
    documents with exactly its text, itself included.  Documents connected by
    links or copies share a class, named by its smallest key.

    Words are what white space parts, case and marks included.  A text of
    fewer words is one run; null counts as empty, and texts without words are
    only alike if equal.  Rows repeated whole are copies; a null key is a
    document, and names its class only if no other is in it.  Other columns
    are not read.
    """
    signed, grouped = _classes(documents, key, text, similarity, words)
    names = grouped.groupBy("component").agg(F.min("first").alias("class_id"))
    return (
        signed.select("key", "text_id")
        .join(grouped.join(names, "component"), "text_id")
        .select(F.col("key").alias(key), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    )


def one_of_each_class(
    documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, words: int = 5
) -> DataFrame:
    """One document of each class of :func:`similar_documents`, with all its columns: the one with the smallest key.

    Documents are told apart by key and text, so different texts that share a
    key, or have none, are judged one by one.
    """
    _, grouped = _classes(documents, key, text, similarity, words)
    chosen = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "text_id")).alias("chosen")
    )
    chosen = chosen.select(F.col("chosen.first").alias("chosen_key"), F.col("chosen.text_id").alias("chosen_text"))
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), _text_id(F.col(text)).alias("text_id"))
    same = F.col("key").eqNullSafe(F.col("chosen_key")) & (F.col("chosen_text") == F.col("text_id"))
    return rows.join(chosen, same).dropDuplicates(["key", "text_id"]).select("row.*")


def _text_id(text: Column) -> Column:
    """What equal texts share: 128 bits, so that different ones do not among any number of documents."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _classes(
    documents: DataFrame, key: str, text: str, similarity: float, words: int
) -> tuple[DataFrame, DataFrame]:
    """Every document's (key, text_id), and every text's (text_id, first, n_copies, n_links, component)."""
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "text_id", _text_id(F.col("text"))
    )

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(labels=[labels(shingles(t, words)) for t in batch["text"]])

    kind = rows.schema["key"].dataType.simpleString()
    signed = materialize(rows.mapInPandas(sign, f"key {kind}, text_id binary, labels binary"))
    texts = materialize(
        signed.groupBy("text_id").agg(
            F.min("key").alias("first"), F.count(F.lit(1)).alias("n_copies"), F.min("labels").alias("labels")
        )
    )
    levels, length, before = [], LONGEST, None
    while length:
        levels.append(materialize(_compare(rows, texts, length, before, similarity, words)))
        found = reduce(DataFrame.unionAll, levels)
        counts = found.agg(*[F.coalesce(F.sum(F.get("links", F.lit(b))), F.lit(0)) for b in range(BANDS)]).first()
        before, length = length, next_length(list(counts), length, similarity)
    classes = components(found.select(F.col("text_id").alias("Source"), F.col("other").alias("Target")))
    linked = (
        found.groupBy("text_id")
        .agg(F.sum(F.aggregate("links", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n_links"))
        .join(classes.select(F.col("table_name").alias("text_id"), "component"), "text_id")
    )
    grouped = texts.drop("labels").join(linked, "text_id", "left").withColumn(
        "component", F.coalesce("component", "text_id")
    )
    return signed, grouped


def _compare(
    rows: DataFrame, texts: DataFrame, length: int, before: int | None, similarity: float, words: int
) -> DataFrame:
    """(text_id, links, other) from every node at depth ``length`` whose texts did not all meet at depth ``before``."""

    def prefix(size: int) -> Column:
        return F.substring("labels", F.col("tree") * (LONGEST * VALUE_BYTES) + 1, F.lit(size * VALUE_BYTES))

    places = (
        texts.where(F.octet_length("labels") > 0)
        .select("text_id", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("text_id", "tree", prefix(length).alias("prefix"), F.xxhash64(prefix(before or 0)).alias("child"))
    )
    several = F.col("n") > 1 if before is None else F.col("first_child") < F.col("last_child")
    nodes = (
        places.groupBy("tree", "prefix")
        .agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text_id")).alias("members"),
            F.min("child").alias("first_child"), F.max("child").alias("last_child"),
        )
        .where(several)
        # nodes of several trees with the same members are compared in the first
        .groupBy("members", "n")
        .agg(F.min(F.struct("tree", "prefix")).alias("node"))
        .select("node.tree", "node.prefix", "n")
    )
    asked = (
        places.join(nodes, ["tree", "prefix"])
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("tree", "prefix", "n")).alias("nodes"))
        .join(texts.select("text_id", "first", "labels"), "text_id")
        .withColumnRenamed("text_id", "asked_id")
    )

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(runs=[shingles(t, words).tobytes() for t in batch["text"]])

    same = (F.col("text_id") == F.col("asked_id")) & F.col("key").eqNullSafe(F.col("first"))
    fetched = (
        rows.join(asked, same)
        .select("text_id", "nodes", "labels", "text")
        .mapInPandas(
            shingle, "text_id binary, nodes array<struct<tree: int, prefix: binary, n: long>>, labels binary, runs binary"
        )
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        fetched.select("text_id", "labels", "runs", F.inline("nodes"))
        .withColumn("block", F.pmod(F.xxhash64("text_id"), blocks).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "tree", "prefix", F.least("block", "other_block").alias("low"), F.greatest("block", "other_block").alias("high"),
            "text_id", "block", "runs", "labels",
        )
    )
    task = ["tree", "prefix", "low", "high"]

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from batch.itertuples(index=False, name=None)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        for (tree, _, low, high), members in groupby(rows_of(batches), key=lambda row: row[:4]):
            here = {row[4]: (*row[4:6], np.frombuffer(row[6], dtype=np.uint64), row[7]) for row in members}
            done += _links(list(here.values()), tree, low, high, length, before, similarity)
            if len(done) > 10_000:
                yield pd.DataFrame(done, columns=["text_id", "links", "other"])
                done = []
        yield pd.DataFrame(done, columns=["text_id", "links", "other"])

    return (
        dealt.repartition(*task)
        .sortWithinPartitions(*task)
        .mapInPandas(link, "text_id binary, links array<long>, other binary")
    )
