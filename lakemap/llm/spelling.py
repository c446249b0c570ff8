"""Groups spelling variants: words that differ by one letter from a much commoner word.

One inserted, deleted or replaced letter moves a word's letter counts by one or
two.  So near words are looked for by their counts first, in k-d trees, and
only what lies close enough there is compared letter by letter.

Words of one length form a tree.  Its upper levels are laid out on a bounded
sample and split all words into cells; every word goes to its own cell, and
asks the cells within reach, of its own length and of one letter more.  Each
cell builds the tree of its words and answers there.  Whatever the sample, the
cells cover all counts, so no near word is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemap.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
KINDS = 32  # letters are counted by code point modulo this, which keeps a to z apart
SAMPLE = 100_000  # words that the upper levels of the trees are laid out on, at most
CELL = 8192  # words a cell should hold
LEAF = 64  # words a cell's own tree doesn't split further
PAIRS = 1 << 20  # candidate pairs compared at once


class LetterTree:
    """A k-d tree over letter counts; its leaves cover every possible count."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.splits: list[tuple[int, int, int, int]] = []  # dimension, cut, node up to the cut, node above it
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(len(counts)), leaf)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        """The number of a new node: of a split, or of a leaf as a negative number."""
        here = counts[rows]
        spread = here.var(axis=0) if len(rows) > leaf else np.zeros(1)
        if not spread.any():
            self.leaves.append(rows)
            return -len(self.leaves)
        kind = int(spread.argmax())
        cut = min(int(np.median(here[:, kind])), int(here[:, kind].max()) - 1)
        low = here[:, kind] <= cut
        at = len(self.splits)
        self.splits.append((kind, cut, 0, 0))
        self.splits[at] = (kind, cut, self._grow(counts, rows[low], leaf), self._grow(counts, rows[~low], leaf))
        return at

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows of ``queries``) for each leaf whose box comes within ``radius`` of them, moves added up."""
        everywhere = (np.zeros(KINDS, dtype=np.int64), np.full(KINDS, 1 << 20))
        pending = [(self.root, np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64), everywhere)]
        while pending:
            node, rows, moves, (low, high) = pending.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -node - 1, rows
                continue
            kind, cut, below, above = self.splits[node]
            count = queries[rows, kind].astype(np.int64)
            others = moves - _outside(count, low[kind], high[kind])
            for child, start, end in ((below, low[kind], min(cut, high[kind])), (above, max(cut + 1, low[kind]), high[kind])):
                reached = others + _outside(count, start, end)
                inside = reached <= radius
                box = (low.copy(), high.copy())
                box[0][kind], box[1][kind] = start, end
                pending.append((child, rows[inside], reached[inside], box))


def _outside(count: np.ndarray, low: int, high: int) -> np.ndarray:
    return np.maximum(low - count, 0) + np.maximum(count - high, 0)


def code_points(words: pd.Series, length: int) -> np.ndarray:
    """The words, all of ``length``, as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each kind of letter is in each row; counts beyond 255 are 255, which brings none further apart."""
    flat = np.arange(len(letters))[:, None] * KINDS + letters % KINDS
    return np.minimum(np.bincount(flat.ravel(), minlength=len(letters) * KINDS), 255).reshape(-1, KINDS).astype(np.uint8)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes that of ``long`` by one replaced or inserted letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    length = short.shape[1]
    start = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= length


def _near_pairs(tree: LetterTree, homes: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of ``queries``, rows of ``homes``) that are one edit apart; queries are as long or one letter shorter."""
    radius = 2 if homes.shape[1] == queries.shape[1] else 1
    home_counts, query_counts = letter_counts(homes).astype(np.float32), letter_counts(queries)
    for leaf, asked in tree.near(query_counts, radius):
        members = tree.leaves[leaf]
        step = max(1, PAIRS // len(members))
        for rows in (asked[i : i + step] for i in range(0, len(asked), step)):
            a, b = query_counts[rows].astype(np.float32), home_counts[members]
            # with one letter more at most, counts are moved by 1 or 2 exactly if their squared distance is that
            apart = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
            query, home = np.nonzero(apart <= radius)
            query, home = rows[query], members[home]
            for i in range(0, len(query), PAIRS):
                q, h = query[i : i + PAIRS], home[i : i + PAIRS]
                same = one_edit_apart(queries[q], homes[h])
                yield q[same], h[same]


def _search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """The near pairs of one cell, from either word's side: (word, near, near_n)."""
    length = int(rows["length"].iloc[0])
    at_home = rows[rows["home"]].reset_index(drop=True)
    found = []
    if len(at_home):
        homes = code_points(at_home["word"], length)
        tree = LetterTree(letter_counts(homes), LEAF)
        for letters in (length, length - 1):
            asking = rows[~rows["home"] & (rows["letters"] == letters)].reset_index(drop=True)
            if not len(asking):
                continue
            for q, h in _near_pairs(tree, homes, code_points(asking["word"], letters)):
                one, other = asking.iloc[q], at_home.iloc[h]
                found.append((one["word"].array, other["word"].array, other["n"].array))
                if letters < length:
                    found.append((other["word"].array, one["word"].array, one["n"].array))
    parts = [pd.DataFrame({"word": w, "near": near, "near_n": n}) for w, near, n in found]
    return pd.concat(parts) if parts else pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"near_n": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n; distinct) that are one edit apart, both ways round."""
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).toPandas()["word"]
    leaf = max(1, CELL * len(sample) // max(1, total))
    trees = {
        int(length): LetterTree(letter_counts(code_points(group, int(length))), leaf)
        for length, group in sample.groupby(sample.str.len())
    }

    def cells(length: int, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        return trees[length].near(counts, radius) if length in trees else iter([(0, np.arange(len(counts)))])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for letters, group in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(code_points(group["word"], int(letters)))
                for length, radius, home in ((letters, 0, True), (letters, 2, False), (letters + 1, 1, False)):
                    for cell, rows in cells(int(length), counts, radius):
                        yield group.iloc[rows].assign(letters=letters, length=length, cell=cell, home=home)

    columns = "word string, n long, letters int, length int, cell int, home boolean"
    sent = materialize(words.select("word", "n").mapInPandas(send, columns))
    # The sample may have misjudged a cell; a large one is answered in parts, each by some of its words.
    sizes = sent.where("home").groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).cast("int").alias("parts"))
    parted = sent.join(F.broadcast(sizes), ["length", "cell"]).select(
        "*",
        F.explode(
            F.when(F.col("home"), F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))).otherwise(
                F.sequence(F.lit(0), F.col("parts") - 1)
            )
        ).alias("part"),
    )
    return parted.groupBy("length", "cell", "part").applyInPandas(_search_cell, "word string, near string, near_n long")


def words_of(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word) for each run of letters of each text, A to Z in lower case; null texts have none."""
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}+"), 0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return texts.select(key, runs.alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def spelling_variants(
    occurrences: DataFrame, word: str = "word", min_letters: int = 6, min_count: int = 5, commoner: int = 5
) -> DataFrame:
    """Every frequent word with the word it is a variant of: (word, form, root, n, n_near, form_n).

    ``occurrences`` has one row for each time a word is used.  Words of fewer
    letters or occurrences take no part, nor do null words.  ``n_near`` counts
    the words one edit away.  The commonest of them (ties: first in code-point
    order) is the word's ``form`` if it is at least ``commoner`` times as
    common; else ``form`` and ``form_n`` are null.  ``root`` is where following
    forms ends.  Other columns are not read.
    """
    if commoner < 2:
        raise ValueError("a form must be commoner than its variant, or forms could lead round in circles")
    used = occurrences.select(F.col(word).alias("word")).where(F.char_length("word") >= min_letters)
    words = materialize(used.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    )
    linked = F.col("best.col1") * -1 >= F.col("n") * commoner
    near = materialize(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(linked, F.col("best.near")).alias("form"),
            F.when(linked, -F.col("best.col1")).alias("form_n"),
        )
    )
    # Each round doubles the steps taken; as counts grow with every step, few rounds end it.
    roots = materialize(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        followed = materialize(roots.join(further, "root", "left"))
        if followed.where("beyond IS NOT NULL").isEmpty():
            break
        roots = followed.select("word", F.coalesce("beyond", "root").alias("root"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
