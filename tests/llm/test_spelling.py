"""Spelling variants against comparing all pairs of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lakemap.llm import spelling
from lakemap.llm.spelling import LetterTree, letter_counts, spelling_variants, words_of


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(occurrences, min_letters=6, min_count=5, commoner=5):
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= commoner * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return rows


def _made_up_words(dice):
    words = [None, "", "short", "漢字漢字漢字", "漢字漢字漢", "x" * 300, "x" * 301, "👍" * 7]
    for _ in range(60):
        word = "".join(dice.choice("abcdeé") for _ in range(dice.randint(5, 9)))
        for _ in range(6):
            at = dice.randrange(len(word))
            edited = [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]]
            words.append(word)
            word = dice.choice(edited)
    return [w for w in words for _ in range(dice.choice([4, 5, 5, 6, 25, 26, 130, 700]))]


@pytest.mark.parametrize("cell", [spelling.CELL, 16])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 8)
    words = _made_up_words(random.Random(cell))
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, form string")
    got = spelling_variants(rows).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == _expected(words)
    assert any(r["root"] not in (r["form"], r["word"]) for r in got)


def test_a_small_sample_of_the_words_misses_none(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE", 20)
    monkeypatch.setattr(spelling, "CELL", 4)
    words = _made_up_words(random.Random(1))
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {tuple(r) for r in got} == _expected(words)


def test_tree_reaches_every_row_within_the_radius():
    dice = np.random.default_rng(2)
    letters = dice.integers(97, 103, size=(600, 8))
    counts = letter_counts(letters).astype(int)
    tree = LetterTree(counts, 10)
    assert sorted(np.concatenate(tree.leaves)) == list(range(600))
    for radius in (0, 1, 2):
        met = {(q, m) for leaf, rows in tree.near(counts, radius) for q in rows for m in tree.leaves[leaf]}
        apart = np.abs(counts[:, None] - counts[None]).sum(axis=2)
        assert {tuple(p) for p in np.argwhere(apart <= radius)} <= met
    home = [row for _, rows in tree.near(counts, 0) for row in rows]
    assert sorted(home) == list(range(600))


def test_words_are_runs_of_letters(spark):
    texts = spark.createDataFrame([(1, "Don't ÉTÉ-été x2y"), (2, None), (3, "")], "doc_id long, text string")
    got = [tuple(r) for r in words_of(texts).collect()]
    assert got == [(1, w) for w in ["don", "t", "ÉtÉ", "été", "x", "y"]]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
