"""Language identification against a plain phrase count, and on held-out made-up text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakemap.llm import languages, queries
from lakemap.llm.languages import Languages, identify_languages, letters_of, suffix_automaton

# made up for the test: syllables of three invented languages that share some of their letters
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["kra", "stu", "lo", "min"], "cc": ["жа", "ло", "ми", "ка"]}


def _text(dice, lang, words):
    return " ".join("".join(dice.choice(SYLLABLES[lang]) for _ in range(dice.randint(1, 4))) for _ in range(words))


def _phrases(text, sample):
    """Greedy phrases that occur in the sample, each ending with its block at the latest."""
    count = 0
    for i in range(0, len(text), languages.BLOCK):
        block = text[i : i + languages.BLOCK]
        while block:
            length = max((n for n in range(1, len(block) + 1) if block[:n] in sample), default=1)
            block = block[length:]
            count += 1
    return count


def test_automaton_follows_exactly_the_parts_of_its_text():
    dice = random.Random(3)
    for _ in range(30):
        symbols = [dice.randint(1, 3) for _ in range(dice.randint(0, 30))]
        start, symbol, end = suffix_automaton(symbols)
        arcs = {(s, c): e for s, c, e in zip(start, symbol, end)}
        parts = {tuple(symbols[i:j]) for i in range(len(symbols)) for j in range(i, len(symbols) + 1)}
        reached, pending = set(), [((), 0)]
        while pending:
            path, state = pending.pop()
            reached.add(path)
            pending += [((*path, c), arcs[state, c]) for c in (1, 2, 3) if (state, c) in arcs]
        assert reached == (parts or {()})


def test_phrases_are_the_longest_that_the_sample_holds():
    dice = random.Random(4)
    samples = {lang: _text(dice, lang, 150) for lang in SYLLABLES}
    texts = [letters_of(_text(dice, dice.choice(list(SYLLABLES)), n)) for n in (1, 2, 40, 90, 400)] + ["q", "ka" * 128, "x" * 600]
    found = Languages.learn(samples).reader().phrases(texts)
    assert found.tolist() == [[_phrases(text, samples[lang]) for lang in sorted(samples)] for text in texts]


def test_held_out_texts_are_told_apart(spark):
    dice = random.Random(5)
    licence = "all rights reserved by the makers of this text"
    rows = [(i, f"{_text(dice, lang, 30)}\n{licence}", lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    rows += [(None, None, "aa"), (1, "", None), (2, "12 !?", "bb"), (3, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = [(i % 7, _text(dice, lang, n).upper(), lang) for i, (lang, n) in enumerate([(k, n) for k in SYLLABLES for n in (8, 3000)] * 3)]
    odd = [(None, None, "und"), (8, "", "und"), (8, "12 — !?\n", "und")]
    docs = spark.createDataFrame(asked + odd, "doc_id long, text string, lang_pred string")
    told = identify_languages(docs, labelled).collect()
    assert [(r["doc_id"], r["lang_pred"]) for r in told] == [(key, lang) for key, _, lang in asked + odd]
    assert all(0 <= r["score"] <= 1 and (r["score"] == 0 or r["lang_pred"] != "und") for r in told)


def test_without_labels_nothing_is_told(spark):
    none = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(docs, none).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_held_out_documents(spark, data_root, folder):
    told = queries.document_languages(spark, f"{data_root}/{folder}").toPandas()
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").toPandas()
    assert len(told) == len(documents)
    merged = told.drop_duplicates("doc_id").merge(documents.drop_duplicates("doc_id"), on="doc_id")
    judged = merged[merged["held_out"] & merged["lang"].notna() & merged["text"].notna()]
    assert np.mean(judged["lang"] == judged["lang_pred"]) > 0.98
