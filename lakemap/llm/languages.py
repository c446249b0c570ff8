"""Tells the language of texts by how well texts of known language spell them out.

Each language is known by a sample of labelled text, held as a suffix
automaton, which follows a text letter by letter for as long as the sample
holds what was read.  A text is cut greedily into phrases, each as long as the
sample allows.  In its own language a text takes few long phrases.  Phrases
times the logarithm of the sample's length, per letter, estimate the cross
entropy of text and sample; the language with the least is the answer.

All texts of a batch are cut side by side: each is laid out in blocks, and every
step reads one letter of every block, for every language.  A phrase ends with
its block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHARACTERS = 50_000  # labelled text that a language's automaton holds, at most
ALL_CHARACTERS = 1_000_000  # and those of all languages together
LABELLED = 500  # labelled texts a language is sampled from, at most
SHARE = 50  # no text is more than this part of a language's sample
UNKNOWN = "und"
CLASSES = 64  # kinds of letters told apart; 0 stands for no letter at all
BLOCK = 256
_GAPS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> str:
    """The text in lower case, with one space for whatever stands between letters."""
    return _GAPS.sub(" ", text.lower()).strip()


def suffix_automaton(symbols: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arcs (from, symbol, to) of the least automaton that follows every part of ``symbols``, from state 0."""
    arcs: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(arcs)
        arcs.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and symbol not in arcs[state]:
            arcs[state][symbol] = new
            state = links[state]
        if state >= 0:
            known = arcs[state][symbol]
            if lengths[known] == lengths[state] + 1:
                links[new] = known
            else:
                clone = len(arcs)
                arcs.append(dict(arcs[known]))
                lengths.append(lengths[state] + 1)
                links.append(links[known])
                links[known] = links[new] = clone
                while state >= 0 and arcs[state].get(symbol) == known:
                    arcs[state][symbol] = clone
                    state = links[state]
        last = new
    found = [(state, symbol, to) for state, out in enumerate(arcs) for symbol, to in out.items()]
    return tuple(np.array(found, dtype=np.int32).reshape(-1, 3).T)


@dataclass
class Languages:
    """The automata of all languages as one list of arcs; state 0 leads nowhere, ``roots`` start them."""

    names: list[str]
    sizes: np.ndarray
    roots: np.ndarray
    arcs: tuple[np.ndarray, np.ndarray, np.ndarray]
    states: int
    frequent: dict[int, int]

    @classmethod
    def learn(cls, samples: dict[str, str]) -> Languages:
        """From labelled text per language, as :func:`letters_of` gives it."""
        seen = Counter(ord(c) for text in samples.values() for c in text)
        frequent = {code: i + 1 for i, (code, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[: CLASSES - 1])}
        names = sorted(samples)
        roots, parts, states = [], [(np.zeros(0, dtype=np.int32),) * 3], 1
        classes = _classes(frequent)
        for name in names:
            start, symbol, end = suffix_automaton(classes[_code_points(samples[name])].tolist())
            roots.append(states)
            parts.append((start + states, symbol, end + states))
            states += int(end.max(initial=0)) + 1
        arcs = tuple(np.concatenate(column) for column in zip(*parts))
        sizes = np.array([len(samples[name]) for name in names], dtype=np.float64)
        return cls(names, sizes, np.array(roots, dtype=np.int32), arcs, states, frequent)

    def reader(self) -> Reader:
        return Reader(self)


class Reader:
    """Cuts texts into phrases of every language at once."""

    def __init__(self, languages: Languages):
        self.languages = languages
        self.classes = _classes(languages.frequent)
        self.next = np.zeros(languages.states * CLASSES, dtype=np.int32)
        start, symbol, end = languages.arcs
        self.next[start * CLASSES + symbol] = end * CLASSES
        self.first = self.next.reshape(-1, CLASSES)[languages.roots]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """How many phrases each text (a row) takes in each language (a column)."""
        blocks = np.array([-(-len(text) // BLOCK) for text in texts])
        laid_out = "".join(text.ljust(BLOCK * n, "\0") for text, n in zip(texts, blocks))
        symbols = np.ascontiguousarray(self.classes[_code_points(laid_out)].reshape(-1, BLOCK).T)
        state = np.zeros((len(self.languages.names), symbols.shape[1]), dtype=np.int32)
        begun = np.zeros(state.shape, dtype=np.int32)
        for symbol in symbols:
            state = self.next[state + symbol]
            new = state == 0
            np.copyto(state, self.first[:, symbol], where=new)
            begun += new
        begun -= (symbols == 0).sum(axis=0)  # what fills up a block is no phrase
        ends = np.cumsum(blocks)
        total = np.concatenate([np.zeros((len(begun), 1), dtype=np.int64), np.cumsum(begun, axis=1)], axis=1)
        return (total[:, ends] - total[:, ends - blocks]).T

    def tell(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, score) of each text, as :func:`letters_of` gives it."""
        known = [i for i, text in enumerate(texts) if text]
        told = [(UNKNOWN, 0.0)] * len(texts)
        if not known or not self.languages.names:
            return told
        words = [f" {texts[i]} " for i in known]  # where words start and end tells most of short texts
        lengths = np.array([[len(text)] for text in words])
        entropy = self.phrases(words) * np.log(self.languages.sizes + 1) / lengths
        best = entropy.argmin(axis=1)
        order = np.sort(entropy, axis=1)
        margin = 1 - order[:, 0] / order[:, 1] if order.shape[1] > 1 else np.ones(len(order))
        for i, language, score in zip(known, best, margin):
            told[i] = (self.languages.names[language], float(score))
        return told


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")


def _classes(frequent: dict[int, int]) -> np.ndarray:
    """The class of every code point: one of its own for the most frequent, the others share them."""
    classes = (np.arange(0x110000) % (CLASSES - 1) + 1).astype(np.uint8)
    classes[list(frequent)] = list(frequent.values())
    classes[0] = 0
    return classes


def sample_languages(labelled: DataFrame, characters: int = CHARACTERS) -> dict[str, str]:
    """Up to ``characters`` of text per language, from ``labelled`` (text, lang); null languages are left out.

    The first ``LABELLED`` different texts of each language in hash order are
    taken, and of each as much as leaves room for ``SHARE`` of them.  Lines
    found under several languages, such as licences, tell none and are left out.
    """
    hashed = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.xxhash64("text").alias("hash"), "text")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        hashed.select("lang", "hash")
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= LABELLED)
        .groupBy("lang")
        .agg(F.max("hash").alias("last"))
    )
    texts = (
        hashed.join(F.broadcast(chosen), "lang")
        .where(F.col("hash") <= F.col("last"))
        .groupBy("lang", "hash")
        .agg(F.min(F.left("text", F.lit(characters // SHARE))).alias("text"))
    )
    found: dict[str, list[str]] = {}
    under: dict[str, set[str]] = {}
    for row in texts.orderBy("lang", "hash").collect():
        lines = [letters for line in row["text"].splitlines() if (letters := letters_of(line))]
        found.setdefault(row["lang"], []).extend(lines)
        for line in lines:
            under.setdefault(line, set()).add(row["lang"])
    each = min(characters, ALL_CHARACTERS // max(1, len(found)))
    samples = {lang: " ".join(line for line in lines if len(under[line]) == 1)[:each] for lang, lines in found.items()}
    return {lang: sample for lang, sample in samples.items() if sample}


def identify_languages(
    documents: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", characters: int = CHARACTERS
) -> DataFrame:
    """The language of every document: (key, lang_pred, score).

    ``labelled`` (text, lang) is learned from, in a bounded sample.  ``score``
    is how much less the language takes than the next best, from 0 to 1; it is
    1 if only one language is known.  Texts without letters, null ones
    included, are ``und`` with score 0, as are all texts if no language is
    known.  Equal texts get equal answers, and ties go to the first language
    in order.  Keys may be null or repeat; other columns are not read.
    """
    languages = Languages.learn(sample_languages(labelled, characters))

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = languages.reader()
        for batch in batches:
            told, waiting, size = [], [], 0
            for content in batch["text"]:
                waiting.append(letters_of(content) if content else "")
                size += len(waiting[-1])
                if size >= 1 << 20:
                    told += reader.tell(waiting)
                    waiting, size = [], 0
            told += reader.tell(waiting)
            answers = pd.DataFrame(told, columns=["lang_pred", "score"])
            yield pd.concat([batch[["key"]].reset_index(drop=True), answers], axis=1)

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(tell, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
