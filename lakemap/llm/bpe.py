"""Byte-level BPE encoding and decoding by published merge ranks.

A pre-token starts as single bytes.  Over its byte positions lies a segment
tree that keeps, for every span, the smallest rank among the pairs of live
neighbours and the leftmost place where it occurs.  The root names the next
merge; merging changes two pairs and retires one, which is three updates of
one path each.  Long pre-tokens therefore cost n log n, not n squared.

The trees of many pre-tokens are rows of one array and merge side by side.  A
corpus repeats its pre-tokens, so each Python worker remembers those it has met.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemap.llm.tokenizing import SPLIT_PATTERN, load_ranks

_NO_MERGE = 1 << 62  # stands for a pair that does not merge; above every rank and place
_NO_TOKEN = -1
REMEMBERED_WORDS = 300_000  # pre-tokens one Python worker remembers; beyond it the memory starts anew
CHARACTERS_AT_ONCE = 1 << 20  # texts are split and merged together up to this length, longer ones alone


class Merges:
    """Which two neighbouring ids merge, and into which id; an id is its token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """rank << 32 | place for each pair of ids that merges; ``_NO_MERGE`` for the others."""
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.merged[found] << 32 | places, _NO_MERGE)


def merge_words(words: list[bytes], merges: Merges) -> Iterator[tuple[int, bytes]]:
    """(index, ids as little-endian 32-bit integers) of each pre-token.

    Merges the leftmost pair of least rank until none is left.
    """
    by_width = defaultdict(list)
    for index, word in enumerate(words):
        by_width[1 << (len(word) + 1).bit_length()].append(index)  # room for a place without token at either end
    for width, chosen in by_width.items():
        ids = _merge_alike([words[index] for index in chosen], width, merges)
        kept = ids != _NO_TOKEN
        packed = ids[kept].astype("<i4").tobytes()
        start = 0
        for index, end in zip(chosen, (4 * np.cumsum(kept.sum(axis=1))).tolist()):
            yield index, packed[start:end]
            start = end


def _merge_alike(words: list[bytes], width: int, merges: Merges) -> np.ndarray:
    """One row of ``width`` places per word: each part's id where the part starts, else ``_NO_TOKEN``."""
    rows = np.arange(len(words))
    sizes = np.array([len(word) for word in words])
    places = np.arange(width)
    ids = np.full((len(words), width), _NO_TOKEN, dtype=np.int64)
    ids[(places > 0) & (places <= sizes[:, None])] = merges.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    after = np.tile(places + 1, (len(words), 1))  # where the next part starts
    before = np.tile(places - 1, (len(words), 1))  # where the previous part starts
    # Node 1 is the root, the children of node n are 2n and 2n + 1, and leaf ``width + place`` stands for
    # the pair whose first part starts there.
    tree = np.full((len(words), 2 * width), _NO_MERGE, dtype=np.int64)
    tree[:, width:-1] = merges.leaves(ids[:, :-1], ids[:, 1:], places[:-1])
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    while True:
        least = tree[rows, 1]
        rows, least = rows[least != _NO_MERGE], least[least != _NO_MERGE]
        if not len(rows):
            return ids
        place, new = least & 0xFFFFFFFF, least >> 32
        gone, start = after[rows, place], before[rows, place]
        end = after[rows, gone]
        after[rows, place], before[rows, end] = end, place
        ids[rows, place], ids[rows, gone] = new, _NO_TOKEN
        tree[rows, width + gone] = _NO_MERGE
        tree[rows, width + place] = merges.leaves(new, ids[rows, end], place)
        tree[rows, width + start] = merges.leaves(ids[rows, start], new, start)
        trees, nodes = np.tile(rows, 3), width + np.concatenate([gone, place, start])
        while nodes[0] > 1:
            nodes >>= 1
            tree[trees, nodes] = np.minimum(tree[trees, 2 * nodes], tree[trees, 2 * nodes + 1])


class TextEncoder:
    """Encodes texts pre-token by pre-token and remembers the pre-tokens it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.merges = Merges(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        waiting, characters = [], 0
        for text in texts:
            if waiting and characters + len(text) > CHARACTERS_AT_ONCE:
                yield from self._encode_together(waiting)
                waiting, characters = [], 0
            waiting.append(self.split(text))
            characters += len(text)
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        unmerged = {}
        for word in set().union(*texts).difference(self.seen):
            spelled = word.encode("utf-8")
            if spelled in self.ranks:
                self.seen[word] = self.ranks[spelled].to_bytes(4, "little")
            else:
                unmerged[word] = spelled
        words = list(unmerged)
        for index, ids in merge_words(list(unmerged.values()), self.merges):
            self.seen[words[index]] = ids
        for text in texts:
            yield b"".join(map(self.seen.__getitem__, text))


@cache
def text_encoder(rank_file: str) -> TextEncoder:
    """This worker's encoder for a rank file."""
    return TextEncoder(load_ranks(rank_file))


def encode(text: Column, rank_file: str) -> Column:
    """Token ids (array of int) of each whole text; null counts as empty, and an empty text has no ids."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(rank_file)
        packed = list(encoder.encode(text.as_py() for text in texts))
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    # Spark copies a deterministic function to every place that uses its result, and would encode each text again.
    return ids.asNondeterministic()(F.coalesce(text, F.lit("")))


@cache
def _vocabulary(rank_file: str) -> pa.Array:
    """The bytes of every id, in order; null for an id that is not in use."""
    tokens = {rank: token for token, rank in load_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; null ids give null, an id outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def text_bytes(rows: pa.Array) -> pa.Array:
        tokens = _vocabulary(rank_file).take(rows.flatten())
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_numpy()])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), b"")
        return pc.if_else(rows.is_null(), None, joined)

    return text_bytes(ids)
