"""Packs tokenized examples into training sequences under several limits at once.

Each sequence has room for so many tokens, examples (segments) and
loss-bearing tokens.  An example demands a vector of the three; the next one
placed is the fitting example whose demand has the largest dot product with the
room that is left, so a sequence short of one resource takes what needs little
of it.  When nothing fits whole, the best example is cut to fill the gap.

Packing runs where the rows are: every partition fills its own sequences from a
small pool of waiting examples, without a shuffle, and only its last sequence
can be short.  That one is cut into lengths that are powers of two, which need
no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Example:
    """A waiting example: its ids, how many leading tokens bear no loss, and how much is placed."""

    key: object
    ids: bytes
    prompt: int
    start: int = 0

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def demand(self) -> tuple[int, int]:
        return self.size - self.start, self.size - max(self.start, min(self.prompt, self.size))


class Packer:
    """Fills sequences from a pool of examples; finished pieces are taken from ``done``."""

    def __init__(self, limits: Limits, first_id: int, pool: int, cut: bool):
        self.cap = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.next_id, self.pool, self.cut = first_id, pool, cut
        self.waiting: list[Example] = []
        self.demands = np.zeros((2 * pool, 3))
        self.demands[:, 1] = 1
        self.open: list[tuple[Example, int, int]] = []
        self.left = self.cap.copy()
        self.done: list[tuple] = []

    def add(self, example: Example) -> None:
        if not example.size:
            return
        self.demands[len(self.waiting), ::2] = example.demand()
        self.waiting.append(example)
        if len(self.waiting) == 2 * self.pool:
            while len(self.waiting) > self.pool:
                self.place()

    def place(self) -> None:
        """Put one example, or a cut of one, into the open sequence, or close it."""
        demands = self.demands[: len(self.waiting)]
        scores = demands @ (self.left / self.cap**2)
        fits = (demands <= self.left).all(axis=1)
        if fits.any():
            best = int(np.argmax(np.where(fits, scores, -1.0)))
            length = int(demands[best, 0])
        else:
            best = int(np.argmax(scores))
            example = self.waiting[best]
            free = max(0, min(example.prompt, example.size) - example.start)
            length = int(min(self.left[0], free + self.left[2])) if self.left[1] >= 1 else 0
            if not length or (self.open and not self.cut):
                return self.close()
        self._take(best, length)
        if not self.left[0] or not self.left[1]:
            self.close()

    def _take(self, at: int, length: int) -> None:
        example = self.waiting[at]
        loss_before = self.demands[at, 2]
        self.open.append((example, example.start, length))
        example.start += length
        tokens, loss = example.demand()
        self.left -= (length, 1, loss_before - loss)
        if tokens:
            self.demands[at, ::2] = tokens, loss
        else:
            self.waiting[at] = self.waiting[-1]
            self.demands[at] = self.demands[len(self.waiting) - 1]
            self.waiting.pop()

    def close(self, powers: bool = False) -> None:
        """End the open sequence; with ``powers`` as several whose lengths are powers of two."""
        rest = sum(length for _, _, length in self.open)
        room = 1 << (rest.bit_length() - 1) if powers and rest else rest
        offset = 0
        for example, start, length in self.open:
            while length:
                part = min(length, room - offset)
                ids = example.ids[4 * start : 4 * (start + part)]
                self.done.append((example.key, start, part, example.size, self.next_id, offset, ids))
                start, length, offset, rest = start + part, length - part, offset + part, rest - part
                if offset == room:
                    self.next_id += 1
                    offset, room = 0, 1 << (rest.bit_length() - 1) if rest else 0
        self.open, self.left = [], self.cap.copy()

    def finish(self) -> None:
        while self.waiting:
            self.place()
        self.close(powers=self.cut)


def pack(
    examples: DataFrame,
    key: str = "doc_id",
    ids: str = "ids",
    prompt_tokens: str | None = None,
    limits: Limits = Limits(),
    pool: int = 256,
    cut: bool = True,
) -> DataFrame:
    """Place every token of ``examples`` in a sequence.

    ``ids`` holds little-endian unsigned 32-bit ids as binary;
    ``prompt_tokens`` names a column with the number of leading tokens that
    bear no loss (none by default).  Returns one row per piece: the key,
    ``start`` and ``length`` within the example, ``example_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and the piece's ``ids``.

    With ``cut=False`` only an example too large for an empty sequence is cut.
    An example without tokens (or with null ids) gives no row; a null key is
    kept; repeated rows are separate examples; ties go to the first in the
    pool.  Other columns are not read.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    prompts = F.coalesce(F.col(prompt_tokens).cast("int"), F.lit(0)) if prompt_tokens else F.lit(0)
    columns = ["key", "start", "length", "example_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(limits, TaskContext.get().partitionId() << 33, pool, cut)
        for batch in batches:
            for row_key, row_ids, prompt in zip(batch["key"], batch["ids"], batch["prompt"]):
                packer.add(Example(row_key, row_ids or b"", max(0, prompt)))
                if len(packer.done) >= 4096:
                    yield pd.DataFrame(packer.done, columns=columns)
                    packer.done = []
        packer.finish()
        yield pd.DataFrame(packer.done, columns=columns)

    rows = examples.select(F.col(key).alias("key"), F.col(ids).alias("ids"), prompts.alias("prompt"))
    kind = rows.schema["key"].dataType.simpleString()
    packed = rows.mapInPandas(
        run,
        f"key {kind}, start long, length long, example_tokens long, sequence_id long, offset long, ids binary",
    )
    return packed.withColumnRenamed("key", key)
