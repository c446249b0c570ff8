"""Formats conversations for training, with a loss mask over the assistant's words.

A whole conversation is rendered with a template and encoded once, with the
character range of every token.  The turns' ranges in the rendered text are
sorted, as are the tokens'; a binary search finds the tokens of each assistant
turn.  The template's marks are special tokens, so no token spans a turn's edge.

A text may itself contain such a mark.  Then one backslash is put behind the
mark's first character (one more, if some stand there already), and reading the
output back takes one away: no text can pose as a turn, and none is changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Marks of this template and of other common ones; none may appear in a text unescaped.
CONTROL = (
    TURN, SAYS, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>",
    "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_MARKS = re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(m[0])}\\(?=\\*{re.escape(m[1:])})" for m in CONTROL))
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return _MARKS.sub(lambda mark: mark[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda mark: mark[0][:-1], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and the range of each turn's words in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, words = f"{TURN}{escape(role)}{SAYS}", escape(text)
        spans.append((at + len(head), at + len(head) + len(words)))
        parts += [head, words, END]
        at += len(head) + len(words) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


@cache
def chat_tokenizer(tokenizer_file: str):
    """This worker's tokenizer with the template's marks as special tokens and untrimmed offsets."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (TURN, SAYS, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each character range, the range of tokens inside it; both inputs are sorted."""
    if not spans:
        return []
    starts, ends = np.array(spans).T
    first = np.searchsorted(offsets[:, 0], starts, side="left")
    last = np.searchsorted(offsets[:, 1], ends, side="right")
    return [(int(a), max(int(a), int(b))) for a, b in zip(first, last)]


def format_conversations(
    conversations: DataFrame, tokenizer_file: str, learn_from: str = "assistant", block_chars: int = 1_000_000
) -> DataFrame:
    """Format conversations (conv_id, turn, role, text): one or more blocks each, in order.

    Returns conv_id, ``block`` (from 0), ``formatted`` text, ``ids`` and, per
    run of tokens that bear loss, ``loss_start`` and ``loss_end`` (token
    numbers) with ``loss_text``, the characters those tokens cover.  A
    conversation of more than ``block_chars`` characters continues in a further
    block after a turn's end, where no token crosses, so a task never holds
    more than one block and one turn.

    Turns go by number (null first), then role, then text; repeated rows are
    repeated turns.  A null role or text is empty; rows with a null conv_id are
    one conversation.  Other columns are not read.
    """
    rows = (
        conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def formatted(conv: object, block: int, turns: list[tuple[str, str]]) -> dict:
        text, spans = render(turns)
        encoding = chat_tokenizer(tokenizer_file).encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets)
        runs = mask(offsets, [span for span, (role, _) in zip(spans, turns) if role == learn_from])
        return {
            "conv_id": conv, "block": block, "formatted": text, "ids": encoding.ids,
            "loss_start": [a for a, _ in runs], "loss_end": [b for _, b in runs],
            "loss_text": [text[offsets[a, 0] : offsets[b - 1, 1]] if b > a else "" for a, b in runs],
        }

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, block, turns, size = None, 0, [], 0
        for batch in batches:
            done = []
            for next_conv, role, text in zip(batch["conv_id"].astype(object), batch["role"], batch["text"]):
                next_conv = None if pd.isna(next_conv) else next_conv
                if turns and (next_conv != conv or size > block_chars):
                    done.append(formatted(conv, block, turns))
                    block, turns, size = block + 1, [], 0
                if next_conv != conv:
                    conv, block = next_conv, 0
                turns.append((role, text))
                size += len(text)
            yield pd.DataFrame(done, columns=columns)
        if turns:
            yield pd.DataFrame([formatted(conv, block, turns)])

    columns = ["conv_id", "block", "formatted", "ids", "loss_start", "loss_end", "loss_text"]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(
        run,
        f"conv_id {kind}, block int, formatted string, ids array<int>, loss_start array<int>, loss_end array<int>, "
        "loss_text array<string>",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read from the output of :func:`format_conversations`.

    Per conv_id: ``n_turns``; ``turns_sha256`` of role, line break, text, line
    break per turn; ``loss_chars`` and ``loss_sha256`` of the text under the
    loss mask, unescaped; ``formatted_chars``.
    """
    rows = (
        formatted.select("conv_id", "block", "formatted", "loss_text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        conv, sums = None, None
        for batch in batches:
            done = []
            for next_conv, block, text, loss in zip(
                batch["conv_id"].astype(object), batch["block"], batch["formatted"], batch["loss_text"]
            ):
                if block == 0:
                    if sums:
                        done.append((conv, sums[0], sums[3].hexdigest(), sums[1], sums[4].hexdigest(), sums[2]))
                    conv, sums = None if pd.isna(next_conv) else next_conv, [0, 0, 0, hashlib.sha256(), hashlib.sha256()]
                turns, learned = read_turns(text), "".join(map(unescape, loss))
                sums[0] += len(turns)
                sums[1] += len(learned)
                sums[2] += len(text)
                sums[3].update("".join(f"{role}\n{words}\n" for role, words in turns).encode("utf-8"))
                sums[4].update(learned.encode("utf-8"))
            yield pd.DataFrame(done, columns=columns)
        if sums:
            last = (conv, sums[0], sums[3].hexdigest(), sums[1], sums[4].hexdigest(), sums[2])
            yield pd.DataFrame([last], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
