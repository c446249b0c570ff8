"""Token ids of whole texts by a published byte-level BPE rank file."""

from __future__ import annotations

import base64
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level BPE splits a text before merging: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes to rank (the token's id), from lines of base64 bytes and a number."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_encoding(rank_file: str):
    """This worker's ``tiktoken`` encoding of a rank file; the end-of-text mark takes the next free id."""
    import tiktoken

    ranks = load_ranks(rank_file)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(text: Column, rank_file: str) -> Column:
    """Ids of a text as little-endian unsigned 32-bit integers in one binary value; null counts as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = load_encoding(rank_file)
        return texts.map(lambda t: encoding.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes())

    return encode(F.coalesce(text, F.lit("")))
