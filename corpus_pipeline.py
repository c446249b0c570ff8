"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of tables) and returns what is left
of the documents, with their columns; the last returns the pieces of the
sequences.  :func:`run` writes every stage's result to the shared checkpoint
folder and goes on from there, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.llm import lines, packing, quality, repeats, similar, tokenizing
from lakemap.session import materialize

PASSAGE_BYTES = 152  # 51 words of two letters and the spaces between them


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents' own columns again, with a new text and its number of characters."""
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[new.get(c, F.col("carried").getField(c)).alias(c) for c in columns])


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``; a null id counts as an id."""
    chosen = ids.select(F.col("doc_id").alias("chosen_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))  # whatever the other columns are called
    return rows.join(chosen, F.col("row.doc_id").eqNullSafe(F.col("chosen_id")), "left_semi").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled as good, not toxic; all of an id stay or go together."""
    known = quality.by_labels(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _only(docs, quality.resample(docs, known))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that an earlier line says, up to one word; a text may become empty."""
    return _with_text(lines.drop_repeated_lines(docs, carry=_others(docs)), F.col("text"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies, once; texts that share an id are apart."""
    return similar.one_of_each_class(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of over 50 words, or 400 bytes, that occur elsewhere; characters cut in half go as well."""
    cleaned = repeats.remove_repeats(docs, length=PASSAGE_BYTES, min_words=51, carry=_others(docs), whole_characters=True)
    return _with_text(cleaned, F.col("kept").cast("string"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences of up to 1024 tokens, each document ended by token 0."""
    ids = tokenizing.token_ids(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(docs.select("doc_id", F.concat(ids, F.lit(bytearray(4))).alias("ids")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
