"""Runnable jobs over the corpus tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.llm import (
    bpe,
    chat,
    infill,
    languages,
    lines,
    neighbours,
    packing,
    quality,
    repeats,
    similar,
    tokenizing,
    topk,
    vectors,
    warc,
)
from lakemap.session import checkpoint_dir, run_id


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of up to 1024 tokens, each document ended by token 0."""
    ids = tokenizing.token_ids(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    ended = F.concat(ids, F.lit(bytearray(4)))
    pieces = packing.pack(_table(spark, tables_dir, "documents").select("doc_id", ended.alias("ids")))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows with the largest inner product to every hundredth embedding, in steps of 1/1024."""
    rows = vectors.usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").select(
        "id", F.transform("vector", lambda x: F.floor(x * 1024)).alias("vector")
    )
    found = topk.exact_top_k(rows.where("id % 100 = 0"), rows, k=10)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back from their merged index.

    Pages carry no time of capture; their ids number the captures in order and
    serve as seconds.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{run_id()}"
    warc.write_archives(_table(spark, tables_dir, "pages"), folder, captured_at=F.timestamp_seconds("page_id"))
    index = warc.merge_index(warc.read_captures(spark, folder))
    return index.select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
        "date",
        "position",
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows found nearest to every fiftieth embedding by cosine."""
    rows = vectors.usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").where(
        F.exists("vector", lambda x: x != 0)
    )
    found = neighbours.nearest(rows.where("id % 50 = 0"), rows, k=5)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere, as a digest."""
    cleaned = repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that an earlier line says, up to one word."""
    return lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links to different texts."""
    return similar.similar_documents(_table(spark, tables_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, and what is read back from the output."""
    return chat.read_back(chat.format_conversations(conversations, _tokenizer("byte_bpe_50k.json")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, and the bytes they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for reading like those labelled as good, and not like those labelled as toxic."""
    known = quality.by_labels(_table(spark, tables_dir, "labels"))
    return quality.resample(_table(spark, tables_dir, "documents"), known)


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text restored from it, as digests."""
    made = infill.fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )


# DuckDB SQL over a view ``documents`` that states what :func:`infill_examples` returns.
INFILL_EXAMPLES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
         sha256('1:' || coalesce(doc_id::VARCHAR, '')) AS h
  FROM documents),
drawn AS (
  SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS a, ('0x' || h[9:16])::BIGINT % (n + 1) AS b,
         CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                   OR ('0x' || h[17:24])::BIGINT % 100 >= 90 THEN 'plain'
              WHEN ('0x' || h[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM hashed),
cut AS (
  SELECT *, substr(text, 1, least(a, b)) AS prefix, substr(text, greatest(a, b) + 1) AS suffix,
         substr(text, least(a, b) + 1, greatest(a, b) - least(a, b)) AS middle
  FROM drawn)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN least(a, b) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN greatest(a, b) - least(a, b) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cut
"""


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the others are held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    told = languages.identify_languages(documents, documents.where(~held_out))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
