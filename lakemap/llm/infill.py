"""Turns texts into fill-in-the-middle examples, so that a model learns to write what lies between two parts.

A text is a row of units (characters by default).  ``regexp_count`` says how
many there are, two hashes of the document's id say where the middle starts and
ends, and a pattern made for the row takes so many units for the prefix, so
many for the middle and the rest as suffix: one match cuts the text and puts
the parts in order.  The counted groups are possessive, so a match never goes
back, however long the text is.  All of it runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTER = "(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256  # units that are counted as one, so that a long text isn't held as one string per unit


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """How many ``unit`` matches a text has from its start, side by side."""
    blocks = F.lit(rf"\G(?:{unit}){{{BLOCK}}}+")
    rest = F.regexp_replace(text, blocks, F.lit(""))
    return F.regexp_count(text, blocks) * BLOCK + F.regexp_count(rest, F.lit(rf"\G(?:{unit})"))


def hash_numbers(key: Column, seed: int, count: int) -> list[Column]:
    """``count`` unsigned 32-bit numbers drawn from a row's key; a null key counts as ''."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    unit: str = CHARACTER,
) -> DataFrame:
    """One example per document: (key, n_units, form, prefix_units, middle_units, example).

    ``form`` says how the parts stand: ``psm`` is ``<P>`` prefix ``<S>``
    suffix ``<M>`` middle, ``spm`` is ``<S>`` suffix ``<P>`` prefix ``<M>``
    middle, and ``plain`` leaves the text as it is (no parts: their counts are
    null).  ``plain_percent`` of the texts stay plain, and
    ``suffix_first_percent`` of the others start with the suffix.

    Empty and null texts are plain and empty; so is every text that holds a
    mark, which could not be told from ours.  A null key is drawn for as '';
    repeated rows give equal examples.  ``unit`` is a pattern such as
    ``\\w+\\s*``; what is left where it stops matching belongs to the suffix.
    Other columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    first, second, form, order = hash_numbers(F.col("key"), seed, 4)
    counted = rows.withColumn("n", count_units(F.col("text"), unit).cast("long"))
    ends = [F.pmod(h, F.col("n") + 1) for h in (first, second)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.pmod(form, F.lit(100)) >= 100 - plain_percent)
    drawn = counted.select(
        "key",
        "text",
        "n",
        F.least(*ends).alias("before"),
        (F.greatest(*ends) - F.least(*ends)).alias("between"),
        F.when(plain, "plain")
        .when(F.pmod(order, F.lit(100)) < suffix_first_percent, "spm")
        .otherwise("psm")
        .alias("form"),
    )

    def units(count: str) -> list[Column]:
        return [F.lit(f"((?:{unit}){{"), F.col(count).cast("string"), F.lit("}+)")]

    cut = F.concat(F.lit(r"\A"), *units("before"), *units("between"), F.lit(r"((?s:.*+))\z"))
    arranged = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"
    )
    has_parts = F.col("form") != "plain"
    return drawn.select(
        F.col("key").alias(key),
        F.col("n").alias("n_units"),
        "form",
        F.when(has_parts, F.col("before")).alias("prefix_units"),
        F.when(has_parts, F.col("between")).alias("middle_units"),
        F.when(has_parts, F.regexp_replace(F.col("text"), cut, arranged)).otherwise(F.col("text")).alias("example"),
    )


def restore(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = r"(?s)\A{}(.*?){}(.*?){}(.*+)\z"
    return (
        F.when(form == "psm", F.regexp_replace(example, parts.format(PREFIX, SUFFIX, MIDDLE), "$1$3$2"))
        .when(form == "spm", F.regexp_replace(example, parts.format(SUFFIX, PREFIX, MIDDLE), "$2$3$1"))
        .otherwise(example)
    )
