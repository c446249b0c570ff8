"""A filter of fixed size that keeps most rows out of an exchange they have no partner in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17  # the filter's 64-bit words; it holds 8 million bits, 2 MB as rows


def sieve(keys: DataFrame, *columns: str) -> DataFrame:
    """Which of 8 million bits the hashes of the keys set: at most ``WORDS`` rows (word, bits)."""
    hashed = keys.select(F.xxhash64(*columns).alias("h"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("h", 32), F.lit(64)).cast("int"))
    return hashed.groupBy(F.pmod("h", F.lit(WORDS)).alias("word")).agg(F.bit_or(bit).alias("bits"))


def with_partner_chance(rows: DataFrame, keys_sieve: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``maybe``: false only where no key hashes alike.  The sieve is small whatever the keys are."""
    h: Column = F.xxhash64(*columns)
    bit = F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")
    return (
        rows.withColumn("word", F.pmod(h, F.lit(WORDS)))
        .join(F.broadcast(keys_sieve), "word", "left")
        .withColumn("maybe", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False)))
        .drop("word", "bits")
    )
