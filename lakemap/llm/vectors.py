"""Vector tables in blocks: cleaning, sharding, and meeting every query with every shard."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as doubles) of rows whose id is known and whose components are all finite."""

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
    )


def with_shard(rows: DataFrame, per_shard: int) -> tuple[DataFrame, int]:
    """``rows`` with a ``shard`` of about ``per_shard`` rows each, dealt by a hash of the id; and their number."""
    shards = max(1, math.ceil(rows.count() / per_shard))
    return rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), shards


def search_shards(
    queries: DataFrame, sharded: DataFrame, shards: int, search: Callable, schema: str, per_part: int = 4096
) -> DataFrame:
    """Run ``search(query rows, shard rows)`` for every part of the queries with every shard.

    Queries are split into parts of about ``per_part`` rows, so one task holds
    one shard and one part, whatever the number of either.
    """
    parts = max(1, math.ceil(queries.count() / per_part))
    left = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    right = sharded.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInPandas(search, schema)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ``score`` rows of each ``query_id``, ties to the smaller ``id``, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
