"""Jobs over the script change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.operators import changes, graph, lineage
from lakemap.session import tables_output
from lakemap.sources.sinks import replace_table, rewrite_partitions, table_exists
from lakemap.sources.tables import read_table

# Points in time compared by the lineage diff job.
DIFF_FROM = "2025-10-01 00:00:00+00:00"
DIFF_TO = "2026-04-01 00:00:00+00:00"


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "script_changes")


def change_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change of the at-least-once feed, with its number of deliveries."""
    return changes.change_dedup(change_feed(spark, tables_dir))


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that landed late or out of order, also stored as ``late_changes``."""
    late = changes.late_changes(change_feed(spark, tables_dir))
    return replace_table(late, tables_output(spark, tables_dir), "late_changes")


def path_churn_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most often changed script files."""
    return changes.path_churn_topk(change_feed(spark, tables_dir), 10)


def merge_current(spark: SparkSession, store: str, latest: DataFrame) -> None:
    """Merge per-path last changes (deletes included) into the current-script store.

    The store is partitioned by a hash bucket of the path and keeps deletes
    as rows, so a merge rewrites only the buckets it touches, and a late
    older change never replaces a newer one.  Re-running a merge, or running
    merges in another order, leaves the same store.
    """
    updates = latest.select(*changes.CURRENT_COLUMNS, "op")
    if table_exists(spark, store):
        existing = spark.read.parquet(store)
        touched = updates.select(changes.bucket_of("path").alias("bucket")).distinct()
        old = existing.join(touched, "bucket", "left_semi").drop("bucket")
        merged = changes.merge_latest(old, updates)
    else:
        merged = updates
    rewrite_partitions(spark, store, merged.withColumn("bucket", changes.bucket_of("path")), "bucket")


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """Live rows of the current-script store."""
    return spark.read.parquet(store).where(F.col("op") == "upsert").select(*changes.CURRENT_COLUMNS)


def current_scripts_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole change feed into the stored ``current_scripts`` table and return it."""
    store = f"{tables_output(spark, tables_dir)}/current_scripts"
    merge_current(spark, store, changes.latest_changes(change_feed(spark, tables_dir)))
    return read_current(spark, store)


def edge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each edge appeared in each script file's versions and when it was removed."""
    return changes.edge_history(change_feed(spark, tables_dir))


def edge_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long edges between each pair of layers live, to spot churning dependencies."""
    return changes.edge_lifetimes(edge_history(spark, tables_dir))


def lineage_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change's added and removed edges, with how many tables each one affects.

    The count is taken on the lineage of the feed's current scripts: the
    edge's target plus every table downstream of it.  Reviewers can sort
    changes by what they can break.
    """
    feed = change_feed(spark, tables_dir)
    current = lineage.table_lineage(changes.scripts_of_state(changes.current_scripts(feed)))
    return changes.change_impact(changes.edge_events(feed), graph.downstream_impact(current))


def script_owner_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who changes the lake's scripts: per author, changes, paths, layers and edges touched."""
    return changes.owner_summary(change_feed(spark, tables_dir))


def edges_at(spark: SparkSession, tables_dir: str, at: str) -> DataFrame:
    """The lake's edge list as the change feed had it at time ``at``."""
    state = changes.state_at(change_feed(spark, tables_dir), at)
    return lineage.table_lineage(changes.scripts_of_state(state))


def lineage_diff_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges gained or lost between two points in time."""
    return changes.edge_diff(edges_at(spark, tables_dir, DIFF_FROM), edges_at(spark, tables_dir, DIFF_TO))
