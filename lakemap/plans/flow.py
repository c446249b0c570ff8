"""Jobs on what travels through the lake: what to rebuild, how fresh reports are, where personal data goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.operators import catalog, changes, flow, lineage
from lakemap.plans.changes import change_feed
from lakemap.plans.graphs import graph_edges
from lakemap.plans.inputs import SCRIPT_COLUMNS, script_files
from lakemap.session import materialize
from lakemap.sources.tables import lake_scripts, read_table

# When the lake was last built in full: what changed since then is to be rebuilt.
LAST_RUN = "2026-06-24 00:00:00+00:00"
# What the names of fields with personal data hold, in lower case.
PERSONAL = "email"


def rebuild_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables to rebuild after the script changes since the last run, in waves that follow the lineage."""
    scripts = lake_scripts(script_files(spark, tables_dir).select(*SCRIPT_COLUMNS, "modified_at"))
    changed = lineage.built_tables(scripts.where(F.col("modified_at") >= F.to_timestamp(F.lit(LAST_RUN))))
    return flow.rebuild_waves(graph_edges(spark, tables_dir), changed)


def gold_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold table, the latest change of any script upstream of it, from the change feed's current scripts."""
    current = materialize(changes.scripts_of_state(changes.current_scripts(change_feed(spark, tables_dir))))
    edges = materialize(lineage.table_lineage(current))
    built = lineage.built_tables(current, keep=("changed_at",))
    times = materialize(built.groupBy("table_name").agg(F.max("changed_at").alias("time")))
    latest = flow.latest_upstream(edges, times)
    tables = latest.unionByName(
        times.join(latest, "table_name", "left_anti").select("table_name", F.lit(None).cast("timestamp").alias("latest"))
    )
    return tables.where(F.col("table_name").startswith("gold.")).select(
        F.col("table_name").alias("gold_table"), F.col("latest").alias("latest_upstream_change")
    )


def _mapping() -> Column:
    return F.lower(F.concat("database", F.lit("."), "table_name"))


def personal_data_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table that fields with e-mail addresses may flow into, with the nearest table they come from."""
    edges = graph_edges(spark, tables_dir)
    permanent = read_table(spark, tables_dir, "catalog_tables").where(~F.col("is_temporary"))
    marked = materialize(
        catalog.field_names(permanent).where(F.lower("name").contains(PERSONAL)).select(_mapping().alias("mapping")).distinct()
    )
    # A source system is a node of its own; the bronze table that copies one of its tables holds what that one holds.
    copied = F.concat("Source", F.lit("."), F.substring_index("Target", "bronze.", -1))
    named = edges.select(F.explode(F.array("Source", "Target")).alias("table_name")).select("table_name", F.col("table_name").alias("mapping"))
    copies = edges.where(F.col("Target").startswith("bronze.")).select(F.col("Target").alias("table_name"), copied.alias("mapping"))
    origins = named.unionByName(copies).join(marked, "mapping", "left_semi")
    return flow.nearest_origin(edges, origins)
