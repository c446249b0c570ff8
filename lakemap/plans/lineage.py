"""The lineage job: three layer stage tables, the bronze source pairs and the edge list.

Each function takes a session and the folder holding the input tables, runs
one job, replaces its stored table and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.operators import lineage, reports
from lakemap.operators.catalog import schema_problems
from lakemap.plans.inputs import EDGES_CTE_SQL, LAKE_REFS_CTES_SQL, lake_script_files
from lakemap.session import materialize, tables_output
from lakemap.sources.sinks import read_stored, replace_table, replace_tables
from lakemap.sources.tables import scripts_by_size


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct edge list of all lake scripts that can be read (not stored)."""
    return lineage.table_lineage(reports.readable_scripts(lake_script_files(spark, tables_dir)))


def table_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lake's distinct (Source, Target) edges and store them as ``dl_table_lineage``."""
    return replace_table(edges(spark, tables_dir), tables_output(spark, tables_dir), "dl_table_lineage")


def bronze_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.bronze_stage(scripts_by_size(lake_script_files(spark, tables_dir, ("bronze",))))


def layer_stage(spark: SparkSession, tables_dir: str, layer: str) -> DataFrame:
    return lineage.layer_stage(scripts_by_size(lake_script_files(spark, tables_dir, (layer,))), layer)


def _store_stage(stage: DataFrame, root: str, name: str) -> DataFrame:
    """Replace stored table ``name`` with ``stage`` and return ``stage``.

    Reading the stored files back would put many into one part, and a caller
    that writes the rows would then write most texts once per reference.
    """
    replace_table(stage, root, name)
    return stage


def bronze_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference of every bronze script, stored as ``bronze_tables``."""
    return _store_stage(bronze_stage(spark, tables_dir), tables_output(spark, tables_dir), "bronze_tables")


def bronze_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, bronze_table) pairs stored as ``bronze_sources``; unsplittable references go to
    ``bronze_source_rejects`` with their script path."""
    candidates = bronze_candidates(spark, tables_dir)
    root = tables_output(spark, tables_dir)
    replace_table(lineage.source_rejects(candidates), root, "bronze_source_rejects")
    return replace_table(lineage.source_pairs(candidates), root, "bronze_sources")


def bronze_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference of every bronze script, extracted once for the pairs and the rejects."""
    return materialize(lineage.bronze_source_candidates(lake_script_files(spark, tables_dir, ("bronze",))))


def silver_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer references of every silver script, stored as ``silver_tables``."""
    return _store_stage(layer_stage(spark, tables_dir, "silver"), tables_output(spark, tables_dir), "silver_tables")


def gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer references of every gold script, stored as ``gold_tables``."""
    return _store_stage(layer_stage(spark, tables_dir, "gold"), tables_output(spark, tables_dir), "gold_tables")


def lineage_from_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild ``dl_table_lineage`` from the three stored stage tables alone, as after a stop.

    Reads ``bronze_sources``, ``silver_tables`` and ``gold_tables`` as stored for
    this input; the scripts are not read again.
    """
    root = tables_output(spark, tables_dir)
    result = lineage.edges_from_stages(
        read_stored(spark, root, "bronze_sources"),
        read_stored(spark, root, "silver_tables"),
        read_stored(spark, root, "gold_tables"),
    )
    return replace_table(result, root, "dl_table_lineage")


def stage_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges that the stored stage tables and the stored ``dl_table_lineage`` disagree on.

    After a partial rerun (a stage rewritten, the edge list not, or the other
    way round) this lists what each side misses; after a full run it is empty.
    """
    root = tables_output(spark, tables_dir)
    stages = lineage.edges_from_stages(
        read_stored(spark, root, "bronze_sources"),
        read_stored(spark, root, "silver_tables"),
        read_stored(spark, root, "gold_tables"),
    )
    return lineage.stage_consistency(stages, read_stored(spark, root, "dl_table_lineage"))


# DuckDB SQL for the distinct edge list (view ``scripts``).
TABLE_LINEAGE_SQL = f"WITH {LAKE_REFS_CTES_SQL}, {EDGES_CTE_SQL} SELECT Source, Target FROM edges"


# The six stored tables of a full run, in the order they are built.
RUN_TABLES = ("all_columns", "bronze_tables", "bronze_sources", "silver_tables", "gold_tables", "dl_table_lineage")


def full_lineage_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole lineage job and replace all six stored tables together.

    The side tables with what the jobs set aside, unreadable schemas and
    references without two parts, are replaced as well.  Every table is written
    first and only then are all switched to their new versions, so a failing
    step raises before any table changes and readers see the old tables until
    then.  Returns the row count of each of the six.
    """
    from lakemap.plans.catalog import inventory, scanned_catalog

    candidates = bronze_candidates(spark, tables_dir)
    frames = {
        "unreadable_schemas": schema_problems(scanned_catalog(spark, tables_dir)),
        "bronze_source_rejects": lineage.source_rejects(candidates),
        "all_columns": inventory(spark, tables_dir),
        "bronze_tables": bronze_stage(spark, tables_dir),
        "bronze_sources": lineage.source_pairs(candidates),
        "silver_tables": layer_stage(spark, tables_dir, "silver"),
        "gold_tables": layer_stage(spark, tables_dir, "gold"),
        "dl_table_lineage": edges(spark, tables_dir),
    }
    stored = replace_tables(spark, tables_output(spark, tables_dir), frames)
    counts = [stored[name].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name in RUN_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
