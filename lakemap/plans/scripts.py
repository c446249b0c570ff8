"""Jobs over the script table: the extraction steps one by one, and per-script reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.functions import text
from lakemap.operators import lineage, reports
from lakemap.plans.inputs import lake_script_files, script_files, unique_lake_scripts
from lakemap.session import tables_output
from lakemap.sources.sinks import replace_table, write_layer_json


def _per_script(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    """One row per listed file (every file, not only ``*.sql``) with the given columns."""
    return script_files(spark, tables_dir).select("script_id", *cols).dropDuplicates(["script_id"])


def strip_block_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each script's text with block comments deleted, lower-cased."""
    return _per_script(spark, tables_dir, text.strip_block_comments("sql_text").alias("text"))


def strip_line_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each script's block-stripped text with comment lines dropped and lines cut at '--'/'#'."""
    cleaned = text.strip_line_comments(text.strip_block_comments("sql_text"))
    return _per_script(spark, tables_dir, cleaned.alias("text"))


def tokenize_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each script: script_id, pos (from 1), token."""
    per_script = _per_script(spark, tables_dir, text.tokens("sql_text").alias("tokens"))
    return per_script.select("script_id", F.posexplode("tokens").alias("pos", "token")).select(
        "script_id", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def extract_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token after FROM or JOIN in each script, in order with repeats."""
    return _per_script(spark, tables_dir, text.extract_refs("sql_text").alias("refs"))


def source_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each script's references without the EXTRACT date words."""
    return _per_script(spark, tables_dir, text.source_refs(text.extract_refs("sql_text")).alias("refs"))


def layer_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each script's distinct lake-layer references, sorted."""
    return _per_script(spark, tables_dir, text.layer_refs(text.extract_refs("sql_text")).alias("refs"))


def script_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each script's reference list as chosen by its layer."""
    per_script = _per_script(spark, tables_dir, "layer", text.extract_refs("sql_text").alias("all_refs"))
    return per_script.select("script_id", "layer", text.script_refs("layer", "all_refs").alias("refs"))


def script_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's script name (every '.sql' removed) and whether the lineage reads it."""
    return _per_script(
        spark,
        tables_dir,
        "file_name",
        text.script_name("file_name").alias("name"),
        text.is_script_file("file_name").alias("is_script"),
    )


def unique_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One script per layer and name (greatest path) with the number of competing files."""
    return reports.unique_scripts(lake_script_files(spark, tables_dir))


def scan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layer, whether script names, paths and texts line up."""
    return reports.scan_audit(lake_script_files(spark, tables_dir))


def refs_per_script_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layer: scripts, scripts without references, mean and largest reference count."""
    return reports.refs_per_script_stats(lake_script_files(spark, tables_dir))


def top_referenced_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty lake tables read by the most scripts."""
    return reports.top_referenced_tables(lake_script_files(spark, tables_dir), 20)


def non_table_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured references that cannot be tables, with counts."""
    return reports.non_table_refs(lake_script_files(spark, tables_dir))


def orphan_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripts that add no edge, with the reason."""
    return reports.orphan_scripts(lake_script_files(spark, tables_dir))


def duplicate_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script files whose full text equals another file's."""
    return reports.duplicate_scripts(lake_script_files(spark, tables_dir))


def multiple_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold tables built by several script files."""
    return reports.multiple_producers(lake_script_files(spark, tables_dir))


def unreadable_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine scripts with no usable text into ``quarantined_scripts``; return them.

    Only the readable rest is passed on to build the edge list.
    """
    bad = reports.unreadable_scripts(lake_script_files(spark, tables_dir))
    return replace_table(bad, tables_output(spark, tables_dir), "quarantined_scripts")


def script_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of script length per layer."""
    return reports.script_size_quantiles(lake_script_files(spark, tables_dir))


def approx_distinct_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct references per layer."""
    return reports.approx_distinct_refs(lake_script_files(spark, tables_dir))


def approx_top_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavily read lake tables with estimated reader counts, in one pass."""
    return reports.approx_top_tables(lake_script_files(spark, tables_dir))


def layer_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each layer's script dictionary as JSON lines; return the exported rows."""
    rows = reports.dictionary_scripts(lake_script_files(spark, tables_dir))
    stored = replace_table(rows, tables_output(spark, tables_dir), "script_dictionary")
    write_layer_json(stored, f"{tables_output(spark, tables_dir)}/layer_json")
    return stored


def wide_refs_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept script's references over columns ref_1..ref_n."""
    rows = reports.dictionary_scripts(lake_script_files(spark, tables_dir))
    return reports.wide_refs(rows)


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-script report frame (path, name, text, references) without all-empty columns."""
    frame = (
        unique_lake_scripts(spark, tables_dir)
        .withColumn("all_refs", text.extract_refs("sql_text"))
        .select("layer", "path", "name", "sql_text", text.script_refs("layer", "all_refs").alias("tables_from"))
    )
    return reports.drop_empty_columns(frame)


def source_system_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upstream source database: reference rows, bronze tables fed and scripts reading it."""
    pairs = lineage.bronze_sources(lake_script_files(spark, tables_dir, ("bronze",)), with_path=True)
    return pairs.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_refs"),
        F.count_distinct("bronze_table").alias("n_tables"),
        F.count_distinct("path").alias("n_scripts"),
    )
