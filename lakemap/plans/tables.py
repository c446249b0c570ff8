"""Jobs that describe the lake's tables and rewrite their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.functions.names import qualify_names
from lakemap.operators import catalog, tables
from lakemap.plans.graphs import graph_edges
from lakemap.plans.inputs import EDGES_CTE_SQL, LAKE_REFS_CTES_SQL, lake_script_files, unique_lake_scripts
from lakemap.plans.lineage import edges
from lakemap.session import materialize, tables_output
from lakemap.sources.sinks import replace_table
from lakemap.sources.tables import read_table

# The catalog that scripts are rewritten for.
CATALOG = "lake"


def tables_read_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lake tables that ten scripts or more read together, candidates for one shared join."""
    return tables.read_together(unique_lake_scripts(spark, tables_dir))


# DuckDB SQL (view ``scripts``) for :func:`tables_read_together`.
TABLES_READ_TOGETHER_SQL = f"""
WITH {LAKE_REFS_CTES_SQL},
reads AS (
  SELECT DISTINCT script_id, ref FROM (SELECT script_id, unnest(refs) AS ref FROM refs)
  WHERE contains(ref, 'bronze.') OR contains(ref, 'silver.') OR contains(ref, 'gold.')),
readers AS (SELECT ref, count(*) AS n FROM reads GROUP BY ref),
pairs AS (
  SELECT a.ref AS table_a, b.ref AS table_b, count(*) AS n_scripts
  FROM reads a JOIN reads b ON a.script_id = b.script_id AND a.ref < b.ref GROUP BY ALL HAVING count(*) >= 10)
SELECT table_a, table_b, n_scripts, n_scripts / (a.n + b.n - n_scripts) AS overlap
FROM pairs JOIN readers a ON a.ref = table_a JOIN readers b ON b.ref = table_b
"""


def qualify_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every script with 'lake.' before its two-part lake table names, and the number of names changed."""
    rewritten = lake_script_files(spark, tables_dir).select(
        "script_id", "sql_text", qualify_names(F.col("sql_text"), CATALOG).alias("new_text")
    )
    added = (F.char_length("new_text") - F.char_length("sql_text")) / (len(CATALOG) + 1)
    rows = rewritten.select("script_id", "new_text", F.coalesce(added, F.lit(0)).cast("int").alias("n_names"))
    return rows.dropDuplicates(["script_id"])


def _permanent_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapping = F.lower(F.concat("database", F.lit("."), "table_name"))
    return read_table(spark, tables_dir, "catalog_tables").where(~F.col("is_temporary")).withColumn("mapping", mapping)


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake table with its scripts, sources, consumers and columns, stored as ``data_dictionary``."""
    permanent = _permanent_tables(spark, tables_dir)
    leaves = catalog.flatten_schemas(permanent, keys=("mapping", "table_id")).select("mapping", F.lower("column_path").alias("column"))
    described = tables.data_dictionary(
        lake_script_files(spark, tables_dir),
        graph_edges(spark, tables_dir),
        permanent.select("mapping", F.col("schema_json").isNotNull().alias("has_schema")),
        leaves,
    )
    return replace_table(described, tables_output(spark, tables_dir), "data_dictionary")


# DuckDB SQL (views ``scripts``, ``catalog_tables`` and ``leaves``, the latter with table_id and column_path of every
# leaf column) for :func:`data_dictionary`.
DATA_DICTIONARY_SQL = f"""
WITH {LAKE_REFS_CTES_SQL}, {EDGES_CTE_SQL},
tables AS (SELECT table_id, lower(database || '.' || table_name) AS t, schema_json FROM catalog_tables WHERE NOT is_temporary),
built AS (
  SELECT path, lower(layer || '.' || name) AS t FROM lake WHERE layer IN ('silver', 'gold')
  UNION ALL
  SELECT path, lower('bronze.' || p[2]) FROM (
    SELECT path, string_split(replace(ref, '"', ''), '.') AS p
    FROM (SELECT path, unnest(refs) AS ref FROM refs WHERE layer = 'bronze')) WHERE len(p) = 2),
facts AS (
  SELECT t, path AS script, NULL AS source, NULL AS consumer, NULL AS col, false AS has_schema FROM built
  UNION ALL SELECT Target, NULL, Source, NULL, NULL, false FROM edges
  UNION ALL SELECT Source, NULL, NULL, Target, NULL, false FROM edges
  UNION ALL SELECT t, NULL, NULL, NULL, lower(column_path), true FROM tables JOIN leaves USING (table_id)
  UNION ALL SELECT t, NULL, NULL, NULL, NULL, schema_json IS NOT NULL FROM tables)
SELECT t AS table_name,
       coalesce(list_sort(list(DISTINCT script) FILTER (script IS NOT NULL)), []) AS scripts,
       coalesce(list_sort(list(DISTINCT source) FILTER (source IS NOT NULL)), []) AS sources,
       coalesce(list_sort(list(DISTINCT consumer) FILTER (consumer IS NOT NULL)), []) AS consumers,
       CASE WHEN bool_or(has_schema) THEN coalesce(list_sort(list(DISTINCT col) FILTER (col IS NOT NULL)), []) END AS columns
FROM facts WHERE starts_with(t, 'bronze.') OR starts_with(t, 'silver.') OR starts_with(t, 'gold.') GROUP BY t
"""


def column_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose data type changes between a table and a table built from it."""
    permanent = _permanent_tables(spark, tables_dir)
    typed = catalog.typed_columns(permanent.select(F.lit("").alias("database"), F.col("mapping").alias("table_name"), "schema_json"))
    columns = typed.select(
        F.col("table_name").alias("mapping"), F.lower("column_path").alias("column_name"), F.lower("data_type").alias("type")
    )
    return tables.type_drift(edges(spark, tables_dir), materialize(columns))
