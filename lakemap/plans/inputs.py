"""The script rows the jobs start from, read from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemap.sources.tables import distinct_scripts, lake_scripts, read_table

SCRIPT_COLUMNS = ("script_id", "layer", "file_name", "path", "sql_text")


def script_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``scripts`` table as listed, repeated listings included."""
    return read_table(spark, tables_dir, "scripts")


def lake_script_files(spark: SparkSession, tables_dir: str, layers: tuple[str, ...] | None = None) -> DataFrame:
    """Script files the lineage reads (``*.sql``), with ``name``; listings may repeat."""
    return lake_scripts(script_files(spark, tables_dir).select(*SCRIPT_COLUMNS), layers)


def unique_lake_scripts(
    spark: SparkSession, tables_dir: str, layers: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per listed script file (``*.sql``): layer, name, path, sql_text and script_id."""
    return distinct_scripts(lake_script_files(spark, tables_dir, layers))


# DuckDB SQL over a view named ``scripts``: the CTEs ``lake`` (distinct *.sql rows with
# ``name``) and ``refs`` (``lake`` plus its extracted reference list).  Used to check
# the Spark jobs against an independent engine.
LAKE_REFS_CTES_SQL = r"""
lake AS (
  SELECT DISTINCT script_id, layer, file_name, path, sql_text, modified_at,
         replace(file_name, '.sql', '') AS name
  FROM scripts WHERE suffix(file_name, '.sql')),
toks AS (
  SELECT *, string_split_regex(
      regexp_replace(lower(regexp_replace(sql_text, '(?s)/\*.*?\*/', '', 'g')),
                     '(--|#)[^\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]*', '', 'g'),
      '[\t-\r\x1C-\x20\x{85}\p{Z}();]+') AS toks
  FROM lake),
refs AS (
  SELECT * EXCLUDE (toks),
         list_filter(list_transform(range(2, len(toks) + 1),
                     lambda i: CASE WHEN toks[i - 1] IN ('from', 'join') AND toks[i] NOT IN ('', 'select')
                                    THEN toks[i] END),
                     lambda x: x IS NOT NULL) AS refs
  FROM toks)
"""

# DuckDB SQL: the lake's distinct lower-cased edges, as CTE ``edges`` (needs LAKE_REFS_CTES_SQL).
EDGES_CTE_SQL = r"""
bronze_edges AS (
  SELECT p[1] AS Source, 'bronze.' || p[2] AS Target
  FROM (SELECT string_split(replace(ref, '"', ''), '.') AS p
        FROM (SELECT unnest(refs) AS ref FROM refs WHERE layer = 'bronze'))
  WHERE len(p) = 2),
upper_edges AS (
  SELECT ref AS Source, layer || '.' || name AS Target
  FROM (SELECT layer, name, unnest(refs) AS ref FROM refs WHERE layer IN ('silver', 'gold'))
  WHERE contains(ref, 'bronze.') OR contains(ref, 'silver.') OR contains(ref, 'gold.')),
edges AS (
  SELECT DISTINCT lower(Source) AS Source, lower(Target) AS Target
  FROM (SELECT * FROM bronze_edges UNION ALL SELECT * FROM upper_edges))
"""
