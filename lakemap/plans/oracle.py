"""DuckDB SQL stating what the deterministic jobs return, used to check them.

Each constant is a query over views named like the input tables
(``scripts``, ``script_changes``, ``blobs``, ``catalog_tables``,
``namespaces``), written independently of the Spark code, with DuckDB's own
regular expressions and list functions.
"""

from __future__ import annotations

from lakemap.plans.inputs import EDGES_CTE_SQL, LAKE_REFS_CTES_SQL

_LAKE = f"WITH {LAKE_REFS_CTES_SQL}"

# Per-file reference lists of every distinct scripts row (all files, not only *.sql).
_ALL_REFS = LAKE_REFS_CTES_SQL.replace(
    "FROM scripts WHERE suffix(file_name, '.sql')", "FROM scripts"
)

EXTRACT_REFS_SQL = f"WITH {_ALL_REFS} SELECT script_id, refs FROM refs"

SOURCE_REFS_SQL = (
    f"WITH {_ALL_REFS} SELECT script_id, list_filter(refs, lambda r: r NOT IN ('to_date', 'sysdate')) AS refs FROM refs"
)

_LAYER_LIST = "list_sort(list_distinct(list_filter(refs, lambda r: contains(r, 'bronze.') OR contains(r, 'silver.') OR contains(r, 'gold.'))))"

LAYER_REFS_SQL = f"WITH {_ALL_REFS} SELECT script_id, {_LAYER_LIST} AS refs FROM refs"

SCRIPT_REFS_SQL = f"""WITH {_ALL_REFS}
SELECT script_id, layer,
       CASE WHEN refs IS NULL THEN NULL
            WHEN layer = 'bronze'
            THEN list_concat(list_filter(refs, lambda r: r NOT IN ('to_date', 'sysdate')), {_LAYER_LIST})
            ELSE {_LAYER_LIST} END AS refs
FROM refs"""

SCRIPT_NAMES_SQL = """
SELECT DISTINCT script_id, file_name, replace(file_name, '.sql', '') AS name, suffix(file_name, '.sql') AS is_script
FROM scripts"""

STRIP_BLOCK_COMMENTS_SQL = """
SELECT DISTINCT script_id, lower(regexp_replace(sql_text, '(?s)/\\*.*?\\*/', '', 'g')) AS text FROM scripts"""

TOKENIZE_SCRIPTS_SQL = f"""WITH {_ALL_REFS},
t AS (SELECT script_id, list_filter(string_split_regex(
          regexp_replace(lower(regexp_replace(sql_text, '(?s)/\\*.*?\\*/', '', 'g')),
                         '(--|#)[^\\n\\r\\x0B\\f\\x1C-\\x1E\\x{{85}}\\x{{2028}}\\x{{2029}}]*', '', 'g'),
          '[\\t-\\r\\x1C-\\x20\\x{{85}}\\p{{Z}}();]+'), lambda x: x <> '') AS toks
      FROM (SELECT DISTINCT script_id, sql_text FROM scripts))
SELECT script_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t"""

TABLE_LINEAGE_SQL = f"WITH {LAKE_REFS_CTES_SQL}, {EDGES_CTE_SQL} SELECT Source, Target FROM edges"

UNIQUE_SCRIPTS_SQL = f"""{_LAKE}
SELECT layer, name, max(path) AS path, count(DISTINCT path) AS n_candidates FROM lake GROUP BY layer, name"""

SCAN_AUDIT_SQL = f"""{_LAKE}
SELECT layer, count(name) AS n_names, count(path) AS n_paths, count(sql_text) AS n_texts,
       count(name) = count(path) AND count(path) = count(sql_text) AS ok
FROM lake GROUP BY layer"""

REFS_PER_SCRIPT_STATS_SQL = f"""{_LAKE}
SELECT layer, count(*) AS n_scripts, count(*) FILTER (WHERE coalesce(len(refs), 0) = 0) AS n_without_refs,
       avg(coalesce(len(refs), 0)) AS avg_refs, CAST(max(coalesce(len(refs), 0)) AS INTEGER) AS max_refs
FROM refs GROUP BY layer"""

TOP_REFERENCED_TABLES_SQL = f"""{_LAKE},
c AS (SELECT t AS table_name, count(DISTINCT path) AS n_scripts
      FROM (SELECT path, unnest({_LAYER_LIST}) AS t FROM refs) GROUP BY t)
SELECT CAST(row_number() OVER (ORDER BY n_scripts DESC, table_name) AS INTEGER) AS rank, table_name, n_scripts
FROM c ORDER BY n_scripts DESC, table_name LIMIT 20"""

NON_TABLE_REFS_SQL = f"""{_LAKE}
SELECT ref, count(*) AS n_occurrences, count(DISTINCT path) AS n_scripts
FROM (SELECT path, unnest(refs) AS ref FROM refs) WHERE NOT contains(ref, '.') GROUP BY ref"""

ORPHAN_SCRIPTS_SQL = f"""{_LAKE}
SELECT DISTINCT path, layer,
       CASE WHEN sql_text IS NULL THEN 'no_text' WHEN len(refs) = 0 THEN 'no_reference' ELSE 'no_edge' END AS reason
FROM refs
WHERE sql_text IS NULL OR len(refs) = 0 OR NOT (
  CASE WHEN layer = 'bronze'
       THEN len(list_filter(refs, lambda r: len(string_split(replace(r, '"', ''), '.')) = 2)) > 0
       ELSE len({_LAYER_LIST}) > 0 END)"""

DUPLICATE_SCRIPTS_SQL = f"""{_LAKE},
g AS (SELECT sql_text, min(path) AS first_path, count(DISTINCT path) AS n_copies
      FROM lake WHERE sql_text IS NOT NULL AND sql_text <> '' GROUP BY sql_text HAVING count(DISTINCT path) >= 2)
SELECT DISTINCT l.path, g.first_path, g.n_copies FROM lake l JOIN g USING (sql_text)"""

MULTIPLE_PRODUCERS_SQL = f"""{_LAKE}
SELECT layer || '.' || lower(name) AS target, count(DISTINCT path) AS n_scripts
FROM lake WHERE layer IN ('silver', 'gold') GROUP BY 1 HAVING count(DISTINCT path) >= 2"""

UNREADABLE_SCRIPTS_SQL = f"""{_LAKE}
SELECT DISTINCT path, layer,
       CASE WHEN sql_text IS NULL THEN 'unreadable' ELSE 'empty' END AS problem
FROM lake WHERE sql_text IS NULL OR regexp_full_match(sql_text, '[\\t-\\r\\x1C-\\x20\\x{{85}}\\p{{Z}}]*')"""


def _stage_sql(layer: str, refs: str) -> str:
    prefix = layer.capitalize()
    return f"""{_LAKE}
SELECT lower(path) AS {prefix}Path, lower('{layer}.' || name) AS {prefix}TableName, lower(sql_text) AS {prefix}Query,
       lower(t) AS tables_from
FROM (SELECT *, {refs} AS rl FROM refs WHERE layer = '{layer}')
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(rl) > 0 THEN rl ELSE [NULL] END) AS t) ON TRUE"""


BRONZE_TABLES_SQL = _stage_sql("bronze", "coalesce(refs, [])")
SILVER_TABLES_SQL = _stage_sql("silver", f"coalesce({_LAYER_LIST}, [])")
GOLD_TABLES_SQL = _stage_sql("gold", f"coalesce({_LAYER_LIST}, [])")

BRONZE_SOURCES_SQL = f"""{_LAKE}
SELECT lower(p[1]) AS source, lower('bronze.' || p[2]) AS bronze_table
FROM (SELECT string_split(replace(ref, '"', ''), '.') AS p
      FROM (SELECT unnest(refs) AS ref FROM refs WHERE layer = 'bronze'))
WHERE len(p) = 2"""

SOURCE_SYSTEM_SUMMARY_SQL = f"""{_LAKE}
SELECT source, count(*) AS n_refs, count(DISTINCT bronze_table) AS n_tables, count(DISTINCT path) AS n_scripts
FROM (SELECT path, lower(p[1]) AS source, lower('bronze.' || p[2]) AS bronze_table
      FROM (SELECT path, string_split(replace(ref, '"', ''), '.') AS p
            FROM (SELECT path, unnest(refs) AS ref FROM refs WHERE layer = 'bronze'))
      WHERE len(p) = 2)
GROUP BY source"""

_EDGES = f"WITH {LAKE_REFS_CTES_SQL}, {EDGES_CTE_SQL}"
_NODE_LAYER = "CASE WHEN contains({n}, '.') AND split_part({n}, '.', 1) IN ('bronze', 'silver', 'gold') THEN split_part({n}, '.', 1) END"

LAYER_EDGE_MATRIX_SQL = f"""{_EDGES}
SELECT coalesce({_NODE_LAYER.format(n='Source')}, 'other') AS source_layer,
       coalesce({_NODE_LAYER.format(n='Target')}, 'other') AS target_layer, count(*) AS n_edges
FROM edges GROUP BY 1, 2"""

LAYER_ORDER_VIOLATIONS_SQL = f"""{_EDGES},
r AS (SELECT *, list_position(['bronze', 'silver', 'gold'], {_NODE_LAYER.format(n='Source')}) AS rs,
               list_position(['bronze', 'silver', 'gold'], {_NODE_LAYER.format(n='Target')}) AS rt FROM edges)
SELECT Source, Target, CASE WHEN Source = Target THEN 'self_loop' ELSE 'backward' END AS kind
FROM r WHERE Source = Target OR (rs IS NOT NULL AND rt IS NOT NULL AND rt < rs)"""

MISSING_PRODUCERS_SQL = f"""{_EDGES}
SELECT Source AS table_name, count(DISTINCT Target) AS n_consumers FROM edges
WHERE {_NODE_LAYER.format(n='Source')} IN ('silver', 'gold') AND Source NOT IN (SELECT Target FROM edges)
GROUP BY Source"""

_MAPPINGS = "(SELECT DISTINCT lower(database) || '.' || lower(table_name) AS m FROM catalog_tables WHERE NOT is_temporary)"

DANGLING_REFERENCES_SQL = f"""{_EDGES}
SELECT Source, count(DISTINCT Target) AS n_targets FROM edges
WHERE {_NODE_LAYER.format(n='Source')} IS NOT NULL AND Source NOT IN {_MAPPINGS}
GROUP BY Source"""

UNUSED_CATALOG_TABLES_SQL = f"""{_EDGES},
nodes AS (SELECT Source AS n FROM edges UNION SELECT Target FROM edges)
SELECT database, table_name FROM catalog_tables
WHERE NOT is_temporary AND database IN ('bronze', 'silver', 'gold')
  AND lower(database) || '.' || lower(table_name) NOT IN (SELECT n FROM nodes)"""

LINEAGE_NODES_SQL = f"""{_EDGES},
nodes AS (SELECT Source AS n FROM edges UNION SELECT Target FROM edges)
SELECT n AS table_name, {_NODE_LAYER.format(n='n')} AS layer,
       (SELECT count(*) FROM edges WHERE Target = n) AS in_degree,
       (SELECT count(*) FROM edges WHERE Source = n) AS out_degree,
       n IN {_MAPPINGS} AS in_catalog
FROM nodes"""

CATALOG_SCAN_SQL = """
SELECT database, table_name, schema_json FROM catalog_tables
WHERE NOT is_temporary AND database IN (SELECT namespace FROM namespaces WHERE namespace NOT IN ('default', 'staging'))"""

FILE_TRIAGE_SQL = """
WITH b AS (SELECT *, string_split(blob_name, '/') AS p FROM blobs WHERE starts_with(blob_name, 'ddl/'))
SELECT container, blob_name,
       CASE WHEN len(p) = 4 AND p[3] IN ('Bronze', 'Silver', 'Gold') AND suffix(p[4], '.sql') THEN 'script'
            WHEN len(p) = 4 AND p[3] IN ('Bronze', 'Silver', 'Gold') THEN 'not_sql'
            WHEN len(p) > 4 AND p[3] IN ('Bronze', 'Silver', 'Gold') THEN 'nested'
            ELSE 'other' END AS kind,
       starts_with(p[len(p)], '_') OR starts_with(p[len(p)], '.') AS hidden,
       size = 0 AS empty
FROM b"""

PREFIX_INVENTORY_SQL = """
SELECT container, split_part(blob_name, '/', 1) AS top_folder, count(*) AS n_objects, sum(size) AS total_bytes,
       count(*) FILTER (WHERE suffix(blob_name, '.sql')) AS n_sql
FROM blobs GROUP BY 1, 2"""

_DEDUP_CHANGES = """
d AS (SELECT arg_min(change_id, (landed_at, change_id)) AS change_id, path, changed_at,
             min(landed_at) AS landed_at, count(*) AS n_deliveries,
             layer, file_name, op, sql_text, commit_sha, author
      FROM script_changes GROUP BY ALL)"""

CHANGE_DEDUP_SQL = f"WITH {_DEDUP_CHANGES} SELECT change_id, path, changed_at, landed_at, n_deliveries FROM d"

PATH_CHURN_TOPK_SQL = f"""WITH {_DEDUP_CHANGES},
c AS (SELECT path, count(*) AS n_changes FROM d GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, path) AS INTEGER) AS rank, path, n_changes
FROM c ORDER BY n_changes DESC, path LIMIT 10"""

LATE_CHANGES_SQL = """
WITH x AS (
  SELECT change_id, path, CAST(floor((epoch_us(landed_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds,
         EXISTS (SELECT 1 FROM script_changes o WHERE o.path = c.path AND o.changed_at > c.changed_at
                 AND o.landed_at < c.landed_at) AS out_of_order
  FROM script_changes c)
SELECT * FROM x WHERE delay_seconds > 3600 OR out_of_order"""

_CURRENT = """
cur AS (SELECT path, layer, file_name, sql_text, changed_at, change_id FROM (
          SELECT *, row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) AS rn
          FROM script_changes {where}) WHERE rn = 1 AND op = 'upsert')"""

CURRENT_SCRIPTS_SQL = f"WITH {_CURRENT.format(where='')} SELECT * FROM cur"


def _edges_of_current(where: str) -> str:
    lake = LAKE_REFS_CTES_SQL.replace(
        "FROM scripts WHERE suffix(file_name, '.sql')", "FROM cur WHERE suffix(file_name, '.sql')"
    ).replace("SELECT DISTINCT script_id, layer, file_name, path, sql_text, modified_at,", "SELECT DISTINCT layer, file_name, path, sql_text,")
    return f"{_CURRENT.format(where=where)}, {lake}, {EDGES_CTE_SQL}"


INCREMENTAL_LINEAGE_SQL = f"WITH {_edges_of_current('')} SELECT Source, Target FROM edges"


def _diff_sql(t1: str, t2: str) -> str:
    a = _edges_of_current(f"WHERE changed_at <= TIMESTAMPTZ '{t1}+00'")
    b = _edges_of_current(f"WHERE changed_at <= TIMESTAMPTZ '{t2}+00'")
    return f"""
WITH e1 AS (WITH {a} SELECT * FROM edges), e2 AS (WITH {b} SELECT * FROM edges)
SELECT Source, Target, 'added' AS change FROM (SELECT * FROM e2 EXCEPT SELECT * FROM e1)
UNION ALL
SELECT Source, Target, 'removed' AS change FROM (SELECT * FROM e1 EXCEPT SELECT * FROM e2)"""


LINEAGE_DIFF_BETWEEN_SQL = _diff_sql("2025-10-01 00:00:00", "2026-04-01 00:00:00")

CHANGE_ACTIVITY_HOURLY_SQL = f"""WITH {_DEDUP_CHANGES}
SELECT date_trunc('hour', changed_at) AS window_start, layer, count(*) AS n_changes, count(DISTINCT path) AS n_paths,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes
FROM d GROUP BY 1, 2"""
