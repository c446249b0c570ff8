"""Reports and whole runs over a small lake whose answers are worked out by hand."""

from __future__ import annotations

import json
import os

import pytest

from lakemap.operators import reports
from lakemap.plans import catalog, graphs, lineage, scripts
from lakemap.session import tables_output
from lakemap.sources.sinks import read_stored

SCRIPTS = [
    (1, "bronze", "load.sql", "/mnt/ddl/a/Bronze/load.sql", "select 1 from erp.orders join bronze.x join plain from sysdate"),
    (1, "bronze", "load.sql", "/mnt/ddl/a/Bronze/load.sql", "select 1 from erp.orders join bronze.x join plain from sysdate"),
    (2, "bronze", "load.sql", "/mnt/ddl/b/Bronze/load.sql", None),
    (3, "silver", "s.sql", "/mnt/ddl/a/Silver/s.sql", "from bronze.orders join bronze.orders join erp.orders"),
    (4, "silver", "s.sql", "/mnt/ddl/b/Silver/s.sql", "from bronze.x join bronze.orders"),
    (5, "gold", "g.sql", "/mnt/ddl/a/Gold/g.sql", "  \n"),
    (6, "gold", "g.txt", "/mnt/ddl/a/Gold/g.txt", "from silver.s"),
]
FIELD = '{"name":"%s","type":"long","nullable":true,"metadata":{}}'


def _schema(*names):
    return '{"type":"struct","fields":[%s]}' % ",".join(FIELD % n for n in names)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("lake"))
    tables = {
        "scripts": (SCRIPTS, "script_id long, layer string, file_name string, path string, sql_text string"),
        "catalog_tables": (
            [
                ("bronze", "orders", False, _schema("Id", "Total")),
                ("silver", "s", False, _schema("id")),
                ("staging", "t", False, _schema("id")),
                ("gold", "bad", False, None),
                ("", "v", True, _schema("id")),
            ],
            "database string, table_name string, is_temporary boolean, schema_json string",
        ),
        "namespaces": ([("bronze",), ("silver",), ("gold",), ("staging",)], "namespace string"),
        "blobs": (
            [("ddl-prod", "a", bytearray(b"\xef\xbb\xbfx\r\n")), ("ddl-prod", "b", bytearray(b"\xff")), ("ddl-dev", "c", bytearray())],
            "container string, blob_name string, content binary",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_script_lists(spark, lake):
    assert {r["script_id"]: r["refs"] for r in scripts.script_refs(spark, lake).collect()} == {
        1: ["erp.orders", "bronze.x", "plain", "bronze.x"],
        2: None,
        3: ["bronze.orders"],
        4: ["bronze.orders", "bronze.x"],
        5: [],
        6: ["silver.s"],
    }
    assert _rows(scripts.unique_scripts(spark, lake).select("layer", "name", "path", "n_candidates")) == [
        ("bronze", "load", "/mnt/ddl/b/Bronze/load.sql", 2),
        ("gold", "g", "/mnt/ddl/a/Gold/g.sql", 1),
        ("silver", "s", "/mnt/ddl/b/Silver/s.sql", 2),
    ]
    assert _rows(scripts.scan_audit(spark, lake)) == [("bronze", 2, 2, 1, False), ("gold", 1, 1, 1, True), ("silver", 2, 2, 2, True)]


def test_wide_references_and_empty_columns(spark, lake):
    wide = scripts.wide_refs_preview(spark, lake)
    assert {r["layer"]: [r[c] for c in wide.columns if c.startswith("ref_")] for r in wide.collect()} == {
        "bronze": [None, None],
        "gold": [None, None],
        "silver": ["bronze.orders", "bronze.x"],
    }
    frame = spark.createDataFrame(
        [(None, "", [], 0, "a"), (None, None, None, None, "")], "none string, blank string, no_items array<string>, zero int, some string"
    )
    assert reports.drop_empty_columns(frame).columns == ["zero", "some"]
    assert scripts.drop_empty_columns(spark, lake).columns == ["layer", "path", "name", "sql_text", "tables_from"]


def test_unreadable_scripts_are_set_aside_and_not_extracted(spark, lake):
    assert _rows(scripts.unreadable_scripts(spark, lake).select("path", "problem")) == [
        ("/mnt/ddl/a/Gold/g.sql", "empty"),
        ("/mnt/ddl/b/Bronze/load.sql", "unreadable"),
    ]
    assert "rlike" in lineage.edges(spark, lake)._jdf.queryExecution().optimizedPlan().toString().lower()


def test_a_full_run_stores_every_table(spark, lake):
    counts = {r["table_name"]: r["n_rows"] for r in lineage.full_lineage_run(spark, lake).collect()}
    assert counts == {"all_columns": 3, "bronze_tables": 5, "bronze_sources": 2, "silver_tables": 3, "gold_tables": 1, "dl_table_lineage": 4}
    root = tables_output(spark, lake)
    assert all(read_stored(spark, root, name).count() == n for name, n in counts.items())
    assert _rows(read_stored(spark, root, "dl_table_lineage")) == [
        ("bronze", "bronze.x"), ("bronze.orders", "silver.s"), ("bronze.x", "silver.s"), ("erp", "bronze.orders")
    ]
    assert sorted(r["ref"] for r in read_stored(spark, root, "bronze_source_rejects").collect()) == ["plain", "sysdate"]
    assert _rows(read_stored(spark, root, "unreadable_schemas")) == [("gold", "bad", "missing")]


def test_bronze_sources_never_exchange_text(spark, lake):
    from lakemap.operators.lineage import bronze_sources
    from lakemap.plans.inputs import lake_script_files

    plan = bronze_sources(lake_script_files(spark, lake))._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Exchange hashpartitioning")[0]
    assert "extract_all" in plan and "sql_text" not in below


def test_exported_dictionaries(spark, lake):
    scripts.layer_json_export(spark, lake)
    exports = f"{tables_output(spark, lake)}/layer_json"
    newest = max(name for name in os.listdir(exports) if name.startswith("v_"))
    lines = {r["layer"]: json.loads(r["value"]) for r in spark.read.text(f"{exports}/{newest}").collect()}
    assert lines["silver"] == {"s": ["/mnt/ddl/b/Silver/s.sql", "from bronze.x join bronze.orders", "bronze.orders", "bronze.x"]}
    assert lines.keys() == {"bronze", "silver", "gold"}


def test_catalog_and_sizes(spark, lake):
    with_catalog = {tuple(r)[:2]: tuple(r)[2:] for r in graphs.lineage_with_catalog(spark, lake).collect()}
    assert with_catalog["bronze.orders", "silver.s"] == (2, 1) and with_catalog["erp", "bronze.orders"] == (None, 2)
    assert _rows(catalog.shared_column_names(spark, lake)) == [("id", 2)]
    sizes = {r["layer"]: (r["p50"], r["p99"]) for r in scripts.script_size_quantiles(spark, lake).collect()}
    assert sizes["silver"] == (32, 53) and sizes["gold"] == (3, 3)
    top = {r["table_name"]: r["approx_scripts"] for r in scripts.approx_top_tables(spark, lake).collect()}
    assert top == {"bronze.orders": 2.0, "bronze.x": 2.0}
