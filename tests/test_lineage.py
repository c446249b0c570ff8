"""The edge list and the layer stage reports on a small hand-made lake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemap.operators import lineage
from lakemap.sources.tables import lake_scripts

GOLDEN = [
    ("bronze", "Customers.sql", 'SELECT * FROM "CRM"."CUSTOMER"'),
    ("bronze", "Orders.sql", "SELECT * FROM erp.orders o JOIN erp.lines l ON 1=1 WHERE EXTRACT(YEAR FROM SYSDATE) > 0"),
    ("bronze", "Seed.sql", "SELECT 1"),
    ("silver", "Sales.sql", "SELECT * FROM bronze.orders JOIN bronze.customer JOIN staging.tmp"),
    ("silver", "Sales_Clean.sql", "SELECT * FROM silver.sales a JOIN silver.sales b"),
    ("gold", "Revenue.sql", "SELECT * FROM (SELECT * FROM silver.sales_clean) q"),
    ("gold", "Kpi.sql", "SELECT * FROM gold.revenue JOIN bronze.lines"),
    ("gold", "Const.sql", "SELECT 1"),
]
EDGES = {
    ("crm", "bronze.customer"),
    ("erp", "bronze.orders"),
    ("erp", "bronze.lines"),
    ("bronze.orders", "silver.sales"),
    ("bronze.customer", "silver.sales"),
    ("silver.sales", "silver.sales_clean"),
    ("silver.sales_clean", "gold.revenue"),
    ("gold.revenue", "gold.kpi"),
    ("bronze.lines", "gold.kpi"),
}


def _scripts(spark, rows):
    data = [
        (i, layer, f, f"/lake/{layer.capitalize()}/{f}", t) for i, (layer, f, t) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "script_id long, layer string, file_name string, path string, sql_text string")
    return lake_scripts(df)


@pytest.fixture(scope="module")
def golden(spark):
    return _scripts(spark, GOLDEN)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_golden_edges(golden):
    assert _set(lineage.table_lineage(golden)) == EDGES


def test_stage_row_counts(golden):
    bronze = lineage.bronze_stage(golden).collect()
    assert len(bronze) == 5
    assert sum(r.tables_from is None for r in bronze) == 1
    assert {r.BronzeTableName for r in bronze} == {"bronze.customers", "bronze.orders", "bronze.seed"}
    assert lineage.bronze_sources(golden).count() == 3
    silver = lineage.layer_stage(golden, "silver").collect()
    assert len(silver) == 3
    gold = lineage.layer_stage(golden, "gold").collect()
    assert len(gold) == 4 and sum(r.tables_from is None for r in gold) == 1
    assert list(lineage.layer_stage(golden, "gold").columns) == ["GoldPath", "GoldTableName", "GoldQuery", "tables_from"]


def test_edges_from_stages_equal_edges(golden):
    rebuilt = lineage.edges_from_stages(
        lineage.bronze_sources(golden), lineage.layer_stage(golden, "silver"), lineage.layer_stage(golden, "gold")
    )
    assert _set(rebuilt) == EDGES


def test_three_part_reference_is_rejected_not_an_edge(spark):
    df = _scripts(spark, GOLDEN + [("bronze", "Odd.sql", "SELECT * FROM a.b.c JOIN plain")])
    assert _set(lineage.table_lineage(df)) == EDGES
    rejects = {tuple(r) for r in lineage.bronze_source_rejects(df).collect()}
    # One-part words such as the EXTRACT date word are set aside as well.
    assert rejects == {
        ("/lake/Bronze/Odd.sql", "a.b.c"),
        ("/lake/Bronze/Odd.sql", "plain"),
        ("/lake/Bronze/Orders.sql", "sysdate"),
    }


def test_stage_columns_survive_all_null(spark):
    df = _scripts(spark, [("silver", "Empty.sql", None)])
    rows = lineage.layer_stage(df, "silver").collect()
    assert len(rows) == 1 and rows[0].tables_from is None and rows[0].SilverQuery is None


def test_edges_ignore_case_comments_repeats_and_partitioning(spark, golden):
    shouty = [(l, f, t.upper().replace("SELECT", "-- FROM noise.x\nSELECT")) for l, f, t in GOLDEN]
    variant = _scripts(spark, shouty + GOLDEN)
    assert _set(lineage.table_lineage(variant)) == EDGES
    assert _set(lineage.table_lineage(golden.repartition(7))) == EDGES


def test_edges_distinct_nonnull_lowercase(spark, tiny):
    from lakemap.plans.inputs import lake_script_files

    rows = lineage.table_lineage(lake_script_files(spark, tiny)).collect()
    assert len(rows) == len(set(rows))
    for r in rows:
        assert r.Source is not None and r.Target is not None
        assert r.Source == r.Source.lower() and r.Target == r.Target.lower()


def test_flagship_plan_has_no_python_and_one_exchange(spark, tiny):
    from lakemap.plans.inputs import lake_script_files

    df = lineage.table_lineage(lake_script_files(spark, tiny))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
    assert "PushedFilters" in plan or "FileScan" in plan


def test_column_candidates_match_brute_force(spark):
    import re

    scripts = spark.createDataFrame(
        [
            ("silver", "Sales.sql", "/s/Sales.sql", "SELECT o.Amount, c.city /* c.Email */ FROM bronze.orders o JOIN bronze.customer c"),
            ("silver", "Sales.sql", "/s/Sales.sql", "SELECT o.Amount, c.city /* c.Email */ FROM bronze.orders o JOIN bronze.customer c"),
            ("silver", "Sales.sql", "/t/Sales.sql", "SELECT status -- total\nFROM bronze.orders"),
            ("gold", "Kpi.sql", "/g/Kpi.sql", "SELECT amount FROM silver.sales"),
            ("gold", "Empty.sql", "/g/Empty.sql", None),
            ("bronze", "Orders.sql", "/b/Orders.sql", "SELECT amount FROM erp.orders"),
        ],
        "layer string, file_name string, path string, sql_text string",
    )
    inventory_rows = [
        ("bronze.orders", "amount"),
        ("bronze.orders", "status"),
        ("bronze.orders", "total"),
        ("bronze.customer", "email"),
        ("bronze.customer", "address.city"),
        ("silver.sales", "amount"),
        ("silver.sales", "margin"),
        ("erp.orders", "amount"),
    ]
    named = [(table, column, column.split(".")[-1]) for table, column in inventory_rows]
    named.append(("bronze.orders", "gross.status", "gross.status"))  # a flat column with a dot in its name
    inventory = spark.createDataFrame(named, "TableMapping string, ColumnName string, name string")

    def words(sql):
        cleaned = re.sub(r"(--|#)[^\n]*", "", re.sub(r"(?s)/\*.*?\*/", "", sql).lower())
        return set(re.findall(r"[a-z_][a-z0-9_$]*", cleaned))

    upper = [r for r in scripts.collect() if r.layer in ("silver", "gold") and r.sql_text]
    by_target = {}
    for r in upper:
        by_target.setdefault(f"{r.layer}.{r.file_name[:-4]}".lower(), set()).update(words(r.sql_text))
    edges = {tuple(e) for e in lineage.table_lineage(lake_scripts(scripts).where("layer != 'bronze'")).collect()}
    want = {
        (s, t, c)
        for s, t in edges
        for table, c in inventory_rows
        if table == s and c.split(".")[-1] in by_target.get(t, set())
    }
    got = {tuple(r) for r in lineage.column_candidates(lake_scripts(scripts), inventory).collect()}
    assert got == want
    assert ("bronze.orders", "silver.sales", "status") in got
    assert ("bronze.customer", "silver.sales", "address.city") in got
    assert ("bronze.customer", "silver.sales", "email") not in got
    assert ("bronze.orders", "silver.sales", "total") not in got
    assert not any(t == "bronze.orders" for _, t, _ in got)


def test_stage_consistency_reports_each_side_missing(spark):
    stages = spark.createDataFrame(
        [("erp", "bronze.orders"), ("bronze.orders", "silver.sales"), ("bronze.orders", "silver.sales")],
        "Source string, Target string",
    )
    stored = spark.createDataFrame(
        [("erp", "bronze.orders"), ("silver.sales", "gold.kpi")], "Source string, Target string"
    )
    got = {tuple(r) for r in lineage.stage_consistency(stages, stored).collect()}
    assert got == {("bronze.orders", "silver.sales", True, False), ("silver.sales", "gold.kpi", False, True)}
    assert lineage.stage_consistency(stored, stored).count() == 0
