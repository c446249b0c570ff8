"""Reference extraction: hand-derived cases, and agreement with the plain-Python rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemap.functions import text
from tests import textmodel

# (sql_text, extract_refs, layer_refs); None as layer_refs means "same as extract_refs".
CASES = [
    ("SELECT * FROM Bronze.A a JOIN silver.B b ON 1=1;", ["bronze.a", "silver.b"], None),
    ("/* FROM x.y\n*/ SELECT 1 FROM erp.t", ["erp.t"], []),
    ("-- FROM x.y\n# JOIN x.z\nSELECT 1 FROM erp.t -- JOIN x.w", ["erp.t"], []),
    ("SELECT * FROM (SELECT * FROM gold.g) q", ["gold.g"], None),
    ("SELECT * FROM bronze.a, bronze.b", ["bronze.a,"], None),
    ("SELECT * FROM bronze.a,bronze.b", ["bronze.a,bronze.b"], None),
    ("SELECT EXTRACT(YEAR FROM SYSDATE), EXTRACT(DAY FROM TO_DATE(d)) FROM erp.t", ["sysdate", "to_date", "erp.t"], []),
    ("WITH c AS (SELECT * FROM silver.s) SELECT * FROM c", ["silver.s", "c"], ["silver.s"]),
    ('SELECT * FROM "ERP"."T"', ['"erp"."t"'], []),
    ('SELECT * FROM "Silver"."T"', ['"silver"."t"'], []),
    ("SELECT * FROM marigold.t JOIN cat.silver.u", ["marigold.t", "cat.silver.u"], ["cat.silver.u", "marigold.t"]),
    ("SELECT * FROM gold.a JOIN gold.a", ["gold.a", "gold.a"], ["gold.a"]),
    ("SELECT 1", [], None),
    ("", [], None),
    ("SELECT 1 FROM ;", [], None),
    ("SELECT * FROM/**/gold.a", [], None),
    ("SELECT '#1' FROM gold.a", [], None),
    ("SELECT 'copied from gold.x today' FROM gold.a", ["gold.x", "gold.a"], ["gold.a", "gold.x"]),
    ("SELECT * FROM #tmp\nWHERE 1=1", ["where"], []),
    ("/* a /* b */ FROM gold.x */ SELECT 1 FROM gold.a", ["gold.x", "gold.a"], ["gold.a", "gold.x"]),
    ("from join gold.a", ["join", "gold.a"], ["gold.a"]),
    ("SELECT 1 -- c\rFROM gold.a", ["gold.a"], None),
    ("-- /*\nSELECT 1 FROM gold.a /* c */\nJOIN gold.b", ["gold.b"], None),
    ("/* open FROM gold.a", ["gold.a"], None),
    ("SELECT *FROM gold.a", [], None),
    (None, None, None),
    # Unicode white space and line ends as separators (no-break space, NEL, line separator).
    ("SELECT * FROM gold.a JOIN\x85gold.b", ["gold.a", "gold.b"], None),
    ("﻿SELECT 1 FROM gold.a\r\n-- JOIN gold.c\r\n", ["gold.a"], None),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, sql_text string")
    out = df.select(
        "i",
        text.extract_refs("sql_text").alias("refs"),
        text.layer_refs(text.extract_refs("sql_text")).alias("layer"),
        text.source_refs(text.extract_refs("sql_text")).alias("source"),
    )
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_extraction_cases(cases, i):
    sql, refs, layer = CASES[i]
    got = cases[i]
    assert got.refs == refs
    assert got.layer == (refs if layer is None else layer)
    assert textmodel.extract_refs(sql) == refs


def test_source_refs_drop_date_words(cases):
    assert cases[6].source == ["erp.t"]
    assert cases[13].source == []
    assert cases[25].source is None


def test_strip_line_comments_exact(spark):
    samples = [
        "a -- x\nb # y\n  -- whole\nc",
        "x\r\n\r\ny\n",
        "\n",
        "",
        "one\x0btwo\x1cthree four",
        "  # only\n\t-- too",
        "keep 'a--b' here",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(text.strip_line_comments(text.strip_block_comments("t"))).collect()]
    assert got == [textmodel.strip_lines(textmodel.strip_block(s)) for s in samples]


def test_script_name_and_file_test(spark):
    names = ["a.sql.sql", "B.SQL", "s p.sql", "_h.sql", "n.txt", "a+b c.sql"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [tuple(r) for r in df.select(text.script_name("f"), text.is_script_file("f")).collect()]
    assert got == [("a", True), ("B.SQL", False), ("s p", True), ("_h", True), ("n.txt", False), ("a+b c", True)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_agrees_with_plain_rules_on_tables(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/scripts.parquet").select("script_id", "layer", "sql_text")
    rows = df.select(
        "sql_text",
        text.extract_refs("sql_text").alias("refs"),
        text.layer_refs(text.extract_refs("sql_text")).alias("layer_refs"),
        text.tokens("sql_text").alias("tokens"),
        text.strip_line_comments(text.strip_block_comments("sql_text")).alias("lines"),
    ).collect()
    assert rows
    for r in rows:
        assert r.refs == textmodel.extract_refs(r.sql_text)
        assert r.layer_refs == textmodel.layer_refs(r.sql_text)
        if r.sql_text is not None:
            assert r.tokens == textmodel.tokens(r.sql_text)
            assert r.lines == textmodel.strip_lines(textmodel.strip_block(r.sql_text))


def test_layer_refs_subset_and_distinct(spark, tiny):
    df = spark.read.parquet(f"{tiny}/scripts.parquet").select(
        text.extract_refs("sql_text").alias("r"), text.layer_refs(text.extract_refs("sql_text")).alias("l")
    )
    for row in df.collect():
        if row.r is None:
            assert row.l is None
            continue
        assert set(row.l) <= set(row.r)
        assert len(row.l) == len(set(row.l))
