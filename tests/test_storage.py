"""Stored tables and exports: what readers see after other inputs, failed runs and shrinking inputs."""

from __future__ import annotations

import pathlib
import random

import pytest
from pyspark.sql import functions as F

from lakemap.operators import lineage, reports
from lakemap.operators.strict import strict_refs
from lakemap.plans import lineage as lineage_jobs
from lakemap.session import tables_output
from lakemap.sources.sinks import read_stored, replace_table, replace_tables, write_layer_json


def test_inputs_called_alike_have_outputs_of_their_own(spark):
    assert tables_output(spark, "/one/lake") != tables_output(spark, "/two/lake")
    assert tables_output(spark, "/one/lake/") == tables_output(spark, "/one/lake")


def test_a_failed_run_leaves_every_table_as_it_was(spark, scratch):
    old = spark.range(3)
    replace_tables(spark, scratch, {"stored_a": old, "stored_b": old})
    bad = spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_tables(spark, scratch, {"stored_a": spark.range(5), "stored_b": bad})
    assert read_stored(spark, scratch, "stored_a").count() == 3
    assert spark.table("stored_a").count() == 3
    with pytest.raises(FileNotFoundError):
        read_stored(spark, scratch, "stored_c")


def test_a_layer_that_is_gone_is_not_exported(spark, scratch):
    rows = [("gold", "a", "/a", "x", ["r"]), ("silver", "b", "/b", "y", None)]
    scripts = spark.createDataFrame(rows, "layer string, name string, path string, sql_text string, refs array<string>")
    write_layer_json(scripts, scratch)
    latest = spark.read.text(write_layer_json(scripts.where("layer = 'gold'"), scratch)).collect()
    assert [(r["value"], r["layer"]) for r in latest] == [('{"a":["/a","x","r"]}', "gold")]


def test_layers_without_references_are_reported(spark):
    scripts = spark.createDataFrame(
        [(1, "gold", "/a", "select 1"), (2, "gold", "/b", None), (3, "silver", "/c", "select 1 from gold.x")],
        "script_id long, layer string, path string, sql_text string",
    )
    assert {r["layer"]: r["approx_refs"] for r in reports.approx_distinct_refs(scripts).collect()} == {
        "gold": 0.0,
        "silver": 1.0,
    }
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        stats = {r["layer"]: (r["n_without_refs"], r["avg_refs"]) for r in reports.refs_per_script_stats(scripts).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert stats == {"gold": (2, 0.0), "silver": (0, 1.0)}


def test_strict_references_with_long_literals_and_accents(spark):
    text = f"select '{'x' * 100_000}', 'it''s from gold.no' from gold.café join silver.b on 1 = 1"
    row = spark.createDataFrame([(text,)], "sql_text string").select(strict_refs("sql_text").alias("refs")).first()
    assert row["refs"] == ["gold.café", "silver.b"]


def test_stored_stage_keeps_a_repeated_text_small(spark, scratch):
    # A script made up for the test: 300 tables read, and 60,000 characters that do not repeat within it.
    noise = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=60_000))
    sql = f"select '{noise}' from " + " join ".join(f"silver.t{i}" for i in range(300))
    scripts = spark.createDataFrame([("gold", "big", "/Big.sql", sql)], "layer string, name string, path string, sql_text string")
    stored = replace_table(lineage.layer_stage(scripts, "gold"), scratch, "one_big_stage")
    assert stored.where(F.col("GoldQuery") == sql).count() == 300
    size = sum(p.stat().st_size for p in pathlib.Path(scratch).rglob("*.parquet"))
    assert size < 10 * len(sql)


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_a_written_stage_keeps_each_repeated_text_once(spark, scratch, layer):
    # Scripts made up for the test: each has 40,000 characters that do not repeat within it, and reads 10 tables.
    draw = random.Random(7)
    reads = " join ".join(f"silver.t{i}" for i in range(10))
    texts = [f"select '{''.join(draw.choices('abcdefghijklmnopqrstuvwxyz', k=40_000))}' from {reads}" for _ in range(200)]
    rows = [(i, layer, f"s{i}.sql", f"/s{i}.sql", text) for i, text in enumerate(texts)] + [(200, layer, "no.sql", "/no.sql", None)]
    scripts = spark.createDataFrame(rows, "script_id long, layer string, file_name string, path string, sql_text string")
    scripts.unionByName(scripts.limit(5)).write.parquet(f"{scratch}/scripts.parquet")
    stage = getattr(lineage_jobs, f"{layer}_tables")(spark, scratch)
    stage.write.option("compression", "snappy").parquet(f"{scratch}/copy")
    assert sum(f.stat().st_size for f in pathlib.Path(scratch, "copy").glob("*.parquet")) < 2 * sum(map(len, texts))
    copy = spark.read.parquet(f"{scratch}/copy")
    stored = read_stored(spark, tables_output(spark, scratch), f"{layer}_tables")
    assert copy.count() == 200 * 10 + 1
    assert copy.exceptAll(stored).isEmpty() and stored.exceptAll(copy).isEmpty()
