"""Table names in scripts, tables read together, the data dictionary and type drift."""

from __future__ import annotations

import json
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from lakemap.functions.names import qualify_names
from lakemap.operators import catalog, tables
from lakemap.plans import tables as jobs


def _letter(c: str) -> bool:
    return c.isalpha() or c.isdecimal() or c == "_"


def _part_end(text: str, at: int) -> int:
    """Where a quoted name or a run of letters that starts at ``at`` ends; ``at`` if there is none."""
    if at < len(text) and text[at] in "\"`'":
        end = at + 1
        while end < len(text):
            if text[end] == text[at]:
                if text[end : end + 2] != text[at] * 2:
                    return end + 1
                end += 1
            end += 1
        return min(end, len(text))
    end = at
    while end < len(text) and _letter(text[end]):
        end += 1
    return end


def _qualified(text: str) -> str:
    """The rewritten text, character by character."""
    out, at = "", 0
    while at < len(text):
        if text.startswith(("--", "#"), at):
            end = min([i for i in (text.find("\n", at), text.find("\r", at)) if i >= 0], default=len(text))
        elif text.startswith("/*", at) and text.find("*/", at + 2) >= 0:
            end = text.find("*/", at + 2) + 2
        elif text[at] in "'":
            end = _part_end(text, at)
        else:
            first = _part_end(text, at)
            free = not at or not (_letter(text[at - 1]) or text[at - 1] == ".")
            if free and text[at:first].strip("\"`").lower() in ("bronze", "silver", "gold") and text[first : first + 1] == ".":
                end = _part_end(text, first + 1) if text[first + 1 : first + 2] != "'" else first + 1
                after = text[end : end + 1]
                if end > first + 1 and not (after and (_letter(after) or after == ".")):
                    out, at = f"{out}lake.{text[at:end]}", end
                    continue
            end = max(first, at + 1)
        out, at = out + text[at:end], end
    return out


def test_names_are_qualified_as_by_reading_letter_by_letter(spark):
    dice = random.Random(4)
    parts = ["bronze", "Silver", "GOLD", '"gold"', "`bronze`", ".", ".", ".", "t", "é1", "_x", '"', "`", "'", "''", "--", "#", "/*", "*/",
             "\n", "\r", " ", " ", ",", "lake", '"a b"', "`x``y`", "/", "-", "(", "9", "b", "s"]
    texts = ["".join(dice.choice(parts) for _ in range(dice.randint(1, 25))) for _ in range(4000)]
    texts += ["", "from bronze.a", "'" + "gold.x " * 50_000 + "' gold.x", "gold.x, " * 20_000, "(" * 200_000 + "gold.x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    once = qualify_names(F.col("text"), "lake")
    got = rows.select("text", once.alias("once"), qualify_names(once, "lake").alias("twice")).collect()
    for row in got:
        assert row["once"] == (None if row["text"] is None else _qualified(row["text"])), row["text"][:200]
        assert row["twice"] == row["once"]


def test_pairs_of_tables_are_added_up_in_many_tasks(spark, monkeypatch):
    # Scripts made up for the test: twelve read the same 40 tables, twelve others those and 10 more.
    texts = ["select 1 from " + " join ".join(f"silver.t{i:02}" for i in range(n)) for n in (40, 50)]
    scripts = spark.createDataFrame([(i, texts[i % 2]) for i in range(24)], "script_id long, sql_text string")
    monkeypatch.setattr(tables, "PAIRS", 100)
    dealt = []
    deal = type(scripts).repartition
    monkeypatch.setattr(type(scripts), "repartition", lambda df, n, *cols: dealt.append(n) or deal(df, n, *cols))
    got = {(r.table_a, r.table_b): (r.n_scripts, r.overlap) for r in tables.read_together(scripts).collect()}
    assert dealt == [(40 * 39 // 2 + 50 * 49 // 2) // 100 + 1]
    assert len(got) == 50 * 49 // 2
    assert got["silver.t00", "silver.t39"] == (24, 1.0)
    assert got["silver.t00", "silver.t49"] == (12, 0.5)


def test_every_script_counts_in_full_for_pairs(spark):
    wide = "select 1 " + " ".join(f"join silver.t{i:03}" for i in range(150))
    rows = [(i, wide) for i in range(6)] + [(10 + i, f"{wide} join gold.own{i}") for i in range(6)]
    rows += [(20, "from silver.t000"), (21, None), (22, "from silver.t000 join silver.t000")]
    got = tables.read_together(spark.createDataFrame(rows, "script_id long, sql_text string")).collect()
    assert len(got) == 150 * 149 // 2
    assert {(r["n_scripts"], round(r["overlap"], 6)) for r in got} == {(12, 1.0), (12, round(12 / 14, 6))}


def test_type_drift(spark):
    edges = spark.createDataFrame(
        [("erp", "bronze.a"), ("bronze.a", "silver.b"), ("silver.b", "silver.b"), ("gone", "bronze.b")], "Source string, Target string"
    )
    columns = [("erp.a", "id", "int"), ("bronze.a", "id", "bigint"), ("silver.b", "id", "bigint"), ("silver.b", "twice", "int"),
               ("silver.b", "twice", "date"), ("bronze.a", "twice", "date"), ("bronze.a", "x", "int"), ("silver.b", "x", "string")]
    got = tables.type_drift(edges, spark.createDataFrame(columns, "mapping string, column_name string, type string")).collect()
    assert {tuple(r) for r in got} == {
        ("erp.a", "bronze.a", "id", "int", "bigint"),
        ("bronze.a", "silver.b", "x", "int", "string"),
    }


def _duck(folder):
    con = duckdb.connect()
    for name in ("scripts", "catalog_tables"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    con = _duck(f"{data_root}/{folder}")
    together = jobs.tables_read_together(spark, f"{data_root}/{folder}")
    expected = con.sql(jobs.TABLES_READ_TOGETHER_SQL).fetchall()
    assert Counter((*r[:3], round(r[3], 9)) for r in together.collect()) == Counter((*r[:3], round(r[3], 9)) for r in expected)

    given = spark.read.parquet(f"{data_root}/{folder}/catalog_tables.parquet")
    con.register("leaves", catalog.flatten_schemas(given, keys=("table_id",)).select("table_id", "column_path").toPandas())
    for _ in range(2):  # the second run replaces what the first one stored
        stored = jobs.data_dictionary(spark, f"{data_root}/{folder}")
    assert spark.table("data_dictionary").count() == stored.count()
    rows = con.sql(f"SELECT {', '.join(stored.columns)} FROM ({jobs.DATA_DICTIONARY_SQL})").fetchall()
    assert {r["table_name"]: tuple(r)[1:] for r in stored.collect()} == {r[0]: r[1:] for r in rows}


def test_scripts_are_rewritten_once_each(spark, tiny):
    given = {r["script_id"]: r["sql_text"] for r in spark.read.parquet(f"{tiny}/scripts.parquet").where("endswith(file_name, '.sql')").collect()}
    rows = jobs.qualify_scripts(spark, tiny).collect()
    assert len(rows) == len(given)
    for row in rows:
        text = given[row["script_id"]]
        new = None if text is None else _qualified(text)
        assert row["new_text"] == new and row["n_names"] == (0 if text is None else (len(new) - len(text)) // 5)


def test_drift_between_catalog_types(spark, tmp_path):
    def schema(kind):
        return json.dumps({"type": "struct", "fields": [{"name": "Id", "type": kind, "nullable": True, "metadata": {}}]})

    rows = [("ERP", "Orders", False, schema("integer")), ("bronze", "orders", False, schema({"type": "array", "elementType": "long"})),
            ("silver", "s", True, schema("date"))]
    spark.createDataFrame(rows, "database string, table_name string, is_temporary boolean, schema_json string").write.parquet(
        f"{tmp_path}/catalog_tables.parquet"
    )
    scripts = [(1, "bronze", "a.sql", "/a", "from erp.orders"), (2, "silver", "s.sql", "/s", "from bronze.orders")]
    spark.createDataFrame(scripts, "script_id long, layer string, file_name string, path string, sql_text string").write.parquet(
        f"{tmp_path}/scripts.parquet"
    )
    got = [tuple(r) for r in jobs.column_type_drift(spark, str(tmp_path)).collect()]
    assert got == [("erp.orders", "bronze.orders", "id", "int", "array<bigint>")]
