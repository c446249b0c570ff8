"""Rebuild waves, freshness and origins against plain Python on random graphs with cycles, and on small lakes."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from lakemap.operators import catalog, flow, lineage
from lakemap.plans import flow as jobs
from lakemap.plans import graphs
from tests import graphmodel


def _graph(seed, size=40, arcs=70):
    dice = random.Random(seed)
    return sorted({(f"t{dice.randrange(size)}", f"t{dice.randrange(size)}") for _ in range(arcs)})


@pytest.fixture(scope="module", params=[1, 2, 3])
def pairs(request):
    return _graph(request.param)


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "Source string, Target string")


def test_waves_follow_the_longest_way(spark, pairs):
    dice = random.Random(len(pairs))
    changed = {f"t{dice.randrange(40)}" for _ in range(4)} | {"built.alone"}
    reach = {n: set(graphmodel.bfs(pairs, n)) for n in graphmodel.nodes(pairs)}
    listed = changed.union(*(reach.get(n, set()) for n in changed))
    group = {n: min([n, *(m for m in reach.get(n, ()) if n in reach[m])]) for n in listed}
    into = {g: {group[s] for s, t in pairs if s in listed and t in listed and group[t] == g != group[s]} for g in group.values()}

    def wave(g):
        return 1 + max(map(wave, into[g]), default=0)

    names = spark.createDataFrame([(n,) for n in [*changed, *changed]], "table_name string")
    rows = flow.rebuild_waves(_edges(spark, pairs), names).collect()
    assert len(rows) == len(listed)
    assert {r["table_name"]: (r["wave"], r["changed"]) for r in rows} == {n: (wave(group[n]), n in changed) for n in listed}


def test_the_latest_time_travels_all_ways(spark, pairs):
    dice = random.Random(len(pairs))
    times = {f"t{i}": dice.randrange(1000) for i in range(0, 40, 3)} | {"elsewhere": 5}
    rows = flow.latest_upstream(_edges(spark, pairs), spark.createDataFrame([*times.items()], "table_name string, time long"))
    reach = {n: graphmodel.bfs(pairs, n) for n in graphmodel.nodes(pairs)}
    expected = {n: max((times[a] for a in reach if n in reach[a] and a in times), default=None) for n in reach}
    assert {r["table_name"]: r["latest"] for r in rows.collect()} == expected


def test_the_nearest_origin_counts_and_ties_go_to_the_smallest(spark, pairs):
    origins = ["t1", "t11", "t2", "t23", "outside"]
    reach = {n: {n: 0} | {m: d for m, d in graphmodel.bfs(pairs, n).items() if m != n} for n in origins}
    expected = {m: min((reach[n][m], n) for n in origins if m in reach[n]) for n in origins for m in reach[n]}
    rows = flow.nearest_origin(_edges(spark, pairs), spark.createDataFrame([(n,) for n in origins * 2], "table_name string"))
    assert sorted((r["table_name"], (r["distance"], r["origin"])) for r in rows.collect()) == sorted(expected.items())


def test_a_long_chain_of_cycles(spark):
    pairs = [p for i in range(20) for p in ((f"a{i}", f"b{i}"), (f"b{i}", f"a{i}"), (f"b{i}", f"a{i + 1}"))]
    rows = flow.rebuild_waves(_edges(spark, pairs), spark.createDataFrame([("b3",)], "table_name string")).collect()
    assert {r["table_name"]: r["wave"] for r in rows} == {f"{x}{i}": i - 2 for i in range(3, 20) for x in "ab"} | {"a20": 18}


def test_no_edges(spark):
    none, names = _edges(spark, []), spark.createDataFrame([("x",)], "table_name string")
    assert [tuple(r) for r in flow.rebuild_waves(none, names).collect()] == [("x", 1, True)]
    assert flow.rebuild_waves(none, names.limit(0)).count() == 0
    assert flow.latest_upstream(none, names.selectExpr("*", "1 AS time")).count() == 0


def test_built_tables(spark):
    rows = [
        ("bronze", "Load", "select 1 from ERP.Orders join crm.\"A\" join erp.orders join x"),
        ("silver", "Dim.Ä", None),
        ("gold", "kpi", "select 1"),
        ("bronze", "none", None),
        ("other", "x", "from a.b"),
    ]
    scripts = spark.createDataFrame(rows, "layer string, name string, sql_text string")
    got = [tuple(r) for r in lineage.built_tables(scripts, keep=("name",)).collect()]
    assert got == [("Load", "bronze.orders"), ("Load", "bronze.a"), ("Dim.Ä", "silver.dim.ä"), ("kpi", "gold.kpi")]


def test_field_names_are_found_inside_arrays_and_maps(spark):
    def struct(*fields):
        return {"type": "struct", "fields": [{"name": n, "type": t, "nullable": True, "metadata": {"name": "E"}} for n, t in fields]}

    inner = struct(("Mail", "string"), ("deep", {"type": "map", "keyType": struct(("k", "long")), "valueType": struct(("v", "long"))}))
    schema = struct(("a", "string"), ("b", {"type": "array", "elementType": {"type": "array", "elementType": inner}}), ("c", struct()))
    rows = [("d", "t", json.dumps(schema)), ("d", "none", None), ("d", "broken", "{"), ("d", "plain", '"string"')]
    got = catalog.field_names(spark.createDataFrame(rows, "database string, table_name string, schema_json string")).collect()
    assert sorted(r["name"] for r in got) == ["Mail", "a", "b", "c", "deep", "k", "v"]


def _lake(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


SCRIPT = "script_id long, layer string, file_name string, path string, sql_text string, modified_at timestamp"


def test_jobs_on_a_small_lake(spark, tmp_path):
    new, old = datetime(2026, 6, 25), datetime(2026, 6, 1)
    scripts = [
        (1, "bronze", "load.sql", "/1", "from erp.Customer", new),
        (2, "silver", "Dim.sql", "/2", "from bronze.customer join silver.loop", old),
        (3, "silver", "loop.sql", "/3", "from silver.dim", old),
        (4, "gold", "kpi.sql", "/4", "from silver.loop", old),
        (5, "gold", "alone.sql", "/5", None, new),
        (6, "gold", "text.txt", "/6", "from silver.loop", new),
        (7, "gold", "other.sql", "/7", "from bronze.calendar", old),
    ]
    person = '{"type":"struct","fields":[{"name":"Work_EMail","type":"string","nullable":true,"metadata":{}}]}'
    tables = [("ERP", "customer", False, person), ("silver", "loop", True, person), ("gold", "other", False, None)]
    folder = _lake(
        spark,
        tmp_path / "lake",
        scripts=(scripts, SCRIPT),
        catalog_tables=(tables, "database string, table_name string, is_temporary boolean, schema_json string"),
    )
    plan = {r["table_name"]: (r["wave"], r["changed"]) for r in jobs.rebuild_plan(spark, folder).collect()}
    assert plan == {
        "bronze.customer": (1, True),
        "silver.dim": (2, False),
        "silver.loop": (2, False),
        "gold.kpi": (3, False),
        "gold.alone": (1, True),
    }
    exposed = {r["table_name"]: (r["distance"], r["origin"]) for r in jobs.personal_data_exposure(spark, folder).collect()}
    assert exposed == {
        "bronze.customer": (0, "bronze.customer"),
        "silver.dim": (1, "bronze.customer"),
        "silver.loop": (2, "bronze.customer"),
        "gold.kpi": (3, "bronze.customer"),
    }


def test_freshness_of_current_scripts(spark, tmp_path):
    day = [datetime(2026, 1, n) for n in range(1, 9)]
    feed = [
        (1, "bronze", "/1", "load.sql", "upsert", "from erp.a", day[4]),
        (2, "silver", "/2", "s.sql", "upsert", "from bronze.a", day[2]),
        (3, "gold", "/3", "g.sql", "upsert", "from silver.s join gold.me", day[6]),
        (4, "gold", "/4", "me.sql", "upsert", "from gold.me", day[1]),
        (5, "silver", "/2b", "s.sql", "upsert", None, day[5]),
        (6, "silver", "/2b", "s.sql", "delete", None, day[7]),
        (7, "gold", "/5", "Empty.sql", "upsert", None, day[3]),
    ]
    schema = "change_id long, layer string, path string, file_name string, op string, sql_text string, changed_at timestamp"
    folder = _lake(spark, tmp_path / "lake", script_changes=(feed, schema))
    got = {r["gold_table"]: r["latest_upstream_change"] for r in jobs.gold_freshness(spark, folder).collect()}
    assert got == {"gold.g": day[4], "gold.me": day[1], "gold.empty": None}


def test_no_edge_leads_to_an_earlier_wave(spark, tiny):
    waves = {r["table_name"]: r["wave"] for r in jobs.rebuild_plan(spark, tiny).collect()}
    edges = [tuple(r) for r in graphs.edges(spark, tiny).collect()]
    assert waves and all(waves[s] <= waves[t] for s, t in edges if s in waves)
