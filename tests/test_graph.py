"""Graph analyses of lineage edges, checked against plain-Python answers on built graphs."""

from __future__ import annotations

import random

import pytest

from lakemap.operators import graph
from tests import graphmodel

# A small lake: two source systems, a cycle across silver and gold, a self-loop,
# a second island, and a hot bronze table read by every silver table.
EDGES = [
    ("erp", "bronze.customer"),
    ("erp", "bronze.orders"),
    ("crm", "bronze.customer"),
    ("bronze.customer", "silver.a"),
    ("bronze.customer", "silver.b"),
    ("bronze.customer", "silver.c"),
    ("bronze.orders", "silver.a"),
    ("silver.a", "gold.x"),
    ("gold.x", "silver.b"),
    ("silver.b", "silver.a"),
    ("silver.c", "silver.c"),
    ("silver.c", "gold.y"),
    ("island.one", "gold.z"),
    ("gold.z", "gold.w"),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "Source string, Target string")


def test_upstream_closure(edges):
    got = {tuple(r) for r in graph.upstream_closure(edges).collect()}
    assert got == graphmodel.closure(EDGES)


def test_downstream_impact(edges):
    rows = {r.table_name: (r.n_downstream, r.max_distance) for r in graph.downstream_impact(edges).collect()}
    for v in graphmodel.nodes(EDGES):
        dist = graphmodel.bfs(EDGES, v)
        assert rows[v] == (len(dist), max(dist.values()) if dist else None)


def test_approx_downstream_close(edges):
    rows = {r.table_name: r.approx_downstream for r in graph.approx_downstream(edges).collect()}
    for v in graphmodel.nodes(EDGES):
        exact = len(graphmodel.bfs(EDGES, v))
        if exact == 0:
            assert rows[v] == 0.0
        else:
            assert abs(rows[v] - exact) <= 0.05 * exact


def test_approx_downstream_on_built_graphs(spark):
    # Graphs made up for the test: tables before, in, after and apart from a large cycle, and one without any cycle.
    draw = random.Random(11)
    ring = [(f"silver.r{i}", f"silver.r{(i + 1) % 60}") for i in range(60)]
    loose = [(f"{a}{draw.randrange(40)}", f"{b}{draw.randrange(40)}") for a, b in ("se", "ex", "xg", "sg") for _ in range(50)]
    tied = [(f"e{draw.randrange(40)}", f"silver.r{draw.randrange(60)}") for _ in range(9)] + [
        (f"silver.r{draw.randrange(60)}", f"x{draw.randrange(40)}") for _ in range(9)
    ]
    for built in (ring + loose + tied, loose):
        built = sorted(set(built))
        got = graph.approx_downstream(spark.createDataFrame(built, "Source string, Target string")).collect()
        assert {r.table_name for r in got} == set(graphmodel.nodes(built))
        for r in got:
            exact = len(graphmodel.bfs(built, r.table_name))
            assert abs(r.approx_downstream - exact) <= 0.05 * exact


def test_approx_downstream_sends_no_sketches_around_a_hub_cycle(spark, monkeypatch):
    sent = []
    sketched = graph._sketched_reach
    monkeypatch.setattr(graph, "_sketched_reach", lambda e, lg_k: sent.append(e.count()) or sketched(e, lg_k))
    ring = [(f"silver.r{i}", f"silver.r{(i + 1) % 9}") for i in range(9)] + [("erp", "silver.r0"), ("silver.r4", "gold.g")]
    got = {tuple(r) for r in graph.approx_downstream(spark.createDataFrame(ring, "Source string, Target string")).collect()}
    assert got == {(f"silver.r{i}", 10.0) for i in range(9)} | {("erp", 10.0), ("gold.g", 0.0)}
    assert sent == [0]


def test_rounds_exchange_numbers_and_not_names(spark, edges, monkeypatch):
    written = []
    write = graph._materialize
    monkeypatch.setattr(graph, "_materialize", lambda df: written.append(df.dtypes) or write(df))
    graph.pagerank(edges).collect()
    assert sum(("x", "double") in kinds and ("node", "bigint") in kinds for kinds in written) > 1
    written.clear()
    graph.cycles(edges).collect()
    assert sum(("node", "bigint") in kinds and ("label", "bigint") in kinds for kinds in written) > 1


def test_depth_roots_and_reach(edges):
    depth = {r.table_name: r.depth for r in graph.lineage_depth(edges).collect()}
    assert depth["erp"] == 0 and depth["crm"] == 0 and depth["island.one"] == 0
    assert depth["bronze.customer"] == 1 and depth["silver.a"] == 2 and depth["gold.x"] == 3
    roots = {"erp", "crm", "island.one"}
    gold = {tuple(r) for r in graph.gold_root_sources(edges).collect()}
    expected = {(t, r) for r in roots for t in graphmodel.bfs(EDGES, r) if t.startswith("gold.")}
    assert gold == expected
    reach = {r.source: (r.n_bronze, r.n_silver, r.n_gold) for r in graph.source_to_gold_reach(edges).collect()}
    assert reach["erp"] == (2, 3, 2)


def test_components(edges):
    got = {r.table_name: (r.component, r.size) for r in graph.components(edges).collect()}
    assert got == graphmodel.components(EDGES)


def test_a_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "_materialize", lambda df, write=graph._materialize: written.append(1) or write(df))
    chain = spark.range(10_000).selectExpr("id AS Source", "id + 1 AS Target")
    loners = spark.createDataFrame([(-1, -1), (-3, -2)], chain.schema)
    got = graph.components(chain.union(loners)).groupBy("component", "size").count().collect()
    assert sorted(map(tuple, got)) == [(-3, 2, 2), (-1, 1, 1), (0, 10_001, 10_001)]
    assert len(written) < 2 * 20


def test_cycles(edges):
    got = {r.table_name: (r.component, r.size) for r in graph.cycles(edges).collect()}
    assert got == graphmodel.sccs_with_cycle(EDGES)
    assert got["silver.c"] == ("silver.c", 1)


def test_a_long_tail_does_not_send_all_arcs_of_a_cycle_again(spark, monkeypatch):
    written = []
    write = graph._materialize
    monkeypatch.setattr(graph, "_materialize", lambda df: written.append(df.columns) or write(df))
    tail = [(i, i + 1) for i in range(100, 112)]
    pairs = [(i, (i + 1) % 40) for i in range(40)] + [(39, 100), *tail]
    core = graph.cycle_core(spark.createDataFrame(pairs, "Source long, Target long"))
    assert {tuple(r) for r in core.collect()} >= set(pairs[:40])
    assert len(written) <= 3


def test_pagerank(edges):
    got = {r.table_name: r.rank for r in graph.pagerank(edges).collect()}
    exact = graphmodel.pagerank(EDGES)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in exact.items():
        assert abs(got[v] - r) <= 1e-3 * r


def test_layer_checks(edges, spark):
    kinds = {(r.Source, r.Target): r.kind for r in graph.layer_order_violations(edges).collect()}
    assert kinds == {("silver.c", "silver.c"): "self_loop", ("gold.x", "silver.b"): "backward"}
    matrix = {(r.source_layer, r.target_layer): r.n_edges for r in graph.layer_edge_matrix(edges).collect()}
    assert matrix[("other", "bronze")] == 3 and matrix[("other", "gold")] == 1
    mappings = spark.createDataFrame([("bronze.customer",)], "mapping string")
    nodes = {r.table_name: r for r in graph.lineage_nodes(edges, mappings).collect()}
    assert nodes["silver.c"].in_degree == 2 and nodes["silver.c"].out_degree == 2
    assert nodes["bronze.customer"].in_catalog and not nodes["silver.a"].in_catalog
    dangling = {r.Source for r in graph.dangling_references(edges, mappings).collect()}
    assert "bronze.customer" not in dangling and "bronze.orders" in dangling


def test_random_graph_matches_brute_force(spark):
    """A denser made-up graph with many cycles: bitmaps agree with plain BFS."""
    import random

    rng = random.Random(7)
    names = [f"t{i}" for i in range(60)]
    pairs = sorted({(rng.choice(names), rng.choice(names)) for _ in range(150)})
    df = spark.createDataFrame(pairs, "Source string, Target string")
    want = {}
    for v in graphmodel.nodes(pairs):
        dist = graphmodel.bfs(pairs, v)
        want[v] = (len(dist), max(dist.values()) if dist else None)
    got = {r.table_name: (r.n_downstream, r.max_distance) for r in graph.downstream_impact(df).collect()}
    assert got == want
    assert sorted(tuple(r) for r in graph.upstream_closure(df).collect()) == sorted(graphmodel.closure(pairs))
    components = {r.table_name: (r.component, r.size) for r in graph.cycles(df).collect()}
    assert components == graphmodel.sccs_with_cycle(pairs)


def test_more_starts_than_one_row_of_bits_holds(spark):
    """Made-up sources, 33,000 of them, feed one table that feeds another."""
    many = spark.range(33_000).selectExpr("concat('s', id) AS Source", "'bronze.t' AS Target")
    df = many.union(spark.createDataFrame([("bronze.t", "gold.u")], many.schema))
    got = graph.gold_root_sources(df)
    assert got.count() == got.distinct().count() == 33_000
    impact = graph.downstream_impact(df.selectExpr("Target AS Source", "Source AS Target")).orderBy("table_name").limit(2)
    assert [tuple(r) for r in impact.collect()] == [("bronze.t", 33_000, 1), ("gold.u", 33_001, 2)]


def test_closure_never_exchanges_pairs(edges):
    """There can be a thousand times as many pairs as bytes of bits, so names are added where pairs are written out."""
    after_pairs = graph.upstream_closure(edges)._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Exchange" not in after_pairs and "Join" not in after_pairs


def test_gold_root_sources_around_a_hub(spark):
    """A made-up lake with paths through its busiest table, past it and apart from it."""
    rng = random.Random(3)
    names = [f"{layer}.t{i}" for layer in ("silver", "gold") for i in range(40)]
    pairs = {(rng.choice(names), rng.choice(names)) for _ in range(70)} | {(f"s{i}", rng.choice(names)) for i in range(25)}
    pairs |= {(n, "silver.hub") for n in names[:5]} | {("silver.hub", n) for n in names[-5:]} | {("gold.root", "gold.t1")}
    df = spark.createDataFrame(sorted(pairs), "Source string, Target string")
    found = graph.gold_root_sources(df)
    sources = {s for s, _ in pairs} - {t for _, t in pairs}
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (t, s) for s in sources for t in graphmodel.bfs(pairs, s) if t.startswith("gold.")
    )
    after_pairs = found._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Exchange" not in after_pairs and "Join" not in after_pairs


def test_no_edges_give_no_ranks_and_no_cycles(spark):
    none = spark.createDataFrame([], "Source string, Target string")
    assert graph.upstream_closure(none).count() == graph.downstream_impact(none).count() == 0
    assert graph.pagerank(none).count() == 0
    assert graph.cycles(none).count() == 0
