"""Change feed operators on a small made-up feed, against plain-Python answers."""

from __future__ import annotations

import datetime as dt

import pytest

from lakemap.operators import changes

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# (change_id, layer, path, file_name, op, sql_text, changed_at, landed_at, commit_sha, author)
FEED = [
    (1, "gold", "/p/Gold/k.sql", "k.sql", "upsert", "SELECT * FROM silver.a", ts(0), ts(1), "c1", "ann"),
    (2, "gold", "/p/Gold/k.sql", "k.sql", "upsert", "SELECT * FROM silver.a JOIN silver.b", ts(10), ts(11), None, None),
    (3, "gold", "/p/Gold/k.sql", "k.sql", "upsert", "SELECT * FROM silver.a JOIN silver.b", ts(10), ts(200), None, None),
    (4, "gold", "/p/Gold/k.sql", "k.sql", "upsert", "SELECT * FROM silver.b", ts(20), ts(21), None, None),
    (5, "gold", "/p/Gold/k.sql", "k.sql", "delete", None, ts(30), ts(31), None, None),
    (6, "gold", "/p/Gold/k.sql", "k.sql", "upsert", "SELECT * FROM silver.a", ts(40), ts(41), None, None),
    (7, "silver", "/p/Silver/s.sql", "s.sql", "upsert", "SELECT * FROM bronze.x", ts(5), ts(6000), None, None),
    (8, "silver", "/p/Silver/s.sql", "s.sql", "upsert", "SELECT * FROM bronze.y", ts(1), ts(7), None, None),
    (9, "silver", "/p/Silver/gone.sql", "gone.sql", "upsert", "SELECT * FROM bronze.x", ts(2), ts(3), None, None),
    (10, "silver", "/p/Silver/gone.sql", "gone.sql", "delete", None, ts(3), ts(4), None, None),
]
SCHEMA = (
    "change_id long, layer string, path string, file_name string, op string, sql_text string, "
    "changed_at timestamp, landed_at timestamp, commit_sha string, author string"
)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, SCHEMA)


def test_dedup_keeps_earliest_delivery(feed):
    rows = {r.change_id: r.n_deliveries for r in changes.change_dedup(feed).collect()}
    assert rows[2] == 2 and 3 not in rows and len(rows) == 9


def test_late_and_out_of_order(feed):
    rows = {r.change_id: (r.delay_seconds, r.out_of_order) for r in changes.late_changes(feed).collect()}
    # Change 3 landed after the newer change 4; change 7 landed days late; change 8 is neither.
    assert rows[3] == (190 * 60, True)
    assert rows[7] == ((6000 - 5) * 60, False)
    assert 8 not in rows
    for cid, (_, ooo) in rows.items():
        row = next(f for f in FEED if f[0] == cid)
        brute = any(o[2] == row[2] and o[6] > row[6] and o[7] < row[7] for o in FEED)
        assert ooo == brute


def test_current_scripts_ignore_landing_order(feed, spark):
    got = {r.path: (r.change_id, r.sql_text) for r in changes.current_scripts(feed).collect()}
    assert got == {"/p/Gold/k.sql": (6, "SELECT * FROM silver.a"), "/p/Silver/s.sql": (7, "SELECT * FROM bronze.x")}
    shuffled = spark.createDataFrame(list(reversed(FEED)), SCHEMA).repartition(3)
    merged = changes.merge_latest(
        changes.latest_changes(shuffled.where("change_id % 2 = 0")), changes.latest_changes(shuffled.where("change_id % 2 = 1"))
    )
    again = {r.path: (r.change_id, r.sql_text) for r in merged.where("op = 'upsert'").collect()}
    assert again == got


def test_edge_history_runs(feed):
    rows = {(r.path, r.Source, r.Target, r.valid_from, r.valid_to) for r in changes.edge_history(feed).collect()}
    k = "/p/Gold/k.sql"
    assert (k, "silver.a", "gold.k", ts(0), ts(20)) in rows
    assert (k, "silver.b", "gold.k", ts(10), ts(30)) in rows
    assert (k, "silver.a", "gold.k", ts(40), None) in rows
    assert ("/p/Silver/s.sql", "bronze.y", "silver.s", ts(1), ts(5)) in rows
    assert ("/p/Silver/s.sql", "bronze.x", "silver.s", ts(5), None) in rows
    assert ("/p/Silver/gone.sql", "bronze.x", "silver.gone", ts(2), ts(3)) in rows
    assert len(rows) == 6


def test_edge_lifetimes(spark):
    lives = [(0, end) for end in range(1, 21)] + [(5, 5), (7, None)]
    rows = [("p", "bronze.a", "silver.b", ts(a), None if b is None else ts(b)) for a, b in lives]
    rows.append(("q", "erp", "bronze.a", ts(3), None))
    history = spark.createDataFrame(rows, "path string, Source string, Target string, valid_from timestamp, valid_to timestamp")
    unit = int((ts(1) - ts(0)).total_seconds())
    assert {tuple(r) for r in changes.edge_lifetimes(history).collect()} == {
        ("bronze", "silver", 21, 1, 10 * unit, 19 * unit),
        ("other", "bronze", 0, 1, None, None),
    }


def test_sequence_numbers_across_buckets(spark):
    from pyspark.sql import functions as F

    rows = [("a", i) for i in range(50)] + [("b", i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = changes.sequence_numbers(df, "k", ["v"], (F.col("v") / 7).cast("int"))
    assert all(r.seq == r.v + 1 for r in out.collect())


def test_edge_diff(spark):
    a = spark.createDataFrame([("x", "y"), ("y", "z")], "Source string, Target string")
    b = spark.createDataFrame([("y", "z"), ("z", "w")], "Source string, Target string")
    assert {tuple(r) for r in changes.edge_diff(a, b).collect()} == {("x", "y", "removed"), ("z", "w", "added")}


# The edge set each kept change leaves its path with, in version order per path.
VERSION_EDGES = {
    "/p/Gold/k.sql": [
        (1, {("silver.a", "gold.k")}),
        (2, {("silver.a", "gold.k"), ("silver.b", "gold.k")}),
        (4, {("silver.b", "gold.k")}),
        (5, set()),
        (6, {("silver.a", "gold.k")}),
    ],
    "/p/Silver/s.sql": [(8, {("bronze.y", "silver.s")}), (7, {("bronze.x", "silver.s")})],
    "/p/Silver/gone.sql": [(9, {("bronze.x", "silver.gone")}), (10, set())],
}


def test_edge_events_match_consecutive_diffs(feed):
    want = set()
    for path, versions in VERSION_EDGES.items():
        before = set()
        for cid, after in versions:
            want |= {(cid, path, s, t, "added") for s, t in after - before}
            want |= {(cid, path, s, t, "removed") for s, t in before - after}
            before = after
    got = {(r.change_id, r.path, r.Source, r.Target, r.action) for r in changes.edge_events(feed).collect()}
    assert got == want


def test_change_impact_counts_target_and_downstream(feed, spark):
    from lakemap.operators import graph

    lineage = spark.createDataFrame(
        [("silver.a", "gold.k"), ("gold.k", "gold.z"), ("gold.z", "gold.w"), ("bronze.x", "silver.s")],
        "Source string, Target string",
    )
    rows = changes.change_impact(changes.edge_events(feed), graph.downstream_impact(lineage)).collect()
    affected = {(r.change_id, r.Target): r.n_affected for r in rows}
    assert affected[(1, "gold.k")] == 3
    assert affected[(7, "silver.s")] == 1
    assert affected[(10, "silver.gone")] == 1
    # Five events for k.sql, three for s.sql (change 7 removes one edge and adds one), two for gone.sql.
    assert len(rows) == 10


def test_owner_summary(feed):
    rows = {r.author: r for r in changes.owner_summary(feed).collect()}
    assert set(rows) == {"ann", None}
    ann, anon = rows["ann"], rows[None]
    assert (ann.n_changes, ann.n_paths, ann.layers, ann.edges_added, ann.edges_removed) == (1, 1, ["gold"], 1, 0)
    # The other eight kept changes have no author; change 3 is a redelivery of change 2.
    assert (anon.n_changes, anon.n_paths, anon.layers) == (8, 3, ["gold", "silver"])
    assert (anon.edges_added, anon.edges_removed) == (5, 4)
