"""What travels along lineage edges: origins, change times and the order of rebuilding.

Every function keeps one row per table, whatever number of paths there are, and
sends values along the edges round by round.  A round only sends what changed
in the one before, so cycles come to rest.  Rounds are written to the shared
checkpoint folder, and their number follows the length of paths, not the number
of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemap.operators.graph import arcs, by_number, cycles, links, nodes
from lakemap.session import materialize

STEPS = 6  # steps along the edges of a graph without cycles that are taken in one written round


def nearest_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """(table_name, distance, origin) of every origin and every table reached from one.

    ``origins`` has the column ``table_name``.  ``distance`` is the fewest edges
    from any origin, 0 for an origin itself; of several at that distance the
    smallest name counts.
    """
    e = materialize(links(edges))
    frontier = materialize(
        origins.select("table_name").distinct().select("table_name", F.lit(0).alias("distance"), F.col("table_name").alias("origin"))
    )
    reached = frontier
    distance = 0
    while not frontier.isEmpty():
        distance += 1
        step = (
            e.join(frontier, e["src"] == frontier["table_name"])
            .groupBy(e["dst"].alias("table_name"))
            .agg(F.lit(distance).alias("distance"), F.min("origin").alias("origin"))
        )
        frontier = materialize(step.join(reached.select("table_name"), "table_name", "left_anti"))
        reached = reached.unionByName(frontier)
    return reached


def latest_upstream(edges: DataFrame, times: DataFrame) -> DataFrame:
    """(table_name, latest): the greatest time of any table from which a path of edges leads to each table.

    ``times`` has ``table_name`` and ``time``, at most one row per table.  A
    table's own time counts only if it lies on a cycle; null means that no
    table upstream has a time.
    """
    e = materialize(arcs(edges))
    own = times.select(F.col("table_name").alias("node"), "time")
    state = materialize(
        nodes(edges)
        .join(own, "node", "left")
        .select("node", F.col("time").alias("sends"), F.lit(None).cast(times.schema["time"].dataType).alias("latest"))
    )
    news = state.where("sends IS NOT NULL")
    while not news.isEmpty():
        offers = e.join(news, e["src"] == news["node"]).groupBy(e["dst"].alias("node")).agg(F.max("sends").alias("offer"))
        # A table passes on the greatest time it has or gets; it has news when that grows.
        grown = F.coalesce(F.col("offer") > F.col("sends"), F.col("offer").isNotNull())
        state = materialize(
            state.join(offers, "node", "left").select(
                "node",
                F.greatest("sends", "offer").alias("sends"),
                F.greatest("latest", "offer").alias("latest"),
                grown.alias("grown"),
            )
        )
        news = state.where("grown").select("node", "sends")
        state = state.drop("grown")
    return state.select(F.col("node").alias("table_name"), "latest")


def rebuild_waves(edges: DataFrame, changed: DataFrame) -> DataFrame:
    """(table_name, wave, changed) of every table to rebuild: the changed ones and all downstream of them.

    ``changed`` has the column ``table_name``.  Tables that feed each other are
    one group.  A group's wave comes after those of all groups to rebuild that
    feed it, so no edge leads to an earlier wave, and the tables of one wave
    can be rebuilt side by side.  All rounds exchange numbers in place of names.
    """
    changed = changed.select("table_name").distinct()
    named = materialize(links(edges))
    numbered, ids = by_number(named, materialize(nodes(edges).unionByName(changed.toDF("node")).distinct()))
    waves = _waves(numbered, ids.join(changed.toDF("start"), "start", "left_semi").select(F.col("id").alias("table_name")))
    return waves.join(ids.toDF("name", "table_name"), "table_name").select(F.col("name").alias("table_name"), "wave", "changed")


def _waves(edges: DataFrame, changed: DataFrame) -> DataFrame:
    """The result of :func:`rebuild_waves` for tables known by number."""
    marked = changed.select("table_name").distinct().withColumn("changed", F.lit(True))
    listed = materialize(nearest_origin(edges, changed).select("table_name").join(marked, "table_name", "left"))
    source, target = (listed.select(F.col("table_name").alias(end)) for end in ("Source", "Target"))
    inner = materialize(edges.join(source, "Source", "left_semi").join(target, "Target", "left_semi"))
    members = materialize(
        listed.join(cycles(inner).select("table_name", "component"), "table_name", "left").select(
            "table_name", F.coalesce("component", "table_name").alias("group"), F.coalesce("changed", F.lit(False)).alias("changed")
        )
    )
    ends = members.select("table_name", "group")
    waiting = materialize(
        inner.join(ends.toDF("Source", "before"), "Source")
        .join(ends.toDF("Target", "after"), "Target")
        .where("before <> after")
        .select("before", "after")
        .distinct()
    )
    placed = materialize(members.select("group", F.lit(1).alias("wave")).distinct())
    while True:
        later = placed
        for _ in range(STEPS):
            sent = waiting.join(later, waiting["before"] == later["group"]).select(F.col("after").alias("group"), F.col("wave") + 1)
            later = later.unionByName(sent.toDF("group", "wave")).groupBy("group").agg(F.max("wave").alias("wave"))
        later = materialize(later)
        done = later.join(placed, ["group", "wave"], "left_anti").isEmpty()
        placed = later
        if done:
            break
    return members.join(placed, "group").select("table_name", "wave", "changed")
