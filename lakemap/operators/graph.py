"""Graph analyses of the lineage edge list (Source -> Target), as iterated DataFrame jobs.

Traversals go breadth-first: each round sends what is new along the arcs by a
join and is written to the shared checkpoint folder, so a lost executor redoes
one round.  The number of rounds follows the graph's depth, never the number
of tables, and cycles come to rest because nothing is sent twice.

Who reaches whom is kept as bitmaps: a table holds one bit for each start that
reaches it, in rows of 32,768 starts, so a round moves bits instead of pairs.
Pairs are only written out where they are the result.  Nothing is collected to
the driver except "anything new?" checks and single numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemap.functions.text import LAYERS, node_layer
from lakemap.session import materialize as _materialize


def arcs(edges: DataFrame) -> DataFrame:
    """Edges as (src, dst), distinct; an edge with a missing end is no arc."""
    return (
        edges.select(F.col("Source").alias("src"), F.col("Target").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def links(edges: DataFrame) -> DataFrame:
    """Edges as (src, dst), for jobs whose result is the same if an edge repeats: they need no exchange to drop repeats."""
    return edges.select(F.col("Source").alias("src"), F.col("Target").alias("dst")).where("src IS NOT NULL AND dst IS NOT NULL")


def nodes(edges: DataFrame) -> DataFrame:
    """Every table that is a Source or a Target (column ``node``)."""
    return (
        edges.select(F.col("Source").alias("node"))
        .unionByName(edges.select(F.col("Target").alias("node")))
        .distinct()
    )


def _numbered(names: DataFrame) -> DataFrame:
    """(start, id): every name of column ``node`` with a number from 1 up, given out part by part."""
    dealt = names.select(F.col("node").alias("start")).distinct().withColumn("part", F.pmod(F.xxhash64("start"), F.lit(1024)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over the 1,024 sizes only
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("start"))
    return dealt.withColumn("place", place).join(offsets, "part").select("start", (F.col("offset") + F.col("place")).alias("id"))


def by_number(e: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The arcs ``e`` between ``names`` as (Source, Target) with a number for each name, and those numbers as (start, id).

    Jobs that send all arcs in every round exchange far less this way.
    """
    ids = _materialize(_numbered(names))
    numbered = e.join(ids.toDF("src", "Source"), "src").join(ids.toDF("dst", "Target"), "dst").select("Source", "Target")
    return _materialize(numbered), ids


def _reached_by(e: DataFrame, ids: DataFrame) -> Iterator[DataFrame]:
    """After each round the state (node, bucket, bits, news, distance): which starts lead to each node so far.

    Round ``k`` knows all starts up to ``k`` arcs away.  ``news`` holds those
    that came in round ``distance``, the last one that brought any, and only
    they are sent on: late rounds send few bits, which compress well.
    """
    first = e.join(ids, e["src"] == ids["start"]).groupBy(
        e["dst"].alias("node"), F.bitmap_bucket_number("id").alias("bucket")
    )
    state = first.agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))
    state = _materialize(state.select("node", "bucket", "bits", F.col("bits").alias("news"), F.lit(1).alias("distance")))
    distance = 1
    while not state.where(F.col("distance") == distance).isEmpty():
        yield state
        sender = state.where(F.col("distance") == distance).select(F.col("node").alias("src"), "bucket", "news")
        came = e.join(sender, "src").groupBy(F.col("dst").alias("node"), "bucket").agg(F.bitmap_or_agg("news").alias("came"))
        distance += 1
        merged = state.drop("news").join(came, ["node", "bucket"], "full_outer").withColumn("round", F.lit(distance))
        state = _materialize(merged.mapInPandas(_take_in, "node string, bucket long, bits binary, news binary, distance int"))


def _take_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the bits that ``came`` to those that a row has; ``news`` is what it did not have."""
    for batch in batches:
        blank = next((bytes(len(b)) for b in (*batch["bits"], *batch["came"]) if b is not None), b"")
        bits, came = (
            np.frombuffer(b"".join(blank if b is None else b for b in batch[c]), np.uint8).reshape(len(batch), -1)
            for c in ("bits", "came")
        )
        news = came & ~bits
        grown = news.any(axis=1)
        yield pd.DataFrame({
            "node": batch["node"],
            "bucket": batch["bucket"],
            "bits": [row.tobytes() for row in bits | came],
            "news": [row.tobytes() if any_new else None for row, any_new in zip(news, grown)],
            "distance": np.where(grown, batch["round"], batch["distance"].fillna(0)).astype(np.int32),
        })


# Starts whose names are written side by side.  A Parquet page has 20,000 rows, so it repeats them often and compresses well.
BLOCK = 2048
# Pairs written by one task, roughly.
PART_PAIRS = 8_000_000


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, starts, distances) for each node, from its rows of bits.

    Rows come block by block.  A row without a node opens a block and brings
    the names of its starts; the rows of one node follow each other.
    """
    names, last, far = None, None, np.zeros(BLOCK, np.int32)
    found: list[tuple[str, pa.Array, np.ndarray]] = []

    def written() -> pa.RecordBatch:
        ends = np.cumsum([0, *(len(d) for _, _, d in found)]).astype(np.int32)
        lists = [pa.concat_arrays([s for _, s, _ in found]), pa.array(np.concatenate([d for _, _, d in found]))]
        columns = [pa.array([node for node, _, _ in found], pa.string()), *(pa.ListArray.from_arrays(ends, x) for x in lists)]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["node", "starts", "distances"])

    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("node", "distance", "bits")))
        for i, (node, distance, bits) in enumerate(rows):
            if node != last and last is not None:
                at = np.flatnonzero(far)
                found.append((last, names.take(pa.array(at)), far[at]))
                far[:] = 0
                if len(found) == 128:
                    yield written()
            if node is None:
                names = batch.column("names")[i].values
            else:
                far[np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").view(bool)] = distance
            last = node
    if last is not None:
        at = np.flatnonzero(far)
        found.append((last, names.take(pa.array(at)), far[at]))
    if found:
        yield written()


def _pairs(history: DataFrame, ids: DataFrame) -> DataFrame:
    """(start, node, distance) for every bit of ``history`` (node, bucket, news, distance).

    There can be far more pairs than bytes of bits, so no pair is exchanged:
    bits and names meet in blocks of starts, and pairs are only written out
    there.  A node's starts come in the order of their numbers, which repeats
    from node to node and so takes little room in a file.
    """
    width = BLOCK // 8
    cut = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(32_768 // BLOCK - 1)),
        lambda i: F.struct(i.alias("nth"), F.substring("news", i * width + 1, F.lit(width)).alias("bits")),
    )).alias("cut")
    n_pairs, blocks = history.agg(F.sum(F.bitmap_count("news"))).first()[0] or 0, -(-ids.count() // BLOCK)
    parts = n_pairs // PART_PAIRS + 1
    slices = -(-parts // max(blocks, 1))
    block = (F.col("bucket") - 1) * (32_768 // BLOCK) + F.col("cut.nth")
    bits = history.select("node", "bucket", "distance", cut).where(F.bitmap_count("cut.bits") > 0).select(
        block.alias("block"), F.pmod(F.hash("node"), F.lit(slices)).alias("slice"), "node", "distance", "cut.bits", F.lit(None).cast("array<string>").alias("names")
    )
    listed = ids.groupBy(F.expr(f"(id - 1) div {BLOCK}").alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "start"))).alias("names"))
    names = listed.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(None).cast("string").alias("node"),
        F.lit(None).cast("int").alias("distance"), F.lit(None).cast("binary").alias("bits"), F.col("names.start").alias("names"),
    )
    return (
        names.unionByName(bits)
        .repartition(parts, "block", "slice")
        .sortWithinPartitions("block", "slice", F.asc_nulls_first("node"))
        .mapInArrow(_named, "node string, starts array<string>, distances array<int>")
        .select("node", "distances", F.posexplode("starts").alias("at", "start"))
        .select("start", "node", F.get("distances", "at").alias("distance"))
    )


def reachable(edges: DataFrame, starts: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """(start, node, distance): ``node`` is reached from ``start`` by >= 1 edges, ``distance`` fewest.

    ``starts`` (column ``node``) limits the start nodes, all by default, and
    ``ends`` the nodes reached.  A node reaches itself only through a cycle, at
    its shortest cycle length.
    """
    e = _materialize(arcs(edges))
    ids = _materialize(_numbered(nodes(edges) if starts is None else starts))
    rounds = [
        state.where(F.col("distance") == distance).select("node", "bucket", "news", "distance")
        for distance, state in enumerate(_reached_by(e, ids), start=1)
    ]
    if not rounds:
        return e.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(0).alias("distance")).limit(0)
    history = rounds[0]
    for more in rounds[1:]:
        history = history.unionByName(more)
    if ends is not None:
        history = history.join(ends, "node", "left_semi")
    return _pairs(history, ids)


def upstream_closure(edges: DataFrame) -> DataFrame:
    """Every (table_name, ancestor, distance) with a directed path ancestor -> table_name."""
    return reachable(edges).select(F.col("node").alias("table_name"), F.col("start").alias("ancestor"), "distance")


def downstream_impact(edges: DataFrame) -> DataFrame:
    """Per node: how many nodes depend on it transitively and the furthest one's distance.

    Bits travel against the arcs, so each node gathers those it leads to; they
    are counted and never written out as pairs.
    """
    e = _materialize(arcs(edges))
    backward = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    state = None
    for state in _reached_by(backward, _materialize(_numbered(nodes(edges)))):
        pass
    names = nodes(edges).select(F.col("node").alias("table_name"))
    if state is None:
        return names.select("table_name", F.lit(0).cast("bigint").alias("n_downstream"), F.lit(None).cast("int").alias("max_distance"))
    found = state.groupBy(F.col("node").alias("table_name")).agg(
        F.sum(F.bitmap_count("bits")).alias("n_downstream"), F.max("distance").alias("max_distance")
    )
    return names.join(found, "table_name", "left").select(
        "table_name", F.coalesce("n_downstream", F.lit(0)).alias("n_downstream"), "max_distance"
    )


def roots(edges: DataFrame) -> DataFrame:
    """Nodes with no incoming edge (a self-loop is incoming)."""
    return nodes(edges).join(edges.select(F.col("Target").alias("node")), "node", "left_anti")


def lineage_depth(edges: DataFrame) -> DataFrame:
    """Per node: fewest edges from any root, 0 for roots, null when no root reaches it."""
    e = _materialize(arcs(edges))
    all_nodes = _materialize(nodes(edges))
    frontier = _materialize(roots(edges).withColumn("depth", F.lit(0)))
    seen = frontier
    depth = 0
    while True:
        step = frontier.join(e, frontier["node"] == e["src"]).select(e["dst"].alias("node")).distinct()
        new = _materialize(step.join(seen, "node", "left_anti").withColumn("depth", F.lit(depth + 1)))
        if new.isEmpty():
            break
        seen = seen.unionByName(new)
        frontier = new
        depth += 1
    return all_nodes.join(seen, "node", "left").select(
        F.col("node").alias("table_name"), F.col("depth").cast("int")
    )


def gold_root_sources(edges: DataFrame) -> DataFrame:
    """(gold_table, root) for each root that reaches a gold table.

    Most roots lead to one hub, a busy table, and through it to every table
    that follows the hub.  Those pairs are all of the ones list with all of the
    other and need no search.  Other paths either end outside of what the hub
    leads to, or start outside of what leads to it, and never enter it.
    """
    e = _materialize(arcs(edges))
    sources = _materialize(roots(edges))
    hub = _hub(e)
    if hub is None:
        return e.select(F.col("dst").alias("gold_table"), F.col("src").alias("root"))
    after, before = _led_to(e, hub), _led_to(_turned(e), hub)
    gold_after = after.where(node_layer("node") == "gold").join(sources, "node", "left_anti")
    besides = e.join(after.toDF("dst"), "dst", "left_anti").select(F.col("src").alias("Source"), F.col("dst").alias("Target"))
    apart = e.join(before.toDF("src"), "src", "left_anti").select(F.col("src").alias("Source"), F.col("dst").alias("Target"))
    gold = nodes(edges).where(node_layer("node") == "gold")
    return (
        _all_with_all(gold_after.toDF("gold_table"), sources.join(before, "node", "left_semi").toDF("root"))
        .unionByName(reachable(besides, sources, gold).select(F.col("node").alias("gold_table"), F.col("start").alias("root")))
        .unionByName(
            reachable(apart, sources.join(before, "node", "left_anti"), gold_after).select(
                F.col("node").alias("gold_table"), F.col("start").alias("root")
            )
        )
    )


def _all_with_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every name of ``left`` with every name of ``right``, each of one column.

    Lists of up to 1,000 names are brought together, and pairs are only written
    out there, so that no pair is exchanged and a file holds few different names.
    """
    (a,), (b,) = left.columns, right.columns
    lists = []
    for names, c in ((left, a), (right, b)):
        numbered = _numbered(names.toDF("node")).groupBy(F.expr("(id - 1) div 1000").alias("list"))
        lists.append(_materialize(numbered.agg(F.collect_list("start").alias(c)).select(c)))
    parts = lists[0].count() * lists[1].count() * 1_000_000 // PART_PAIRS + 1
    both = lists[0].crossJoin(lists[1]).repartition(parts)
    return both.select(a, F.explode(b).alias(b)).select(F.explode(a).alias(a), b)


def source_to_gold_reach(edges: DataFrame) -> DataFrame:
    """Per source system (an undotted node with out-edges): bronze, silver and gold nodes it feeds."""
    systems = edges.select(F.col("Source").alias("node")).where(~F.col("node").contains(".")).distinct()
    pairs = reachable(edges, starts=systems).withColumn("layer", node_layer("node"))
    counts = pairs.groupBy("start").agg(
        *[F.count_if(F.col("layer") == layer).alias(f"n_{layer}") for layer in LAYERS]
    )
    return systems.join(counts, systems["node"] == counts["start"], "left").select(
        F.col("node").alias("source"), *[F.coalesce(f"n_{layer}", F.lit(0)).alias(f"n_{layer}") for layer in LAYERS]
    )


def components(edges: DataFrame) -> DataFrame:
    """Weakly connected components: per node, the smallest node name connected to it and the size.

    In each round every node joins the first of itself and its neighbours, in
    an order drawn anew, and joined nodes become one.  That leaves about half
    of the nodes of even a long chain, so the number of rounds follows the
    logarithm of the size.
    """
    e = arcs(edges).where("src <> dst")
    left = _materialize(e.toDF("u", "v").unionByName(e.toDF("v", "u")).distinct())
    joined = []
    while not left.isEmpty():
        drawn = [F.struct(F.xxhash64(F.lit(len(joined)), c).alias("draw"), F.col(c).alias("node")) for c in ("u", "v")]
        first = left.groupBy("u").agg(F.min(drawn[1]).alias("neighbour"))
        ends = _materialize(first.select("u", F.least("neighbour", drawn[0])["node"].alias("end")))
        joined.append(ends)
        moved = left.join(ends, "u").select("v", F.col("end").alias("a")).join(ends.toDF("v", "b"), "v")
        left = _materialize(moved.where("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct())
    labels = nodes(edges).select("node", F.col("node").alias("label"))
    if joined:
        found = joined.pop()
        while joined:  # where a node went in one round, the later rounds took it further
            found = joined.pop().join(found.toDF("end", "further"), "end", "left").select("u", F.coalesce("further", "end").alias("end"))
        labels = labels.join(found.toDF("node", "end"), "node", "left").select("node", F.coalesce("end", "label").alias("label"))
    labels = _materialize(labels)
    sizes = labels.groupBy("label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("table_name"), "component", "size")


def cycle_core(edges: DataFrame) -> DataFrame:
    """Edges among nodes that can lie on a cycle, without most of the others.

    Nodes without an incoming or an outgoing edge cannot be on a cycle; they
    are trimmed repeatedly, which every cycle survives, until a round takes
    less than a tenth of the edges.  Further rounds would send all edges again
    for the few nodes at the ends of long chains.
    """
    core = _materialize(links(edges))
    size = core.count()
    while True:
        has_in = core.select(F.col("dst").alias("n")).distinct()
        has_out = core.select(F.col("src").alias("n")).distinct()
        alive = has_in.join(has_out, "n")
        kept = _materialize(
            core.join(alive.withColumnRenamed("n", "src"), "src", "left_semi").join(
                alive.withColumnRenamed("n", "dst"), "dst", "left_semi"
            )
        )
        before, size = size, kept.count()
        if size * 10 >= before * 9:
            return kept.select(F.col("src").alias("Source"), F.col("dst").alias("Target"))
        core = kept


def _least_reaching(e: DataFrame, labels: DataFrame, steps: int = 4) -> DataFrame:
    """(node, label): the least label of any node from which arcs ``e`` lead to each node, its own included.

    ``steps`` steps along the arcs are taken in each written round.
    """
    while True:
        new = labels
        for _ in range(steps):
            sent = e.join(new, e["src"] == new["node"]).select(e["dst"].alias("node"), "label")
            new = new.select("node", "label").unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        new = _materialize(new)
        still = new.join(labels, ["node", "label"], "left_anti").isEmpty()
        labels = new
        if still:
            return labels


def cycles(edges: DataFrame) -> DataFrame:
    """Strongly connected components with a cycle: table_name, component (smallest name), size.

    Every node learns the least label of all nodes that reach it, and of all
    that it reaches.  Where both are the same, its component holds that label
    and is found.  Other components lie between nodes of equal pairs of labels,
    so arcs between different pairs go, and the rest is labelled again.  Labels
    are in random order, so that many components of a long chain are found in
    each round.  State is one row per node of the trimmed core, and names only
    come back at the end.
    """
    found = edges.sparkSession.createDataFrame([], "node long, label long")
    named = _materialize(links(edges))
    on_both_ends = named.select(F.col("src").alias("node")).distinct().join(named.select(F.col("dst").alias("node")).distinct(), "node")
    numbered, ids = by_number(named, _materialize(on_both_ends))
    left = cycle_core(numbered)
    loops = _materialize(named.where("src = dst").select(F.col("src").alias("node")).distinct())
    while not left.isEmpty():
        e = links(left)
        own = _materialize(
            e.select(F.explode(F.array("src", "dst")).alias("node"))
            .distinct()
            .withColumn("label", F.xxhash64("node"))  # different for every number
        )
        before = _least_reaching(e, own)
        after = _least_reaching(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), own)
        pairs = _materialize(before.join(after.withColumnRenamed("label", "reached"), "node"))
        found = found.unionByName(pairs.where("label = reached").select("node", "label"))
        open_pairs = pairs.where("label <> reached").select("node", F.struct("label", "reached").alias("pair"))
        rest = (
            e.join(open_pairs.toDF("src", "src_pair"), "src")
            .join(open_pairs.toDF("dst", "dst_pair"), "dst")
            .where("src_pair = dst_pair")
        )
        left = cycle_core(rest.select(F.col("src").alias("Source"), F.col("dst").alias("Target")))
    found = _materialize(found.join(ids, found["node"] == ids["id"]).select(F.col("start").alias("node"), "label"))
    sizes = found.groupBy("label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    alone = F.col("size") == 1
    members = found.join(sizes, "label").select(F.col("node").alias("table_name"), "component", "size")
    return members.where(~alone).unionByName(
        members.where(alone).join(loops.withColumnRenamed("node", "table_name"), "table_name", "left_semi")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, steps: int = 6, max_rounds: int = 200
) -> DataFrame:
    """PageRank with dangling mass spread evenly and teleport (1 - damping) / N.

    The dangling and teleport terms are uniform, so the rank vector is a
    multiple of the solution of ``x = 1/N + damping * P^T x``, and the rank is
    ``x / sum(x)``.  Iterating ``x`` needs no global sum per step.  Tables
    nothing feeds keep ``x = 1/N``, so their outflow is folded into a constant
    once and each step is one join and one aggregation over the other edges.
    ``steps`` iterations are chained per written round; rounds stop when no
    value moved by more than ``tol`` (relative) over a round.
    """
    e = _materialize(arcs(edges))
    numbered, ids = by_number(e, e.select(F.explode(F.array("src", "dst")).alias("node")))
    all_nodes = ids.select(F.col("id").alias("node"))
    n = all_nodes.count()
    if not n:
        return ids.select(F.col("start").alias("table_name"), F.lit(0.0).alias("rank"))
    base = 1.0 / n
    e = arcs(numbered)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weights = e.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
    fed = e.select(F.col("dst").alias("node")).distinct()
    inner = _materialize(weights.join(fed.withColumnRenamed("node", "src"), "src", "left_semi"))
    from_roots = weights.join(fed.withColumnRenamed("node", "src"), "src", "left_anti")
    constant = _materialize(
        fed.join(
            from_roots.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("w") * F.lit(base)).alias("c")),
            "node",
            "left",
        ).select("node", (F.lit(base) + F.coalesce("c", F.lit(0.0))).alias("x"))
    )
    x = constant
    for _ in range(max_rounds):
        nxt = x
        for _ in range(steps):
            flow = inner.join(nxt, inner["src"] == nxt["node"]).select(
                inner["dst"].alias("node"), (F.col("w") * F.col("x")).alias("x")
            )
            nxt = constant.unionByName(flow).groupBy("node").agg(F.sum("x").alias("x"))
        nxt = _materialize(nxt)
        moved = nxt.join(x.withColumnRenamed("x", "old"), "node").where(
            F.abs(F.col("x") - F.col("old")) > F.lit(tol) * F.col("x")
        )
        done = moved.isEmpty()
        x = nxt
        if done:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tol} after {max_rounds * steps} steps")
    roots_x = all_nodes.join(fed, "node", "left_anti").select("node", F.lit(base).alias("x"))
    full = x.unionByName(roots_x)
    total = full.agg(F.sum("x")).first()[0]
    return full.join(ids.toDF("table_name", "node"), "node").select("table_name", (F.col("x") / F.lit(total)).alias("rank"))


def _turned(e: DataFrame) -> DataFrame:
    """The arcs ``e`` in the other direction."""
    return e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _hub(e: DataFrame) -> str | None:
    """The node with the most arcs both in and out, counting the fewer of the two; none without arcs."""
    ends = e.select(F.col("src").alias("node"), F.lit(0).alias("ins"), F.lit(1).alias("outs")).unionByName(
        e.select(F.col("dst").alias("node"), F.lit(1).alias("ins"), F.lit(0).alias("outs"))
    )
    degrees = ends.groupBy("node").agg(F.least(F.sum("ins"), F.sum("outs")).alias("busy"))
    found = degrees.orderBy(F.desc("busy"), "node").first()
    return found and found["node"]


def _led_to(e: DataFrame, start: str) -> DataFrame:
    """``start`` and every node that arcs ``e`` lead to from it (column ``node``)."""
    news = seen = e.sparkSession.createDataFrame([(start,)], "node string")
    while True:
        step = e.join(news, e["src"] == news["node"], "left_semi").select(F.col("dst").alias("node")).distinct()
        news = _materialize(step.join(seen, "node", "left_anti"))
        if news.isEmpty():
            return _materialize(seen)
        seen = seen.unionByName(news)


def _sketched_reach(e: DataFrame, lg_k: int) -> DataFrame:
    """(part, node, est): an HLL estimate of how many nodes the arcs (part, src, dst) lead to, for each part.

    Each node keeps a sketch of what it reaches, first the ends of its own arcs.
    Only sketches that changed in a round are sent on in the next.
    """
    first = e.groupBy("part", F.col("src").alias("node")).agg(F.hll_sketch_agg("dst", lg_k).alias("sketch"))
    state = _materialize(first.select("*", F.hll_sketch_estimate("sketch").alias("est"), F.lit(True).alias("changed")))
    while not state.where("changed").isEmpty():
        news = state.where("changed").select("part", F.col("node").alias("dst"), "sketch")
        sent = e.join(news, ["part", "dst"]).select("part", F.col("src").alias("node"), "sketch", F.lit(None).cast("long").alias("est"))
        merged = (
            state.drop("changed")
            .unionByName(sent)
            .groupBy("part", "node")
            .agg(F.hll_union_agg("sketch").alias("sketch"), F.max("est").alias("before"))
            .withColumn("est", F.hll_sketch_estimate("sketch"))
        )
        state = _materialize(merged.select("part", "node", "sketch", "est", (F.col("est") != F.col("before")).alias("changed")))
    return state.select("part", "node", "est")


def approx_downstream(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per node, an estimate of its transitive dependants, without building the closure.

    Most tables of a lake lead to one hub, a busy table, and so to all that
    follows it.  That set is found and counted once.  Nodes that lead to the hub
    only need an estimate of what they reach besides it, and the others of what
    they reach at all; both are HLL sketches sent along the arcs that are left.
    Nodes with no out-edge have exactly 0.
    """
    e = _materialize(arcs(edges))
    hub = _hub(e)
    if hub is None:
        return nodes(edges).select(F.col("node").alias("table_name"), F.lit(0.0).alias("approx_downstream"))
    after = _led_to(e, hub)
    before = _led_to(_turned(e), hub)
    n_after = after.count()
    on_cycle = not e.where(F.col("dst") == hub).join(after.toDF("src"), "src", "left_semi").isEmpty()
    besides = e.join(after.toDF("dst"), "dst", "left_anti").select(F.lit(True).alias("part"), "src", "dst")
    apart = e.join(before.toDF("src"), "src", "left_anti").select(F.lit(False).alias("part"), "src", "dst")
    found = _sketched_reach(_materialize(besides.unionByName(apart)), lg_k)
    by_hub = F.when(F.col("node") == hub, n_after if on_cycle else n_after - 1).when(F.col("part"), n_after).otherwise(0)
    return (
        nodes(edges)
        .join(before.withColumn("part", F.lit(True)), "node", "left")
        .withColumn("part", F.coalesce("part", F.lit(False)))
        .join(found, ["node", "part"], "left")
        .select(F.col("node").alias("table_name"), (by_hub + F.coalesce("est", F.lit(0))).cast("double").alias("approx_downstream"))
    )


def layer_edge_matrix(edges: DataFrame) -> DataFrame:
    """Distinct edges counted per (source_layer, target_layer); undotted or unknown layers are 'other'."""
    return (
        edges.select(
            F.coalesce(node_layer("Source"), F.lit("other")).alias("source_layer"),
            F.coalesce(node_layer("Target"), F.lit("other")).alias("target_layer"),
        )
        .groupBy("source_layer", "target_layer")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )


def _layer_rank(node):
    layer = node_layer(node)
    rank = F.lit(None).cast("int")
    for i, name in enumerate(LAYERS):
        rank = F.when(layer == name, F.lit(i)).otherwise(rank)
    return rank


def layer_order_violations(edges: DataFrame) -> DataFrame:
    """Self-loops and edges that flow from a later layer back to an earlier one."""
    kind = F.when(F.col("Source") == F.col("Target"), "self_loop").when(
        _layer_rank("Target") < _layer_rank("Source"), "backward"
    )
    return edges.select("Source", "Target", kind.alias("kind")).where(F.col("kind").isNotNull())


def missing_producers(edges: DataFrame) -> DataFrame:
    """Silver and gold tables that are read (a Source) but built by no script (never a Target)."""
    read = edges.where(node_layer("Source").isin("silver", "gold"))
    unbuilt = read.join(edges.select(F.col("Target").alias("Source")), "Source", "left_anti")
    return unbuilt.groupBy(F.col("Source").alias("table_name")).agg(
        F.count_distinct("Target").alias("n_consumers")
    )


def lineage_nodes(edges: DataFrame, mappings: DataFrame) -> DataFrame:
    """Vertex table: table_name, layer, in_degree, out_degree, in_catalog."""
    e = arcs(edges)
    ins = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    known = mappings.select(F.col("mapping").alias("node"), F.lit(True).alias("in_catalog"))
    return (
        nodes(edges)
        .join(ins, "node", "left")
        .join(outs, "node", "left")
        .join(known, "node", "left")
        .select(
            F.col("node").alias("table_name"),
            node_layer("node").alias("layer"),
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        )
    )


def dangling_references(edges: DataFrame, mappings: DataFrame) -> DataFrame:
    """Lake tables read by scripts (a Source with a layer) that the catalog does not hold."""
    read = edges.where(node_layer("Source").isNotNull())
    missing = read.join(mappings.select(F.col("mapping").alias("Source")), "Source", "left_anti")
    return missing.groupBy("Source").agg(F.count_distinct("Target").alias("n_targets"))


def unused_catalog_tables(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Permanent lake-layer catalog tables that no edge builds or reads."""
    lake = tables.where(~F.col("is_temporary") & F.col("database").isin(*LAYERS)).select(
        "database", "table_name", F.concat(F.lower("database"), F.lit("."), F.lower("table_name")).alias("node")
    )
    return lake.join(nodes(edges), "node", "left_anti").select("database", "table_name")


def lineage_with_catalog(edges: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each edge with the inventory's column counts of its source and target tables."""
    counts = inventory.groupBy("TableMapping").agg(F.count(F.lit(1)).alias("n"))
    src = counts.select(F.col("TableMapping").alias("Source"), F.col("n").alias("source_columns"))
    dst = counts.select(F.col("TableMapping").alias("Target"), F.col("n").alias("target_columns"))
    return edges.join(src, "Source", "left").join(dst, "Target", "left").select(
        "Source", "Target", "source_columns", "target_columns"
    )
