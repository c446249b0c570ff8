"""The script change feed: redeliveries, late arrivals, current state and edge history.

The feed is at-least-once and out of event order.  Every operator here is
order-independent: the current text of a path is the change with the
greatest (changed_at, change_id), whatever order changes land in.

One path may receive a large share of all changes.  Nothing groups a whole
path into one task: per-path orderings are computed per (path, hour) bucket
and stitched together with per-bucket counts, whose number per path is bounded
by the feed's time span rather than its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemap.functions import text
from lakemap.operators.lineage import script_edges

# Columns that identify one change; redeliveries differ only in change_id and landed_at.
CHANGE_IDENTITY = ("layer", "path", "file_name", "op", "sql_text", "changed_at", "commit_sha", "author")
CURRENT_COLUMNS = ("path", "layer", "file_name", "sql_text", "changed_at", "change_id")


def _identity_key() -> list[Column]:
    """Grouping columns for one change; the text enters as its digest (nulls group together)."""
    return [F.sha2(F.col(c), 256).alias(c) if c == "sql_text" else F.col(c) for c in CHANGE_IDENTITY]


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change: the earliest delivery (then smallest change_id) stands for it.

    All change columns are kept, plus ``n_deliveries``.
    """
    others = [c for c in changes.columns if c not in CHANGE_IDENTITY]
    keep = F.min_by(
        F.struct(*[F.col(c) for c in changes.columns]), F.struct(F.col("landed_at"), F.col("change_id"))
    )
    grouped = changes.groupBy(*_identity_key()).agg(keep.alias("row"), F.count(F.lit(1)).alias("n_deliveries"))
    return grouped.select(*[F.col(f"row.{c}").alias(c) for c in changes.columns], "n_deliveries").select(
        *CHANGE_IDENTITY, *others, "n_deliveries"
    )


def change_dedup(changes: DataFrame) -> DataFrame:
    """Kept change_id, path, changed_at, landed_at and number of deliveries per change."""
    return dedup_changes(changes).select("change_id", "path", "changed_at", "landed_at", "n_deliveries")


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def late_changes(changes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Changes that landed over ``max_delay_seconds`` late or after a newer change of their path.

    ``out_of_order`` asks whether a change of the same path with a greater
    changed_at landed earlier: a suffix minimum of landed_at in changed_at
    order, taken inside each (path, hour) bucket and across later buckets.
    """
    df = changes.select(
        "change_id",
        "path",
        "changed_at",
        "landed_at",
        F.date_trunc("hour", "changed_at").alias("bucket"),
        _micros("changed_at").alias("c_us"),
    )
    later_in_bucket = Window.partitionBy("path", "bucket").orderBy("c_us").rangeBetween(1, Window.unboundedFollowing)
    df = df.withColumn("min_later_here", F.min("landed_at").over(later_in_bucket))
    buckets = df.groupBy("path", "bucket").agg(F.min("landed_at").alias("bucket_min"))
    later_buckets = (
        Window.partitionBy("path").orderBy(F.unix_micros("bucket")).rangeBetween(1, Window.unboundedFollowing)
    )
    buckets = buckets.withColumn("min_later_buckets", F.min("bucket_min").over(later_buckets)).drop("bucket_min")
    joined = df.join(buckets, ["path", "bucket"])
    first_later = F.least("min_later_here", "min_later_buckets")
    delay = F.floor((_micros("landed_at") - _micros("changed_at")) / F.lit(1_000_000)).cast("bigint")
    out = joined.select(
        "change_id",
        "path",
        delay.alias("delay_seconds"),
        F.coalesce(first_later < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
    )
    return out.where((F.col("delay_seconds") > max_delay_seconds) | F.col("out_of_order"))


def path_churn_topk(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` paths with the most distinct changes (ties by path), ranked."""
    counts = dedup_changes(changes).groupBy("path").agg(F.count(F.lit(1)).alias("n_changes"))
    top = counts.orderBy(F.desc("n_changes"), F.asc("path")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_changes"), F.asc("path"))).alias("rank"), "path", "n_changes"
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per path, its last change (greatest changed_at, then change_id), deletes included.

    Columns: path, layer, file_name, sql_text, changed_at, change_id, op.
    Combined map-side, so a path with a huge share of changes costs one
    partial row per task.
    """
    last = F.max_by(
        F.struct(*[F.col(c) for c in (*CURRENT_COLUMNS, "op")]), F.struct(F.col("changed_at"), F.col("change_id"))
    )
    return changes.groupBy("path").agg(last.alias("c")).select(*[F.col(f"c.{c}").alias(c) for c in (*CURRENT_COLUMNS, "op")])


def current_scripts(changes: DataFrame) -> DataFrame:
    """The current script table: the last change of each path whose last change is an upsert."""
    return latest_changes(changes).where(F.col("op") == "upsert").select(*CURRENT_COLUMNS)


def state_at(changes: DataFrame, at: str) -> DataFrame:
    """The current script table as of time ``at`` (changes with changed_at <= at)."""
    return current_scripts(changes.where(F.col("changed_at") <= F.to_timestamp(F.lit(at))))


def scripts_of_state(current: DataFrame) -> DataFrame:
    """Current rows that the lineage reads (``*.sql``), with ``name``."""
    return current.where(text.is_script_file("file_name")).withColumn("name", text.script_name("file_name"))


def sequence_numbers(df: DataFrame, key: str, order: list[str], bucket: Column) -> DataFrame:
    """Add ``seq``: 1, 2, ... per ``key`` in ``order`` without putting a whole key in one task.

    Rows are numbered inside each (key, bucket); each bucket's offset is the
    number of rows in the key's earlier buckets.  ``bucket`` must rise with
    ``order``.
    """
    df = df.withColumn("_bucket", bucket)
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    counts = df.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        df.withColumn("_local", local)
        .join(offsets, [key, "_bucket"])
        .withColumn("seq", F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )


def edge_runs(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Maximal runs of consecutive versions of a path that yield an edge.

    Returns (runs, versions): runs has path, Source, Target, first_seq and
    last_seq; versions has path, seq, change_id and changed_at, one row per
    de-duplicated change.  Runs are found with anti-joins against the
    neighbouring version, so no group of versions is gathered in one place.
    """
    versions = sequence_numbers(
        dedup_changes(changes).select("path", "layer", "file_name", "op", "sql_text", "changed_at", "change_id"),
        "path",
        ["changed_at", "change_id"],
        F.date_trunc("hour", "changed_at"),
    )
    readable = versions.where((F.col("op") == "upsert") & text.is_script_file("file_name")).withColumn(
        "name", text.script_name("file_name")
    )
    edges = (
        readable.select(
            "path", "seq", F.explode(script_edges(F.col("layer"), F.col("name"), text.extract_refs("sql_text"))).alias("e")
        )
        .select("path", "seq", F.lower("e.Source").alias("Source"), F.lower("e.Target").alias("Target"))
        .distinct()
    )
    key = ["path", "Source", "Target"]
    shifted_prev = edges.select(*key, (F.col("seq") + 1).alias("seq"))
    shifted_next = edges.select(*key, (F.col("seq") - 1).alias("seq"))
    starts = edges.join(shifted_prev, [*key, "seq"], "left_anti")
    ends = edges.join(shifted_next, [*key, "seq"], "left_anti")
    # Starts and ends alternate per edge, so the k-th start closes at the k-th end.
    run = Window.partitionBy(*key).orderBy("seq")
    starts = starts.select(*key, F.col("seq").alias("first_seq"), F.row_number().over(run).alias("k"))
    ends = ends.select(*key, F.col("seq").alias("last_seq"), F.row_number().over(run).alias("k"))
    runs = starts.join(ends, [*key, "k"]).drop("k")
    return runs, versions.select("path", "seq", "change_id", "changed_at")


def edge_history(changes: DataFrame) -> DataFrame:
    """Per path and edge, each maximal run of consecutive versions that yield the edge.

    valid_from is the run's first version time, valid_to the time of the
    version after the run (null while the run reaches the latest version).
    """
    runs, times = edge_runs(changes)
    first_time = times.select("path", F.col("seq").alias("first_seq"), F.col("changed_at").alias("valid_from"))
    next_time = times.select("path", (F.col("seq") - 1).alias("last_seq"), F.col("changed_at").alias("valid_to"))
    return (
        runs.join(first_time, ["path", "first_seq"])
        .join(next_time, ["path", "last_seq"], "left")
        .select("path", "Source", "Target", "valid_from", "valid_to")
    )


def edge_lifetimes(history: DataFrame) -> DataFrame:
    """Per pair of layers: how many edges ended, how many are open, and how long the ended ones lived.

    ``history`` has the columns of :func:`edge_history`.  Lifetimes are whole
    seconds; the quantiles are exact and null where no edge ended.  Each task
    sends one count per distinct lifetime, however many edges share it.
    """
    lived = F.expr("(unix_micros(valid_to) - unix_micros(valid_from)) div 1000000")
    return (
        history.select(
            F.coalesce(text.node_layer("Source"), F.lit("other")).alias("source_layer"),
            F.coalesce(text.node_layer("Target"), F.lit("other")).alias("target_layer"),
            lived.alias("seconds"),
        )
        .groupBy("source_layer", "target_layer")
        .agg(
            F.count("seconds").alias("n_ended"),
            F.count_if(F.col("seconds").isNull()).alias("n_open"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("median_seconds"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("p95_seconds"),
        )
    )


def edge_events(changes: DataFrame) -> DataFrame:
    """Per change: the edges it added to or removed from its script file's lineage.

    An edge is added by the first version of each run that yields it and
    removed by the version right after the run.  Columns: change_id, path,
    changed_at, Source, Target, action ('added' or 'removed').
    """
    runs, versions = edge_runs(changes)
    key = ["path", "Source", "Target"]
    added = runs.select(*key, F.col("first_seq").alias("seq"), F.lit("added").alias("action"))
    removed = runs.select(*key, (F.col("last_seq") + 1).alias("seq"), F.lit("removed").alias("action"))
    return (
        added.unionByName(removed)
        .join(versions, ["path", "seq"])
        .select("change_id", "path", "changed_at", "Source", "Target", "action")
    )


def change_impact(events: DataFrame, impact: DataFrame) -> DataFrame:
    """Edge events with the number of tables each one affects in a lineage.

    ``impact`` is a per-table downstream count (table_name, n_downstream); an
    edge affects its target and every table downstream of it, so
    ``n_affected`` is one plus the target's count (a target outside the
    lineage affects itself alone).
    """
    counts = impact.select(F.col("table_name").alias("Target"), "n_downstream")
    return events.join(counts, "Target", "left").select(
        "change_id",
        "path",
        "changed_at",
        "Source",
        "Target",
        "action",
        (F.coalesce(F.col("n_downstream"), F.lit(0)) + 1).cast("bigint").alias("n_affected"),
    )


def owner_summary(changes: DataFrame) -> DataFrame:
    """Per author: changes, distinct paths, layers touched, and edges added and removed.

    Changes are counted once however often they were delivered; a missing
    author is its own group.  Every count is a partial aggregation before the
    shuffle, so a prolific author costs one row per task, not one task.
    """
    kept = dedup_changes(changes)
    per_author = kept.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("path").alias("n_paths"),
        F.array_sort(F.collect_set("layer")).alias("layers"),
    )
    authors = kept.select("change_id", "author")
    events = edge_events(changes).join(authors, "change_id").groupBy("author").agg(
        F.sum(F.when(F.col("action") == "added", 1).otherwise(0)).alias("edges_added"),
        F.sum(F.when(F.col("action") == "removed", 1).otherwise(0)).alias("edges_removed"),
    )
    return per_author.join(events, per_author["author"].eqNullSafe(events["author"]), "left").select(
        per_author["author"],
        "n_changes",
        "n_paths",
        "layers",
        F.coalesce("edges_added", F.lit(0)).cast("bigint").alias("edges_added"),
        F.coalesce("edges_removed", F.lit(0)).cast("bigint").alias("edges_removed"),
    )


def edge_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Edges in exactly one of two edge lists: change 'added' (only after) or 'removed'."""
    a = before.select("Source", "Target", F.lit(True).alias("in_before"))
    b = after.select("Source", "Target", F.lit(True).alias("in_after"))
    both = a.join(b, ["Source", "Target"], "full_outer")
    change = F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed")
    return both.select("Source", "Target", change.alias("change")).where(F.col("change").isNotNull())


def bucket_of(path: Column | str, n_buckets: int = 64) -> Column:
    """Storage bucket of a path for partition-wise merges."""
    col = F.col(path) if isinstance(path, str) else path
    return F.pmod(F.xxhash64(col), F.lit(n_buckets)).cast("int")


def merge_latest(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Combine stored latest-change rows with new ones, keeping the greatest (changed_at, change_id).

    Order-independent and idempotent: merging the same rows again, or in any
    order, gives the same table.
    """
    rows = updates if existing is None else existing.unionByName(updates.select(*existing.columns))
    cols = [c for c in rows.columns if c != "path"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("changed_at"), F.col("change_id")))
    return rows.groupBy("path").agg(last.alias("c")).select("path", *[F.col(f"c.{c}").alias(c) for c in cols])
