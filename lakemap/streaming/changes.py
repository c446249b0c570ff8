"""Streaming jobs over the script change feed.

Each job reads the feed folder as a file stream, applies every micro-batch
with ``foreachBatch`` to partitioned Parquet stores, and records progress in
its checkpoint folder.  Batch application is idempotent and independent of
landing order, so a restart that replays a micro-batch, or a late change,
leaves the stores as if each change had been applied once in event order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemap.functions import text
from lakemap.operators import changes
from lakemap.operators.lineage import script_edges
from lakemap.plans.changes import merge_current, read_current
from lakemap.session import materialize
from lakemap.sources.sinks import rewrite_partitions, table_exists

# Redeliveries and late changes arrive up to ten days after the change; one hour of margin.
ALLOWED_LATENESS = "10 days 1 hour"


def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed folder as a stream of Parquet files, oldest file first."""
    schema = spark.read.parquet(feed_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _run(stream: DataFrame, apply, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_scripts_stream(
    spark: SparkSession, feed_dir: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert each micro-batch's last change per path into the ``current_scripts`` store.

    Runs until the feed is drained, then returns the store's live rows.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_current(batch.sparkSession, store, changes.latest_changes(batch))

    _run(read_feed(spark, feed_dir, files_per_batch), apply, checkpoint)
    return read_current(spark, store)


def _edges_of(current: DataFrame) -> DataFrame:
    """(path, Source, Target) of the lake scripts among current rows."""
    live = current.where((F.col("op") == "upsert") & text.is_script_file("file_name")).withColumn(
        "name", text.script_name("file_name")
    )
    return (
        live.select("path", F.explode(script_edges(F.col("layer"), F.col("name"), text.extract_refs("sql_text"))).alias("e"))
        .select("path", F.lower("e.Source").alias("Source"), F.lower("e.Target").alias("Target"))
        .distinct()
    )


def _edge_bucket() -> F.Column:
    return changes.bucket_of(F.concat_ws("\u0000", "Source", "Target"))


def apply_lineage_batch(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Apply one batch of changes to the incremental lineage stores below ``root``.

    Stores: ``current_scripts`` (by path bucket), ``path_edges`` (which path
    yields which edge, by edge bucket) and ``dl_table_lineage`` (whether any path yields
    an edge, by edge bucket).  Only buckets the batch touches are rewritten.
    The current-script store is written last, so a failed batch re-runs
    against the old state and converges to the same result.
    """
    cur_store, pe_store, edge_store = f"{root}/current_scripts", f"{root}/path_edges", f"{root}/dl_table_lineage"
    latest = materialize(changes.latest_changes(batch))
    paths = latest.select("path")
    cols = [*changes.CURRENT_COLUMNS, "op"]
    if table_exists(spark, cur_store):
        touched = latest.select(changes.bucket_of("path").alias("bucket")).distinct()
        before = (
            spark.read.parquet(cur_store).join(touched, "bucket", "left_semi").join(paths, "path", "left_semi").select(*cols)
        )
    else:
        before = latest.limit(0).select(*cols)
    after = changes.merge_latest(before, latest.select(*cols))
    old_pe, new_pe = _edges_of(before), _edges_of(after)
    key = ["Source", "Target", "path"]
    changed = (
        old_pe.withColumn("live", F.lit(False))
        .unionByName(new_pe.withColumn("live", F.lit(True)))
        .groupBy(*key)
        .agg(F.max("live").alias("live"))
        .withColumn("bucket", _edge_bucket())
    )
    changed = materialize(changed)
    if changed.isEmpty():
        merge_current(spark, cur_store, latest)
        return
    touched_e = changed.select("bucket").distinct()
    if table_exists(spark, pe_store):
        kept = spark.read.parquet(pe_store).join(touched_e, "bucket", "left_semi").join(changed.select(*key), key, "left_anti")
        pe_rows = materialize(kept.unionByName(changed.select(*kept.columns)))
    else:
        pe_rows = changed
    rewrite_partitions(spark, pe_store, pe_rows, "bucket")
    edge_keys = changed.select("Source", "Target", "bucket").distinct()
    present = pe_rows.where("live").select("Source", "Target").distinct().withColumn("present", F.lit(True))
    recomputed = edge_keys.join(present, ["Source", "Target"], "left").select(
        "Source", "Target", F.coalesce("present", F.lit(False)).alias("present"), "bucket"
    )
    if table_exists(spark, edge_store):
        other = (
            spark.read.parquet(edge_store)
            .join(touched_e, "bucket", "left_semi")
            .join(edge_keys.select("Source", "Target"), ["Source", "Target"], "left_anti")
        )
        edge_rows = other.unionByName(recomputed.select(*other.columns))
    else:
        edge_rows = recomputed
    rewrite_partitions(spark, edge_store, edge_rows, "bucket")
    merge_current(spark, cur_store, latest)


def read_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The current edge list kept by the incremental lineage stream."""
    return spark.read.parquet(f"{root}/dl_table_lineage").where("present").select("Source", "Target")


def incremental_lineage_stream(
    spark: SparkSession, feed_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the lake's edge list current from the change feed; returns the edges after draining it."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_lineage_batch(batch.sparkSession, root, batch)

    _run(read_feed(spark, feed_dir, files_per_batch), apply, checkpoint)
    return read_lineage(spark, root)


def hourly_counts(stream: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Per (hour, layer, path): distinct changes and deletes, redeliveries dropped.

    The watermark bounds both the de-duplication state and the window state;
    changes later than ``lateness`` behind the newest change seen are dropped.
    """
    keyed = stream.withColumn("text_digest", F.sha2("sql_text", 256))
    identity = [c if c != "sql_text" else "text_digest" for c in changes.CHANGE_IDENTITY]
    unique = keyed.withWatermark("changed_at", lateness).dropDuplicates(identity)
    return unique.groupBy(F.window("changed_at", "1 hour"), "layer", "path").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_if(F.col("op") == "delete").alias("n_deletes")
    )


def change_activity_hourly(
    spark: SparkSession, feed_dir: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Count changes per hour and layer from the feed stream; late rows update their hour.

    Each micro-batch's updated (hour, layer, path) counts replace the stored
    ones in the day partitions they touch; the result sums the store per
    (hour, layer).
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark_ = batch.sparkSession
        rows = materialize(
            batch.select(
                F.col("window.start").alias("window_start"),
                "layer",
                "path",
                "n_changes",
                "n_deletes",
                F.to_date(F.col("window.start")).alias("day"),
            )
        )
        if rows.isEmpty():
            return
        if table_exists(spark_, store):
            key = ["window_start", "layer", "path"]
            days = rows.select("day").distinct()
            kept = spark_.read.parquet(store).join(days, "day", "left_semi").join(rows.select(*key), key, "left_anti")
            rows = kept.unionByName(rows.select(*kept.columns))
        rewrite_partitions(spark_, store, rows, "day")

    _run(hourly_counts(read_feed(spark, feed_dir, files_per_batch)), apply, checkpoint, "update")
    return read_hourly(spark, store)


def read_hourly(spark: SparkSession, store: str) -> DataFrame:
    """Changes, distinct paths and deletes per (hour, layer) from the hourly store."""
    return (
        spark.read.parquet(store)
        .groupBy("window_start", "layer")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            F.count(F.lit(1)).alias("n_paths"),
            F.sum("n_deletes").alias("n_deletes"),
        )
    )
