"""Streaming ingestion of script objects from a store container."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.sources import files


def blob_stream_ingest(
    spark: SparkSession, container_root: str, table: str, checkpoint: str, prefix: str = "ddl/"
) -> DataFrame:
    """Append each new script object under ``container_root`` to the script table at ``table``.

    Objects named ``<prefix><project>/<Layer>/<file>.sql`` become rows (path,
    layer, name, sql_text).  Each micro-batch is written to its own
    ``epoch=<id>`` partition with overwrite, so a replayed micro-batch
    replaces its own earlier attempt and every object lands exactly once.
    An object that is rewritten in the store is appended again, and readers
    take its last version.  Runs until no new object is waiting, then returns
    the table.
    """
    objects = files.stream_tree(spark, container_root, log=f"{checkpoint.rstrip('/')}/taken").where(F.col("name").startswith(prefix))
    scripts = files.layer_scripts(objects, folder_parts=2).select("path", "layer", "name", "sql_text")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(table)
        )

    query = (
        scripts.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = F.max_by(F.struct("layer", "name", "sql_text"), "epoch").alias("last")
    return spark.read.parquet(table).groupBy("path").agg(last).select("path", "last.*")
