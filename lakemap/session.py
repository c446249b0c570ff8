"""Session helpers: a tuned builder, and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every lakemap job expects; all are plain Spark options.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakemap", **conf: str) -> SparkSession:
    """Create (or reuse) a session with lakemap's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.lakemap.output.dir`` or the session's warehouse."""
    root = spark.conf.get("spark.lakemap.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local test session), a folder below the
    output root is used and registered, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def tables_output(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the stored tables that jobs over ``tables_dir`` replace.

    Outputs of different input folders stay apart: the name ends in a hash of
    the whole input path, as folders in different places may be called alike.
    """
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    name = os.path.basename(place.rstrip("/")) or "lake"
    return f"{output_root(spark)}/lakemap/{name}-{hashlib.sha256(place.rstrip('/').encode()).hexdigest()[:12]}"


def run_id() -> str:
    """A fresh id for version folders; ids sort in the order they were made."""
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:6]}"


def write_scratch(df: DataFrame) -> str:
    """Write ``df`` as Parquet to a new folder below the shared checkpoint folder; return it."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/lakemap-{run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Iterative jobs continue from the written copy: the plan restarts from a
    file scan, so neither the lineage nor the optimizer's view of earlier
    rounds grows with the number of rounds, and a lost executor only redoes
    the current round.
    """
    return df.sparkSession.read.parquet(write_scratch(df))
