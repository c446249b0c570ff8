"""Writers: stored tables, JSON exports and partition-wise upserts.

A stored table is a Parquet folder registered in the session catalog.  Each
replacement writes a new version folder and only then points the table at it,
so readers keep seeing the previous version until the new one is complete, and
a failed write leaves the old table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.session import run_id


# The file beside a table's version folders that names the current one.
POINTER = "_current"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_version(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new version folder of table ``name`` under ``root``; return its path.

    Stage tables repeat a script's text for each of its references.  Zstandard
    finds repeats far apart, so a text costs its size about once.
    """
    path = f"{root.rstrip('/')}/{name}/v_{run_id()}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register ``name`` for the Parquet folder ``path`` (creating or re-pointing it).

    Returns the data of that version, which later replacements do not change.
    """
    quoted = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quoted}")
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
    _set_current(spark, path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace stored table ``name`` with ``df`` and return the stored result."""
    path = write_version(df, root, name, partition_by)
    return point_table(df.sparkSession, name, path)


def replace_tables(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace several tables together: every version is written before any table moves.

    If any write fails, the error propagates and no table changes.
    """
    paths = {name: write_version(df, root, name) for name, df in frames.items()}
    return {name: point_table(spark, name, path) for name, path in paths.items()}


def write_layer_json(scripts: DataFrame, path: str) -> str:
    """Write each layer's script dictionary as JSON, partitioned by layer; return the new version folder.

    Every export has a folder of its own below ``path``, so a layer that is
    gone from the lake is not in it.

    Each line is one script: ``{"<name>": [path, sql_text, ref_1, ...]}``,
    encoded once.  Input columns: layer, name, path, sql_text, refs.
    """
    payload = F.concat(F.array(F.col("path"), F.col("sql_text")), F.coalesce(F.col("refs"), F.array()))
    version = f"{path.rstrip('/')}/v_{run_id()}"
    (
        scripts.select("layer", F.to_json(F.create_map(F.col("name"), payload)).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("layer")
        .text(version)
    )
    return version


def rewrite_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_col: str) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` holds, leaving the others.

    ``rows`` is written to the checkpoint folder first, so the plan no longer
    reads the partitions being replaced; then only those partitions are
    overwritten (dynamic partition overwrite).  Callers keep deleted keys as
    flagged rows, so a rewritten partition is never empty.
    """
    from lakemap.session import materialize

    materialize(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (through Spark's file system layer, any scheme)."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _set_current(spark: SparkSession, path: str) -> None:
    """Make the version folder ``path`` the one that :func:`read_stored` reads."""
    root, version = path.rsplit("/", 1)
    fs, pointer = file_system(spark, f"{root}/{POINTER}")
    out = fs.create(pointer, True)
    out.writeBytes(version)
    out.close()


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The version folder that stored table ``name`` was last switched to, if any."""
    folder = f"{root.rstrip('/')}/{name}"
    fs, pointer = file_system(spark, f"{folder}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    version = stream.readLine()
    stream.close()
    return f"{folder}/{version}"


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of stored table ``name``; fail when it was never written."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"stored table {name!r} was never stored under {root}")
    return spark.read.parquet(path)
