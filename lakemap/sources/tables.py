"""Reading the lake's input tables and shaping the script table the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemap.functions import text

# Bytes of script text in one part of a report that repeats texts.  A Parquet dictionary takes 1 MB.
PART_TEXT_BYTES = 700_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_scripts(scripts: DataFrame, key: str = "script_id") -> DataFrame:
    """One row per listed file: repeated listings carry the same ``script_id``.

    Callers project first, so only the columns they need cross the shuffle.
    """
    return scripts.dropDuplicates([key])


def scripts_by_size(scripts: DataFrame, key: str = "script_id") -> DataFrame:
    """What :func:`distinct_scripts` gives, in parts of about ``PART_TEXT_BYTES`` of text, longest texts first.

    For reports that repeat a script's text for each of its references.  A
    Parquet file keeps each text once while its dictionary has room, and long
    texts need that most: compression finds the repeats of short ones.  Small
    parts also share out the work of writing the repeated texts.
    """
    size = scripts.agg(F.sum(F.octet_length("sql_text"))).first()[0] or 0
    dealt = scripts.repartition(size // PART_TEXT_BYTES + 1, key)
    return distinct_scripts(dealt, key).sortWithinPartitions(F.octet_length("sql_text").desc())


def lake_scripts(scripts: DataFrame, layers: tuple[str, ...] | None = None) -> DataFrame:
    """Files the lineage reads (names ending in '.sql'), with ``name`` added.

    ``layers`` restricts the layers; the filters reach the Parquet scan.
    Repeated listings are not removed here (see :func:`distinct_scripts`).
    """
    df = scripts.where(text.is_script_file("file_name"))
    if layers is not None:
        df = df.where(F.col("layer").isin(*layers))
    return df.withColumn("name", text.script_name("file_name"))


def with_refs(scripts: DataFrame, column: str = "refs") -> DataFrame:
    """Add the extracted reference list of ``sql_text``."""
    return scripts.withColumn(column, text.extract_refs("sql_text"))
