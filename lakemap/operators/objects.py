"""Checks over stored objects before they are read as scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemap.sources.files import LAYER_FOLDERS

BOM = bytearray(b"\xef\xbb\xbf")
CRLF = bytearray(b"\r\n")


def encoding_report(objects: DataFrame) -> DataFrame:
    """Per object: empty, starts with a UTF-8 BOM, well-formed UTF-8, holds CRLF line ends."""
    content = F.col("content")
    return objects.select(
        "container",
        "blob_name",
        (F.length(content) == 0).alias("is_empty"),
        F.startswith(content, F.lit(BOM)).alias("has_bom"),
        F.is_valid_utf8(content.cast("string")).alias("valid_utf8"),
        F.contains(content, F.lit(CRLF)).alias("has_crlf"),
    )


def file_triage(objects: DataFrame, prefix: str = "ddl/", layer_folders: dict[str, str] = LAYER_FOLDERS) -> DataFrame:
    """Classify objects under ``prefix``: script, not_sql, nested or other; flag hidden and empty."""
    parts = F.split("blob_name", "/")
    n = F.size(parts)
    layer_folder = F.get(parts, 2).isin(*layer_folders)
    last = F.element_at(parts, -1)
    kind = (
        F.when((n == 4) & layer_folder & last.endswith(".sql"), "script")
        .when((n == 4) & layer_folder, "not_sql")
        .when((n > 4) & layer_folder, "nested")
        .otherwise("other")
    )
    return objects.where(F.col("blob_name").startswith(prefix)).select(
        "container",
        "blob_name",
        kind.alias("kind"),
        (last.startswith("_") | last.startswith(".")).alias("hidden"),
        (F.col("size") == 0).alias("empty"),
    )


def prefix_inventory(objects: DataFrame) -> DataFrame:
    """Objects, bytes and SQL files per container and top-level folder."""
    return (
        objects.select(
            "container",
            F.substring_index("blob_name", "/", 1).alias("top_folder"),
            "size",
            F.col("blob_name").endswith(".sql").alias("is_sql"),
        )
        .groupBy("container", "top_folder")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.sum("size").alias("total_bytes"),
            F.count_if("is_sql").alias("n_sql"),
        )
    )
