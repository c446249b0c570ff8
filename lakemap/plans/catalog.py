"""Catalog jobs: the table listing, flattened schemas and the column inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemap.operators import catalog
from lakemap.session import tables_output
from lakemap.sources.sinks import replace_table
from lakemap.sources.tables import read_table


def catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_tables")


def scanned_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permanent tables of the kept databases, with their schema JSON."""
    return catalog.catalog_scan(catalog_tables(spark, tables_dir), read_table(spark, tables_dir, "namespaces"))


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the kept databases' permanent tables with their schemas."""
    return scanned_catalog(spark, tables_dir)


def flatten_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted leaf column paths of every catalog table, with order and depth."""
    leaves = catalog.flatten_schemas(catalog_tables(spark, tables_dir))
    return leaves.select("database", "table_name", "pos", "column_path", "depth")


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lower-cased column inventory (not stored)."""
    return catalog.column_inventory(scanned_catalog(spark, tables_dir))


def column_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the column inventory as ``all_columns`` and unreadable schemas as
    ``unreadable_schemas``; return the inventory."""
    root = tables_output(spark, tables_dir)
    replace_table(catalog.schema_problems(scanned_catalog(spark, tables_dir)), root, "unreadable_schemas")
    return replace_table(inventory(spark, tables_dir), root, "all_columns")


def catalog_table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width and nesting depth of every catalog table's schema."""
    return catalog.table_stats(catalog_tables(spark, tables_dir))


def typed_column_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf columns of the kept tables with data type and nullability."""
    return catalog.typed_columns(scanned_catalog(spark, tables_dir))


def shared_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names that recur across tables of the kept databases."""
    return catalog.shared_column_names(scanned_catalog(spark, tables_dir))
