"""What the lake's tables are to each other: read together, documented in one place, alike in columns but not in types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemap.functions import text
from lakemap.operators.lineage import built_tables
from lakemap.session import materialize

PAIRS = 1 << 20  # pairs of tables that one task adds up


def read_together(scripts: DataFrame, min_scripts: int = 10) -> DataFrame:
    """Pairs of lake tables that at least ``min_scripts`` scripts both read: table_a, table_b, n_scripts, overlap.

    ``overlap`` is that number over the scripts that read at least one of the
    two.  ``scripts`` has one row per script, with ``script_id`` and
    ``sql_text``.  Tables that too few scripts read can't be in a pair and go
    first.  Scripts that read the same of the others count together, so copies
    of a script don't repeat its pairs, and pairs are added up before they are
    exchanged, with numbers for the tables' names.  Lists are dealt out by the pairs they make, not by their size,
    so a task adds up about ``PAIRS`` of them at most.
    """
    reads = materialize(scripts.select("script_id", F.explode(text.layer_refs(text.extract_refs("sql_text"))).alias("ref")))
    counts = reads.groupBy("ref").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_scripts)
    readers = materialize(counts.select(F.monotonically_increasing_id().alias("id"), "ref", "n"))
    lists = materialize(
        reads.join(readers.select("id", "ref"), "ref")
        .groupBy("script_id")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") > 1)
        .groupBy("ids")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    size = F.size("ids").cast("long")
    n_pairs = lists.agg(F.sum(F.floor(size * (size - 1) / 2))).first()[0] or 0
    firsts = lists.repartition(int(n_pairs // PAIRS) + 1, "ids").select("n", "ids", F.posexplode("ids").alias("at", "a"))
    pairs = (
        firsts.select("n", "a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_scripts"))
        .where(F.col("n_scripts") >= min_scripts)
    )
    return (
        pairs.join(readers.toDF("a", "ref_a", "n_a"), "a")
        .join(readers.toDF("b", "ref_b", "n_b"), "b")
        .select(
            F.least("ref_a", "ref_b").alias("table_a"),
            F.greatest("ref_a", "ref_b").alias("table_b"),
            "n_scripts",
            (F.col("n_scripts") / (F.col("n_a") + F.col("n_b") - F.col("n_scripts"))).alias("overlap"),
        )
    )


def data_dictionary(scripts: DataFrame, edges: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Every lake table with its scripts, sources, consumers and columns, as sorted lists of different values.

    ``tables`` (mapping, has_schema) and ``columns`` (mapping, column) come from
    the catalog, which may list a name several times.  A list is empty where
    nothing is known, but ``columns`` is null for a table without a schema.
    Each fact is a row that names its list; repeats go before the lists are put
    together, so what a busy table costs is the length of its lists.
    """

    def facts(rows: DataFrame, table: str, kind: str, value: str) -> DataFrame:
        return rows.select(F.col(table).alias("table_name"), F.lit(kind).alias("kind"), F.col(value).cast("string").alias("value"))

    known = (
        facts(built_tables(scripts, keep=("path",)), "table_name", "scripts", "path")
        .unionByName(facts(edges, "Target", "sources", "Source"))
        .unionByName(facts(edges, "Source", "consumers", "Target"))
        .unionByName(facts(columns, "mapping", "columns", "column"))
        .unionByName(facts(tables, "mapping", "catalog", "has_schema"))
    )
    in_lake = F.lit(False)
    for layer in text.LAYERS:
        in_lake = in_lake | F.col("table_name").startswith(layer + ".")

    def values(kind: str):
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value"))))

    has_schema = F.max((F.col("kind") == "catalog") & (F.col("value") == "true"))
    return (
        known.where(in_lake)
        .distinct()
        .groupBy("table_name")
        .agg(*[values(kind).alias(kind) for kind in ("scripts", "sources", "consumers", "columns")], has_schema.alias("has_schema"))
        .select("table_name", "scripts", "sources", "consumers", F.when(F.col("has_schema"), F.col("columns")).alias("columns"))
    )


def type_drift(edges: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns whose type differs between a table and one built from it: source_table, target_table, column_name, source_type, target_type.

    ``columns`` has mapping, column_name and type.  A column name that a table
    has more than once is left out for it.  An edge from a source system counts
    as one from the system's table that the bronze table copies.
    """
    single = materialize(
        columns.groupBy("mapping", "column_name").agg(F.count(F.lit(1)).alias("n"), F.min("type").alias("type")).where("n = 1").drop("n")
    )
    copied = F.concat("Source", F.lit("."), F.substring("Target", len("bronze.") + 1, 1 << 30))
    from_system = ~F.col("Source").contains(".") & F.col("Target").startswith("bronze.")
    pairs = edges.select(F.when(from_system, copied).otherwise(F.col("Source")).alias("source_table"), F.col("Target").alias("target_table"))
    return (
        pairs.distinct()
        .join(single.toDF("source_table", "column_name", "source_type"), "source_table")
        .join(single.toDF("target_table", "column_name", "target_type"), ["target_table", "column_name"])
        .where("source_type <> target_type")
        .select("source_table", "target_table", "column_name", "source_type", "target_type")
    )
