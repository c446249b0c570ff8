"""Layer stage reports and the lake's source-to-target edge list.

Inputs are script frames with ``layer, name, path, sql_text`` (see
:func:`lakemap.sources.tables.lake_scripts`).  Stage reports keep one row per
reference occurrence; the edge list is distinct.  References are extracted
once per script and the script text is dropped before exploding, so the
shuffle behind ``distinct`` carries only short strings, pre-aggregated on the
map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemap.functions import text

EDGE_COLUMNS = ("Source", "Target")


def bronze_stage(scripts: DataFrame) -> DataFrame:
    """Every reference of every bronze script, one row per occurrence (date words kept).

    A script without references keeps one row with null ``tables_from``.
    Columns: BronzePath, BronzeTableName, BronzeQuery, tables_from (lower-cased).
    """
    return layer_report(scripts, "bronze", text.extract_refs("sql_text"))


def layer_stage(scripts: DataFrame, layer: str) -> DataFrame:
    """Distinct lake-layer references of each script of ``layer``, named ``<layer>.<name>``.

    Columns: <Layer>Path, <Layer>TableName, <Layer>Query, tables_from (lower-cased).
    """
    return layer_report(scripts, layer, text.layer_refs(text.extract_refs("sql_text")))


def layer_report(scripts: DataFrame, layer: str, refs: Column) -> DataFrame:
    """One row per script of ``layer`` and element of ``refs`` (``explode_outer``), lower-cased.

    A text is lower-cased before its row is repeated for each reference.
    """
    prefix = layer.capitalize()
    return scripts.where(F.col("layer") == layer).select(
        F.lower("path").alias(f"{prefix}Path"),
        F.lower(F.concat(F.lit(layer + "."), F.col("name"))).alias(f"{prefix}TableName"),
        F.lower("sql_text").alias(f"{prefix}Query"),
        F.explode_outer(F.transform(refs, F.lower)).alias("tables_from"),
    )


def bronze_source_candidates(scripts: DataFrame) -> DataFrame:
    """Each bronze reference occurrence split at '.', with its script path.

    Where scripts have a ``script_id``, repeated listings of a file count once;
    the text is read before they are brought together and never exchanged.
    Columns: path, ref, parts (array<string>, '"' removed).
    """
    ids = [c for c in ("script_id",) if c in scripts.columns]
    reads = scripts.where(F.col("layer") == "bronze").select(*ids, "path", text.extract_refs("sql_text").alias("refs"))
    if ids:
        reads = reads.dropDuplicates(ids)
    return reads.select("path", F.explode("refs").alias("ref")).withColumn("parts", text.split_two_part("ref"))


def bronze_sources(scripts: DataFrame, with_path: bool = False) -> DataFrame:
    """(source database, bronze table) for each two-part bronze reference; repeats kept.

    The script's own name is not used: ``erp.orders`` read by any bronze
    script gives ``(erp, bronze.orders)``.
    """
    return source_pairs(bronze_source_candidates(scripts), with_path)


def source_pairs(candidates: DataFrame, with_path: bool = False) -> DataFrame:
    """The pairs of :func:`bronze_sources`, from :func:`bronze_source_candidates`."""
    cand = candidates.where(F.size("parts") == 2)
    cols = [
        F.lower(F.get("parts", 0)).alias("source"),
        F.lower(F.concat(F.lit("bronze."), F.get("parts", 1))).alias("bronze_table"),
    ]
    if with_path:
        cols.append("path")
    return cand.select(cols)


def bronze_source_rejects(scripts: DataFrame) -> DataFrame:
    """Bronze references that do not split into exactly two parts, with their script path."""
    return source_rejects(bronze_source_candidates(scripts))


def source_rejects(candidates: DataFrame) -> DataFrame:
    """The rejects of :func:`bronze_source_rejects`, from :func:`bronze_source_candidates`."""
    return candidates.where(F.size("parts") != 2).select("path", "ref")


def script_edges(layer: Column, name: Column, refs: Column) -> Column:
    """array<struct<Source, Target>> of the edges one script adds.

    Bronze: a two-part reference ``db.tbl`` gives ``db -> bronze.tbl``.
    Silver and gold: each layer reference ``r`` gives ``r -> <layer>.<name>``.
    """
    parts = F.transform(refs, text.split_two_part)
    bronze = F.transform(
        F.filter(parts, lambda p: F.size(p) == 2),
        lambda p: F.struct(F.get(p, 0).alias("Source"), F.concat(F.lit("bronze."), F.get(p, 1)).alias("Target")),
    )
    target = F.concat(layer, F.lit("."), name)
    upper = F.transform(
        F.filter(refs, lambda r: text.is_layer_ref(r)),
        lambda r: F.struct(r.alias("Source"), target.alias("Target")),
    )
    return F.when(layer == "bronze", bronze).when(layer.isin("silver", "gold"), upper)


def edge_rows(scripts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One lower-cased (Source, Target) row per edge occurrence, plus ``keep`` columns."""
    edges = script_edges(F.col("layer"), F.col("name"), text.extract_refs("sql_text"))
    return scripts.select(*keep, F.explode(edges).alias("e")).select(
        *keep,
        F.lower(F.col("e.Source")).alias("Source"),
        F.lower(F.col("e.Target")).alias("Target"),
    )


def built_tables(scripts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and ``table_name``, lower-cased, for every table that a script builds.

    A silver or gold script builds the table it is named after, even if it reads
    nothing; a bronze script builds the targets of its edges.
    """
    layer, name = F.col("layer"), F.col("name")
    targets = F.transform(script_edges(layer, name, text.extract_refs("sql_text")), lambda e: F.lower(e["Target"]))
    built = F.when(layer == "bronze", F.array_distinct(targets)).when(
        layer.isin("silver", "gold"), F.array(F.lower(F.concat(layer, F.lit("."), name)))
    )
    return scripts.select(*keep, F.explode(built).alias("table_name"))


def table_lineage(scripts: DataFrame) -> DataFrame:
    """The distinct (Source, Target) edges of all layers, in one scan and one shuffle.

    Repeated script rows cannot change a distinct edge set, so no separate
    de-duplication of the input is needed.
    """
    return edge_rows(scripts).distinct()


def merge_edges(*frames: tuple[DataFrame, str, str]) -> DataFrame:
    """Union (frame, upstream column, downstream column) inputs into distinct edges.

    Null upstreams are dropped; both ends are lower-cased before ``distinct``.
    """
    parts = [
        df.select(F.lower(F.col(up)).alias("Source"), F.lower(F.col(down)).alias("Target")).where(
            F.col("Source").isNotNull()
        )
        for df, up, down in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def edges_from_stages(bronze_sources_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Rebuild the edge list from the stored stage tables, without reading scripts."""
    return merge_edges(
        (bronze_sources_df, "source", "bronze_table"),
        (silver_df, "tables_from", "SilverTableName"),
        (gold_df, "tables_from", "GoldTableName"),
    )


def stage_consistency(stage_edges: DataFrame, stored_edges: DataFrame) -> DataFrame:
    """Edges found in only one of two edge lists, as after a partial rerun.

    Columns: Source, Target, in_stages, in_lineage (exactly one is true).
    Both sides are distinct edge lists of short strings, so the full outer
    join shuffles little and nothing is gathered in one task.
    """
    a = stage_edges.select(*EDGE_COLUMNS).distinct().withColumn("in_stages", F.lit(True))
    b = stored_edges.select(*EDGE_COLUMNS).distinct().withColumn("in_lineage", F.lit(True))
    both = a.join(b, list(EDGE_COLUMNS), "full_outer")
    return both.where(F.col("in_stages").isNull() | F.col("in_lineage").isNull()).select(
        *EDGE_COLUMNS,
        F.coalesce("in_stages", F.lit(False)).alias("in_stages"),
        F.coalesce("in_lineage", F.lit(False)).alias("in_lineage"),
    )


# An identifier in lower-cased script text: a letter or '_' then letters, digits, '_' or '$'.
IDENTIFIER = r"[a-z_][a-z0-9_$]*"


def script_words(scripts: DataFrame) -> DataFrame:
    """Distinct (Target, word): identifiers in the cleaned text of the scripts producing Target."""
    target = F.lower(F.concat(F.col("layer"), F.lit("."), F.col("name")))
    words = F.array_distinct(F.regexp_extract_all(text.clean_text("sql_text"), F.lit(IDENTIFIER), 0))
    return scripts.select(target.alias("Target"), F.explode(words).alias("word")).distinct()


def column_candidates(scripts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per silver or gold edge, the source table's columns whose names its target's scripts mention.

    A first cut at column-level lineage with the same text rules as the
    table edges: a column is a candidate when its own name, without those of
    the structs around it, is an identifier of any script producing the edge's
    target.  ``inventory`` has TableMapping, ColumnName and that ``name``.  Bronze edges are left out, since their source is a database,
    not a table.  Both joins are equi-joins on short strings: edges with the
    source table's columns, then with the target's distinct words.
    """
    upper = scripts.where(F.col("layer").isin("silver", "gold"))
    edges = edge_rows(upper).distinct()
    columns = inventory.select(
        F.col("TableMapping").alias("Source"),
        "ColumnName",
        F.lower("name").alias("word"),
    )
    return (
        edges.join(columns, "Source")
        .join(script_words(upper), ["Target", "word"])
        .select("Source", "Target", "ColumnName")
        .distinct()
    )
