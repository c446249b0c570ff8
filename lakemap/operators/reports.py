"""Per-script reports: reference statistics, name collisions, copies and problems.

Inputs are script frames with ``script_id, layer, file_name, name, path,
sql_text``.  Repeated listings of one file share ``script_id``; operators that
count occurrences de-duplicate on it after projecting, so the shuffle carries
the small derived columns rather than the script text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemap.functions import text


def unique_scripts(scripts: DataFrame) -> DataFrame:
    """One script per (layer, name): the greatest path wins; ``n_candidates`` counts paths.

    A hot name forms one large group per layer; ``max`` and the count are
    combined map-side first, so no task sees the whole group.
    """
    paths = scripts.select("layer", "name", "path").distinct()
    return paths.groupBy("layer", "name").agg(
        F.max("path").alias("path"), F.count(F.lit(1)).alias("n_candidates")
    )


def dictionary_scripts(scripts: DataFrame) -> DataFrame:
    """The kept script of each (layer, name) with its text and ``script_refs`` list.

    Columns: layer, name, path, sql_text, refs.
    """
    kept = scripts.groupBy("layer", "name").agg(
        F.max_by(F.struct("path", "sql_text"), F.col("path")).alias("s")
    )
    with_refs = kept.select(
        "layer",
        "name",
        F.col("s.path").alias("path"),
        F.col("s.sql_text").alias("sql_text"),
        text.extract_refs(F.col("s.sql_text")).alias("all_refs"),
    )
    return with_refs.select("layer", "name", "path", "sql_text", text.script_refs("layer", "all_refs").alias("refs"))


def scan_audit(scripts: DataFrame) -> DataFrame:
    """Per layer: counts of scripts with a name, a path and a text, and whether they agree."""
    flags = scripts.select(
        "layer",
        "script_id",
        F.col("name").isNotNull().alias("has_name"),
        F.col("path").isNotNull().alias("has_path"),
        F.col("sql_text").isNotNull().alias("has_text"),
    ).dropDuplicates(["script_id"])
    agg = flags.groupBy("layer").agg(
        F.count_if("has_name").alias("n_names"),
        F.count_if("has_path").alias("n_paths"),
        F.count_if("has_text").alias("n_texts"),
    )
    return agg.withColumn("ok", (F.col("n_names") == F.col("n_paths")) & (F.col("n_paths") == F.col("n_texts")))


def refs_per_script_stats(scripts: DataFrame) -> DataFrame:
    """Per layer: scripts, scripts without references, mean and largest reference count."""
    refs = text.extract_refs("sql_text")
    n = F.when(refs.isNull(), 0).otherwise(F.size(refs))
    per_script = scripts.select("layer", "script_id", n.alias("n")).dropDuplicates(["script_id"])
    return per_script.groupBy("layer").agg(
        F.count(F.lit(1)).alias("n_scripts"),
        F.count_if(F.col("n") == 0).alias("n_without_refs"),
        F.avg("n").alias("avg_refs"),
        F.max("n").cast("int").alias("max_refs"),
    )


def table_readers(scripts: DataFrame) -> DataFrame:
    """(path, table_name) for each lake table a script reads; one row per distinct pair."""
    refs = text.layer_refs(text.extract_refs("sql_text"))
    return scripts.select("path", F.explode(refs).alias("table_name")).distinct()


def top_referenced_tables(scripts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lake tables read by the most scripts, ranked (ties by name)."""
    counts = table_readers(scripts).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_scripts"))
    top = counts.orderBy(F.desc("n_scripts"), F.asc("table_name")).limit(k)
    order = Window.orderBy(F.desc("n_scripts"), F.asc("table_name"))
    return top.select(F.row_number().over(order).alias("rank"), "table_name", "n_scripts")


def non_table_refs(scripts: DataFrame) -> DataFrame:
    """References without a '.', which cannot name a table: counts of occurrences and scripts."""
    undotted = F.filter(text.extract_refs("sql_text"), lambda r: ~r.contains("."))
    per_script = scripts.select("script_id", "path", undotted.alias("refs")).dropDuplicates(["script_id"])
    return (
        per_script.select("path", F.explode("refs").alias("ref"))
        .groupBy("ref")
        .agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("path").alias("n_scripts"))
    )


def orphan_scripts(scripts: DataFrame) -> DataFrame:
    """Scripts that add no edge, with the reason: no_text, no_reference or no_edge."""
    scripts = scripts.withColumn("refs", text.extract_refs("sql_text"))
    refs = F.col("refs")
    bronze_edge = F.exists(refs, lambda r: F.size(text.split_two_part(r)) == 2)
    upper_edge = F.exists(refs, lambda r: text.is_layer_ref(r))
    adds_edge = F.when(F.col("layer") == "bronze", bronze_edge).otherwise(upper_edge)
    reason = (
        F.when(F.col("sql_text").isNull(), "no_text")
        .when(F.size(refs) == 0, "no_reference")
        .when(~adds_edge, "no_edge")
    )
    return (
        scripts.select("path", "layer", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["path"])
    )


def duplicate_scripts(scripts: DataFrame) -> DataFrame:
    """Scripts whose exact text is shared by two or more paths.

    Texts are grouped by their SHA-256 digest, so only digests and paths are
    shuffled.  A text copied into a third of the lake is one group whose counts
    combine map-side; the join back to its paths is split by adaptive skew
    handling.
    """
    digests = (
        scripts.where(F.col("sql_text").isNotNull() & (F.col("sql_text") != ""))
        .select(F.sha2("sql_text", 256).alias("digest"), "path")
        .distinct()
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
    return digests.join(groups, "digest").select("path", "first_path", "n_copies")


def multiple_producers(scripts: DataFrame) -> DataFrame:
    """Silver and gold tables that two or more script paths claim to build."""
    targets = scripts.where(F.col("layer").isin("silver", "gold")).select(
        F.concat(F.col("layer"), F.lit("."), F.lower("name")).alias("target"), "path"
    )
    return (
        targets.distinct()
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_scripts"))
        .where(F.col("n_scripts") >= 2)
    )


def text_problem(sql_text: str = "sql_text"):
    """'unreadable' for null text, 'empty' for '' or white space only, else null."""
    col = F.col(sql_text)
    return F.when(col.isNull(), "unreadable").when(col.rlike("^[" + text.WHITE_SPACE + "]*$"), "empty")


def unreadable_scripts(scripts: DataFrame) -> DataFrame:
    """Scripts with no usable text: path, layer, problem."""
    return (
        scripts.select("path", "layer", text_problem().alias("problem"))
        .where(F.col("problem").isNotNull())
        .dropDuplicates(["path"])
    )


def readable_scripts(scripts: DataFrame) -> DataFrame:
    """Scripts with usable text, the ones extraction should see."""
    return scripts.where(text_problem().isNull())


def script_size_quantiles(scripts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of script length (characters) per layer."""
    lengths = (
        scripts.where(F.col("sql_text").isNotNull())
        .select("layer", "script_id", F.length("sql_text").alias("n"))
        .dropDuplicates(["script_id"])
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("layer").agg(q.alias("q")).select(
        "layer",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_refs(scripts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per layer, an estimate of the number of distinct references (HyperLogLog++).

    Repeated listings cannot change a distinct count, so none are removed.
    """
    return (
        scripts.select("layer", F.explode_outer(text.extract_refs("sql_text")).alias("ref"))
        .groupBy("layer")
        .agg(F.approx_count_distinct("ref", rsd).cast("double").alias("approx_refs"))
    )


def approx_top_tables(scripts: DataFrame, min_share: float = 0.0075, rsd: float = 0.02) -> DataFrame:
    """Lake tables read by at least ``min_share`` of all scripts, with estimated reader counts.

    One scan and one aggregation: a rollup over the table name estimates the
    distinct readers of every table and, in its grand-total row, the number of
    scripts.  Tables below the share are dropped.
    """
    rows = scripts.select("path", F.explode_outer(text.layer_refs(text.extract_refs("sql_text"))).alias("t"))
    est = rows.rollup("t").agg(
        F.approx_count_distinct("path", rsd).alias("n"), F.grouping("t").alias("g")
    )
    total = est.where(F.col("g") == 1).select(F.col("n").alias("total"), F.lit(1).alias("k"))
    tables = est.where((F.col("g") == 0) & F.col("t").isNotNull()).withColumn("k", F.lit(1))
    # ``total`` is exactly one row; joining it on a constant key attaches the scalar.
    return (
        tables.join(F.broadcast(total), "k")
        .where(F.col("n") >= F.col("total") * min_share)
        .select(F.col("t").alias("table_name"), F.col("n").cast("double").alias("approx_scripts"))
    )


def wide_refs(scripts: DataFrame, width: int | None = None) -> DataFrame:
    """One row per script with its ``refs`` spread over columns ref_1..ref_n (null-padded).

    ``n`` is the longest list unless ``width`` is given; only that one number
    reaches the driver.
    """
    if width is None:
        width = scripts.agg(F.max(F.size("refs"))).first()[0] or 0
    cols = [F.get("refs", i).alias(f"ref_{i + 1}") for i in range(width)]
    return scripts.select("layer", "name", *cols)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose values are all empty (null, '' or []).

    One aggregation computes a flag per column; only the flags reach the driver.
    """
    checks = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        if kind == "string":
            filled = c.isNotNull() & (c != "")
        elif kind in ("array", "map"):
            filled = c.isNotNull() & (F.size(c) > 0)
        else:
            filled = c.isNotNull()
        checks.append(F.bool_or(filled).alias(f.name))
    if not checks:
        return df
    flags = df.agg(*checks).first()
    keep = [f.name for f in df.schema.fields if flags[f.name]]
    return df.select(*[F.col(f"`{n}`") for n in keep])
