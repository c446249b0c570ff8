"""Catalog inventory: the tables a metastore holds and the leaf columns of their schemas.

Schemas arrive as Spark's struct-type JSON.  Flattening parses one nesting
level per step with ``from_json``: the fields of a level are exploded, struct
fields feed the next level and every other field is a leaf.  The loop runs
once per nesting level of the deepest schema, not once per column, and each
level is checkpointed so the plan stays short however deep schemas go.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemap.session import checkpoint_dir, materialize

EXCLUDED_DATABASES = ("default", "staging")

# One level of a struct-type JSON: nested types stay raw JSON text.
FIELDS_SCHEMA = "struct<fields: array<struct<name: string, type: string, nullable: boolean>>>"

# JSON type names that SQL spells differently.
SQL_TYPE_NAMES = {"integer": "int", "long": "bigint", "short": "smallint"}


def catalog_scan(tables: DataFrame, namespaces: DataFrame, exclude: tuple[str, ...] = EXCLUDED_DATABASES) -> DataFrame:
    """Permanent tables of every listed database outside ``exclude``: database, table_name, schema_json."""
    kept = namespaces.where(~F.col("namespace").isin(*exclude)).select(F.col("namespace").alias("database"))
    return (
        tables.where(~F.col("is_temporary"))
        .join(kept, "database", "left_semi")
        .select("database", "table_name", "schema_json")
    )


def live_catalog(spark: SparkSession, exclude: tuple[str, ...] = EXCLUDED_DATABASES) -> DataFrame:
    """The session catalog's permanent tables with their schema JSON.

    Only the catalog listing runs on the driver (metadata, one entry per
    table); the result feeds :func:`flatten_schemas` like any other frame.
    """
    rows = []
    for db in spark.catalog.listDatabases():
        if db.name in exclude:
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary:
                continue
            schema = spark.table(f"`{db.name}`.`{t.name}`").schema.json()
            rows.append((db.name, t.name, schema))
    return spark.createDataFrame(rows, "database string, table_name string, schema_json string")


def _is_struct(type_json):
    return type_json.startswith("{") & (F.get_json_object(type_json, "$.type") == "struct")


def flatten_schemas(schemas: DataFrame, keys: tuple[str, ...] = ("database", "table_name")) -> DataFrame:
    """Leaf columns of every schema: keys, pos, column_path, depth, name, type_json, nullable.

    A struct field contributes its fields as ``parent.child`` at any depth;
    every other field (arrays and maps of structs included) is one leaf; an
    empty struct gives nothing.  ``pos`` numbers the leaves of a table in
    depth-first field order from 1.
    """
    spark = schemas.sparkSession
    checkpoint_dir(spark)
    key_cols = [F.col(k) for k in keys]
    first = schemas.where(F.col("schema_json").isNotNull()).select(
        *key_cols, F.posexplode(F.from_json("schema_json", FIELDS_SCHEMA).fields).alias("i", "f")
    )
    level = first.select(
        *keys,
        F.array(F.col("i")).alias("order"),
        F.col("f.name").alias("column_path"),
        F.lit(1).alias("depth"),
        F.col("f.name").alias("name"),
        F.col("f.type").alias("type_json"),
        F.col("f.nullable").alias("nullable"),
    )
    leaves = []
    while True:
        level = level.checkpoint()
        leaves.append(level.where(~_is_struct(F.col("type_json"))))
        structs = level.where(_is_struct(F.col("type_json")))
        if structs.isEmpty():
            break
        nested = structs.select(
            *keys,
            "order",
            "column_path",
            "depth",
            F.posexplode(F.from_json("type_json", FIELDS_SCHEMA).fields).alias("i", "f"),
        )
        level = nested.select(
            *keys,
            F.concat("order", F.array(F.col("i"))).alias("order"),
            F.concat_ws(".", "column_path", "f.name").alias("column_path"),
            (F.col("depth") + 1).alias("depth"),
            F.col("f.name").alias("name"),
            F.col("f.type").alias("type_json"),
            F.col("f.nullable").alias("nullable"),
        )
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    # Leaves per table are bounded by its schema width, so this window's groups stay small.
    order = Window.partitionBy(*keys).orderBy("order")
    return out.select(
        *keys,
        F.row_number().over(order).alias("pos"),
        "column_path",
        F.col("depth").cast("int").alias("depth"),
        "name",
        "type_json",
        "nullable",
    )


# Any data type as JSON: a struct's fields, an array's elements, a map's keys and values, a user type's storage.
TYPE_SCHEMA = (
    "struct<fields: array<struct<name: string, type: string>>, elementType: string, keyType: string, valueType: string, sqlType: string>"
)


def field_names(schemas: DataFrame, keys: tuple[str, ...] = ("database", "table_name")) -> DataFrame:
    """Keys and ``name`` of every field at every depth of every schema, those inside arrays and maps included.

    One round per nesting level; a null or unreadable schema has no fields.
    """
    level = schemas.select(*keys, F.col("schema_json").alias("type_json")).where("type_json IS NOT NULL")
    found = []
    while True:
        level = materialize(level.select(*keys, F.from_json("type_json", TYPE_SCHEMA).alias("t")))
        fields = F.coalesce("t.fields", F.array())
        found.append(level.select(*keys, F.explode("t.fields.name").alias("name")))
        parts = F.concat(F.transform(fields, lambda f: f["type"]), F.array(*[f"t.{part}" for part in ("elementType", "keyType", "valueType", "sqlType")]))
        level = level.select(*keys, F.explode(parts).alias("type_json")).where(F.col("type_json").startswith("{"))
        if level.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def schema_problems(schemas: DataFrame) -> DataFrame:
    """Tables whose schema JSON is missing or cannot be parsed: database, table_name, problem."""
    parsed = F.from_json("schema_json", FIELDS_SCHEMA)
    problem = F.when(F.col("schema_json").isNull(), "missing").when(parsed.fields.isNull(), "unparseable")
    return schemas.select("database", "table_name", problem.alias("problem")).where(F.col("problem").isNotNull())


def column_inventory(schemas: DataFrame, names: bool = False) -> DataFrame:
    """Lower-cased leaf columns with ``TableMapping`` = database.table; with ``names`` also each leaf's own ``name``."""
    leaves = flatten_schemas(schemas)
    return leaves.select(
        F.lower("database").alias("Database"),
        F.lower("table_name").alias("TableName"),
        F.lower("column_path").alias("ColumnName"),
        F.lower(F.concat("database", F.lit("."), "table_name")).alias("TableMapping"),
        *(["name"] if names else []),
    )


def table_stats(schemas: DataFrame) -> DataFrame:
    """Per table: top-level fields, leaves and deepest leaf (null without leaves)."""
    tables = schemas.where(F.col("schema_json").isNotNull()).select(
        "database",
        "table_name",
        F.coalesce(F.size(F.from_json("schema_json", FIELDS_SCHEMA).fields), F.lit(0)).alias("n_top_fields"),
    )
    per_table = flatten_schemas(schemas).groupBy("database", "table_name").agg(
        F.count(F.lit(1)).alias("n_leaves"), F.max("depth").alias("max_depth")
    )
    return tables.join(per_table, ["database", "table_name"], "left").select(
        "database",
        "table_name",
        F.col("n_top_fields").cast("int").alias("n_top_fields"),
        F.coalesce(F.col("n_leaves"), F.lit(0)).cast("int").alias("n_leaves"),
        F.col("max_depth").cast("int").alias("max_depth"),
    )


def sql_type_name(type_json: str | dict) -> str:
    """SQL spelling of a JSON data type: int, bigint, array<T>, map<K,V>, struct<n:T,...>."""
    t = json.loads(type_json) if isinstance(type_json, str) and type_json.startswith("{") else type_json
    if isinstance(t, str):
        return SQL_TYPE_NAMES.get(t, t)
    kind = t.get("type")
    if kind == "array":
        return f"array<{sql_type_name(t['elementType'])}>"
    if kind == "map":
        return f"map<{sql_type_name(t['keyType'])},{sql_type_name(t['valueType'])}>"
    if kind == "struct":
        return "struct<" + ",".join(f"{f['name']}:{sql_type_name(f['type'])}" for f in t["fields"]) + ">"
    if kind == "udt":
        return sql_type_name(t["sqlType"])
    return str(kind)


@F.pandas_udf(T.StringType())
def _nested_type_names(types: pd.Series) -> pd.Series:
    return types.map(sql_type_name)


def typed_columns(schemas: DataFrame) -> DataFrame:
    """Leaf columns with their SQL data type and nullability.

    Plain types are renamed in the JVM; only array and map leaves go through
    a vectorized Python helper that spells out their nested types.
    """
    leaves = flatten_schemas(schemas)
    type_json = F.col("type_json")
    plain_name = type_json
    for json_name, sql_name in SQL_TYPE_NAMES.items():
        plain_name = F.when(type_json == json_name, sql_name).otherwise(plain_name)
    cols = ["database", "table_name", "column_path"]
    plain = leaves.where(~type_json.startswith("{")).select(*cols, plain_name.alias("data_type"), "nullable")
    nested = leaves.where(type_json.startswith("{")).select(
        *cols, _nested_type_names(type_json).alias("data_type"), "nullable"
    )
    return plain.unionByName(nested)


def shared_column_names(schemas: DataFrame, min_tables: int = 2) -> DataFrame:
    """Lower-cased leaf field names found in at least ``min_tables`` distinct tables."""
    leaves = flatten_schemas(schemas).select(F.lower("name").alias("column_name"), "database", "table_name")
    return (
        leaves.distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_tables"))
        .where(F.col("n_tables") >= min_tables)
    )


def catalog_mappings(tables: DataFrame) -> DataFrame:
    """Lower-cased ``database.table`` of every permanent catalog table (column ``mapping``)."""
    return (
        tables.where(~F.col("is_temporary"))
        .select(F.concat(F.lower("database"), F.lit("."), F.lower("table_name")).alias("mapping"))
        .distinct()
    )
