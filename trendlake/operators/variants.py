"""JSON text to typed columns and field paths, through Spark's VARIANT type."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import checkpointed


def with_variant(df: DataFrame, column: str, *others) -> DataFrame:
    """``others`` and the JSON text in ``column`` as ``v``, parsed once; of an object's members with one name, the last counts."""
    conf, name = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return checkpointed(df.select(*others, F.parse_json(F.col(column)).alias("v")))
    finally:
        conf.set(name, before)


def merged_json_schema(df: DataFrame, column: str) -> str:
    """DDL type covering every JSON value in ``column`` (objects become structs).

    ``schema_of_variant_agg`` merges the per-row schemas with partial aggregation;
    only the merged type string reaches the driver.  Conflicting leaf types and
    nulls are typed as strings, so values stay readable as text.
    """
    merged = with_variant(df, column).select(F.schema_of_variant_agg("v")).first()[0]
    if merged is None:
        return "STRUCT<>"
    ddl = merged.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"\b(VOID|VARIANT)\b", "STRING", ddl)
    return re.sub(r"([<,]\s*)([^:<>,`\s][^:<>,`]*?)(?=: )", r"\1`\2`", ddl)


def field_paths(df: DataFrame, key_cols: list[str], column: str) -> DataFrame:
    """Every member path of the JSON objects in ``column``, not descending into arrays.

    Returns ``key_cols``, ``path`` (dot-joined member names) and ``is_object``.
    Objects are opened one level per step as ``map<string, variant>`` and
    exploded, so the work is spread over all rows at every depth.
    """
    level = with_variant(df, column, *key_cols, F.lit(None).cast("string").alias("path"))
    found = []
    while True:
        members = level.select(*key_cols, "path",
                               F.explode(F.try_variant_get("v", "$", "map<string, variant>")).alias("k", "v"))
        members = members.select(
            *key_cols,
            F.when(F.col("path").isNull(), F.col("k")).otherwise(F.concat_ws(".", "path", "k")).alias("path"),
            "v",
            F.schema_of_variant("v").startswith("OBJECT").alias("is_object"))
        found.append(members.select(*key_cols, "path", "is_object"))
        level = members.where("is_object").select(*key_cols, "path", "v")
        if level.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
