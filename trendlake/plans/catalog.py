"""The clean layers as catalog tables: registered once, read by name, profiled column by column."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.clean import current_envelopes, flatten_struct, snake_path
from trendlake.operators.enrich import serving_rows
from trendlake.operators.landing import LANDING_COLUMNS, current_chart_rows
from trendlake.operators.mapping import lower_case_columns
from trendlake.plans import inputs
from trendlake.plans.sql_views import with_views
from trendlake.schemas import CLEAN_CATEGORY_SCHEMA, CLEAN_VIDEO_FIELDS, SNAPSHOT
from trendlake.session import lake_path
from trendlake.sinks import register_partitioned_table, replace_snapshots

VIDEOS_TABLE, CATEGORIES_TABLE = "trending_videos", "video_categories"


def clean_database(root: str) -> str:
    """Database that holds the clean tables made from the tables under ``root``."""
    return "trendlake_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def register_clean_tables(spark: SparkSession, root: str) -> str:
    """Store both clean layers and register them, columns named by their path in the item in lower case; returns the database."""
    database = clean_database(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    fields = [F.col(path).alias(path) for path in CLEAN_VIDEO_FIELDS]
    entries, lists = inputs.chart_entries(spark, root), inputs.category_lists(spark, root)
    videos = current_chart_rows(entries.select(*LANDING_COLUMNS, *fields)).select(*[f"`{path}`" for path in CLEAN_VIDEO_FIELDS], *SNAPSHOT)
    items = current_envelopes(lists).select(F.explode("items").alias("item"), *SNAPSHOT).select("item.*", *SNAPSHOT)
    for name, rows, landed in [(VIDEOS_TABLE, videos, entries), (CATEGORIES_TABLE, flatten_struct(items), lists)]:
        table, path = lower_case_columns(rows), lake_path(spark, root, "catalog", name)
        replace_snapshots(table, path, cleared=landed)
        register_partitioned_table(spark, f"{database}.{name}", path, table.schema)
    return database


def column_profile(table: DataFrame) -> DataFrame:
    """``column_name``, ``rows``, ``nulls`` and exact ``distinct_values`` of every column, in one pass over the table."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("string").alias("value")) for name in table.columns]))
    # Equal values are counted in each task first, so a frequent one travels once per task.
    counted = table.select(values.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    return counted.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                                              F.count("value").alias("distinct_values"))


def register_clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register both clean layers and profile every column of the tables, read by name."""
    database, out = register_clean_tables(spark, root), None
    for name in (VIDEOS_TABLE, CATEGORIES_TABLE):
        table = spark.table(f"{database}.{name}")
        listed = spark.createDataFrame([(name, f.name, f.dataType.simpleString(), f.name in SNAPSHOT) for f in table.schema.fields],
                                       "table_name string, column_name string, data_type string, is_partition boolean")
        counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
        profile = listed.join(column_profile(table), "column_name", "left").select(*listed.columns, *counts)
        out = profile if out is None else out.unionByName(profile)
    return out


def serving_from_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Serving rows of the registered clean tables, which are read by name."""
    videos = spark.table(f"{database}.{VIDEOS_TABLE}").toDF(*map(snake_path, CLEAN_VIDEO_FIELDS), *SNAPSHOT)
    return serving_rows(videos, spark.table(f"{database}.{CATEGORIES_TABLE}").toDF(*CLEAN_CATEGORY_SCHEMA.fieldNames()))


def _profile_sql(table: str, view: str, columns: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, '{"boolean" if name == "snippet.assignable" else "string"}' AS data_type,
       {name in SNAPSHOT} AS is_partition, count(*) AS rows, count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values
FROM {view}""" for name, column in columns.items())


_VIDEO_COLUMNS = {path.lower(): snake_path(path) for path in CLEAN_VIDEO_FIELDS} | {name: name for name in SNAPSHOT}
_CATEGORY_COLUMNS = {name.replace("snippet_", "snippet.").replace("channel_id", "channelid"): name for name in CLEAN_CATEGORY_SCHEMA.fieldNames()}
# Reference SQL (DuckDB).
REGISTER_CLEAN_CATALOG_SQL = (with_views("clean_videos", "clean_categories") + _profile_sql(VIDEOS_TABLE, "clean_videos", _VIDEO_COLUMNS)
                              + "\nUNION ALL\n" + _profile_sql(CATEGORIES_TABLE, "clean_categories", _CATEGORY_COLUMNS))
