"""Per-video state table: latest observed attributes and counts, merged by id."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import strict_long
from trendlake.plans import inputs
from trendlake.plans.sql_views import strict_long_sql
from trendlake.session import lake_path
from trendlake.sinks import merge_by_key, read_or_empty

LATEST_COLUMNS = ["id", "channel_id", "title", "category_id", "views", "likes", "comments",
                  "first_seen", "last_seen", "snapshots"]


def latest_video_stats(entries: DataFrame) -> DataFrame:
    """One row per id from every landing: its most recent row and when it was first and last seen.

    The most recent row has the greatest ``fetched_at``; ties go to the greatest
    views (nulls last), then the least region, then the least position.
    """
    rows = entries.select(
        "id", "region", "year", "month", "day", "position", "fetched_at",
        F.col("snippet.channelId").alias("channel_id"), F.col("snippet.title").alias("title"),
        F.col("snippet.categoryId").alias("category_id"),
        strict_long("statistics.viewCount").alias("views"),
        strict_long("statistics.likeCount").alias("likes"),
        strict_long("statistics.commentCount").alias("comments"))
    order = F.struct(
        (-F.unix_micros("fetched_at")).alias("_t"), F.col("views").isNull().alias("_vn"),
        (-F.col("views")).alias("_v"), F.col("region").alias("_r"), F.col("position").alias("_p"),
        "channel_id", "title", "category_id", "views", "likes", "comments", "fetched_at")
    per_id = rows.groupBy("id").agg(
        F.min(order).alias("_w"), F.min("fetched_at").alias("first_seen"),
        F.collect_set(F.concat_ws("/", "region", "year", "month", "day")).alias("seen_in"))
    return per_id.select("id", *[F.col(f"_w.{c}").alias(c) for c in
                                 ["channel_id", "title", "category_id", "views", "likes", "comments"]],
                         "first_seen", F.col("_w.fetched_at").alias("last_seen"), "seen_in",
                         F.col("_w._vn").alias("_views_null"), F.col("_w._v").alias("_neg_views"),
                         F.col("_w._r").alias("_region"), F.col("_w._p").alias("_position"))


def merge_latest(updates: DataFrame, path: str) -> None:
    """Merge per-id rows of :func:`latest_video_stats` into the table at ``path``.

    The newer ``last_seen`` wins, then more views, then the smaller region and position;
    ``first_seen`` keeps the earliest value and ``seen_in`` every snapshot once.
    """
    smaller_region = F.translate("_region", ascii_uppercase, ascii_uppercase[::-1])  # sorts the other way round
    prefer = [F.col("last_seen"), ~F.col("_views_null"), -F.col("_neg_views"), smaller_region, -F.col("_position")]
    every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
    merge_by_key(updates, path, ["id"], prefer=prefer, combine={"first_seen": F.min, "seen_in": every})


def video_latest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each video's latest observed attributes and counts into a table keyed by id.

    A newer ``last_seen`` replaces the stored row and an older one never does;
    ``first_seen`` keeps the earliest and ``snapshots`` counts all distinct ones, so
    applying the same data twice changes nothing.
    """
    path = lake_path(spark, root, "state", "video_latest_stats")
    updates = latest_video_stats(inputs.chart_entries(spark, root))
    merge_latest(updates, path)
    return latest_table(spark, path, updates.schema)


def latest_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path`` with its snapshots counted; ``schema`` is that of the merged rows."""
    stored = read_or_empty(spark, path, schema)
    return stored.withColumn("snapshots", F.size("seen_in").cast("long")).select(*LATEST_COLUMNS)


# Reference SQL (DuckDB) for the stored table after one run over all landings.
VIDEO_LATEST_STATS_SQL = f"""
WITH r AS (
  SELECT id, region, year, month, day, position, fetched_at, snippet.channelId AS channel_id, snippet.title AS title,
         snippet.categoryId AS category_id, {strict_long_sql('statistics.viewCount')} AS views,
         {strict_long_sql('statistics.likeCount')} AS likes, {strict_long_sql('statistics.commentCount')} AS comments
  FROM chart_entries),
  w AS (SELECT *, min(fetched_at) OVER (PARTITION BY id) AS first_seen,
               count(DISTINCT (region, year, month, day)) OVER (PARTITION BY id) AS snapshots
        FROM r
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, views DESC NULLS LAST, region, position) = 1)
SELECT id, channel_id, title, category_id, views, likes, comments, first_seen, fetched_at AS last_seen, snapshots FROM w"""
