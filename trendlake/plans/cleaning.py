"""Clean jobs: current landings to the flat, partitioned clean layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import item_count
from trendlake.operators.clean import (
    clean_category_rows,
    clean_video_rows,
    current_envelopes,
    envelope_status,
    fill_defaults,
)
from trendlake.operators.mapping import map_columns
from trendlake.plans import inputs
from trendlake.schemas import CLEAN_CATEGORY_SCHEMA, CLEAN_VIDEO_SCHEMA, SNAPSHOT
from trendlake.session import lake_path
from trendlake.plans.sql_views import calendar_date_sql, strict_long_sql, with_views
from trendlake.sinks import append_rows, merge_by_key, read_or_empty, replace_snapshots

STATUS_COLUMNS = ["dataset", *SNAPSHOT, "response_code", "msg", "rows"]


def clean_videos_path(spark: SparkSession, root: str) -> str:
    return lake_path(spark, root, "clean", "trending-videos")


def clean_categories_path(spark: SparkSession, root: str) -> str:
    return lake_path(spark, root, "clean", "video-categories")


def status_path(spark: SparkSession, root: str) -> str:
    return lake_path(spark, root, "audit", "clean_status")


def log_status(status: DataFrame, log: str, objects: DataFrame | None = None) -> None:
    """Record status rows: one per snapshot and run or, given the notified ``objects``, one per object key.

    An object's newer status replaces its older one, so redeliveries add no rows.
    ``objects`` has ``key`` and its snapshot; an object whose snapshot has no landed rows gets status 500.
    """
    if objects is not None:
        status = objects.select("key", *SNAPSHOT).distinct().join(status.drop("dataset"), SNAPSHOT, "left").select(
            "key", *SNAPSHOT, F.coalesce("response_code", F.lit(500)).alias("response_code"),
            F.coalesce("msg", F.lit("No landed rows found")).alias("msg"), F.coalesce("rows", F.lit(0)).alias("rows"))
        merge_by_key(status.withColumn("recorded_at", F.current_timestamp()), log, ["key"], prefer=["recorded_at"])
        return
    append_rows(status.withColumn("recorded_at", F.current_timestamp()), log)


def write_clean_videos(clean: DataFrame, path: str, status_log: str,
                       touched: DataFrame | None = None, objects: DataFrame | None = None) -> DataFrame:
    """Replace the touched snapshots of the clean video layer and log status 200 per snapshot.

    ``touched`` lists the snapshots this write covers (all stored ones when None);
    touched snapshots without rows are emptied.  With ``objects`` the log gets one row
    per notified object (see :func:`log_status`).
    """
    spark = clean.sparkSession
    replace_snapshots(clean, path, cleared=None if touched is None else touched.select(*SNAPSHOT))
    stored = read_or_empty(spark, path, CLEAN_VIDEO_SCHEMA)
    written = stored if touched is None else stored.join(touched.select(*SNAPSHOT), SNAPSHOT, "left_semi")
    status = (written.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("trending-videos").alias("dataset"), *SNAPSHOT,
                             F.lit(200).alias("response_code"),
                             F.lit("Processed successfully").alias("msg"), "rows"))
    log_status(status, status_log, objects)
    return stored


def clean_trending_videos(spark: SparkSession, root: str) -> DataFrame:
    """Flatten each snapshot's current video landing into the clean video layer.

    Writes Parquet partitioned by region/year/month/day, replacing only the
    snapshots present in the input, records status 200 per cleaned snapshot and
    returns the stored layer.
    """
    path = clean_videos_path(spark, root)
    clean = clean_video_rows(inputs.chart_entries(spark, root))
    return write_clean_videos(clean, path, status_path(spark, root))


def write_clean_categories(lists: DataFrame, path: str, status_log: str,
                           objects: DataFrame | None = None) -> DataFrame:
    """Replace touched snapshots of the clean category layer from current envelopes.

    Snapshots whose current envelope has null or empty items are emptied; status
    500 is logged for null items and 200 for the others, per snapshot or per notified object.
    """
    spark = lists.sparkSession
    envelopes = current_envelopes(lists)
    empty = envelopes.where(item_count("items") <= 0).select(*SNAPSHOT)
    replace_snapshots(clean_category_rows(lists), path, cleared=empty)
    log_status(envelope_status(lists).select(*STATUS_COLUMNS), status_log, objects)
    return read_or_empty(spark, path, CLEAN_CATEGORY_SCHEMA)


def clean_video_categories(spark: SparkSession, root: str) -> DataFrame:
    """Unnest each snapshot's current category envelope into the clean category layer."""
    return write_clean_categories(inputs.category_lists(spark, root),
                                  clean_categories_path(spark, root), status_path(spark, root))


def fill_default_values(spark: SparkSession, root: str) -> DataFrame:
    """Clean video rows with ``'none'`` for missing text and ``'0'`` for missing counts."""
    return fill_defaults(inputs.clean_videos(spark, root))


#: The clean videos' columns as the category join takes them.
JOIN_VIDEO_MAPPING = [
    ("id", "string", "left_video_id", "string"),
    ("snippet_published_at", "string", "left_video_publishedat", "date"),
    ("snippet_channel_id", "string", "left_video_channelid", "string"),
    ("snippet_title", "string", "left_video_title", "string"),
    ("snippet_description", "string", "left_video_description", "string"),
    ("snippet_category_id", "string", "left_video_categoryid", "string"),
    ("snippet_default_language", "string", "left_video_defaultlanguage", "string"),
    ("statistics_view_count", "string", "left_video_viewcount", "bigint"),
    ("statistics_like_count", "string", "left_video_likecount", "bigint"),
    ("statistics_comment_count", "string", "left_video_commentcount", "bigint"),
    *[(name, "string", f"left_video_{name}", "string") for name in SNAPSHOT],
]


def apply_column_mapping(spark: SparkSession, root: str, mappings=JOIN_VIDEO_MAPPING) -> DataFrame:
    """Clean videos renamed, cast and selected by ``mappings``, here for the category join."""
    return map_columns(inputs.clean_videos(spark, root), mappings)


# Reference SQL (DuckDB) for the results of the jobs above.
CLEAN_TRENDING_VIDEOS_SQL = with_views("clean_videos") + "SELECT * FROM clean_videos"
CLEAN_VIDEO_CATEGORIES_SQL = with_views("clean_categories") + "SELECT * FROM clean_categories"
FILL_DEFAULT_VALUES_SQL = with_views("clean_videos") + """
SELECT coalesce(id, 'none') AS id, coalesce(snippet_published_at, 'none') AS snippet_published_at,
       coalesce(snippet_channel_id, 'none') AS snippet_channel_id, coalesce(snippet_title, 'none') AS snippet_title,
       coalesce(snippet_description, 'none') AS snippet_description,
       coalesce(snippet_category_id, 'none') AS snippet_category_id,
       coalesce(snippet_default_language, 'none') AS snippet_default_language,
       coalesce(statistics_view_count, '0') AS statistics_view_count,
       coalesce(statistics_like_count, '0') AS statistics_like_count,
       coalesce(statistics_comment_count, '0') AS statistics_comment_count, region, year, month, day
FROM clean_videos"""
APPLY_COLUMN_MAPPING_SQL = with_views("clean_videos") + f"""
SELECT id AS left_video_id, {calendar_date_sql("snippet_published_at")} AS left_video_publishedat,
       snippet_channel_id AS left_video_channelid, snippet_title AS left_video_title,
       snippet_description AS left_video_description, snippet_category_id AS left_video_categoryid,
       snippet_default_language AS left_video_defaultlanguage,
       {strict_long_sql("statistics_view_count")} AS left_video_viewcount,
       {strict_long_sql("statistics_like_count")} AS left_video_likecount,
       {strict_long_sql("statistics_comment_count")} AS left_video_commentcount,
       region AS left_video_region, year AS left_video_year, month AS left_video_month, day AS left_video_day
FROM clean_videos"""
