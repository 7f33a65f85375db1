"""Serving rows beyond the current landings: the history of all landings, and charts that lack a category list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import snapshot_date
from trendlake.operators.clean import snake_path
from trendlake.operators.enrich import serving_rows
from trendlake.operators.joins import bounded_side
from trendlake.operators.landing import LANDING_COLUMNS, without_copies
from trendlake.plans import inputs
from trendlake.plans.sql_views import SNAPSHOT_DATE_SQL, calendar_date_sql, strict_long_sql, with_views
from trendlake.schemas import CLEAN_VIDEO_FIELDS, SNAPSHOT
from trendlake.session import lake_path
from trendlake.sinks import read_or_empty


def landing_rows(entries: DataFrame) -> DataFrame:
    """Clean video rows of every landing, replaced ones too, with ``run_id`` and ``landed_at``; copies count once."""
    rows = entries.select(*LANDING_COLUMNS, *[F.col(path).alias(snake_path(path)) for path in CLEAN_VIDEO_FIELDS])
    return without_copies(rows).withColumnRenamed("fetched_at", "landed_at")


def append_new_landings(entries: DataFrame, clean_categories: DataFrame, path: str) -> DataFrame:
    """Append the serving rows of landings that the history at ``path`` doesn't hold yet; returns the history.

    Only the rows of new landings are shaped and joined, and no stored file is written again.
    """
    spark, landing = entries.sparkSession, [*SNAPSHOT, "run_id"]
    schema = serving_rows(landing_rows(entries.limit(0)), clean_categories.limit(0), carried=("run_id", "landed_at")).schema
    known = bounded_side(read_or_empty(spark, path, schema).select(*landing).distinct())
    new = landing_rows(entries.join(known, landing, "left_anti"))
    rows = serving_rows(new, clean_categories, carried=("run_id", "landed_at"))
    rows.hint("rebalance", *SNAPSHOT).write.mode("append").partitionBy(*SNAPSHOT).parquet(path)
    return read_or_empty(spark, path, schema).select(*schema.fieldNames())


def serving_landing_history(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows of every landing, so that figures which a later landing replaced stay available."""
    return append_new_landings(inputs.chart_entries(spark, root), inputs.clean_categories(spark, root),
                               lake_path(spark, root, "history", "serving_landings"))


def substitute_lists(videos: DataFrame, clean_categories: DataFrame) -> DataFrame:
    """The latest earlier day with categories in the same region, for each snapshot of ``videos`` that has none.

    Returns the snapshot and ``category_day``; snapshots without an earlier list are left out.
    """
    listed = clean_categories.select(*SNAPSHOT).distinct().withColumn("listed", F.lit(True))
    days = videos.select(*SNAPSHOT).distinct().join(listed, SNAPSHOT, "full").withColumn("date", snapshot_date())
    # At most one row per day in a region's window.
    earlier = Window.partitionBy("region").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("listed"), F.col("date")), ignorenulls=True).over(earlier)
    return days.withColumn("category_day", latest).where("listed IS NULL AND category_day IS NOT NULL").select(*SNAPSHOT, "category_day")


def recovered_rows(videos: DataFrame, clean_categories: DataFrame) -> DataFrame:
    """Serving rows of videos whose snapshot has no categories, by the region's latest earlier list, with its ``category_day``."""
    substitutes = bounded_side(substitute_lists(videos, clean_categories))
    lists = clean_categories.withColumn("category_day", snapshot_date()).drop("year", "month", "day").join(substitutes, ["region", "category_day"])
    waiting = videos.join(substitutes, SNAPSHOT)
    return serving_rows(waiting, lists, carried=("category_day",))


def recover_uncategorized_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows for charts that landed without a usable category list."""
    return recovered_rows(inputs.clean_videos(spark, root), inputs.clean_categories(spark, root))


def _serving_sql(videos: str, extra: str) -> str:
    return f"""
SELECT v.id, strftime({calendar_date_sql('v.published')}, '%Y-%m-%d') AS publishedat, v.channelid, v.title, v.description, v.defaultlanguage,
       {strict_long_sql('v.views')} AS viewcount, {strict_long_sql('v.likes')} AS likecount, {strict_long_sql('v.comments')} AS commentcount,
       v.region, v.year, v.month, v.day, c.id AS category_id, c.snippet_title AS category_title, {extra}
FROM {videos} v JOIN clean_categories c ON v.region = c.region AND v.category = c.id"""


# Reference SQL (DuckDB) for the results of the jobs above.
SERVING_LANDING_HISTORY_SQL = with_views("clean_categories") + """
, l AS (SELECT DISTINCT ON (region, year, month, day, run_id, position) *, snippet.publishedAt AS published, snippet.channelId AS channelid,
               snippet.title AS title, snippet.description AS description, snippet.defaultLanguage AS defaultlanguage,
               statistics.viewCount AS views, statistics.likeCount AS likes, statistics.commentCount AS comments, snippet.categoryId AS category
        FROM chart_entries)""" + _serving_sql("l", "v.run_id, v.fetched_at AS landed_at") + " AND v.year = c.year AND v.month = c.month AND v.day = c.day"
RECOVER_UNCATEGORIZED_SNAPSHOTS_SQL = with_views("clean_videos", "clean_categories") + f"""
, d AS (SELECT DISTINCT region, {SNAPSHOT_DATE_SQL} AS day_listed FROM clean_categories),
  n AS (SELECT *, {SNAPSHOT_DATE_SQL} AS date FROM clean_videos
        WHERE (region, {SNAPSHOT_DATE_SQL}) NOT IN (SELECT (region, day_listed) FROM d)),
  l AS (SELECT n.* REPLACE (n.day AS day), snippet_published_at AS published, snippet_channel_id AS channelid, snippet_title AS title,
               snippet_description AS description, snippet_default_language AS defaultlanguage, statistics_view_count AS views,
               statistics_like_count AS likes, statistics_comment_count AS comments, snippet_category_id AS category,
               (SELECT max(day_listed) FROM d WHERE d.region = n.region AND d.day_listed < n.date) AS category_day FROM n)""" + _serving_sql(
    "l", "v.category_day") + " AND v.category_day = CAST(c.year || '-' || c.month || '-' || c.day AS DATE)"
