"""Category jobs over the serving rows and the clean category layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import snapshot_date
from trendlake.operators.clean import clean_category_rows
from trendlake.operators.ranking import top_n_per_group
from trendlake.plans import inputs
from trendlake.plans.sql_views import with_views
from trendlake.schemas import SNAPSHOT
from trendlake.session import lake_path
from trendlake.sinks import read_or_empty, replace_snapshots


def _category_totals(served: DataFrame) -> DataFrame:
    return served.groupBy(*SNAPSHOT, "category_id").agg(
        F.min("category_title").alias("category_title"),
        F.count_distinct("id").alias("videos"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("viewcount").alias("views"),
        F.sum("likecount").alias("likes"),
        F.sum("commentcount").alias("comments"))


def category_totals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard totals per region, day and category id: videos, rows, views, likes, comments."""
    return _category_totals(inputs.serving(spark, root))


def region_day_top_category(spark: SparkSession, root: str) -> DataFrame:
    """The leading category of each served snapshot by distinct videos, with its share."""
    served = inputs.serving(spark, root)
    totals = _category_totals(served)
    top = top_n_per_group(totals, SNAPSHOT, [F.col("videos").desc(), F.col("views").desc_nulls_last(),
                                             F.col("category_id")], 1)
    ids = served.groupBy(*SNAPSHOT).agg(F.count_distinct("id").alias("_ids"))
    return (top.join(ids, SNAPSHOT)
               .select(*SNAPSHOT, "category_id", "category_title", "videos",
                       (F.col("videos").cast("double") / F.col("_ids")).alias("share")))


def engagement_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Like and comment rates per region and category over rows with all counts present."""
    served = inputs.serving(spark, root).where(
        F.col("viewcount").isNotNull() & F.col("likecount").isNotNull()
        & F.col("commentcount").isNotNull() & (F.col("viewcount") > 0))
    views = F.sum("viewcount").cast("double")
    return served.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("likecount").cast("double") / views).alias("like_rate"),
        (F.sum("commentcount").cast("double") / views).alias("comment_rate"))


def category_share_rolling(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Rolling ``days``-day share of each category among a region's served chart rows.

    Daily counts are small (region x day x category); each is spread to the
    ``days`` window ends it belongs to and summed, so no pairing of rows happens.
    """
    served = inputs.serving(spark, root).select("region", "category_id", snapshot_date().alias("date"))
    daily = served.groupBy("region", "date", "category_id").agg(F.count(F.lit(1)).alias("n"))
    ends = daily.select("region", "category_id", "n",
                        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("day"))
    served_days = daily.select("region", F.col("date").alias("day")).distinct()
    window_rows = (ends.join(served_days, ["region", "day"], "left_semi")
                       .groupBy("region", "day", "category_id").agg(F.sum("n").alias("window_rows")))
    total = Window.partitionBy("region", "day")
    return window_rows.select(
        "region", "day", "category_id", "window_rows",
        (F.col("window_rows").cast("double") / F.sum("window_rows").over(total)).alias("share"))


def hidden_stats_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of trending videos hiding likes or with comments off, per region and category."""
    served = inputs.serving(spark, root)
    per_id = served.groupBy("region", "category_id", "id").agg(
        F.max(F.col("likecount").isNull()).alias("_hidden"),
        F.max(F.col("commentcount").isNull()).alias("_off"))
    return (per_id.groupBy("region", "category_id")
                  .agg(F.count(F.lit(1)).alias("videos"), F.count_if("_hidden").alias("hidden_likes"),
                       F.count_if("_off").alias("comments_off"))
                  .withColumn("share_hidden_likes", F.col("hidden_likes").cast("double") / F.col("videos")))


def nonassignable_category_usage(spark: SparkSession, root: str) -> DataFrame:
    """Served rows and videos whose category is not assignable, per region and category."""
    served = inputs.serving(spark, root, keep_assignable=True).where(F.col("assignable") == F.lit(False))
    return served.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("videos"))


def duplicate_category_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by at least two category ids within one region and day."""
    cats = inputs.clean_categories(spark, root)
    grouped = cats.groupBy(*SNAPSHOT, F.col("snippet_title").alias("title")).agg(
        F.array_sort(F.collect_set("id")).alias("ids"))
    return grouped.where(F.size("ids") >= 2)


def title_history(cats: DataFrame) -> DataFrame:
    """Stretches of consecutive listed days with the same title per region and category id.

    Days are numbered per (region, id) over the days the id is listed; a title's
    stretch is a run of consecutive numbers, found as an island of
    ``day_number - row_number`` within (region, id, title).
    """
    listed = cats.select("region", F.col("id").alias("category_id"), F.col("snippet_title").alias("title"),
                         F.col("snippet_assignable").alias("assignable"), snapshot_date().alias("date"))
    per_title = listed.groupBy("region", "category_id", "title", "date").agg(
        F.min(F.struct(F.lit(0), "assignable")).getField("assignable").alias("assignable"))
    days = listed.select("region", "category_id", "date").distinct()
    numbered = days.withColumn(
        "_n", F.row_number().over(Window.partitionBy("region", "category_id").orderBy("date")))
    latest = days.groupBy("region", "category_id").agg(F.max("date").alias("_last"))
    t = per_title.join(numbered, ["region", "category_id", "date"])
    island = F.col("_n") - F.row_number().over(Window.partitionBy("region", "category_id", "title").orderBy("date"))
    stretches = (t.withColumn("_island", island)
                  .groupBy("region", "category_id", "title", "_island")
                  .agg(F.min(F.struct("date", "assignable")).alias("_first"), F.max("date").alias("valid_to")))
    return (stretches.join(latest, ["region", "category_id"])
                     .select("region", "category_id", "title",
                             F.col("_first.assignable").alias("assignable"),
                             F.col("_first.date").alias("valid_from"), "valid_to",
                             (F.col("valid_to") == F.col("_last")).alias("is_current")))


HISTORY_SCHEMA = ("region string, category_id string, title string, assignable boolean, "
                  "valid_from date, valid_to date, is_current boolean")


def category_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing history of category titles, kept as a table partitioned by region.

    The days seen so far are kept as clean category snapshots.  Each run adds or replaces the
    days of its input and derives the history from all of them, so the order in which days
    arrive doesn't matter and a rerun changes nothing.
    """
    days = lake_path(spark, root, "history", "category_days")
    lists = inputs.category_lists(spark, root)
    arrived = clean_category_rows(lists)
    replace_snapshots(arrived, days, cleared=lists)
    path = lake_path(spark, root, "history", "category_titles")
    history = title_history(read_or_empty(spark, days, arrived.schema))
    replace_snapshots(history, path, partition_cols=["region"], cleared=lists)
    stored = read_or_empty(spark, path, spark.createDataFrame([], HISTORY_SCHEMA).schema)
    return stored.select(*[c.split()[0] for c in HISTORY_SCHEMA.split(", ")])


# Reference SQL (DuckDB) for the results of the jobs above.
_TOTALS = """
  SELECT region, year, month, day, category_id, min(category_title) AS category_title,
         count(DISTINCT id) AS videos, count(*) AS rows, CAST(sum(viewcount) AS BIGINT) AS views,
         CAST(sum(likecount) AS BIGINT) AS likes, CAST(sum(commentcount) AS BIGINT) AS comments
  FROM serving GROUP BY ALL"""
CATEGORY_TOTALS_DAILY_SQL = with_views("serving") + _TOTALS
REGION_DAY_TOP_CATEGORY_SQL = with_views("serving") + ", t AS (" + _TOTALS + """),
  ids AS (SELECT region, year, month, day, count(DISTINCT id) AS n FROM serving GROUP BY ALL)
SELECT t.region, t.year, t.month, t.day, category_id, category_title, videos, CAST(videos AS DOUBLE) / ids.n AS share
FROM t JOIN ids USING (region, year, month, day)
QUALIFY row_number() OVER (PARTITION BY t.region, t.year, t.month, t.day
                           ORDER BY videos DESC, views DESC NULLS LAST, category_id) = 1"""
ENGAGEMENT_BY_CATEGORY_SQL = with_views("serving") + """
SELECT region, category_id, count(*) AS rows, CAST(sum(likecount) AS DOUBLE) / sum(viewcount) AS like_rate,
       CAST(sum(commentcount) AS DOUBLE) / sum(viewcount) AS comment_rate
FROM serving WHERE viewcount IS NOT NULL AND likecount IS NOT NULL AND commentcount IS NOT NULL AND viewcount > 0
GROUP BY ALL"""
CATEGORY_SHARE_ROLLING_SQL = with_views("serving") + """
, s AS (SELECT region, category_id, CAST(year || '-' || month || '-' || day AS DATE) AS d FROM serving),
  days AS (SELECT DISTINCT region, d FROM s),
  w AS (SELECT days.region, days.d AS day, s.category_id, count(*) AS window_rows
        FROM days JOIN s ON s.region = days.region AND s.d BETWEEN days.d - 6 AND days.d GROUP BY ALL)
SELECT region, day, category_id, window_rows,
       CAST(window_rows AS DOUBLE) / sum(window_rows) OVER (PARTITION BY region, day) AS share
FROM w"""
HIDDEN_STATS_SHARE_SQL = with_views("serving") + """
, v AS (SELECT region, category_id, id, bool_or(likecount IS NULL) AS h, bool_or(commentcount IS NULL) AS o
        FROM serving GROUP BY ALL)
SELECT region, category_id, count(*) AS videos, count(*) FILTER (WHERE h) AS hidden_likes,
       count(*) FILTER (WHERE o) AS comments_off,
       CAST(count(*) FILTER (WHERE h) AS DOUBLE) / count(*) AS share_hidden_likes
FROM v GROUP BY ALL"""
NONASSIGNABLE_CATEGORY_USAGE_SQL = with_views("serving_all") + """
SELECT region, category_id, count(*) AS rows, count(DISTINCT id) AS videos
FROM serving_all WHERE assignable = false GROUP BY ALL"""
DUPLICATE_CATEGORY_TITLES_SQL = with_views("clean_categories") + """
SELECT region, year, month, day, snippet_title AS title, list_sort(list(DISTINCT id)) AS ids
FROM clean_categories GROUP BY ALL HAVING count(DISTINCT id) >= 2"""
CATEGORY_TITLE_HISTORY_SQL = with_views("clean_categories") + """
, l AS (SELECT region, id AS category_id, snippet_title AS title, snippet_assignable AS assignable,
               CAST(year || '-' || month || '-' || day AS DATE) AS d FROM clean_categories),
  days AS (SELECT DISTINCT region, category_id, d FROM l),
  n AS (SELECT *, row_number() OVER (PARTITION BY region, category_id ORDER BY d) AS k,
               max(d) OVER (PARTITION BY region, category_id) AS last FROM days),
  t AS (SELECT region, category_id, title, d, min(assignable) AS assignable FROM l GROUP BY ALL),
  j AS (SELECT t.*, n.k, n.last, n.k - row_number() OVER (PARTITION BY t.region, t.category_id, t.title ORDER BY t.d) AS g
        FROM t JOIN n USING (region, category_id, d))
SELECT region, category_id, title, arg_min(assignable, d) AS assignable, min(d) AS valid_from, max(d) AS valid_to,
       max(d) = any_value(last) AS is_current
FROM j GROUP BY region, category_id, title, g"""
