"""Chart jobs: positions, ranks, streaks and day-over-day movement of trending videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import calendar_date, parse_utc_instant
from trendlake.functions.columns import snapshot_date
from trendlake.operators.ranking import rank_within_groups, top_n_per_group
from trendlake.plans import inputs
from trendlake.plans.sql_views import SNAPSHOT_DATE_SQL, calendar_date_sql, with_views
from trendlake.schemas import SNAPSHOT


def dedupe_chart_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per video per snapshot: best position, appearances and views of the current landing."""
    return inputs.items(spark, root, "views").select(*SNAPSHOT, "id", "position", "appearances", "views")


def top_chart_positions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` items of each snapshot's current chart by position."""
    items = inputs.items(spark, root, "views", "title")
    ranked = top_n_per_group(items, SNAPSHOT, [F.col("position"), F.col("id")], n)
    return ranked.select(*SNAPSHOT, F.col("rank").cast("int").alias("rank"), "id", "title", "views")


def top_videos_by_views(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most-viewed served videos of each region and day."""
    served = inputs.serving(spark, root).where(F.col("viewcount").isNotNull())
    best = (served.groupBy(*SNAPSHOT, "id")
                  .agg(F.max(F.struct("viewcount", "title")).alias("_b"),
                       F.min("category_title").alias("category_title"))
                  .select(*SNAPSHOT, "id", F.col("_b.viewcount").alias("viewcount"),
                          F.col("_b.title").alias("title"), "category_title"))
    ranked = top_n_per_group(best, SNAPSHOT, [F.col("viewcount").desc(), F.col("id")], n)
    return ranked.select(*SNAPSHOT, F.col("rank").cast("int").alias("rank"), "id", "title",
                         "category_title", "viewcount")


def _with_previous_day(items: DataFrame) -> DataFrame:
    """Items with the id's previous chart date and views in the same region."""
    w = Window.partitionBy("region", "id").orderBy("date")
    return (items.withColumn("prev_day", F.lag("date").over(w))
                 .withColumn("prev_views", F.lag("views").over(w)))


def day_over_day_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each item's view growth since the id's previous day on the same region's chart."""
    items = _with_previous_day(inputs.items(spark, root, "views"))
    prev = F.col("prev_views")
    ratio = F.when(prev.isNotNull() & (prev != 0) & F.col("views").isNotNull(),
                   F.col("views").cast("double") / prev.cast("double"))
    return items.select(
        "region", "id", F.col("date").alias("day"), "views", "prev_day",
        F.datediff("date", "prev_day").alias("gap_days"),
        "prev_views", (F.col("views") - prev).alias("delta"), ratio.alias("ratio"))


def chart_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive calendar days a video stays on a region's chart."""
    items = inputs.items(spark, root)
    w = Window.partitionBy("region", "id").orderBy("date")
    island = F.date_sub("date", F.row_number().over(w))
    grouped = items.withColumn("_island", island).groupBy("region", "id", "_island").agg(
        F.min("date").alias("start_day"), F.max("date").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.min("position").alias("best_position"))
    return grouped.select("region", "id", "start_day", "end_day", "days", "best_position")


def cross_region_reach(spark: SparkSession, root: str) -> DataFrame:
    """How widely each video trended: regions, days and snapshots over the period."""
    items = inputs.items(spark, root, "views")
    return items.groupBy("id").agg(
        F.count_distinct("region").alias("regions"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("region", "date").alias("snapshots"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.max("views").alias("max_views"))


def new_entries_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day: distinct videos, those not on yesterday's chart, and returning ones."""
    items = _with_previous_day(inputs.items(spark, root, "views"))
    is_new = F.col("prev_day").isNull() | (F.col("prev_day") != F.date_sub("date", 1))
    returning = is_new & F.col("prev_day").isNotNull()
    return (items.groupBy("region", F.col("date").alias("day"))
                 .agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(is_new).alias("new"),
                      F.count_if(returning).alias("returning")))


def chart_churn(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard similarity of each region's chart ids with the previous day's."""
    items = _with_previous_day(inputs.items(spark, root, "views"))
    kept_flag = F.col("prev_day") == F.date_sub("date", 1)
    daily = items.groupBy("region", "date").agg(F.count(F.lit(1)).alias("n"), F.count_if(kept_flag).alias("kept"))
    yesterday = daily.select("region", F.date_add("date", 1).alias("date"), F.col("n").alias("n_prev"))
    both = daily.join(yesterday, ["region", "date"], "inner")
    union = F.col("n") + F.col("n_prev") - F.col("kept")
    return both.select("region", F.col("date").alias("day"), "kept",
                       (F.col("kept").cast("double") / union.cast("double")).alias("jaccard"))


def _ranked_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with their 1-based rank in the snapshot's chart, by position."""
    items = inputs.items(spark, root).select(*SNAPSHOT, "id", "date", "position")
    return rank_within_groups(items, SNAPSHOT, [F.col("position"), F.col("id")])


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Rank change of each video versus the previous calendar day in the same region."""
    ranked = _ranked_items(spark, root).select("region", "id", "date", "rank")
    prev = ranked.select("region", "id", F.date_add("date", 1).alias("date"), F.col("rank").alias("prev_rank"))
    both = ranked.join(prev, ["region", "id", "date"], "inner")
    return both.select("region", F.col("date").alias("day"), "id", "rank", "prev_rank",
                       (F.col("prev_rank") - F.col("rank")).alias("move"))


def peak_position(spark: SparkSession, root: str) -> DataFrame:
    """Each video's best rank per region, the first day it reached it and its days on chart."""
    ranked = _ranked_items(spark, root)
    return (ranked.groupBy("region", "id")
                  .agg(F.min(F.struct("rank", "date")).alias("_p"),
                       F.count_distinct("date").alias("days_on_chart"))
                  .select("region", "id", F.col("_p.rank").alias("best_rank"),
                          F.col("_p.date").alias("peak_day"), "days_on_chart"))


VIRAL_THRESHOLDS = [1_000_000, 10_000_000, 100_000_000]


def viral_threshold_crossings(spark: SparkSession, root: str, thresholds=VIRAL_THRESHOLDS) -> DataFrame:
    """First day (and first region that day) each video's views reached each threshold."""
    items = inputs.items(spark, root, "views").where(F.col("views").isNotNull())
    levels = F.array(*[F.lit(t).cast("long") for t in thresholds])
    crossed = items.select("id", "region", "date",
                           F.explode(F.filter(levels, lambda t: F.col("views") >= t)).alias("threshold"))
    return (crossed.groupBy("id", "threshold").agg(F.min(F.struct("date", "region")).alias("_f"))
                   .select("id", "threshold", F.col("_f.date").alias("first_day"),
                           F.col("_f.region").alias("first_region")))


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per served snapshot: rows, distinct videos, total and median views, categories."""
    served = inputs.serving(spark, root)
    return served.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("videos"),
        F.sum("viewcount").alias("total_views"),
        F.percentile(F.col("viewcount"), F.lit(0.5)).alias("median_views"),
        F.count_distinct("category_id").alias("categories"))


def publish_to_trend_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from a video's publication to its first trending appearance."""
    clean = inputs.clean_videos(spark, root).select(
        "id", "region", snapshot_date().alias("date"),
        calendar_date("snippet_published_at").alias("published"))
    per_id = clean.groupBy("id").agg(F.min(F.struct("date", "region")).alias("_f"),
                                     F.min("published").alias("published"))
    return per_id.select("id", "published", F.col("_f.date").alias("first_day"),
                         F.col("_f.region").alias("first_region"),
                         F.datediff(F.col("_f.date"), F.col("published")).alias("lag_days"))


def publish_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per region, how many distinct trending videos were published in each UTC hour."""
    clean = inputs.clean_videos(spark, root).select(
        "region", "id", parse_utc_instant("snippet_published_at").alias("published"))
    first = clean.where(F.col("published").isNotNull()).groupBy("region", "id").agg(
        F.min("published").alias("published"))
    return (first.groupBy("region", F.hour("published").cast("int").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("videos")))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each declared default language among a region's distinct trending videos."""
    clean = inputs.clean_videos(spark, root)
    lang = F.split(F.lower(F.trim(F.col("snippet_default_language"))), "-").getItem(0)
    lang = F.when(lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang)
    pairs = clean.select("region", "id", lang.alias("language")).distinct()
    per_lang = pairs.groupBy("region", "language").agg(F.count(F.lit(1)).alias("videos"))
    per_region = clean.select("region", "id").distinct().groupBy("region").agg(F.count(F.lit(1)).alias("_ids"))
    return (per_lang.join(per_region, "region")
                    .select("region", "language", "videos",
                            (F.col("videos").cast("double") / F.col("_ids")).alias("share")))


def snapshot_rank_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How each category's served videos spread over a snapshot's chart: extremes, quartiles and median of their ranks.

    Quartiles are read off the videos' places within the category, so no group is held in memory.
    """
    group = [*SNAPSHOT, "category_id"]
    served = inputs.serving(spark, root).select(*group, "id", "category_title")
    served = served.groupBy(*group, "id").agg(F.min("category_title").alias("category_title"))
    ranks = _ranked_items(spark, root).select(*SNAPSHOT, "id", F.col("rank").alias("chart_rank"))
    placed = rank_within_groups(served.join(ranks, [*SNAPSHOT, "id"]), group, [F.col("chart_rank")], "place")
    totals = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("videos"))

    def at_fraction(fraction: float):
        """The rank at a fraction of the places, linear between two neighbours."""
        spot = (F.col("videos") - 1) * F.lit(fraction) + 1
        return F.sum(F.greatest(F.lit(0.0), 1 - F.abs(F.col("place") - spot)) * F.col("chart_rank"))

    return (placed.join(totals, group).groupBy(*group, "videos")
            .agg(F.min("category_title").alias("category_title"),
                 F.min("chart_rank").alias("best_rank"), at_fraction(0.25).alias("lower_quartile"),
                 at_fraction(0.5).alias("median_rank"), at_fraction(0.75).alias("upper_quartile"),
                 F.max("chart_rank").alias("worst_rank"))
            .select(*group, "category_title", "videos", "best_rank", "lower_quartile", "median_rank", "upper_quartile",
                    "worst_rank"))


# Reference SQL (DuckDB) for the results of the jobs above.
DEDUPE_CHART_ITEMS_SQL = with_views("items") + """
SELECT region, year, month, day, id, position, appearances, views FROM items"""
TOP_CHART_POSITIONS_SQL = with_views("ranked_items") + """
SELECT region, year, month, day, rank, id, title, views FROM ranked_items WHERE rank <= 10"""
TOP_VIDEOS_BY_VIEWS_SQL = with_views("serving") + """
, best AS (
  SELECT region, year, month, day, id, max(viewcount) AS viewcount, min(category_title) AS category_title,
         arg_max(title, viewcount) AS title
  FROM serving WHERE viewcount IS NOT NULL GROUP BY ALL)
SELECT region, year, month, day,
       CAST(row_number() OVER (PARTITION BY region, year, month, day ORDER BY viewcount DESC, id) AS INTEGER) AS rank,
       id, title, category_title, viewcount
FROM best QUALIFY rank <= 10"""
DAY_OVER_DAY_GROWTH_SQL = with_views("items") + """
, p AS (SELECT *, lag(date) OVER w AS prev_day, lag(views) OVER w AS prev_views FROM items
        WINDOW w AS (PARTITION BY region, id ORDER BY date))
SELECT region, id, date AS day, views, prev_day, CAST(date - prev_day AS INTEGER) AS gap_days, prev_views,
       views - prev_views AS delta,
       CASE WHEN prev_views <> 0 THEN CAST(views AS DOUBLE) / prev_views END AS ratio
FROM p"""
CHART_STREAKS_SQL = with_views("items") + """
, s AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY region, id ORDER BY date) AS INTEGER) AS grp FROM items)
SELECT region, id, min(date) AS start_day, max(date) AS end_day, CAST(count(*) AS INTEGER) AS days,
       min(position) AS best_position
FROM s GROUP BY region, id, grp"""
CROSS_REGION_REACH_SQL = with_views("items") + """
SELECT id, count(DISTINCT region) AS regions, count(DISTINCT date) AS days,
       count(DISTINCT (region, date)) AS snapshots, min(date) AS first_day, max(date) AS last_day,
       max(views) AS max_views
FROM items GROUP BY id"""
NEW_ENTRIES_DAILY_SQL = with_views("items") + """
, p AS (SELECT *, lag(date) OVER (PARTITION BY region, id ORDER BY date) AS prev FROM items)
SELECT region, date AS day, count(*) AS total,
       count(*) FILTER (WHERE prev IS NULL OR prev <> date - 1) AS new,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> date - 1) AS returning
FROM p GROUP BY region, date"""
CHART_CHURN_SQL = with_views("items") + """
, d AS (SELECT DISTINCT region, date, id FROM items),
  k AS (SELECT a.region, a.date, count(b.id) AS kept FROM d a LEFT JOIN d b
        ON a.region = b.region AND a.id = b.id AND b.date = a.date - 1 GROUP BY a.region, a.date),
  n AS (SELECT region, date, count(*) AS n FROM d GROUP BY ALL)
SELECT k.region, k.date AS day, k.kept, CAST(k.kept AS DOUBLE) / (n1.n + n0.n - k.kept) AS jaccard
FROM k JOIN n n1 ON n1.region = k.region AND n1.date = k.date
       JOIN n n0 ON n0.region = k.region AND n0.date = k.date - 1"""
RANK_MOVEMENT_SQL = with_views("ranked_items") + """
SELECT a.region, a.date AS day, a.id, a.rank, b.rank AS prev_rank, b.rank - a.rank AS move
FROM ranked_items a JOIN ranked_items b ON a.region = b.region AND a.id = b.id AND b.date = a.date - 1"""
PEAK_POSITION_SQL = with_views("ranked_items") + """
SELECT region, id, min(rank) AS best_rank, arg_min(date, (rank, date)) AS peak_day, count(DISTINCT date) AS days_on_chart
FROM ranked_items GROUP BY region, id"""
SNAPSHOT_RANK_DISTRIBUTION_SQL = with_views("ranked_items", "serving") + """
, s AS (SELECT region, year, month, day, category_id, id, min(category_title) AS title FROM serving GROUP BY ALL)
SELECT region, year, month, day, category_id, min(s.title) AS category_title, count(*) AS videos, min(rank) AS best_rank,
       quantile_cont(CAST(rank AS DOUBLE), 0.25) AS lower_quartile, quantile_cont(CAST(rank AS DOUBLE), 0.5) AS median_rank,
       quantile_cont(CAST(rank AS DOUBLE), 0.75) AS upper_quartile, max(rank) AS worst_rank
FROM s JOIN ranked_items USING (region, year, month, day, id) GROUP BY region, year, month, day, category_id"""
VIRAL_THRESHOLD_CROSSINGS_SQL = with_views("items") + """
, t AS (SELECT unnest([1000000, 10000000, 100000000]) AS threshold)
SELECT id, CAST(threshold AS BIGINT) AS threshold, min(date) AS first_day, arg_min(region, (date, region)) AS first_region
FROM items JOIN t ON views >= threshold GROUP BY id, threshold"""
SNAPSHOT_SUMMARY_SQL = with_views("serving") + """
SELECT region, year, month, day, count(*) AS rows, count(DISTINCT id) AS videos,
       CAST(sum(viewcount) AS BIGINT) AS total_views, median(CAST(viewcount AS DOUBLE)) AS median_views,
       count(DISTINCT category_id) AS categories
FROM serving GROUP BY ALL"""
PUBLISH_TO_TREND_LAG_SQL = with_views("clean_videos") + f"""
, c AS (SELECT id, region, {SNAPSHOT_DATE_SQL} AS date, {calendar_date_sql('snippet_published_at')} AS published
        FROM clean_videos)
SELECT id, min(published) AS published, min(date) AS first_day, arg_min(region, (date, region)) AS first_region,
       CAST(min(date) - min(published) AS INTEGER) AS lag_days
FROM c GROUP BY id"""
PUBLISH_HOUR_PROFILE_SQL = with_views("clean_videos") + """
, c AS (SELECT region, id, min(TRY_CAST(replace(replace(snippet_published_at, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS t
        FROM clean_videos
        WHERE regexp_full_match(snippet_published_at,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z')
        GROUP BY ALL)
SELECT region, CAST(hour(t) AS INTEGER) AS hour, count(*) AS videos FROM c WHERE t IS NOT NULL GROUP BY ALL"""
LANGUAGE_MIX_SQL = with_views("clean_videos") + """
, l AS (SELECT DISTINCT region, id,
          CASE WHEN coalesce(split_part(lower(trim(snippet_default_language)), '-', 1), '') = '' THEN 'unknown'
               ELSE split_part(lower(trim(snippet_default_language)), '-', 1) END AS language
        FROM clean_videos),
  r AS (SELECT region, count(DISTINCT id) AS n FROM clean_videos GROUP BY region)
SELECT l.region, language, count(*) AS videos, CAST(count(*) AS DOUBLE) / any_value(r.n) AS share
FROM l JOIN r USING (region) GROUP BY l.region, language"""
