"""Channel jobs: chart slots, reach and daily totals per channel.

One channel can hold a large share of all chart rows; every job here groups with
map-side partial aggregation, so that channel's rows are combined in each task
before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.ranking import global_rank
from trendlake.plans import inputs
from trendlake.plans.sql_views import with_views


def channel_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Channels ranked by chart slots held (ties by channel id), with videos, regions and peak views."""
    items = inputs.items(spark, root, "channel_id", "views")
    per_channel = items.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count_distinct("id").alias("videos"),
        F.count_distinct("region").alias("regions"), F.max("views").alias("max_views"))
    ranked = global_rank(per_channel, [F.col("slots").desc(), F.col("channel_id").asc_nulls_first()])
    return ranked.select("channel_id", "slots", "videos", "regions", "max_views", "rank")


def channel_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and day: chart slots, regions, and the summed best views of its videos.

    One pass over the items: a window over (channel, day, video), at most one row
    per region, marks each video's best views once, then one grouping per
    channel and day yields all three totals.
    """
    items = inputs.items(spark, root, "channel_id", "views").select("channel_id", "date", "id", "region", "views")
    per_video = Window.partitionBy("channel_id", "date", "id")
    marked = (items.withColumn("_best", F.max("views").over(per_video))
                   .withColumn("_first", F.row_number().over(per_video.orderBy("region")) == 1))
    return (marked.groupBy("channel_id", F.col("date").alias("day"))
                  .agg(F.count(F.lit(1)).alias("slots"), F.count_distinct("region").alias("regions"),
                       F.sum(F.when(F.col("_first"), F.col("_best"))).alias("views")))


def channel_region_footprint(spark: SparkSession, root: str, month_days: int = 31) -> DataFrame:
    """Per channel: regions reached, share of the month's days on a chart, and its top region."""
    items = inputs.items(spark, root, "channel_id")
    reach = items.groupBy("channel_id").agg(
        F.count_distinct("region").alias("regions"), F.count_distinct("date").alias("days"))
    per_region = items.groupBy("channel_id", "region").agg(F.count(F.lit(1)).alias("_n"))
    top = per_region.groupBy("channel_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_k"), F.col("region"))).getField("region").alias("top_region"))
    return (reach.join(top, "channel_id", "left")
                 .select("channel_id", "regions", "days",
                         (F.col("days").cast("double") / F.lit(month_days)).alias("day_share"), "top_region"))


# Reference SQL (DuckDB) for the results of the jobs above.
CHANNEL_LEADERBOARD_SQL = with_views("items") + """
SELECT channel_id, count(*) AS slots, count(DISTINCT id) AS videos, count(DISTINCT region) AS regions,
       max(views) AS max_views,
       CAST(row_number() OVER (ORDER BY count(*) DESC, channel_id NULLS FIRST) AS INTEGER) AS rank
FROM items GROUP BY channel_id"""
CHANNEL_DAILY_TOTALS_SQL = with_views("items") + """
, v AS (SELECT channel_id, date, id, max(views) AS v FROM items GROUP BY ALL)
SELECT i.channel_id, i.date AS day, count(*) AS slots, count(DISTINCT region) AS regions,
       (SELECT CAST(sum(v) AS BIGINT) FROM v WHERE v.channel_id IS NOT DISTINCT FROM i.channel_id AND v.date = i.date) AS views
FROM items i GROUP BY i.channel_id, i.date"""
CHANNEL_REGION_FOOTPRINT_SQL = with_views("items") + """
, r AS (SELECT channel_id, region, count(*) AS n FROM items GROUP BY ALL)
SELECT channel_id, count(DISTINCT region) AS regions, count(DISTINCT date) AS days,
       count(DISTINCT date) / 31.0 AS day_share,
       (SELECT region FROM r WHERE r.channel_id IS NOT DISTINCT FROM i.channel_id ORDER BY n DESC, region LIMIT 1) AS top_region
FROM items i GROUP BY channel_id"""
