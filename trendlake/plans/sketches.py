"""Approximate jobs: distinct videos, view percentiles and heavy channels with error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans import inputs


def approx_distinct_videos(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct videos per region and day, and per region overall."""
    items = inputs.items(spark, root).select("region", F.col("date").alias("day"), "id")
    cube = items.rollup("region", "day").agg(
        F.approx_count_distinct("id", rsd).alias("videos"), F.count(F.lit(1)).alias("exact_rows"))
    return cube.where(F.col("region").isNotNull()).select("region", "day", "videos", "exact_rows")


def approx_view_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of served view counts per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose rank
    error is at most ``rows / accuracy``.
    """
    served = inputs.serving(spark, root).where(F.col("viewcount").isNotNull())
    q = F.percentile_approx("viewcount", [0.5, 0.9, 0.99], accuracy)
    agg = served.groupBy("category_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("category_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_heavy_channels(spark: SparkSession, root: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Channels holding at least ``share`` of all chart slots, from a mergeable frequent-items summary.

    With ``tracked`` channels in the summary, a count is off by less than ``4 / tracked`` of all slots.
    Every channel from ``share`` on is reported, none below ``share`` less twice that error.
    Slots without a channel count together as one null channel.
    """
    error = 4 / tracked
    found = inputs.items(spark, root, "channel_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("channel_id").isNull()).alias("unnamed"),
        F.call_function("approx_top_k", F.col("channel_id"), F.lit(int(2 / share)), F.lit(tracked)).alias("top"))
    named = F.transform(F.filter("top", lambda t: t["item"].isNotNull()),
                        lambda t: F.struct(t["item"].alias("channel_id"), t["count"].alias("slots")))
    unnamed = F.array(F.struct(F.lit(None).cast("string").alias("channel_id"), F.col("unnamed").alias("slots")))
    return (found.select("total", F.inline(F.concat(named, unnamed)))
                 .where((F.col("slots") > 0) & (F.col("slots") >= (share - error) * F.col("total")))
                 .select("channel_id", "slots"))
