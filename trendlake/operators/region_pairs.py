"""Counts over pairs of regions that the same videos reached.

A video's regions are gathered in one row, at most one entry per region however often it charted,
and paired there.  Pairs are counted in each task first, so the shuffle carries at most one row
per pair and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def region_index(regions: DataFrame) -> DataFrame:
    """Dense 0-based index ``ri`` of the distinct regions."""
    return (regions.select("region").distinct()
                   .withColumn("ri", (F.row_number().over(Window.orderBy("region")) - 1).cast("int")))


def shared_counts(memberships: DataFrame) -> DataFrame:
    """``region_a < region_b`` with the number of ids both reached (pairs sharing >= 1 id)."""
    per_id = memberships.groupBy("id").agg(F.collect_set("region").alias("regions"))
    first = per_id.select(F.explode("regions").alias("region_a"), "regions")
    later = F.filter("regions", lambda region: region > F.col("region_a"))
    return (first.select("region_a", F.explode(later).alias("region_b"))
                 .groupBy("region_a", "region_b").agg(F.count(F.lit(1)).alias("shared")))


def earlier_counts(first_days: DataFrame) -> DataFrame:
    """``(region_a, region_b, w)``: ids whose first day in A is strictly before that in B."""
    per_id = (first_days.where(F.col("region").isNotNull()).groupBy("id")
                        .agg(F.collect_list(F.struct("region", "first_day")).alias("reached")))
    first = per_id.select(F.explode("reached").alias("a"), "reached")
    later = F.filter("reached", lambda b: b["first_day"] > F.col("a.first_day"))
    return (first.select(F.col("a.region").alias("region_a"), F.explode(later).alias("b"))
                 .groupBy("region_a", F.col("b.region").alias("region_b")).agg(F.count(F.lit(1)).alias("w")))
