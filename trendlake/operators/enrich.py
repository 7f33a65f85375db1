"""Join clean videos to the same snapshot's categories and type the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import served_date_text, strict_long
from trendlake.operators.joins import bounded_side
from trendlake.schemas import SERVING_COLUMNS, SNAPSHOT


def serving_rows(clean_videos: DataFrame, clean_categories: DataFrame,
                 keep_assignable: bool = False, carried: tuple[str, ...] = (),
                 shared: tuple[str, ...] = ()) -> DataFrame:
    """The typed 15-column serving rows.

    Inner equi-join on the snapshot and ``snippet_category_id = id`` as exact
    strings (null never matches).  Repeats on either side multiply.  The category
    side has one row per category item and snapshot, so it is size-checked and
    broadcast; beyond the limit Spark shuffles both sides on the join keys.
    ``carried`` names further video columns, which follow the serving columns; ``shared`` names columns
    that both sides have and that must be equal too.
    """
    cats = clean_categories.select(
        *SNAPSHOT, *shared, F.col("id").alias("category_id"), F.col("snippet_title").alias("category_title"),
        F.col("snippet_assignable").alias("assignable"))
    if not keep_assignable:
        cats = cats.drop("assignable")
    cats = bounded_side(cats)
    videos = clean_videos.select(
        "id",
        served_date_text("snippet_published_at").alias("publishedat"),
        F.col("snippet_channel_id").alias("channelid"),
        F.col("snippet_title").alias("title"),
        F.col("snippet_description").alias("description"),
        F.col("snippet_default_language").alias("defaultlanguage"),
        strict_long("statistics_view_count").alias("viewcount"),
        strict_long("statistics_like_count").alias("likecount"),
        strict_long("statistics_comment_count").alias("commentcount"),
        *SNAPSHOT,
        F.col("snippet_category_id").alias("category_id"), *carried, *shared)
    joined = videos.join(cats, [*SNAPSHOT, *shared, "category_id"], "inner")
    extra = [*(["assignable"] if keep_assignable else []), *carried, *shared]
    return joined.select(*SERVING_COLUMNS, *extra)


def dropped_videos(clean_videos: DataFrame, clean_categories: DataFrame) -> DataFrame:
    """Clean video rows that match no category item, with the reason they are dropped.

    ``null_category`` when the category id is null; ``no_category_snapshot`` when
    the snapshot has no clean category rows; else ``unknown_category``.
    """
    keys = bounded_side(clean_categories.select(*SNAPSHOT, F.col("id").alias("category_id")).distinct())
    snaps = bounded_side(clean_categories.select(*SNAPSHOT).distinct().withColumn("_listed", F.lit(True)))
    videos = clean_videos.select("id", F.col("snippet_category_id").alias("category_id"), *SNAPSHOT)
    unmatched = videos.join(keys, [*SNAPSHOT, "category_id"], "left_anti")
    reason = (F.when(F.col("category_id").isNull(), F.lit("null_category"))
              .when(F.col("_listed").isNull(), F.lit("no_category_snapshot"))
              .otherwise(F.lit("unknown_category")))
    return (unmatched.join(snaps, SNAPSHOT, "left")
                     .select("id", "category_id", *SNAPSHOT, reason.alias("reason")))
