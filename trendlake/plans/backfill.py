"""Rebuild the clean layers from stored raw JSON objects, whatever state some of them are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import path_segment
from trendlake.operators.clean import clean_category_rows, snake_path
from trendlake.plans.refresh import raw_category_envelopes, raw_video_rows
from trendlake.schemas import CATEGORIES_DATASET, CLEAN_VIDEO_COLUMNS, CLEAN_VIDEO_FIELDS, SNAPSHOT, VIDEOS_DATASET
from trendlake.sinks import replace_snapshots


def read_objects(spark: SparkSession, raw_path: str, dataset: str) -> DataFrame:
    """Every stored object of ``dataset``: ``key``, its snapshot, ``fetched_at`` and ``value``.

    ``value`` is the object's text, null when its bytes aren't valid UTF-8: bytes are never replaced or left out.
    An object is the one file of its snapshot's folder, so the folder names it.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{raw_path}/{dataset}")
             .select("path", "modificationTime", "content"))
    segments = [path_segment("path", name).alias(name) for name in SNAPSHOT]
    named = files.select(*segments, F.col("modificationTime").alias("fetched_at"), F.try_validate_utf8(F.col("content").cast("string")).alias("value"))
    folder = [F.concat(F.lit(f"{name}="), name) for name in SNAPSHOT]
    return named.select(F.concat_ws("/", F.lit(dataset), *folder, F.lit("data.json")).alias("key"), "*")


def object_outcomes(objects: DataFrame, items) -> DataFrame:
    """``key``, ``response_code``, ``reason`` and ``rows`` of each object; ``items`` counts its items, null without any list."""
    reason = F.when(F.col("value").isNull(), "invalid_utf8").when(F.col("items").isNull(), "no_items")
    return objects.select("key", "value", items.cast("long").alias("items")).select(
        "key", F.when(reason.isNull(), 200).otherwise(500).alias("response_code"), reason.alias("reason"),
        F.coalesce(F.when(reason.isNull(), F.col("items")), F.lit(0)).cast("long").alias("rows"))


def backfill_clean_layers(spark: SparkSession, raw_path: str, clean_path: str) -> DataFrame:
    """Rebuild both clean layers below ``clean_path`` from the objects below ``raw_path``; one outcome row per object.

    An object that can't be read leaves its snapshot without rows and stops no other.  ``response_code`` is 500 with reason
    ``invalid_utf8`` or ``no_items``, else 200; ``rows`` counts the object's clean rows.
    """
    charts = read_objects(spark, raw_path, VIDEOS_DATASET)
    rows = raw_video_rows(charts).select(*[F.col(path).alias(snake_path(path)) for path in CLEAN_VIDEO_FIELDS], *SNAPSHOT)
    replace_snapshots(rows.select(*CLEAN_VIDEO_COLUMNS), f"{clean_path}/{VIDEOS_DATASET}", cleared=charts, gathered=True)

    lists = read_objects(spark, raw_path, CATEGORIES_DATASET)
    replace_snapshots(clean_category_rows(raw_category_envelopes(lists)), f"{clean_path}/{CATEGORIES_DATASET}", cleared=lists)

    listed = F.from_json("value", "items array<string>").getField("items")
    return object_outcomes(charts, F.json_array_length("value")).unionByName(
        object_outcomes(lists, F.when(listed.isNotNull(), F.size(listed))))
