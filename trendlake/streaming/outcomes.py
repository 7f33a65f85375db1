"""One current outcome per notified object, however often its notification comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.clean import clean_video_rows, envelope_status
from trendlake.operators.notifications import distinct_messages, records_of, with_routes
from trendlake.plans import inputs
from trendlake.plans.notifications import RECORDS_SQL
from trendlake.plans.sql_views import with_views
from trendlake.schemas import SNAPSHOT
from trendlake.session import lake_path
from trendlake.sinks import merge_by_key, read_or_empty
from trendlake.streaming.runner import run_arrivals_stream

DELIVERIES = "key string, message_id string, first_received timestamp, last_received timestamp"
OUTCOMES = ("key string, response_code int, rows bigint, notifications bigint, first_received timestamp, last_received timestamp, "
            "recorded_at timestamp")


def object_deliveries(batch: DataFrame) -> DataFrame:
    """Each key and message that names it, with the first and last delivery of the message in ``batch``."""
    named = records_of(distinct_messages(batch)).select("key", "message_id").distinct()
    return named.join(batch.groupBy("message_id").agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")), "message_id")


def snapshot_outcomes(entries: DataFrame, lists: DataFrame, touched: DataFrame) -> DataFrame:
    """``code`` and ``found`` (clean rows) of the landed snapshots that ``touched`` names, for each ``route``."""
    videos = clean_video_rows(entries.join(touched.where("route = 'videos'"), SNAPSHOT, "left_semi")).groupBy(*SNAPSHOT).agg(F.count("*").alias("found"))
    lists = envelope_status(lists.join(touched.where("route = 'categories'"), SNAPSHOT, "left_semi"))
    return videos.select(F.lit("videos").alias("route"), *SNAPSHOT, F.lit(200).alias("code"), "found").unionByName(
        lists.select(F.lit("categories").alias("route"), *SNAPSHOT, F.col("response_code").alias("code"), F.col("rows").alias("found")))


def arrival_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the outcome of each notified object in a table that has one row per key after every batch.

    400 for a key that names no dataset; 500 for one without a readable snapshot, without a landing, or whose category list is an error
    reply; else 200 with the snapshot's clean rows.  Messages are merged by key and id, so redeliveries in
    later batches, or a batch tried again, change no count.
    """
    folder = lake_path(spark, root, "stream", "outcomes")
    entries, lists = inputs.chart_entries(spark, root), inputs.category_lists(spark, root)
    schemas = [spark.createDataFrame([], ddl).schema for ddl in (DELIVERIES, OUTCOMES)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = object_deliveries(batch).cache()
        merge_by_key(new, f"{folder}/deliveries", ["key", "message_id"], prefer=["last_received"], combine={"first_received": F.min, "last_received": F.max})
        known = read_or_empty(spark, f"{folder}/deliveries", schemas[0]).join(new.select("key").distinct(), "key", "left_semi")
        objects = with_routes(known.groupBy("key").agg(F.count("*").alias("notifications"), F.min("first_received").alias("first_received"),
                                                       F.max("last_received").alias("last_received")))
        landed = snapshot_outcomes(entries, lists, objects.select("route", *SNAPSHOT).distinct())
        code = F.when(F.col("route").isNull(), 400).otherwise(F.coalesce("code", F.lit(500)))
        outcomes = objects.join(landed, ["route", *SNAPSHOT], "left").select(
            "key", code.alias("response_code"), F.when(code == 200, F.col("found")).otherwise(0).alias("rows"),
            "notifications", "first_received", "last_received", F.current_timestamp().alias("recorded_at"))
        merge_by_key(outcomes, f"{folder}/outcomes", ["key"], prefer=["recorded_at"])
        new.unpersist()

    run_arrivals_stream(spark, root, folder, handle)
    return read_or_empty(spark, f"{folder}/outcomes", schemas[1]).select(*schemas[1].fieldNames()[:-1])


# Reference SQL (DuckDB): the final table once every notification is consumed.
ARRIVAL_OUTCOMES_STREAM_SQL = RECORDS_SQL.replace("WITH ", with_views("clean_videos", "cur_env").rstrip() + ",\n", 1) + """
, k AS (SELECT DISTINCT key, route, region, year, month, day, message_id FROM routed),
  t AS (SELECT message_id, min(received_at) AS first_received, max(received_at) AS last_received FROM arrivals GROUP BY ALL),
  o AS (SELECT key, route, region, year, month, day, count(*) AS notifications, min(first_received) AS first_received, max(last_received) AS last_received
        FROM k JOIN t USING (message_id) GROUP BY ALL),
  s AS (SELECT 'videos' AS route, region, year, month, day, 200 AS code, count(*) AS found FROM clean_videos GROUP BY ALL
        UNION ALL
        SELECT 'categories', region, year, month, day, CASE WHEN items IS NULL THEN 500 ELSE 200 END, coalesce(len(items), 0) FROM cur_env)
SELECT key, CASE WHEN route IS NULL THEN 400 ELSE coalesce(code, 500) END AS response_code,
       CASE WHEN route IS NOT NULL AND code = 200 THEN found ELSE 0 END AS rows, notifications, first_received, last_received
FROM o LEFT JOIN s USING (route, region, year, month, day)"""
