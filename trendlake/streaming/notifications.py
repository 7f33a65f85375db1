"""Notification stream jobs: decode, deduplicate, count, track readiness, clean and enrich."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import utc_hour_start
from trendlake.operators.clean import clean_category_rows, clean_video_rows
from trendlake.operators.enrich import serving_rows
from trendlake.operators.notifications import distinct_messages, named_objects, records_of, with_routes
from trendlake.plans import inputs
from trendlake.plans.cleaning import write_clean_categories, write_clean_videos
from trendlake.plans.notifications import RECORDS_SQL
from trendlake.plans.serving import publish_serving, serving_table_name
from trendlake.plans.sql_views import with_views
from trendlake.schemas import (
    CLEAN_CATEGORY_SCHEMA,
    CLEAN_VIDEO_SCHEMA,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
    SNAPSHOT,
)
from trendlake.session import lake_path
from trendlake.sinks import append_rows, read_or_empty
from trendlake.streaming.runner import batch_results, run_arrivals_stream

RECORD_SCHEMA = ("message_id string, record_index int, received_at timestamp, event_time timestamp, "
                 "bucket string, key string")


def _batch_records(batch: DataFrame) -> DataFrame:
    return records_of(distinct_messages(batch))


def _arrival_records(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Records of all notifications consumed so far; deliveries in several batches count once."""
    rows = batch_results(spark, root, folder, _batch_records, RECORD_SCHEMA)
    return (rows.groupBy("message_id", "record_index")
                .agg(F.min("received_at").alias("received_at"), F.min(F.struct("event_time", "bucket", "key")).alias("_r"))
                .select("message_id", "record_index", "received_at", "_r.*"))


def decode_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Stream notifications into one row per record with bucket and form-decoded key.

    Redeliveries count once (``received_at`` is the earliest delivery); a restart
    after a stop neither loses nor repeats rows.
    """
    return _arrival_records(spark, root, lake_path(spark, root, "stream", "arrival_records"))


def dedupe_notifications_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream notifications into one row per message id with its earliest delivery and their number."""
    rows = batch_results(spark, root, lake_path(spark, root, "stream", "messages"), distinct_messages,
                         "message_id string, received_at timestamp, deliveries bigint, payload string")
    return rows.groupBy("message_id").agg(F.min("received_at").alias("received_at"),
                                          F.sum("deliveries").alias("deliveries"), F.min("payload").alias("payload"))


def arrival_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time counts of notified records and objects per dataset route.

    Late records, days late even, still count and none is dropped.
    """
    records = with_routes(_arrival_records(spark, root, lake_path(spark, root, "stream", "arrival_counts")))
    counts = records.groupBy(utc_hour_start("event_time").alias("window_start"),
                             F.coalesce("route", F.lit("rejected")).alias("dataset")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("objects"))
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "dataset", "records", "objects")


def snapshot_readiness_stream(spark: SparkSession, root: str) -> DataFrame:
    """When each snapshot first had both its videos and its categories notified."""

    def earliest(batch: DataFrame) -> DataFrame:
        first = lambda route: F.min(F.when(F.col("route") == route, F.col("received_at")))
        return with_routes(_batch_records(batch)).where(F.col("route").isNotNull()).groupBy(*SNAPSHOT).agg(
            first("videos").alias("videos_at"), first("categories").alias("categories_at"))

    ddl = "region string, year string, month string, day string, videos_at timestamp, categories_at timestamp"
    rows = batch_results(spark, root, lake_path(spark, root, "stream", "readiness"), earliest, ddl)
    out = rows.groupBy(*SNAPSHOT).agg(F.min("videos_at").alias("videos_at"), F.min("categories_at").alias("categories_at"))
    ready = F.when(F.col("videos_at").isNotNull() & F.col("categories_at").isNotNull(),
                   F.greatest("videos_at", "categories_at"))
    return out.select(*SNAPSHOT, "videos_at", "categories_at", ready.alias("ready_at"))


def clean_on_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clean each notified video snapshot as its notification arrives.

    The snapshot's clean partition is rebuilt from its current landing and
    replaced; repeated or late notifications rebuild the same rows.  Every
    notified object gets a status row.
    """
    folder = lake_path(spark, root, "stream", "clean_videos")
    table = f"{folder}/clean/trending-videos"
    entries = inputs.chart_entries(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        objects = named_objects(_batch_records(batch), "videos").cache()
        if not objects.isEmpty():
            touched = objects.select(*SNAPSHOT).distinct()
            rows = clean_video_rows(entries.join(touched, SNAPSHOT, "left_semi"))
            write_clean_videos(rows, table, f"{folder}/status", touched=touched, objects=objects)
        objects.unpersist()

    run_arrivals_stream(spark, root, folder, handle)
    return read_or_empty(spark, table, CLEAN_VIDEO_SCHEMA)


def clean_categories_on_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clean each notified category snapshot as its notification arrives (status 500 for null items)."""
    folder = lake_path(spark, root, "stream", "clean_categories")
    table = f"{folder}/clean/video-categories"
    lists = inputs.category_lists(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        objects = named_objects(_batch_records(batch), "categories").cache()
        write_clean_categories(lists.join(objects, SNAPSHOT, "left_semi"), table, f"{folder}/status", objects=objects)
        objects.unpersist()

    run_arrivals_stream(spark, root, folder, handle)
    return read_or_empty(spark, table, CLEAN_CATEGORY_SCHEMA)


RUN_SCHEMA = "run_id string, status_code int, msg string, snapshots bigint, batch long"


def triggered_enrich_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the serving rows of every snapshot touched by new notifications.

    Both clean sides of each touched snapshot are rebuilt from the landed tables
    (whatever order videos and categories arrived in) and the serving partitions
    replaced; each trigger records a run row with status 200, or 500 and the error.
    """
    folder = lake_path(spark, root, "stream", "enrich")
    serving_path = f"{folder}/serving"
    table = serving_table_name(root + "#triggered")
    entries = inputs.chart_entries(spark, root)
    lists = inputs.category_lists(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        try:
            touched = named_objects(_batch_records(batch)).select(*SNAPSHOT).distinct().cache()
            videos = clean_video_rows(entries.join(touched, SNAPSHOT, "left_semi"))
            cats = clean_category_rows(lists.join(touched, SNAPSHOT, "left_semi"))
            rows = serving_rows(videos, cats)
            publish_serving(spark, rows, serving_path, table, f"{folder}/drift", cleared=touched)
            n = touched.count()
            touched.unpersist()
            run = [(run_id, 200, f"Enrich run {run_id} refreshed {n} snapshots", n, batch_id)]
        except Exception as err:
            # The batch stays uncommitted, so the next start refreshes its snapshots again.
            run = [(run_id, 500, f"Error refreshing serving table: {type(err).__name__}: {err}", 0, batch_id)]
            append_rows(spark.createDataFrame(run, RUN_SCHEMA), f"{folder}/runs")
            raise
        append_rows(spark.createDataFrame(run, RUN_SCHEMA), f"{folder}/runs")

    run_arrivals_stream(spark, root, folder, handle)
    return read_or_empty(spark, serving_path, SERVING_SCHEMA).select(*SERVING_COLUMNS)


# Reference SQL (DuckDB): the final result of each stream once every notification is consumed.
DECODE_ARRIVAL_RECORDS_SQL = RECORDS_SQL + "SELECT * FROM records"
DEDUPE_NOTIFICATIONS_STREAM_SQL = RECORDS_SQL + "SELECT message_id, received_at, deliveries, payload FROM m"
ARRIVAL_COUNTS_WINDOWED_SQL = RECORDS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       coalesce(route, 'rejected') AS dataset, count(*) AS records, count(DISTINCT key) AS objects
FROM routed GROUP BY ALL"""
SNAPSHOT_READINESS_STREAM_SQL = RECORDS_SQL + """
, s AS (SELECT region, year, month, day, min(received_at) FILTER (WHERE route = 'videos') AS videos_at,
               min(received_at) FILTER (WHERE route = 'categories') AS categories_at
        FROM routed WHERE route IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN videos_at IS NOT NULL AND categories_at IS NOT NULL THEN greatest(videos_at, categories_at) END
          AS ready_at FROM s"""
_NAMED = """
  SELECT DISTINCT region, year, month, day FROM routed
  WHERE {route} AND region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"""
CLEAN_ON_ARRIVAL_STREAM_SQL = RECORDS_SQL.replace("WITH ", with_views("clean_videos").rstrip() + ",\n", 1) + \
    ", named AS (" + _NAMED.format(route="route = 'videos'") + ")\n" + \
    "SELECT v.* FROM clean_videos v JOIN named USING (region, year, month, day)"
CLEAN_CATEGORIES_ON_ARRIVAL_STREAM_SQL = RECORDS_SQL.replace("WITH ", with_views("clean_categories").rstrip() + ",\n", 1) + \
    ", named AS (" + _NAMED.format(route="route = 'categories'") + ")\n" + \
    "SELECT c.* FROM clean_categories c JOIN named USING (region, year, month, day)"
TRIGGERED_ENRICH_REFRESH_SQL = RECORDS_SQL.replace("WITH ", with_views("serving").rstrip() + ",\n", 1) + \
    ", named AS (" + _NAMED.format(route="route IS NOT NULL") + ")\n" + \
    "SELECT s.* FROM serving s JOIN named USING (region, year, month, day)"
