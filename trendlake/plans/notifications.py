"""Batch jobs over object-created notifications: routes, statuses and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import output_key
from trendlake.operators.notifications import distinct_messages, records_of, with_routes
from trendlake.plans import inputs
from trendlake.schemas import SNAPSHOT
from trendlake.session import lake_path
from trendlake.sinks import append_rows


def notification_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of all notifications, redeliveries counted once, with routes and snapshots."""
    return with_routes(records_of(distinct_messages(inputs.arrivals(spark, root))))


def object_status_report(spark: SparkSession, root: str) -> DataFrame:
    """The cleaner's outcome for each notified key, decided from the key alone.

    Routed keys get 200 'Processed successfully', others 400 'No valid key found';
    the status rows are appended to an audit table.
    """
    records = notification_records(spark, root)
    per_key = records.groupBy("key", "route").agg(F.count(F.lit(1)).alias("records"))
    routed = F.col("route").isNotNull()
    out = per_key.select(
        "key", "route",
        F.when(routed, 200).otherwise(400).alias("response_code"),
        F.when(routed, F.lit("Processed successfully")).otherwise(F.lit("No valid key found")).alias("msg"),
        "records")
    append_rows(out.withColumn("recorded_at", F.current_timestamp()), lake_path(spark, root, "audit", "object_status"))
    return out


def route_and_map_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each notified key with its route, the snapshot in its path and its clean-layer key."""
    records = notification_records(spark, root)
    return (records.select("key", "route", *SNAPSHOT).distinct()
                   .select("key", "route", *SNAPSHOT, output_key("key").alias("output_key")))


def late_arrival_monitor(spark: SparkSession, root: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Records delivered more than ``max_lag_seconds`` after their object event."""
    records = records_of(distinct_messages(inputs.arrivals(spark, root)))
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("long")
    return (records.select("message_id", "record_index", "key", "event_time", "received_at", lag.alias("lag_seconds"))
                   .where(F.col("lag_seconds") > max_lag_seconds))


def reconcile_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Landed snapshots against notified ones: which were never notified, and which never landed.

    Both sides are reduced to one row per dataset and snapshot before they meet.
    """
    place = ["dataset", *SNAPSHOT]

    def landed(entries: DataFrame, dataset: str) -> DataFrame:
        return entries.select(F.lit(dataset).alias("dataset"), *SNAPSHOT, "run_id")

    landings = (landed(inputs.chart_entries(spark, root), "trending-videos")
                .unionByName(landed(inputs.category_lists(spark, root), "video-categories"))
                .groupBy(*place).agg(F.count_distinct("run_id").alias("landings")))
    dataset = F.when(F.col("route") == "videos", "trending-videos").when(F.col("route") == "categories", "video-categories")
    notified = (notification_records(spark, root).withColumn("dataset", dataset).dropna(subset=place)
                .groupBy(*place).agg(F.count(F.lit(1)).alias("notifications")))
    status = (F.when(F.col("notifications") == 0, "never_notified").when(F.col("landings") == 0, "never_landed")
              .otherwise("matched"))
    return (landings.join(notified, place, "full").fillna(0, ["landings", "notifications"])
            .select(*place, "landings", "notifications", status.alias("status")))


# Reference SQL (DuckDB) for the results of the jobs above.
RECORDS_SQL = """
WITH m AS (SELECT message_id, min(received_at) AS received_at, count(*) AS deliveries, min(payload) AS payload
           FROM arrivals GROUP BY message_id),
  j AS (SELECT message_id, received_at, TRY_CAST(json_extract(payload, '$.Records') AS JSON[]) AS recs
        FROM m WHERE json_valid(payload)),
  u AS (SELECT message_id, received_at, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS record_index FROM j),
  raw AS (SELECT message_id, CAST(record_index AS INTEGER) AS record_index, received_at,
                 TRY_CAST(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
                 json_extract_string(rec, '$.s3.bucket.name') AS bucket,
                 json_extract_string(rec, '$.s3.object.key') AS raw_key FROM u),
  records AS (
    SELECT * EXCLUDE (raw_key),
           url_decode(regexp_replace(regexp_replace(replace(raw_key, '+', ' '),
                      '%([0-9A-Fa-f])([^0-9A-Fa-f]|$)', '%25\\1\\2', 'g'), '%([^0-9A-Fa-f]|$)', '%25\\1', 'g')) AS key
    FROM raw),
  routed AS (
    SELECT *, CASE WHEN contains(key, 'video-categories/') THEN 'categories'
                   WHEN contains(key, 'trending-videos/') THEN 'videos' END AS route,
           CASE WHEN regexp_matches(key, '(^|/)region=') THEN regexp_extract(key, '(^|/)region=([^/]*)', 2) END AS region,
           CASE WHEN regexp_matches(key, '(^|/)year=') THEN regexp_extract(key, '(^|/)year=([^/]*)', 2) END AS year,
           CASE WHEN regexp_matches(key, '(^|/)month=') THEN regexp_extract(key, '(^|/)month=([^/]*)', 2) END AS month,
           CASE WHEN regexp_matches(key, '(^|/)day=') THEN regexp_extract(key, '(^|/)day=([^/]*)', 2) END AS day
    FROM records)
"""
OBJECT_STATUS_REPORT_SQL = RECORDS_SQL + """
SELECT key, route, CASE WHEN route IS NOT NULL THEN 200 ELSE 400 END AS response_code,
       CASE WHEN route IS NOT NULL THEN 'Processed successfully' ELSE 'No valid key found' END AS msg,
       count(*) AS records
FROM routed GROUP BY key, route"""
ROUTE_AND_MAP_KEYS_SQL = RECORDS_SQL + """
SELECT DISTINCT key, route, region, year, month, day,
       CASE WHEN route IS NOT NULL THEN replace(key, '.json', '.parquet') END AS output_key
FROM routed"""
LATE_ARRIVAL_MONITOR_SQL = RECORDS_SQL + """
SELECT message_id, record_index, key, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM records WHERE floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) > 3600"""
RECONCILE_NOTIFICATIONS_SQL = RECORDS_SQL + """
, l AS (SELECT 'trending-videos' AS dataset, region, year, month, day, run_id FROM chart_entries
        UNION ALL SELECT 'video-categories', region, year, month, day, run_id FROM category_lists),
  lc AS (SELECT dataset, region, year, month, day, count(DISTINCT run_id) AS landings FROM l GROUP BY ALL),
  nc AS (SELECT CASE route WHEN 'videos' THEN 'trending-videos' ELSE 'video-categories' END AS dataset,
                region, year, month, day, count(*) AS notifications
         FROM routed WHERE route IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
           AND day IS NOT NULL GROUP BY ALL)
SELECT dataset, region, year, month, day, coalesce(landings, 0) AS landings, coalesce(notifications, 0) AS notifications,
       CASE WHEN notifications IS NULL THEN 'never_notified' WHEN landings IS NULL THEN 'never_landed'
            ELSE 'matched' END AS status
FROM lc FULL JOIN nc USING (dataset, region, year, month, day)"""
