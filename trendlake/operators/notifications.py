"""Object-created notifications: one row per record with the decoded key and its snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import form_decode, path_segment, route_of_key
from trendlake.schemas import NOTIFICATION_SCHEMA, SNAPSHOT


def distinct_messages(arrivals: DataFrame) -> DataFrame:
    """One row per message id: earliest delivery, delivery count and payload."""
    return arrivals.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("payload").alias("payload"))


def records_of(messages: DataFrame) -> DataFrame:
    """Every record of each message with its index, event time, bucket and decoded key.

    A payload that is not valid JSON gives no rows.  ``eventTime`` is read as an
    ISO-8601 UTC instant.
    """
    parsed = messages.select("message_id", "received_at",
                             F.from_json("payload", NOTIFICATION_SCHEMA).getField("Records").alias("r"))
    rec = parsed.select("message_id", "received_at", F.posexplode("r").alias("record_index", "rec"))
    event = F.col("rec.eventTime")
    return rec.select(
        "message_id", F.col("record_index").cast("int").alias("record_index"), "received_at",
        F.try_to_timestamp(event).alias("event_time"),
        F.col("rec.s3.bucket.name").alias("bucket"),
        form_decode(F.col("rec.s3.object.key")).alias("key"))


def with_routes(records: DataFrame) -> DataFrame:
    """Records with the cleaner's route and the snapshot read from the key's path."""
    return records.select("*", route_of_key("key").alias("route"),
                          *[path_segment("key", c).alias(c) for c in SNAPSHOT])


def named_objects(records: DataFrame, route: str | None = None) -> DataFrame:
    """Distinct routed keys whose four segments can be read, with the snapshot they name."""
    r = with_routes(records)
    r = r.where(F.col("route").isNotNull() if route is None else F.col("route") == route)
    for c in SNAPSHOT:
        r = r.where(F.col(c).isNotNull())
    return r.select("key", *SNAPSHOT).distinct()
