"""Run notification streams whose batches each cost only what they hold.

A handler stores what it derives from one micro-batch, replacing what an earlier attempt at the
same batch stored.  Results that span batches are combined when the table is read.  The stream's
checkpoint records which input files are done, so a restart resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.schemas import ARRIVALS_SCHEMA
from trendlake.sinks import read_or_empty
from trendlake.sources.tables import stream_table


def run_arrivals_stream(spark: SparkSession, root: str, folder: str, handler: Callable[[DataFrame, int], None],
                        max_files_per_trigger: int | None = None) -> None:
    """Consume all available notifications under ``root`` and stop.

    ``handler(batch, batch_id)`` must be idempotent for a given batch id.
    """
    stream = stream_table(spark, root, "arrivals", ARRIVALS_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", f"{folder}/checkpoint")
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def batch_results(spark: SparkSession, root: str, folder: str, derive: Callable[[DataFrame], DataFrame],
                  ddl: str) -> DataFrame:
    """Consume all available notifications and return ``derive(batch)`` of every batch so far.

    Each batch has a partition of its own, which a repeated attempt overwrites.
    """
    table = f"{folder}/batches"

    def store(batch: DataFrame, batch_id: int) -> None:
        (derive(batch).withColumn("batch", F.lit(batch_id).cast("long"))
                      .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                      .partitionBy("batch").parquet(table))

    run_arrivals_stream(spark, root, folder, store)
    schema = spark.createDataFrame([], f"{ddl}, batch long").schema
    return read_or_empty(spark, table, schema).drop("batch")
