"""Incremental enrichment with a ledger of processed landings (a bookmark).

Each run sees the landings (rows of either table grouped by snapshot and run)
fetched up to its cutoff.  Landings missing from the ledger mark their snapshots
as touched; both clean sides of every touched snapshot are rebuilt from all
visible landings and the serving partitions replaced.  The ledger advances only
after the write succeeds, so a run that stops between the two is repaired by
the next one, and a run with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.clean import clean_category_rows, clean_video_rows
from trendlake.operators.enrich import serving_rows
from trendlake.operators.joins import bounded_side
from trendlake.plans import inputs
from trendlake.plans.serving import ENRICH_SERVING_TABLE_SQL, serving_table_name
from trendlake.schemas import SERVING_COLUMNS, SERVING_SCHEMA, SNAPSHOT
from trendlake.session import checkpointed, lake_path
from trendlake.sinks import append_rows, conform_to_schema, read_or_empty, register_partitioned_table, replace_snapshots

LEDGER_DDL = ("dataset string, region string, year string, month string, day string, run_id bigint, "
              "fetched_at timestamp, committed_at timestamp")
LEDGER_KEYS = ["dataset", *SNAPSHOT, "run_id"]


def _visible(df: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    return df if cutoff is None else df.where(F.col("fetched_at") <= F.lit(cutoff))


def _landings(entries: DataFrame, lists: DataFrame) -> DataFrame:
    def per(df: DataFrame, dataset: str) -> DataFrame:
        return (df.groupBy(*SNAPSHOT, "run_id").agg(F.max("fetched_at").alias("fetched_at"))
                  .withColumn("dataset", F.lit(dataset)))
    return per(entries, "trending-videos").unionByName(per(lists, "video-categories"))


def enrich_increment(spark: SparkSession, root: str, cutoff: dt.datetime | None, folder: str) -> int:
    """One bookmark run up to ``cutoff`` (None: everything); returns the number of touched snapshots."""
    entries = _visible(inputs.chart_entries(spark, root), cutoff)
    lists = _visible(inputs.category_lists(spark, root), cutoff)
    ledger_path = f"{folder}/ledger"
    ledger = read_or_empty(spark, ledger_path, spark.createDataFrame([], LEDGER_DDL).schema)
    new = checkpointed(_landings(entries, lists).join(ledger.select(*LEDGER_KEYS), LEDGER_KEYS, "left_anti"))
    # Broadcast, so that each run shuffles the rows of touched snapshots and no others.
    touched = bounded_side(new.select(*SNAPSHOT).distinct())
    n = touched.count()
    if n:
        videos = clean_video_rows(entries.join(touched, SNAPSHOT, "left_semi"))
        cats = clean_category_rows(lists.join(touched, SNAPSHOT, "left_semi"))
        conformed, drift = conform_to_schema(serving_rows(videos, cats), SERVING_SCHEMA)
        replace_snapshots(conformed, f"{folder}/serving", cleared=touched)
        append_rows(new.select(*LEDGER_KEYS, "fetched_at", F.current_timestamp().alias("committed_at")),
                    ledger_path)
    return n


def daily_cutoffs(first: dt.date, last: dt.date) -> list[dt.datetime | None]:
    """Start of each UTC day from ``first`` to ``last``, then a final run with no cutoff."""
    days = (last - first).days + 1
    return [dt.datetime(first.year, first.month, first.day) + dt.timedelta(days=i) for i in range(days)] + [None]


def incremental_enrich_bookmark(spark: SparkSession, root: str,
                                cutoffs: list[dt.datetime | None] | None = None) -> DataFrame:
    """Run the bookmark job once per cutoff and return the serving table it maintains.

    The default schedule is the start of each day from 2024-10-02 to 2024-11-03
    UTC and a last run with no cutoff; after it the table equals a full enrich.
    """
    if cutoffs is None:
        cutoffs = daily_cutoffs(dt.date(2024, 10, 2), dt.date(2024, 11, 3))
    folder = lake_path(spark, root, "incremental", "enrich")
    for cutoff in cutoffs:
        enrich_increment(spark, root, cutoff, folder)
    if _has_rows(spark, f"{folder}/serving"):
        register_partitioned_table(spark, serving_table_name(root + "#incremental"), f"{folder}/serving",
                                   SERVING_SCHEMA)
    return read_or_empty(spark, f"{folder}/serving", SERVING_SCHEMA).select(*SERVING_COLUMNS)


def _has_rows(spark: SparkSession, path: str) -> bool:
    return not read_or_empty(spark, path, SERVING_SCHEMA).isEmpty()


# Reference SQL (DuckDB): after the last run the table equals the full enrich.
INCREMENTAL_ENRICH_BOOKMARK_SQL = ENRICH_SERVING_TABLE_SQL
