"""Pick each snapshot's current landing and reduce chart rows to chart items.

A snapshot (region, year, month, day) can be landed more than once; the landing
with the greatest ``fetched_at`` (ties: greatest ``run_id``) replaces the others.
Rows equal in snapshot, run and chart position are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import snapshot_date, strict_long
from trendlake.operators.joins import bounded_side
from trendlake.schemas import SNAPSHOT


def latest_landings(df: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """One row per snapshot: the ``fetched_at`` and ``run_id`` of its current landing.

    A grouped max with map-side partial aggregation, so the shuffle carries one
    row per snapshot and task, whatever the size of a snapshot.
    """
    best = F.max(F.struct("fetched_at", "run_id")).alias("_best")
    return (df.groupBy(*snapshot).agg(best)
              .select(*snapshot, F.col("_best.fetched_at").alias("fetched_at"),
                      F.col("_best.run_id").alias("run_id")))


def current_landing(df: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Rows of each snapshot's current landing; replaced landings are dropped.

    The per-snapshot winners are a small, size-checked side of a semi join, so the
    chart rows themselves are filtered in the scan stage without a shuffle.
    """
    winners = bounded_side(latest_landings(df, snapshot))
    return df.join(winners, [*snapshot, "fetched_at", "run_id"], "left_semi")


# Columns that identify a chart row's landing; project them with the fields a job
# needs before calling :func:`current_chart_rows`, so the scan reads nothing else.
LANDING_COLUMNS = [*SNAPSHOT, "run_id", "fetched_at", "position"]


def current_chart_rows(entries: DataFrame) -> DataFrame:
    """Chart rows of current landings with copies (same snapshot, run, position) removed."""
    return current_landing(entries).dropDuplicates([*SNAPSHOT, "run_id", "position"])


def without_copies(rows: DataFrame) -> DataFrame:
    """Chart rows with copies (same snapshot, run, position) removed, for rows that carry long texts.

    Copies are found by their keys alone, and only rows that have copies are sorted and shuffled.
    """
    row = F.struct(*SNAPSHOT, "run_id", "position").alias("_row")
    repeated = bounded_side(rows.groupBy(row).count().where("count > 1").select("_row"))
    keyed = rows.select("*", row)
    single = keyed.join(repeated, "_row", "left_anti")
    return single.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")


def chart_items(entries: DataFrame, attributes: tuple[str, ...] = ("views",)) -> DataFrame:
    """One row per video per snapshot from the current landing.

    ``position`` is the id's smallest position, ``appearances`` the number of its
    rows after copies are removed, and ``attributes`` come from the row at the smallest
    position; only these are read and shuffled.  ``date`` is the snapshot's calendar date.
    """
    known = {"views": strict_long("statistics.viewCount"), "channel_id": F.col("snippet.channelId"),
             "title": F.col("snippet.title")}
    rows = current_chart_rows(entries.select(
        *LANDING_COLUMNS, "id", *[known[name].alias(name) for name in attributes]))
    first = F.min(F.struct("position", *attributes)).alias("_first")
    return (rows.groupBy(*SNAPSHOT, "id")
                .agg(first, F.count(F.lit(1)).cast("int").alias("appearances"))
                .select(*SNAPSHOT, "id",
                        F.col("_first.position").alias("position"),
                        "appearances",
                        *[F.col(f"_first.{name}").alias(name) for name in attributes],
                        snapshot_date().alias("date")))
