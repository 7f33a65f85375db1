"""Enrich job and the reports around it: what the join keeps, drops and could repair."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import item_count, served_date_text, snapshot_date, strict_long, utc_date
from trendlake.operators.enrich import dropped_videos, serving_rows
from trendlake.operators.joins import bounded_side
from trendlake.plans import inputs
from trendlake.schemas import (
    CLEAN_CATEGORY_SCHEMA,
    CLEAN_VIDEO_SCHEMA,
    REGIONS,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
    SNAPSHOT,
)
from trendlake.plans.sql_views import SNAPSHOT_DATE_SQL, calendar_date_sql, strict_long_sql, with_views
from trendlake.session import checkpointed, lake_path
from trendlake.sinks import append_rows, conform_to_schema, read_or_empty, register_partitioned_table, replace_snapshots


def serving_table_name(root: str) -> str:
    """Catalog name of the serving table built from the tables under ``root``."""
    return "trending_videos_serving_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def publish_serving(spark: SparkSession, rows: DataFrame, path: str, table: str, drift_log: str,
                    cleared: DataFrame | None = None) -> DataFrame:
    """Write serving rows as snappy Parquet, register the table and report drift.

    The frame is conformed to the serving schema (drifted columns are reported to
    ``drift_log`` and the table's schema is kept); the touched snapshots are
    replaced, so a rerun with the same input changes nothing.
    """
    conformed, drift = conform_to_schema(rows, SERVING_SCHEMA)
    replace_snapshots(conformed, path, cleared=cleared, compression="snappy")
    register_partitioned_table(spark, table, path, SERVING_SCHEMA)
    append_rows(drift.withColumn("recorded_at", F.current_timestamp()), drift_log)
    # The registered table's files, read by path: the same rows as spark.table(table)
    # without resolving every partition through the catalog.
    return read_or_empty(spark, path, SERVING_SCHEMA).select(*SERVING_COLUMNS)


def enrich_from_layers(spark: SparkSession, videos_path: str, categories_path: str,
                       serving_path: str, table: str, drift_log: str) -> DataFrame:
    """Join the stored clean layers into the serving table (the enrich step)."""
    videos = read_or_empty(spark, videos_path, CLEAN_VIDEO_SCHEMA)
    cats = read_or_empty(spark, categories_path, CLEAN_CATEGORY_SCHEMA)
    return publish_serving(spark, serving_rows(videos, cats), serving_path, table, drift_log,
                           cleared=served_snapshots(spark, serving_path))


def served_snapshots(spark: SparkSession, serving_path: str) -> DataFrame:
    """Snapshots that the serving table holds now; a run over all inputs clears those it has no rows for."""
    return checkpointed(read_or_empty(spark, serving_path, SERVING_SCHEMA).select(*SNAPSHOT).distinct())


def enrich_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Join each snapshot's current videos to its categories and publish the serving table.

    Both clean sides are derived from the landed tables inside one plan (scan,
    current landing, flatten, join, write), so the serving table costs a single
    partitioned write; the clean layers themselves are written by the clean jobs.
    Returns the serving table read back through the catalog.
    """
    rows = serving_rows(inputs.clean_videos(spark, root), inputs.clean_categories(spark, root))
    path = lake_path(spark, root, "serving", "trending-videos")
    return publish_serving(spark, rows, path, serving_table_name(root), lake_path(spark, root, "audit", "serving_drift"),
                           cleared=served_snapshots(spark, path))


def dropped_video_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean video rows the enrich join drops, each with the reason."""
    return dropped_videos(inputs.clean_videos(spark, root), inputs.clean_categories(spark, root))


def category_id_repair_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Dropped videos whose category id would match after trimming spaces and leading zeros."""
    dropped = dropped_video_report(spark, root).where(F.col("reason") == "unknown_category")
    grouped = dropped.groupBy(*SNAPSHOT, "category_id").agg(F.count(F.lit(1)).alias("rows"))
    trimmed = F.trim(F.col("category_id"))
    canonical = F.when(trimmed.rlike(r"^[0-9]+\z"),
                       F.regexp_replace(trimmed, "^0+(?=[0-9])", ""))
    keys = bounded_side(inputs.clean_categories(spark, root)
                        .select(*SNAPSHOT, F.col("id").alias("canonical"), F.lit(True).alias("_hit"))
                        .distinct())
    out = grouped.withColumn("canonical", canonical).join(keys, [*SNAPSHOT, "canonical"], "left")
    return out.select(*SNAPSHOT, "category_id", "canonical", "rows",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("matches"))


def count_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per region and count column: rows, nulls and present values that are not 64-bit integers."""
    clean = inputs.clean_videos(spark, root)
    names = [("viewCount", "statistics_view_count"), ("likeCount", "statistics_like_count"),
             ("commentCount", "statistics_comment_count")]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for short, col in names:
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"n_{short}"))
        aggs.append(F.count_if(F.col(col).isNotNull() & strict_long(col).isNull()).alias(f"f_{short}"))
    per_region = clean.groupBy("region").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(short).alias("column"), F.col(f"n_{short}").alias("nulls"),
                 F.col(f"f_{short}").alias("failures")) for short, _ in names]))
    return (per_region.select("region", "rows", stacked.alias("c"))
                      .select("region", F.col("c.column").alias("column"), "rows",
                              F.col("c.nulls").alias("nulls"), F.col("c.failures").alias("failures")))


def normalize_publish_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw publish time with the date the serving table shows for it."""
    raw = inputs.chart_entries(spark, root).select(F.col("snippet.publishedAt").alias("published_raw"))
    counted = raw.where(F.col("published_raw").isNotNull()).groupBy("published_raw").agg(
        F.count(F.lit(1)).alias("rows"))
    return counted.select("published_raw", served_date_text("published_raw").alias("publishedat"), "rows")


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landing of every snapshot: current or replaced, late or on time, and its size."""
    def audit(df: DataFrame, dataset: str, size) -> DataFrame:
        per = df.groupBy(*SNAPSHOT, "run_id").agg(F.max("fetched_at").alias("fetched_at"), size.alias("rows"))
        return per.withColumn("dataset", F.lit(dataset))

    videos = audit(inputs.chart_entries(spark, root), "trending-videos", F.count(F.lit(1)))
    lists = inputs.category_lists(spark, root).dropDuplicates([*SNAPSHOT, "run_id"])
    cats = audit(lists, "video-categories", F.sum(item_count("items")).cast("long"))
    landings = videos.unionByName(cats)
    best = (landings.groupBy("dataset", *SNAPSHOT)
                    .agg(F.max(F.struct("fetched_at", "run_id")).alias("_b"))
                    .select("dataset", *SNAPSHOT, F.col("_b.run_id").alias("_current_run")))
    out = landings.join(best, ["dataset", *SNAPSHOT], "left")
    return out.select(
        "dataset", *SNAPSHOT, "run_id", "fetched_at",
        (F.col("run_id") == F.col("_current_run")).alias("current"),
        (utc_date("fetched_at") > snapshot_date()).alias("late"),
        "rows")


def snapshot_coverage(spark: SparkSession, root: str, year: str = "2024", month: str = "10") -> DataFrame:
    """Every region and day of one month: rows landed, cleaned and served per snapshot.

    The grid is the 54 regions an ingest run requests times the days of the month,
    including snapshots with no data at all.
    """
    first = F.make_date(F.lit(int(year)), F.lit(int(month)), F.lit(1))
    month_days = F.sequence(first, F.last_day(first))
    grid = (spark.createDataFrame([(r,) for r in REGIONS], "region string")
                 .select("region", F.explode(month_days).alias("d"))
                 .select("region", F.date_format("d", "dd").alias("day")))

    def per_snapshot(df: DataFrame, name: str, value) -> DataFrame:
        return (df.where((F.col("year") == year) & (F.col("month") == month))
                  .groupBy("region", "day").agg(value.alias(name)))

    videos = inputs.clean_videos(spark, root)
    cats = inputs.clean_categories(spark, root)
    served = serving_rows(videos, cats)
    parts = [
        per_snapshot(videos, "video_rows", F.count(F.lit(1))),
        per_snapshot(cats, "category_items", F.count(F.lit(1))),
        per_snapshot(served, "served", F.count(F.lit(1))),
        per_snapshot(inputs.chart_entries(spark, root), "video_landings", F.count_distinct("run_id")),
        per_snapshot(inputs.category_lists(spark, root), "category_landings", F.count_distinct("run_id")),
    ]
    out = grid
    for part in parts:
        out = out.join(part, ["region", "day"], "left")
    return out.select("region", "day", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
        for c in ["video_rows", "category_items", "served", "video_landings", "category_landings"]])


# Reference SQL (DuckDB) for the results of the jobs above.
ENRICH_SERVING_TABLE_SQL = with_views("serving") + "SELECT * FROM serving"
DROPPED_VIDEO_REPORT_SQL = with_views("clean_videos", "clean_categories") + """
SELECT v.id, v.snippet_category_id AS category_id, v.region, v.year, v.month, v.day,
       CASE WHEN v.snippet_category_id IS NULL THEN 'null_category'
            WHEN NOT EXISTS (SELECT 1 FROM clean_categories c WHERE c.region = v.region AND c.year = v.year
                             AND c.month = v.month AND c.day = v.day) THEN 'no_category_snapshot'
            ELSE 'unknown_category' END AS reason
FROM clean_videos v
WHERE NOT EXISTS (SELECT 1 FROM clean_categories c WHERE c.id = v.snippet_category_id AND c.region = v.region
                  AND c.year = v.year AND c.month = v.month AND c.day = v.day)"""
CATEGORY_ID_REPAIR_CANDIDATES_SQL = with_views("clean_videos", "clean_categories") + """
, dropped AS (
  SELECT v.* FROM clean_videos v
  WHERE v.snippet_category_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM clean_categories c WHERE c.region = v.region AND c.year = v.year
                AND c.month = v.month AND c.day = v.day)
    AND NOT EXISTS (SELECT 1 FROM clean_categories c WHERE c.id = v.snippet_category_id AND c.region = v.region
                    AND c.year = v.year AND c.month = v.month AND c.day = v.day)),
g AS (
  SELECT region, year, month, day, snippet_category_id AS category_id, count(*) AS rows,
         CASE WHEN regexp_full_match(trim(snippet_category_id), '[0-9]+')
              THEN regexp_replace(trim(snippet_category_id), '^0+([0-9])', '\\1') END AS canonical
  FROM dropped GROUP BY ALL)
SELECT region, year, month, day, category_id, canonical, rows,
       EXISTS (SELECT 1 FROM clean_categories c WHERE c.id = g.canonical AND c.region = g.region
               AND c.year = g.year AND c.month = g.month AND c.day = g.day) AS matches
FROM g"""
COUNT_CAST_FAILURES_SQL = with_views("clean_videos") + f"""
SELECT region, c AS "column", count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND {strict_long_sql('v')} IS NULL) AS failures
FROM (SELECT region, 'viewCount' AS c, statistics_view_count AS v FROM clean_videos
      UNION ALL SELECT region, 'likeCount', statistics_like_count FROM clean_videos
      UNION ALL SELECT region, 'commentCount', statistics_comment_count FROM clean_videos)
GROUP BY region, c"""
NORMALIZE_PUBLISH_DATES_SQL = f"""
SELECT snippet.publishedAt AS published_raw,
       strftime({calendar_date_sql('snippet.publishedAt')}, '%Y-%m-%d') AS publishedat, count(*) AS rows
FROM chart_entries WHERE snippet.publishedAt IS NOT NULL GROUP BY 1"""
LANDING_AUDIT_SQL = f"""
WITH l AS (
  SELECT 'trending-videos' AS dataset, region, year, month, day, run_id, max(fetched_at) AS fetched_at,
         count(*) AS rows FROM chart_entries GROUP BY ALL
  UNION ALL
  SELECT 'video-categories', region, year, month, day, run_id, max(fetched_at),
         sum(coalesce(len(items), 0)) FROM (SELECT DISTINCT ON (region, year, month, day, run_id) * FROM category_lists)
  GROUP BY ALL)
SELECT dataset, region, year, month, day, run_id, fetched_at,
       row_number() OVER (PARTITION BY dataset, region, year, month, day ORDER BY fetched_at DESC, run_id DESC) = 1
         AS current,
       CAST(timezone('UTC', fetched_at) AS DATE) > {SNAPSHOT_DATE_SQL} AS late, CAST(rows AS BIGINT) AS rows
FROM l"""
SNAPSHOT_COVERAGE_SQL = with_views("clean_videos", "clean_categories", "serving") + """
, grid AS (
  SELECT r.region, strftime(d, '%d') AS day
  FROM (SELECT unnest(['""" + "', '".join(REGIONS) + """']) AS region) r,
       (SELECT unnest(generate_series(DATE '2024-10-01', DATE '2024-10-31', INTERVAL 1 DAY)) AS d) g)
SELECT g.region, g.day,
  (SELECT count(*) FROM clean_videos v WHERE v.region = g.region AND v.year = '2024' AND v.month = '10' AND v.day = g.day) AS video_rows,
  (SELECT count(*) FROM clean_categories c WHERE c.region = g.region AND c.year = '2024' AND c.month = '10' AND c.day = g.day) AS category_items,
  (SELECT count(*) FROM serving s WHERE s.region = g.region AND s.year = '2024' AND s.month = '10' AND s.day = g.day) AS served,
  (SELECT count(DISTINCT run_id) FROM chart_entries e WHERE e.region = g.region AND e.year = '2024' AND e.month = '10' AND e.day = g.day) AS video_landings,
  (SELECT count(DISTINCT run_id) FROM category_lists e WHERE e.region = g.region AND e.year = '2024' AND e.month = '10' AND e.day = g.day) AS category_landings
FROM grid g"""
