"""Checks on whole landings before they are cleaned and served: unchanged, incomplete or suspiciously small ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import snapshot_date
from trendlake.operators.enrich import serving_rows
from trendlake.operators.joins import bounded_side
from trendlake.plans import inputs
from trendlake.plans.serving import publish_serving, served_snapshots, serving_table_name
from trendlake.plans.sql_views import SNAPSHOT_DATE_SQL, with_views
from trendlake.schemas import CATEGORIES_DATASET, CLEAN_VIDEO_COLUMNS, CLEAN_VIDEO_FIELDS, SNAPSHOT, VIDEOS_DATASET
from trendlake.session import lake_path
from trendlake.sinks import append_rows, read_or_empty, replace_snapshots

LANDING = ["dataset", *SNAPSHOT, "run_id"]
FINGERPRINTS = ("dataset string, region string, year string, month string, day string, run_id bigint, "
                "fetched_at timestamp, items bigint, fingerprint string")
#: A chart with less than this share of the videos expected is held; so many earlier dates tell what to expect.
LEAST_SHARE, EARLIER_DATES = 0.5, 7


def content_fingerprint(items: Column) -> Column:
    """Aggregate: text that is equal for groups with the same ``items``, in any order, repeats counted.

    It adds up four 60-bit parts of each item's SHA-256, so partial sums merge and no group is gathered.
    """
    digest = F.sha2(items, 256)
    parts = [F.conv(F.substring(digest, 15 * i + 1, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    return F.concat_ws("-", F.count(items).cast("string"), *[F.coalesce(F.sum(part), F.lit(0)).cast("string") for part in parts])


def landing_fingerprints(entries: DataFrame, lists: DataFrame) -> DataFrame:
    """``items`` and ``fingerprint`` of every landing: of the fields that cleaning keeps, or of ids and titles of a category list."""
    item = F.to_json(F.struct(*[F.col(path).alias(path) for path in CLEAN_VIDEO_FIELDS]), {"ignoreNullFields": "false"})
    charts = entries.dropDuplicates([*SNAPSHOT, "run_id", "position"]).select(F.lit(VIDEOS_DATASET).alias("dataset"), *SNAPSHOT, "run_id", "fetched_at", item.alias("item"))
    listed = lists.dropDuplicates([*SNAPSHOT, "run_id"]).select(*SNAPSHOT, "run_id", "fetched_at", F.explode_outer("items").alias("i"))
    kept = F.to_json(F.struct(F.col("i.id").alias("id"), F.col("i.snippet.title").alias("title")), {"ignoreNullFields": "false"})
    categories = listed.select(F.lit(CATEGORIES_DATASET).alias("dataset"), *SNAPSHOT, "run_id", "fetched_at", F.when(F.col("i").isNotNull(), kept).alias("item"))
    return charts.unionByName(categories).groupBy(*LANDING).agg(
        F.max("fetched_at").alias("fetched_at"), F.count("item").alias("items"), content_fingerprint(F.col("item")).alias("fingerprint"))


def skip_unchanged_landings(spark: SparkSession, root: str) -> DataFrame:
    """Every landing with its content's fingerprint, and whether it repeats the landing before it.

    Fingerprints are kept in a table, so a run reads only the items of landings that it doesn't know yet.
    """
    path = lake_path(spark, root, "audit", "landing_fingerprints")
    schema = spark.createDataFrame([], FINGERPRINTS).schema
    known = bounded_side(read_or_empty(spark, path, schema).select(*LANDING))
    new = [df.join(known.where(F.col("dataset") == dataset), [*SNAPSHOT, "run_id"], "left_anti")
           for df, dataset in [(inputs.chart_entries(spark, root), VIDEOS_DATASET), (inputs.category_lists(spark, root), CATEGORIES_DATASET)]]
    append_rows(landing_fingerprints(*new).select(*schema.fieldNames()), path)
    # One row per landing of a snapshot.
    before = Window.partitionBy("dataset", *SNAPSHOT).orderBy("fetched_at", "run_id")
    return read_or_empty(spark, path, schema).select(
        *LANDING, "items", "fingerprint", F.lag("run_id").over(before).alias("previous_run"),
        F.coalesce(F.lag("fingerprint").over(before) == F.col("fingerprint"), F.lit(False)).alias("unchanged"))


def strict_clean_videos(spark: SparkSession, root: str) -> DataFrame:
    """Clean only charts in which every required field occurs in some item; one outcome row per chart.

    A rejected chart leaves no rows of its snapshot in the clean layer.
    """
    clean, fields = inputs.clean_videos(spark, root), [name for name in CLEAN_VIDEO_COLUMNS if name not in SNAPSHOT]
    # Which fields occur is counted in each task and then added up.
    found = clean.groupBy(*SNAPSHOT).agg(F.count("*").alias("items"), *[F.count(name).alias(name) for name in fields])
    missing = F.array_compact(F.array(*[F.when(F.col(name) == 0, name) for name in fields]))
    accepted = F.size("missing_fields") == 0
    outcomes = bounded_side(found.select(*SNAPSHOT, "items", missing.alias("missing_fields")).select(
        "*", F.when(accepted, 200).otherwise(500).alias("response_code"), F.when(accepted, F.col("items")).otherwise(0).alias("rows")))
    replace_snapshots(clean.join(outcomes.where("response_code = 200"), SNAPSHOT, "left_semi"),
                      lake_path(spark, root, "clean", "strict-trending-videos"), cleared=outcomes)
    return outcomes


def expected_sizes(clean_videos: DataFrame) -> DataFrame:
    """Distinct ``videos`` of each chart, the median of the region's latest earlier ones as ``expected``, and ``held``."""
    sizes = clean_videos.groupBy(*SNAPSHOT).agg(F.count_distinct("id").alias("videos"))
    earlier = Window.partitionBy("region").orderBy(snapshot_date()).rowsBetween(-EARLIER_DATES, -1)
    size = F.size("earlier")
    # The two middle values, one value twice when their number is odd.
    middle = [F.try_element_at("earlier", F.floor(place).cast("int")) for place in ((size + 1) / 2, size / 2 + 1)]
    return (sizes.withColumn("earlier", F.array_sort(F.collect_list("videos").over(earlier)))
            .withColumn("expected", F.when(size > 0, (middle[0] + middle[1]) / 2))
            .select(*SNAPSHOT, "videos", "expected", F.coalesce(F.col("videos") < F.col("expected") * LEAST_SHARE, F.lit(False)).alias("held")))


def hold_suspect_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Publish all charts but those far smaller than the region's recent ones, whose clean rows go to a table for review."""
    clean = inputs.clean_videos(spark, root)
    sizes = bounded_side(expected_sizes(clean))
    held, passed = sizes.where("held"), sizes.where("NOT held")
    replace_snapshots(clean.join(held, SNAPSHOT, "left_semi"), lake_path(spark, root, "review", "held-videos"), cleared=sizes)
    path = lake_path(spark, root, "serving", "checked-videos")
    served = publish_serving(spark, serving_rows(clean.join(passed, SNAPSHOT, "left_semi"), inputs.clean_categories(spark, root)), path,
                             serving_table_name(root + "#checked"), lake_path(spark, root, "audit", "checked_drift"), cleared=served_snapshots(spark, path))
    counts = served.groupBy(*SNAPSHOT).agg(F.count("*").alias("served"))
    return sizes.join(counts, SNAPSHOT, "left").withColumn("served", F.coalesce("served", F.lit(0)).cast("long"))


# Reference SQL (DuckDB) for the results of the jobs above.
_FIELDS = [name for name in CLEAN_VIDEO_COLUMNS if name not in SNAPSHOT]
STRICT_CLEAN_VIDEOS_SQL = with_views("clean_videos") + f"""
, f AS (SELECT region, year, month, day, count(*) AS items,
               list_filter([{", ".join(f"CASE WHEN count({name}) = 0 THEN '{name}' END" for name in _FIELDS)}], lambda x: x IS NOT NULL) AS missing_fields
        FROM clean_videos GROUP BY ALL)
SELECT *, CASE WHEN len(missing_fields) = 0 THEN 200 ELSE 500 END AS response_code,
       CASE WHEN len(missing_fields) = 0 THEN items ELSE 0 END AS rows FROM f"""
HOLD_SUSPECT_SNAPSHOTS_SQL = with_views("clean_videos", "serving") + f"""
, s AS (SELECT region, year, month, day, count(DISTINCT id) AS videos FROM clean_videos GROUP BY ALL),
  e AS (SELECT *, median(videos) OVER (PARTITION BY region ORDER BY {SNAPSHOT_DATE_SQL} ROWS BETWEEN {EARLIER_DATES} PRECEDING AND 1 PRECEDING) AS expected FROM s),
  n AS (SELECT region, year, month, day, count(*) AS n FROM serving GROUP BY ALL),
  h AS (SELECT *, coalesce(videos < expected / 2, false) AS held FROM e)
SELECT region, year, month, day, videos, expected, held, CASE WHEN held THEN 0 ELSE coalesce(n, 0) END AS served
FROM h LEFT JOIN n USING (region, year, month, day)"""
