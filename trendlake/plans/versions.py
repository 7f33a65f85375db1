"""The serving table as whole versions, and the changes from each version to the next.

A snapshot is in a new state from the version on in which another landing of its chart or category list counts.
Only the rows of new states are stored, under the version in which they begin, and never written again.  A version
is the latest state of every snapshot up to it, so any version can be read at any time.  Readers by name use
a view that is switched once a version is complete, so a publish stopped halfway shows nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.clean import clean_category_items
from trendlake.operators.enrich import serving_rows
from trendlake.operators.joins import bounded_side
from trendlake.plans import inputs
from trendlake.plans.history import landing_rows
from trendlake.plans.incremental import daily_cutoffs
from trendlake.plans.serving import serving_table_name
from trendlake.schemas import SERVING_COLUMNS, SERVING_SCHEMA, SNAPSHOT
from trendlake.session import lake_path
from trendlake.sinks import append_rows, read_or_empty

#: A publish at the start of each day, then one that knows all landings.
CUTOFFS = daily_cutoffs(dt.date(2024, 10, 2), dt.date(2024, 11, 3))
STATES = "region string, year string, month string, day string, chart_run bigint, list_run bigint, version int"


def snapshot_states(entries: DataFrame, lists: DataFrame, cutoffs: list[dt.datetime | None]) -> DataFrame:
    """``version`` from which each state of a snapshot holds, with the runs of its chart and its category list (null: none yet)."""
    times = F.array(*[F.lit(c or dt.datetime(9999, 1, 1)) for c in cutoffs])
    version = F.size(F.filter(times, lambda time: time < F.col("fetched_at"))) + 1

    def current(df: DataFrame, name: str) -> DataFrame:
        # A landing that a later version sees first is newer than all that the version before knew.
        known = df.select(*SNAPSHOT, "run_id", "fetched_at", version.alias("version")).where(F.col("version") <= len(cutoffs))
        return known.groupBy(*SNAPSHOT, "version").agg(F.max_by("run_id", F.struct("fetched_at", "run_id")).alias(name))

    changed = current(entries, "chart_run").join(current(lists, "list_run"), [*SNAPSHOT, "version"], "full")
    so_far = Window.partitionBy(*SNAPSHOT).orderBy("version")
    return changed.select(*SNAPSHOT, *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in ("chart_run", "list_run")], "version")


def state_rows(entries: DataFrame, lists: DataFrame, states: DataFrame) -> DataFrame:
    """Serving rows of every state, with its ``version``."""
    states = bounded_side(states)
    charts = states.select(*SNAPSHOT, F.col("chart_run").alias("run_id"), "version")
    listed = states.select(*SNAPSHOT, F.col("list_run").alias("run_id"), "version")
    videos = landing_rows(entries).join(charts, [*SNAPSHOT, "run_id"])
    items = clean_category_items(lists.dropDuplicates([*SNAPSHOT, "run_id"]).join(listed, [*SNAPSHOT, "run_id"]), "version")
    return serving_rows(videos, items, shared=("version",))


def publish_versions(spark: SparkSession, entries: DataFrame, lists: DataFrame, cutoffs: list[dt.datetime | None], folder: str, view: str) -> None:
    """Publish a version for each of ``cutoffs`` that has none yet, all in one run, and show the newest under the name ``view``."""
    done = read_or_empty(spark, f"{folder}/complete", spark.createDataFrame([], "version int").schema).agg(F.max("version")).first()[0] or 0
    newest = len(cutoffs)
    if newest > done:
        states = bounded_side(snapshot_states(entries, lists, cutoffs).where(F.col("version") > done))
        for table, rows in [("rows", state_rows(entries, lists, states)), ("states", states)]:
            # What a stopped publish left of these versions is replaced.
            (rows.hint("rebalance", "version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("version").parquet(f"{folder}/{table}"))
        append_rows(spark.range(done + 1, newest + 1).select(F.col("id").cast("int").alias("version")).coalesce(1), f"{folder}/complete")
    show_version(spark, folder, max(done, newest), view)


def show_version(spark: SparkSession, folder: str, version: int, view: str) -> None:
    """Let the name ``view`` stand for one version."""
    snapshot = ", ".join(SNAPSHOT)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        WITH latest AS (SELECT {snapshot}, max(version) AS version FROM parquet.`{folder}/states` WHERE version <= {version} GROUP BY {snapshot})
        SELECT {", ".join(SERVING_COLUMNS)} FROM parquet.`{folder}/rows` JOIN latest USING ({snapshot}, version)""")


def stored_states(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows and states published so far; ``until`` is the version in which a snapshot's next state begins."""
    rows = read_or_empty(spark, f"{folder}/rows", T.StructType([*SERVING_SCHEMA.fields, T.StructField("version", T.IntegerType())]))
    states = read_or_empty(spark, f"{folder}/states", spark.createDataFrame([], STATES).schema)
    return rows, states.withColumn("until", F.lead("version").over(Window.partitionBy(*SNAPSHOT).orderBy("version")))


def publish_serving_versions(spark: SparkSession, root: str) -> str:
    folder = lake_path(spark, root, "serving", "versions")
    publish_versions(spark, inputs.chart_entries(spark, root), inputs.category_lists(spark, root), CUTOFFS, folder, serving_table_name(root + "#versions"))
    return folder


def versioned_serving_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the serving table as whole versions; returns each version's rows, videos and greatest views by snapshot."""
    rows, states = stored_states(spark, publish_serving_versions(spark, root))
    totals = rows.groupBy(*SNAPSHOT, "version").agg(F.count("*").alias("rows"), F.count_distinct("id").alias("videos"), F.max("viewcount").alias("max_views"))
    holds = F.sequence("version", F.coalesce("until", F.lit(len(CUTOFFS) + 1)) - 1)
    return (totals.join(states, [*SNAPSHOT, "version"]).withColumn("version", F.explode(holds))
            .select("version", *SNAPSHOT, "rows", "videos", "max_views"))


def version_changes(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Serving rows that each version adds (``copies`` above 0) or removes (below 0), against the version before."""
    ends = bounded_side(states.where("until IS NOT NULL").select(*SNAPSHOT, "version", "until"))
    added = rows.select("version", *SERVING_COLUMNS, F.lit(1).alias("copies"))
    removed = rows.join(ends, [*SNAPSHOT, "version"]).select(F.col("until").alias("version"), *SERVING_COLUMNS, F.lit(-1).alias("copies"))
    return added.unionByName(removed).groupBy("version", *SERVING_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def serving_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each publish of the serving table added and removed, appended to a stored feed version by version."""
    published = publish_serving_versions(spark, root)
    feed = f"{published}/changes"
    rows, states = stored_states(spark, published)
    changes = version_changes(rows, states)
    done = read_or_empty(spark, f"{feed}/complete", spark.createDataFrame([], "version int").schema).agg(F.max("version")).first()[0] or 0
    if done < len(CUTOFFS):
        (changes.where(F.col("version") > done).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(f"{feed}/rows"))
        append_rows(spark.range(len(CUTOFFS), len(CUTOFFS) + 1).select(F.col("id").cast("int").alias("version")), f"{feed}/complete")
    return read_or_empty(spark, f"{feed}/rows", changes.schema).select("version", *SERVING_COLUMNS, "copies")
