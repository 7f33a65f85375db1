"""Stored layers: emptied snapshots, keyed merges and the incremental ledger."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR, duck, rows
from trendlake.compare import diff
from trendlake.operators.clean import clean_video_rows
from trendlake.operators.landing import without_copies
from trendlake.plans import cleaning, incremental, landed_files, serving, videos
from trendlake.plans.serving import ENRICH_SERVING_TABLE_SQL
from trendlake.schemas import CATEGORIES_DATASET, VIDEOS_DATASET
from trendlake.sinks import replace_snapshots


LISTS_DDL = ("region string, year string, month string, day string, fetched_at timestamp, run_id bigint, "
             "kind string, etag string, items array<struct<kind: string, etag: string, id: string, "
             "snippet: struct<title: string, assignable: boolean, channelId: string>>>")


def test_category_snapshot_emptied_by_a_later_envelope_without_items(spark):
    item = ("k", "e", "1", ("Film", True, "ch"))
    t0 = dt.datetime(2024, 10, 5, 6, 0)
    first = [("US", "2024", "10", "05", t0, 1, "k", "e", [item]), ("NO", "2024", "10", "05", t0, 1, "k", "e", [item])]
    folder = tempfile.mkdtemp(prefix="cats-")
    path, log = f"{folder}/clean", f"{folder}/status"
    cleaning.write_clean_categories(spark.createDataFrame(first, LISTS_DDL), path, log)
    # A rerun of US lands later as an error reply: no items.
    later = first + [("US", "2024", "10", "05", t0 + dt.timedelta(hours=2), 2, None, None, None)]
    stored = cleaning.write_clean_categories(spark.createDataFrame(later, LISTS_DDL), path, log)
    assert sorted(r.region for r in stored.collect()) == ["NO"]
    status = spark.read.parquet(log).where("region = 'US' AND response_code = 500").count()
    assert status == 1


@pytest.fixture(scope="module")
def split_entries(spark):
    """A root whose chart entries hold only landings fetched before 2024-10-15, and the full root."""
    source = f"{DATA_DIR}/sf0.01"
    early = tempfile.mkdtemp(prefix="early-")
    for name in ["category_lists", "api_pages", "arrivals"]:
        shutil.copy(f"{source}/{name}.parquet", f"{early}/{name}.parquet")
    entries = spark.read.parquet(f"{source}/chart_entries.parquet")
    entries.where(F.col("fetched_at") < F.lit(dt.datetime(2024, 10, 15))).write.parquet(f"{early}/chart_entries.parquet")
    return early, source


def test_video_state_merge_is_idempotent_and_never_goes_back(spark, split_entries):
    early, source = split_entries
    root = tempfile.mkdtemp(prefix="state-")
    shutil.copytree(f"{source}", f"{root}/full")
    full = rows(videos.video_latest_stats(spark, f"{root}/full"))
    again = rows(videos.video_latest_stats(spark, f"{root}/full"))
    assert not diff(full, again)
    # Applying older landings to the same stored table changes nothing.
    path_of_full = videos.lake_path(spark, f"{root}/full", "state", "video_latest_stats")
    older = videos.latest_video_stats(videos.inputs.chart_entries(spark, early))
    videos.merge_latest(older, path_of_full)
    after = rows(videos.latest_table(spark, path_of_full, older.schema))
    assert not diff(full, after)
    expected = duck(source).execute(videos.VIDEO_LATEST_STATS_SQL).fetchall()
    assert not diff(after, expected)


def test_video_state_counts_the_snapshots_of_disjoint_runs(spark, split_entries):
    _, source = split_entries
    entries = spark.read.parquet(f"{source}/chart_entries.parquet")
    parts = [entries.where(F.col("day") <= "15"), entries.where(F.col("day") > "15")]
    results = []
    for order in (parts, parts[::-1]):
        path = tempfile.mkdtemp(prefix="merged-") + "/table"
        for part in order:
            updates = videos.latest_video_stats(part)
            videos.merge_latest(updates, path)
        results.append(rows(videos.latest_table(spark, path, updates.schema)))
    whole = duck(source).execute(videos.VIDEO_LATEST_STATS_SQL).fetchall()
    assert not diff(results[0], whole)
    assert not diff(results[1], whole)


def test_serving_table_drops_a_snapshot_whose_category_list_becomes_an_error(spark):
    root = tempfile.mkdtemp(prefix="reland-")
    for name in ["chart_entries", "category_lists"]:
        shutil.copy(f"{DATA_DIR}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    first = serving.enrich_serving_table(spark, root)
    region, day = first.select("region", "day").orderBy("region", "day").first()
    lists = spark.read.parquet(f"{DATA_DIR}/sf0.001/category_lists.parquet")
    # Made up for the test: a later landing of the snapshot that holds an error reply.
    error = (lists.where((F.col("region") == region) & (F.col("day") == day)).limit(1)
             .withColumn("fetched_at", F.lit(dt.datetime(2024, 12, 1))).withColumn("run_id", F.lit(10 ** 9).cast("long"))
             .withColumn("items", F.lit(None).cast(lists.schema["items"].dataType)))
    os.remove(f"{root}/category_lists.parquet")
    lists.unionByName(error).write.parquet(f"{root}/category_lists.parquet")
    again = serving.enrich_serving_table(spark, root)
    assert again.where((F.col("region") == region) & (F.col("day") == day)).isEmpty()
    assert not again.isEmpty()


def test_bookmark_repairs_a_crash_between_write_and_commit(spark, monkeypatch):
    source = f"{DATA_DIR}/sf0.01"
    root = tempfile.mkdtemp(prefix="bookmark-")
    for name in ["chart_entries", "category_lists", "api_pages", "arrivals"]:
        shutil.copy(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    folder = incremental.lake_path(spark, root, "incremental", "enrich")
    for cutoff in incremental.daily_cutoffs(dt.date(2024, 10, 2), dt.date(2024, 10, 10))[:-1]:
        incremental.enrich_increment(spark, root, cutoff, folder)

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the ledger commit")

    monkeypatch.setattr(incremental, "append_rows", crash)
    with pytest.raises(RuntimeError):
        incremental.enrich_increment(spark, root, dt.datetime(2024, 10, 20), folder)
    monkeypatch.undo()
    result = incremental.incremental_enrich_bookmark(spark, root)
    assert incremental.enrich_increment(spark, root, None, folder) == 0
    expected = duck(source).execute(ENRICH_SERVING_TABLE_SQL).fetchall()
    problem = diff(rows(result), expected)
    assert not problem, problem


@pytest.mark.parametrize("job", ["bookmark", "files"])
def test_only_rows_of_touched_snapshots_are_shuffled(spark, roots, monkeypatch, tmp_path, job):
    module, root, plans = {"bookmark": incremental, "files": landed_files}[job], roots["odd"], []

    def clean(entries):
        plans.append(entries._jdf.queryExecution().executedPlan().toString())
        return clean_video_rows(entries)

    monkeypatch.setattr(module, "clean_video_rows", clean)
    # No table is small enough to be broadcast unasked, as with large ones.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        if job == "bookmark":
            incremental.enrich_increment(spark, root, None, str(tmp_path))
        else:
            landed_files.enrich_new_files(spark, {VIDEOS_DATASET: f"{root}/chart_entries.parquet", CATEGORIES_DATASET: f"{root}/category_lists.parquet"}, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and "Exchange hashpartitioning" not in plans[0]


def test_copies_are_removed_whatever_their_keys(spark):
    # Made-up chart rows: two copies, two without a position, and one of its own.
    key = ("US", "2024", "10", "01", 1)
    made = [(*key, 0, "a"), (*key, 0, "a"), (*key, None, "b"), (*key, None, "b"), (*key, 1, "a")]
    frame = spark.createDataFrame(made, "region string, year string, month string, day string, run_id long, position int, text string")
    assert sorted((r.position is None, r.text) for r in without_copies(frame).collect()) == [(False, "a"), (False, "a"), (True, "b")]


def test_gathered_rows_are_written_without_a_shuffle(spark, tmp_path):
    frame = spark.range(40).selectExpr("id", "cast(id % 2 as string) AS day").coalesce(1)
    replace_snapshots(frame, f"{tmp_path}/t", ["day"], gathered=True)
    assert spark.read.parquet(f"{tmp_path}/t").count() == 40 and len(spark.read.parquet(f"{tmp_path}/t").inputFiles()) == 2
