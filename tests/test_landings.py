"""Hand-made landings: histories, substitute lists, registered tables, drifted batches, outcomes and checks of whole landings."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from trendlake.operators.mapping import lower_case_columns
from trendlake.plans import catalog, categories, cleaning, drift, history, landings
from trendlake.schemas import CATEGORY_ITEM_SCHEMA, RAW_ITEM_SCHEMA, SERVING_SCHEMA
from trendlake.sinks import register_partitioned_table, replace_snapshots
from trendlake.streaming.outcomes import arrival_outcomes_stream

PLACE = "region string, year string, month string, day string, run_id bigint, fetched_at timestamp"


def chart(day: str, position: int, video: str, category: str | None, views: str = "5", run: int = 1, region: str = "US"):
    snippet = ("2024-10-01T00:00:00Z", "ch", "Ch", "title " + video, "text", [], category, "en", "none")
    return (region, "2024", "10", day, run, dt.datetime(2024, 10, int(day), run), position, "k", "e", video, snippet, (views, "1", None, "2"))


def listing(day: str, titles: dict[str, str] | None, run: int = 1, region: str = "US"):
    items = None if titles is None else [("k", "e", i, (title, True, "ch")) for i, title in titles.items()]
    return (region, "2024", "10", day, run, dt.datetime(2024, 10, int(day), run), "k", "e", items)


def tables(spark, charts: list, lists: list):
    item = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_ITEM_SCHEMA.fields)
    return (spark.createDataFrame(charts, f"{PLACE}, position int, {item}"),
            spark.createDataFrame(lists, f"{PLACE}, kind string, etag string, items array<{CATEGORY_ITEM_SCHEMA.simpleString()}>"))


def root_of(spark, charts: list, lists: list, root: str | None = None) -> str:
    root = root or tempfile.mkdtemp(prefix="landed-")
    for name, table in zip(("chart_entries", "category_lists"), tables(spark, charts, lists)):
        table.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_history_appends_each_landing_once(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/table"
    charts = [chart("05", 0, "a", "1", "10"), chart("05", 0, "a", "1", "10"), chart("05", 1, "a", "1", "10"), chart("05", 2, "b", None)]
    entries, lists = tables(spark, charts, [listing("05", {"1": "Film"})])
    clean = cleaning.clean_category_rows(lists)
    assert [r.viewcount for r in history.append_new_landings(entries, clean, path).collect()] == [10, 10]
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    assert history.append_new_landings(entries, clean, path).count() == 2
    later, _ = tables(spark, [*charts, chart("05", 0, "a", "1", "30", run=2)], [])
    found = history.append_new_landings(later, clean, path).collect()
    assert sorted((r.viewcount, r.run_id, r.landed_at.hour) for r in found) == [(10, 1, 1), (10, 1, 1), (30, 2, 2)]
    assert files.items() <= {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}.items()


def test_charts_without_a_list_take_the_latest_earlier_one(spark):
    charts = [chart("02", 0, "early", "1"), chart("20", 0, "gap", "1"), chart("20", 1, "gap", "9"), chart("04", 0, "own", "1"), chart("08", 0, "only later", "1", region="NO")]
    lists = [listing("03", {"1": "Old"}), listing("04", {"1": "New"}), listing("05", None), listing("21", {"1": "Late"}), listing("09", {"1": "Later"}, region="NO")]
    entries, lists = tables(spark, charts, lists)
    found = history.recovered_rows(cleaning.clean_video_rows(entries), cleaning.clean_category_rows(lists)).collect()
    assert [(r.id, r.day, r.category_title, r.category_day) for r in found] == [("gap", "20", "New", dt.date(2024, 10, 4))]


def test_registered_tables_are_read_by_name(spark):
    root = root_of(spark, [chart("05", 0, "a", "1")], [listing("05", {"1": "Film"})])
    profile = {(r.table_name, r.column_name): (r.data_type, r.is_partition, r.rows, r.nulls, r.distinct_values) for r in catalog.register_clean_catalog(spark, root).collect()}
    assert len(profile) == 24 and profile["trending_videos", "snippet.channelid"] == ("string", False, 1, 0, 1)
    assert profile["video_categories", "snippet.assignable"] == ("boolean", False, 1, 0, 1)
    root_of(spark, [chart("05", 0, "a", "1"), chart("06", 0, "b", "1")], [listing("05", {"1": "Film"}), listing("06", {"1": "Film"})], root)
    database = catalog.register_clean_tables(spark, root)
    assert {r.id for r in spark.table(f"{database}.trending_videos").collect()} == {"a", "b"}
    assert {(r.id, r.day, r.category_title) for r in catalog.serving_from_catalog(spark, database).collect()} == {("a", "05", "Film"), ("b", "06", "Film")}
    with pytest.raises(ValueError, match="stored in"):
        register_partitioned_table(spark, f"{database}.trending_videos", tempfile.mkdtemp(), spark.table(f"{database}.trending_videos").schema)
    with pytest.raises(ValueError, match="differ only in case"):
        lower_case_columns(spark.createDataFrame([(1, 2)], ["a", "b"]).toDF("Name", "name"))


def test_a_drifted_batch_lands_in_the_table_as_it_is(spark):
    path, log, name = tempfile.mkdtemp(prefix="drift-") + "/serving", tempfile.mkdtemp(prefix="log-") + "/log", "drifted_serving"
    entries, lists = tables(spark, [chart("05", 0, "a", "1")], [listing("05", {"1": "Film"})])
    rows = history.serving_rows(cleaning.clean_video_rows(entries), cleaning.clean_category_rows(lists))
    replace_snapshots(rows, path)
    register_partitioned_table(spark, name, path, SERVING_SCHEMA)
    batch = spark.createDataFrame([("b", "12", "x", "US", "2024", "10", "06"), ("c", " 12", "x", "US", "2024", "10", "06")],
                                  "ID string, viewCount string, more string, region string, year string, month string, day string")
    found = {r.column_name: r.status for r in drift.publish_batch(spark, batch, name, path, log).collect()}
    assert (found["id"], found["viewcount"], found["more"], found["title"]) == ("same", "retyped", "added", "missing")
    assert {(r.id, r.title, r.viewcount) for r in spark.table(name).collect()} == {("a", "title a", 5), ("b", None, 12), ("c", None, None)}
    assert {r.status for r in spark.read.parquet(log).collect()} == {"retyped", "added", "missing"}
    spark.sql(f"DROP TABLE {name}")


def test_redeliveries_in_later_batches_keep_one_outcome(spark):
    root = root_of(spark, [chart("05", 0, "a", "1"), chart("05", 1, "b", "1")], [listing("06", None)])

    def deliver(file: str, *messages) -> None:
        rows = []
        for message, hour, key in messages:
            record = {"eventTime": "2024-10-05T00:00:00Z", "eventName": "made", "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 1, "eTag": "e"}}}
            rows.append((message, dt.datetime(2024, 10, 5, hour), json.dumps({"Records": [record]})))
        folder = tempfile.mkdtemp(prefix="wave-") + "/rows"
        spark.createDataFrame(rows, "message_id string, received_at timestamp, payload string").coalesce(1).write.parquet(folder)
        os.makedirs(f"{root}/arrivals.parquet", exist_ok=True)
        os.rename(glob.glob(f"{folder}/part-*.parquet")[0], f"{root}/arrivals.parquet/{file}.parquet")

    place = "region=US/year=2024/month=10/day="
    deliver("a", ("m1", 3, f"trending-videos/{place}05/data.json"), ("m2", 3, f"video-categories/{place}06/data.json"), ("m3", 3, "other.txt"))
    first = {r.key: tuple(r)[1:4] for r in arrival_outcomes_stream(spark, root).collect()}
    assert first == {f"trending-videos/{place}05/data.json": (200, 2, 1), f"video-categories/{place}06/data.json": (500, 0, 1), "other.txt": (400, 0, 1)}
    deliver("b", ("m1", 9, f"trending-videos/{place}05/data.json"), ("m4", 1, f"trending-videos/{place}05/data.json"), ("m5", 1, f"trending-videos/{place}07/data.json"))
    found = {r.key: r for r in arrival_outcomes_stream(spark, root).collect()}
    assert len(found) == 4 and found[f"trending-videos/{place}07/data.json"].response_code == 500
    chart_object = found[f"trending-videos/{place}05/data.json"]
    assert (chart_object.rows, chart_object.notifications, chart_object.first_received.hour, chart_object.last_received.hour) == (2, 2, 1, 9)


def test_unchanged_incomplete_and_small_landings(spark):
    charts = [chart("05", 0, "a", "1"), chart("05", 1, "a", "1"), chart("05", 7, "a", "1", run=2), chart("05", 8, "a", "1", run=2), chart("05", 1, "a", "1", run=3)]
    charts = [(*row[:11], ("5", "1", None, None) if row[3] == "04" else row[11]) for row in [*charts, chart("04", 0, "b", "1")]]
    charts += [chart("06", i, f"v{i}", "1") for i in range(5)] + [chart("07", i, f"v{i}", "1") for i in range(5)] + [chart("08", 0, "v1", "1")]
    root = root_of(spark, charts, [listing(day, {"1": "Film"}) for day in ("04", "05", "06", "07", "08")])
    for _ in range(2):
        found = {r.run_id: (r.items, r.previous_run, r.unchanged) for r in landings.skip_unchanged_landings(spark, root).where("dataset = 'trending-videos' AND day = '05'").collect()}
        assert found == {1: (2, None, False), 2: (2, 1, True), 3: (1, 2, False)}
    strict = {r.day: (r["items"], r.missing_fields, r.response_code, r.rows) for r in landings.strict_clean_videos(spark, root).collect()}
    assert strict["04"] == (1, ["statistics_comment_count"], 500, 0) and strict["05"] == (1, [], 200, 1)
    held = {r.day: (r.videos, r.expected, r.held, r.served) for r in landings.hold_suspect_snapshots(spark, root).collect()}
    assert held == {"04": (1, None, False, 1), "05": (1, 1.0, False, 1), "06": (5, 1.0, False, 5), "07": (5, 1.0, False, 5), "08": (1, 3.0, True, 0)}


def test_titles_end_when_the_last_list_becomes_an_error(spark):
    lists = [listing("05", {"1": "Film"}), listing("06", {"1": "Film"})]
    root = root_of(spark, [chart("05", 0, "a", "1")], lists)
    assert [r.valid_to.day for r in categories.category_title_history(spark, root).collect()] == [6]
    root_of(spark, [chart("05", 0, "a", "1")], [*lists, listing("06", None, run=2)], root)
    assert [r.valid_to.day for r in categories.category_title_history(spark, root).collect()] == [5]
