"""Backfill from raw objects: strict text, one outcome per object, and no object stops another."""

from __future__ import annotations

import os
import tempfile

from trendlake.plans.backfill import backfill_clean_layers

CHART = '[{"id": "a", "snippet": {"title": "é 漢"}, "statistics": {"viewCount": "1"}}, {"id": "a"}]'


def put(root: str, dataset: str, day: str, content: bytes) -> str:
    folder = f"{dataset}/region=US/year=2024/month=10/day={day}"
    os.makedirs(f"{root}/{folder}", exist_ok=True)
    with open(f"{root}/{folder}/data.json", "wb") as file:
        file.write(content)
    return f"{folder}/data.json"


def test_outcomes_and_clean_rows(spark):
    root = tempfile.mkdtemp(prefix="objects-")
    charts, lists = "trending-videos", "video-categories"
    expected = {
        put(root, charts, "01", CHART.encode()): (200, None, 2),
        put(root, charts, "02", CHART.encode() + b"\xff"): (500, "invalid_utf8", 0),
        put(root, charts, "03", b"[]"): (200, None, 0),
        put(root, lists, "01", '{"items": [{"id": "1", "snippet": {"title": "Música", "assignable": true}}]}'.encode()): (200, None, 1),
        put(root, lists, "02", b'{"error": {"code": 403}}'): (500, "no_items", 0),
        put(root, lists, "03", b'{"items": []}'): (200, None, 0),
        put(root, lists, "04", b'{"items": null}'): (500, "no_items", 0),
    }
    clean = tempfile.mkdtemp(prefix="clean-")
    found = backfill_clean_layers(spark, root, clean)
    assert {r.key: (r.response_code, r.reason, r.rows) for r in found.collect()} == expected
    videos = spark.read.parquet(f"{clean}/{charts}").select("id", "snippet_title", "day").collect()
    assert {tuple(r) for r in videos} == {("a", None, 1), ("a", "é 漢", 1)} and len(videos) == 2
    assert [r.snippet_title for r in spark.read.parquet(f"{clean}/{lists}").collect()] == ["Música"]
    # An object damaged later leaves no older rows of its snapshot.
    put(root, charts, "01", b"\xff")
    backfill_clean_layers(spark, root, clean)
    assert spark.read.schema("id string").parquet(f"{clean}/{charts}").count() == 0
