"""Enrichment of new files only."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR, duck, rows
from trendlake.compare import diff
from trendlake.plans import landed_files
from trendlake.plans.serving import ENRICH_SERVING_TABLE_SQL
from trendlake.schemas import CATEGORIES_DATASET, VIDEOS_DATASET


def test_only_new_files_and_their_snapshots_are_read(spark, monkeypatch):
    source = f"{DATA_DIR}/sf0.001"
    base = tempfile.mkdtemp(prefix="landed files+")
    folders = {VIDEOS_DATASET: f"{base}/charts", CATEGORIES_DATASET: f"{base}/lists"}
    charts, lists = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("chart_entries", "category_lists"))
    regions = [r.region for r in charts.select("region").distinct().orderBy("region").limit(3).collect()]

    def land(name, wanted):
        charts.where(wanted).coalesce(1).write.parquet(f"{folders[VIDEOS_DATASET]}/{name}")
        lists.where(wanted).coalesce(1).write.parquet(f"{folders[CATEGORIES_DATASET]}/{name}")

    def run():
        return landed_files.enrich_new_files(spark, folders, f"{base}/out")

    def served(regions):
        everything = duck(source).execute(ENRICH_SERVING_TABLE_SQL)
        at = [c[0] for c in everything.description].index("region")
        problem = diff(rows(landed_files.served_rows(spark, f"{base}/out")), [r for r in everything.fetchall() if r[at] in regions])
        assert not problem, problem

    land("one", F.col("region") == regions[0])
    assert run() == 2
    served(regions[:1])
    assert run() == 0
    land("two", F.col("region") == regions[1])
    with monkeypatch.context() as patched:
        def stop(*args):
            raise RuntimeError("stopped before the ledger was written")
        patched.setattr(landed_files, "append_rows", stop)
        with pytest.raises(RuntimeError):
            run()
    assert run() == 2  # the files of the first region stay closed
    served(regions[:2])
    # A file that vanishes takes its rows with it.
    for folder, _, names in os.walk(f"{folders[VIDEOS_DATASET]}/one"):
        for name in names:
            os.remove(f"{folder}/{name}")
    assert run() == 1
    served(regions[1:2])
    assert run() == 0
