"""Partition replacement, schema drift and keyed merges on real files."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from trendlake.schemas import SERVING_SCHEMA
from trendlake.sinks import conform_to_schema, merge_by_key, replace_snapshots

SNAP_ROWS = "v string, region string, year string, month string, day string"


def test_replace_snapshots_replaces_touched_and_empties_cleared(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    first = spark.createDataFrame([("a", "US", "2024", "10", "01"), ("b", "NO", "2024", "10", "01")], SNAP_ROWS)
    replace_snapshots(first, path)
    second = spark.createDataFrame([("c", "US", "2024", "10", "01")], SNAP_ROWS)
    replace_snapshots(second, path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("v", "region").collect())
    assert got == [("b", "NO"), ("c", "US")]
    replace_snapshots(second, path)
    assert spark.read.parquet(path).count() == 2
    cleared = spark.createDataFrame([("NO", "2024", "10", "01")], "region string, year string, month string, day string")
    replace_snapshots(second, path, cleared=cleared)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("v", "region").collect())
    assert got == [("c", "US")]


def test_conform_keeps_table_schema_and_reports_drift(spark):
    df = spark.createDataFrame([("x", "extra")], "id string, surprise string")
    conformed, report = conform_to_schema(df, SERVING_SCHEMA)
    assert conformed.schema == SERVING_SCHEMA
    drift = {(r.column, r.status) for r in report.collect()}
    assert ("surprise", "extra") in drift and ("viewcount", "missing") in drift


def test_merge_by_key_is_idempotent_and_newer_wins(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    ddl = "k string, seen long, v string"
    merge_by_key(spark.createDataFrame([("a", 2, "new"), ("b", 1, "b1")], ddl), path, ["k"], prefer=["seen"])
    merge_by_key(spark.createDataFrame([("a", 1, "old")], ddl), path, ["k"], prefer=["seen"])
    merge_by_key(spark.createDataFrame([("a", 2, "new"), ("b", 3, "b3")], ddl), path, ["k"], prefer=["seen"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "seen", "v").collect())
    assert got == [("a", 2, "new"), ("b", 3, "b3")]
    merge_by_key(spark.createDataFrame([("a", 5, "x")], ddl), path, ["k"], prefer=["seen"],
                 combine={"seen": F.min})
    got = dict((r.k, (r.seen, r.v)) for r in spark.read.parquet(path).collect())
    assert got["a"] == (2, "x")
