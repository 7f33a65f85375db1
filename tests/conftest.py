"""Shared fixtures: a local Spark session and private copies of the landed tables."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["chart_entries", "category_lists", "api_pages", "arrivals"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="trendlake-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def copy_tables(source: str) -> str:
    """A fresh folder holding copies of the project's tables, so stored layers start empty."""
    target = tempfile.mkdtemp(prefix="trendlake-input-")
    for name in TABLES:
        shutil.copy(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    return target


@pytest.fixture(scope="session")
def roots():
    """Private copies of the odd tables and of scale 0.01, keyed by name."""
    return {name: copy_tables(f"{DATA_DIR}/{name}") for name in ["odd", "sf0.01"]}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
