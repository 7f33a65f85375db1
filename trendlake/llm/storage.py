"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendlake.session import workspace


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one intermediate table, below the folder that all executors share."""
    return f"{workspace(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    The files outlive lost executors, and Spark knows their size, so it broadcasts the
    table in a join only when it is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")
