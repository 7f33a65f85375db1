"""Publish batches whose columns differ from those of the registered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.mapping import converted, lower_case_columns
from trendlake.schemas import SNAPSHOT
from trendlake.sinks import append_rows, replace_snapshots


def schema_differences(table: T.StructType, batch: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """``column_name``, its type in the table and in the batch, and ``same``, ``added``, ``missing`` or ``retyped``; names match in any case."""
    known, new = ({f.name.lower(): f.dataType.simpleString() for f in schema.fields} for schema in (table, batch))
    status = {name: "missing" if name not in new else "added" if name not in known else "same" if known[name] == new[name] else "retyped"
              for name in [*known, *(name for name in new if name not in known)]}
    return [(name, known.get(name), new.get(name), found) for name, found in status.items()]


def publish_batch(spark: SparkSession, batch: DataFrame, table: str, path: str, drift_log: str) -> DataFrame:
    """Put the snapshots of ``batch`` into the registered ``table``, stored at ``path``, which keeps its columns and types.

    Columns that the table lacks are dropped, missing ones are null, and values of another type are converted, null where they
    can't be.  Differences are added to ``drift_log``.  Returns every column of both with its status.
    """
    schema, batch = spark.table(table).schema, lower_case_columns(batch)
    found = schema_differences(schema, batch.schema)
    types = {name: kind for name, _, kind, _ in found}
    columns = [converted(F.col(f"`{f.name.lower()}`"), types[f.name.lower()], f.dataType.simpleString()) if types[f.name.lower()] else F.lit(None).cast(f.dataType)
               for f in schema.fields]
    replace_snapshots(batch.select(*[column.alias(f.name) for column, f in zip(columns, schema.fields, strict=True)]), path, SNAPSHOT)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    differences = spark.createDataFrame(found, "column_name string, table_type string, batch_type string, status string")
    append_rows(differences.where("status <> 'same'").withColumn("recorded_at", F.current_timestamp()), drift_log)
    return differences
