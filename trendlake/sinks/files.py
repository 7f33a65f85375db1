"""Parquet sinks built on Spark's writers.

* :func:`replace_snapshots` - dynamic partition overwrite, so a rerun replaces the
  snapshots it touches and leaves every other partition alone.
* :func:`register_partitioned_table` - external catalog table over a layer.
* :func:`conform_to_schema` - keep a table's schema and report drifted columns.
* :func:`merge_by_key` - keyed upsert into a bucket-partitioned table; only the
  buckets holding changed keys are rewritten.
* :func:`append_rows` - append-only audit and status logs.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.schemas import SNAPSHOT
from trendlake.session import checkpointed


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet layer, or an empty frame of ``schema`` when nothing is stored yet."""
    if _path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def partition_files(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """Partition folder, relative to ``path``, and name of every file of a stored layer; no file is opened."""
    if not _path_exists(spark, path):
        return set()
    marker = path.rstrip("/").rsplit("/", 1)[-1] + "/"
    files = spark.read.schema("unused string").parquet(path).inputFiles()
    return {tuple(unquote(file.rpartition(marker)[2]).rpartition("/")[::2]) for file in files}


def replace_snapshots(df: DataFrame, path: str, partition_cols=SNAPSHOT,
                      cleared: DataFrame | None = None, compression: str = "snappy", gathered: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    ``cleared`` lists partitions (one row per partition key) the write covers; those
    without rows in ``df`` are overwritten with no rows so that old rows disappear.  The
    rows are rebalanced on the partition columns first, which keeps files per
    partition few while adaptive execution splits a partition that is too large.  With
    ``gathered`` they stay where they are: each partition's rows come from one place already.
    """
    spark = df.sparkSession
    covered = [] if cleared is None else cleared.select(*partition_cols).distinct().collect()
    before = partition_files(spark, path) if covered else set()
    placed = df if gathered else df.hint("rebalance", *partition_cols)
    (placed.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", compression)
       .partitionBy(*partition_cols)
       .parquet(path))
    if not before:
        return
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in partition_cols])
    # A covered partition that still has its old files got no rows.  Their number is
    # bounded by the number of partitions, not by data.
    stale = {folder for folder, _ in before & partition_files(spark, path)}
    for row in covered:
        folder = "/".join(f"{c}={row[c]}" for c in partition_cols)
        if folder in stale:
            (spark.createDataFrame([], data_schema).write.mode("overwrite")
                  .option("compression", compression).parquet(f"{path}/{folder}"))


def register_partitioned_table(spark: SparkSession, name: str, path: str,
                               schema: T.StructType, partition_cols=SNAPSHOT) -> None:
    """Register ``path`` as an external Parquet table and pick up its partitions.

    A ``ValueError`` when the name already belongs to a table stored elsewhere.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")
    location = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Location")
    if location.removeprefix("file:").replace("//", "/").rstrip("/") != path.removeprefix("file:").replace("//", "/").rstrip("/"):
        raise ValueError(f"table {name} is stored in {location}, not in {path}")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Bring ``df`` to a table's schema and report the differences.

    Columns are matched by name: a missing column is filled with nulls, an extra
    one dropped, a column of another type cast.  The report has one row per
    drifted column with ``status`` ``missing``, ``extra`` or ``retyped``.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    cols, drift = [], []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            drift.append((f.name, "missing", None, f.dataType.simpleString()))
        elif have[f.name] != f.dataType:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
            drift.append((f.name, "retyped", have[f.name].simpleString(), f.dataType.simpleString()))
        else:
            cols.append(F.col(f"`{f.name}`"))
    for name, dtype in have.items():
        if name not in want:
            drift.append((name, "extra", dtype.simpleString(), None))
    report = df.sparkSession.createDataFrame(
        drift, "column string, status string, frame_type string, table_type string")
    return df.select(*cols), report


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet log (status rows, run rows, quarantined replies)."""
    df.write.mode("append").parquet(path)


def merge_by_key(updates: DataFrame, path: str, keys: list[str], prefer: list,
                 buckets: int = 16, combine: dict | None = None) -> None:
    """Upsert ``updates`` into a keyed table stored under ``path``.

    For each key the row with the greatest ``prefer`` tuple wins among the stored
    row and the updates, so applying the same updates twice changes nothing and an
    older row never replaces a newer one.  ``combine`` maps a column to an
    aggregate (e.g. ``F.min``) taken over the stored and new rows instead.

    The table is partitioned by a hash bucket of the key; only buckets with
    changed keys are read and rewritten, through a checkpoint so the rewrite
    never reads the files it replaces.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    fresh = updates.withColumn("_bucket", bucket)
    schema = fresh.schema
    stored = read_or_empty(spark, path, schema)
    # Bucket numbers only: at most ``buckets`` values reach the driver.
    touched = [r[0] for r in fresh.select("_bucket").distinct().collect()]
    if not touched:
        return
    both = stored.where(F.col("_bucket").isin(touched)).unionByName(fresh)
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in prefer])
    value_cols = [c for c in schema.fieldNames() if c not in keys and c != "_bucket"]
    aggs = [F.max(F.struct(order.alias("_o"), *[F.col(c) for c in value_cols])).alias("_win")]
    combine = combine or {}
    for name, fn in combine.items():
        aggs.append(fn(F.col(name)).alias(f"_c_{name}"))
    merged = both.groupBy(*keys, "_bucket").agg(*aggs)
    out = merged.select(*keys, *[
        (F.col(f"_c_{c}") if c in combine else F.col(f"_win.{c}")).alias(c) for c in value_cols
    ], "_bucket")
    out = checkpointed(out)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket").parquet(path))
