"""Enrichment that reads only new files: a ledger of landed files and the snapshots they hold.

Charts and category lists land as Parquet files in a folder each.  The ledger names every file
by its path and change time, with the snapshots found in it.  A run lists the files, opens those
that the ledger doesn't know, and rebuilds the snapshots that new, changed or deleted files hold;
of the older files it opens only those with rows of the same snapshots.  The ledger advances after the
serving partitions are written, so a stopped run is repeated by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.clean import clean_category_rows, clean_video_rows
from trendlake.operators.enrich import serving_rows
from trendlake.operators.joins import bounded_side
from trendlake.schemas import (
    CATEGORIES_DATASET, CATEGORY_ENVELOPE_SCHEMA, RAW_ITEM_SCHEMA, SERVING_COLUMNS, SERVING_SCHEMA, SNAPSHOT, VIDEOS_DATASET,
)
from trendlake.session import checkpointed
from trendlake.sinks import append_rows, read_or_empty, replace_snapshots

_LANDING = [T.StructField(c, T.StringType()) for c in SNAPSHOT] + [
    T.StructField("run_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
#: Columns of the landed files of each dataset.
LANDED_SCHEMAS = {
    VIDEOS_DATASET: T.StructType(RAW_ITEM_SCHEMA.fields + _LANDING + [T.StructField("position", T.IntegerType())]),
    CATEGORIES_DATASET: T.StructType(CATEGORY_ENVELOPE_SCHEMA.fields + _LANDING),
}
FILE = ["dataset", "path", "changed_at"]
LEDGER_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("path", T.StringType()), T.StructField("changed_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in SNAPSHOT]
    + [T.StructField("present", T.BooleanType()), T.StructField("run", T.LongType())])


def one_slash(path: Column) -> Column:
    """Local paths as ``file:/...``: Spark's sources write them with one or with three slashes."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def list_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``dataset``, ``path`` and ``changed_at`` of every Parquet file below each dataset's folder; none is opened."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return reduce(DataFrame.unionByName, [
        reader.load(folder).select(F.lit(dataset).alias("dataset"), one_slash(F.col("path")).alias("path"), F.col("modificationTime").alias("changed_at"))
        for dataset, folder in folders.items()])


def open_files(spark: SparkSession, files: DataFrame, dataset: str) -> DataFrame:
    """Rows of one dataset's files among ``files``, each with the ``path`` of its file.

    Spark plans a scan from a list of paths, so the names of the files to open, and nothing of
    their content, pass through the driver.
    """
    schema = LANDED_SCHEMAS[dataset]
    paths = [row.path for row in files.where(F.col("dataset") == dataset).select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("path", F.lit(""))
    plain = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.schema(schema).parquet(*paths).select("*", one_slash(plain).alias("path"))


def known_files(ledger: DataFrame) -> DataFrame:
    """Files that were there at the end of the last run, one row for each snapshot in them."""
    return ledger.groupBy(*FILE, *SNAPSHOT).agg(F.max_by("present", "run").alias("present")).where("present").drop("present")


def enrich_new_files(spark: SparkSession, folders: dict[str, str], target: str) -> int:
    """Bring the serving layer ``<target>/serving`` up to date with the files in ``folders``; returns how many files gave rows to it.

    ``folders`` maps both dataset names to their folders.  After a run the layer equals a full
    enrichment of all files; without a change of files a run reads no chart or list and returns 0.
    A file without rows is remembered like any other.
    """
    ledger = read_or_empty(spark, f"{target}/ledger", LEDGER_SCHEMA)
    run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
    known, listed = checkpointed(known_files(ledger)), checkpointed(list_files(spark, folders))
    new = listed.join(known.select(*FILE).distinct(), FILE, "left_anti")
    gone = known.join(listed, FILE, "left_anti")
    found = reduce(DataFrame.unionByName, [
        open_files(spark, new, dataset).select(F.lit(dataset).alias("dataset"), "path", *SNAPSHOT).distinct() for dataset in folders])
    held = checkpointed(new.join(found, ["dataset", "path"], "left"))
    changes = held.withColumn("present", F.lit(True)).unionByName(gone.select(*held.columns, F.lit(False).alias("present")))
    if changes.isEmpty():
        return 0
    # Broadcast, so that rows of other snapshots in the opened files aren't shuffled.
    touched = bounded_side(changes.select(*SNAPSHOT).dropna().distinct())
    needed = checkpointed(known.join(listed, FILE, "left_semi").select(*held.columns).unionByName(held)
                          .join(touched, SNAPSHOT, "left_semi").select("dataset", "path").distinct())
    entries, lists = (open_files(spark, needed, dataset).drop("path").join(touched, SNAPSHOT, "left_semi")
                      for dataset in (VIDEOS_DATASET, CATEGORIES_DATASET))
    replace_snapshots(serving_rows(clean_video_rows(entries), clean_category_rows(lists)).select(*SERVING_COLUMNS), f"{target}/serving", cleared=touched)
    append_rows(changes.withColumn("run", F.lit(run).cast("long")), f"{target}/ledger")
    return needed.count()


def served_rows(spark: SparkSession, target: str) -> DataFrame:
    """The serving layer that :func:`enrich_new_files` keeps below ``target``."""
    return read_or_empty(spark, f"{target}/serving", SERVING_SCHEMA).select(*SERVING_COLUMNS)
