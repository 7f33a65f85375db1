"""Read the landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every file of it, then each new one as it lands.

    A table stored as a folder ``<root>/<name>.parquet/`` is watched as it is.  A
    table stored as single files is watched in ``root`` through a name filter that
    takes ``<name>.parquet`` and later files named ``<name>-<suffix>.parquet``, so
    the other tables in the folder are ignored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(root, name)
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(root.rstrip("/"))
