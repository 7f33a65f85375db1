"""Session set-up and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "trendlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone.

    Adaptive execution coalesces small shuffle partitions, splits skewed join and
    rebalance partitions (one channel or region can hold a large share of rows) and
    turns sort-merge joins into broadcast joins once a side's real size is known.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master and master.startswith("local"):
        # One machine: small coalesced partitions keep every core busy when a
        # write fans out to one folder per snapshot.  Clusters keep Spark's sizes.
        builder = (builder
                   .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
                   .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"))
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored layers, stream checkpoints and lineage checkpoints there,
    so that every executor sees them and a lost executor loses nothing.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="trendlake-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.rstrip("/") + "/rdd")
    return folder.rstrip("/")


# Version of the stored layers' layout; layers written under another version are never reused.
LAYOUT_VERSION = "4"


def lake_path(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Folder of a stored layer derived from the tables under ``source_root``.

    The folder is keyed by the source so that layers built from different inputs
    never mix; rebuilding from the same input replaces the same folder.
    """
    key = f"{LAYOUT_VERSION}:{source_root.rstrip('/')}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return "/".join([workspace(spark), "trendlake", digest, *parts])


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
