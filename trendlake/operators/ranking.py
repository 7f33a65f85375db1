"""Ranking operators that keep the work spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import checkpointed


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by the order itself).

    ``row_number`` followed by a filter on it lets Spark insert a partial group
    limit before the shuffle, so at most ``n`` rows per group and map task move,
    however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def global_rank(df: DataFrame, order: list[Column], rank_name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a single-task window.

    Rows are range-partitioned on ``order`` (so partition ``i`` precedes ``i+1``),
    numbered inside each partition, and shifted by the row counts of the earlier
    partitions.  Only one count per partition reaches the small offset table.
    ``order`` must be a total order (unique keys) for the ranks to be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_pid", "_offset", "_local")


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column], rank_name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its group, without gathering a group in one task.

    Rows are range-partitioned on (group, order), so a large group spans several
    consecutive partitions.  Rows are numbered inside each (partition, group)
    piece and shifted by the sizes of the group's pieces in earlier partitions;
    only one count per piece reaches the offset table.  (group, order) must be
    unique for the ranks to be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    ranged = checkpointed(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()))
    pieces = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*group, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)))
    out = local.join(offsets, [*group, "_pid"])
    return out.withColumn(rank_name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_pid", "_offset", "_local")
