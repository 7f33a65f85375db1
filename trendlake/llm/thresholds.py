"""Cut points of weighted budgets, found with nested histograms instead of a sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import stored

LEVEL_BITS = 12
LEVELS = 4
#: Keys are whole numbers from 0 up to, but not including, this.
KEY_SPACE = 1 << (LEVEL_BITS * LEVELS)


def hashed_key(*columns: Column) -> Column:
    """A key in the key space, drawn evenly from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - LEVEL_BITS * LEVELS)


def cut_points(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each budget, the key below which the group's rows weigh closest to it.

    ``rows`` has ``grp`` (never null), ``key`` and ``weight``; ``budgets`` has ``grp``, ``part``
    and ``budget``.  Returns ``grp``, ``part``, ``cut``: the rows with ``key < cut`` fill the
    budget up to half the weight of the rows that share the last key.

    The first histogram sums weights by the leading bits of the key.  Only the bucket in which
    a budget runs out is then divided by its next bits, so every level reads the narrow rows
    once and shuffles at most ``2 ** LEVEL_BITS`` sums per group and task.
    """
    digit = lambda level: F.shiftright("key", LEVEL_BITS * (LEVELS - 1 - level)).bitwiseAND((1 << LEVEL_BITS) - 1)
    sums = rows.groupBy("grp", digit(0).alias("digit")).agg(F.sum("weight").alias("weight"))
    cells = sums.join(budgets.select("grp", "part", F.lit(0).cast("long").alias("prefix"),
                                     F.col("budget").cast("double").alias("left")), "grp")
    covered = None
    for level in range(LEVELS):
        last = level == LEVELS - 1
        so_far = Window.partitionBy("grp", "part").orderBy("digit")
        # The budget runs out in the first bucket whose running sum passes it; on the last
        # level a bucket belongs to the side that leaves the smaller error.
        over = F.col("upto") - (F.col("weight") / 2 if last else F.lit(0)) > F.col("left")
        found = (cells.withColumn("upto", F.sum("weight").over(so_far))
                 .groupBy("grp", "part", "prefix", "left")
                 .agg(F.min(F.when(over, F.struct("digit", (F.col("upto") - F.col("weight")).alias("before")))).alias("at"),
                      F.max("digit").alias("top")))
        state = stored(found.select(
            "grp", "part",
            (F.col("prefix") * (1 << LEVEL_BITS) + F.coalesce("at.digit", F.col("top") + 1)).alias("prefix"),
            (F.col("left") - F.coalesce("at.before", F.lit(0))).alias("left"),
            F.col("at").isNull().alias("covers_all")), "cuts")
        if last:
            return state.select("grp", "part", F.col("prefix").alias("cut")).unionByName(covered)
        if level == 0:
            covered = state.where("covers_all").select("grp", "part", F.lit(KEY_SPACE).cast("long").alias("cut"))
            state = state.where(~F.col("covers_all"))
        cells = (rows.withColumn("prefix", F.shiftright("key", LEVEL_BITS * (LEVELS - 1 - level)))
                 .join(state.drop("covers_all"), ["grp", "prefix"])
                 .groupBy("grp", "part", "prefix", "left", digit(level + 1).alias("digit"))
                 .agg(F.sum("weight").alias("weight")))
