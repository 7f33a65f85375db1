"""Ranking operators give exact ranks when one group spans many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.operators.ranking import global_rank, rank_within_groups, top_n_per_group


def test_rank_within_groups_across_partitions(spark):
    # One hot group of 1,000 rows, plus small groups, spread over 8 range partitions.
    data = [("hot", i) for i in range(1000)] + [(f"g{k}", i) for k in range(5) for i in range(3)]
    df = spark.createDataFrame(data, "g string, pos int")
    ranked = rank_within_groups(df, ["g"], [F.col("pos")], partitions=8).collect()
    got = {(r.g, r.pos): r.rank for r in ranked}
    assert got == {(g, p): p + 1 for g, p in data}


def test_global_rank_and_top_n(spark):
    df = spark.createDataFrame([(f"c{i:03d}", i % 7) for i in range(200)], "c string, slots int")
    ranked = global_rank(df, [F.col("slots").desc(), F.col("c")], partitions=8).collect()
    expected = sorted([(f"c{i:03d}", i % 7) for i in range(200)], key=lambda x: (-x[1], x[0]))
    assert [r.c for r in sorted(ranked, key=lambda r: r.rank)] == [c for c, _ in expected]
    top = top_n_per_group(df, ["slots"], [F.col("c")], 2).collect()
    assert len(top) == 14 and all(r.rank <= 2 for r in top)
