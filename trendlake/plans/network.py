"""Region graph jobs: shared trending videos, clusters and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.ranking import global_rank
from trendlake.operators.region_pairs import earlier_counts, region_index, shared_counts
from trendlake.plans import inputs
from trendlake.plans.sql_views import with_views
from trendlake.session import checkpointed


def region_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of regions sharing trending videos over the period: shared ids and Jaccard."""
    members = inputs.items(spark, root).select("region", "id").distinct()
    members = checkpointed(members)
    shared = shared_counts(members)
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
    sa = sizes.select(F.col("region").alias("region_a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("region").alias("region_b"), F.col("_n").alias("_nb"))
    out = shared.join(sa, "region_a").join(sb, "region_b")
    union = F.col("_na") + F.col("_nb") - F.col("shared")
    return out.select("region_a", "region_b", "shared",
                      (F.col("shared").cast("double") / union.cast("double")).alias("jaccard"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component (label propagation).

    Each round gives every node the least label among itself and its neighbours;
    rounds stop when no label changes (at most the graph's diameter).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpointed(both)
    labels = checkpointed(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        new = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        new = checkpointed(new)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        labels = new
        if changed.isEmpty():
            break
    return labels


def region_cotrend_components(spark: SparkSession, root: str, min_shared: int = 50) -> DataFrame:
    """Clusters of regions linked by at least ``min_shared`` shared trending videos."""
    links = region_overlap(spark, root).where(F.col("shared") >= min_shared)
    nodes = inputs.items(spark, root).select(F.col("region").alias("node")).distinct()
    labels = connected_components(nodes, links.select(F.col("region_a").alias("src"), F.col("region_b").alias("dst")))
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return labels.select(F.col("node").alias("region"), F.col("label").alias("component"),
                         size.cast("int").alias("size"))


def _matmul(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sparse product of matrices stored as (i, j, v)."""
    l = left.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("lv"))
    r = right.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("rv"))
    return l.join(r, "k").groupBy("i", "j").agg(F.sum(F.col("lv") * F.col("rv")).alias("v"))


def pagerank(weights: DataFrame, n_nodes: int, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of a small weighted graph given as (i, j, w) over node indexes 0..n-1.

    Out-weights are normalised per node and dangling nodes spread evenly to all
    nodes.  The transition matrix is squared repeatedly (``M``, ``M^2``, ``M^4``
    ...), so convergence to ``tol`` takes a logarithmic number of distributed
    joins.  Returns (i, v) with scores summing to 1.
    """
    spark = weights.sparkSession
    out = weights.groupBy("i").agg(F.sum("w").alias("_out"))
    idx = spark.range(n_nodes).select(F.col("id").cast("int").alias("i"))
    dangling = idx.join(out, "i", "left_anti").select(F.col("i").alias("c"), F.lit(damping / n_nodes).alias("dp"))
    teleport = (1.0 - damping) / n_nodes
    # Transition entry M[r][c]: probability of moving from node c to node r.
    linked = weights.join(out, "i").select(F.col("j").alias("r"), F.col("i").alias("c"),
                                           (F.lit(damping) * F.col("w") / F.col("_out")).alias("p"))
    grid = idx.select(F.col("i").alias("r"), F.explode(F.sequence(F.lit(0), F.lit(n_nodes - 1))).alias("c"))
    m = (grid.join(linked, ["r", "c"], "left").join(dangling, "c", "left")
             .select(F.col("r").alias("i"), F.col("c").alias("j"),
                     (F.lit(teleport) + F.coalesce("p", F.lit(0.0)) + F.coalesce("dp", F.lit(0.0))).alias("v")))
    m = checkpointed(m)
    start = idx.select("i", F.lit(0).alias("j"), F.lit(1.0 / n_nodes).alias("v"))
    prev = None
    while True:
        vec = checkpointed(_matmul(m, start).select("i", "v"))
        if prev is not None:
            delta = (vec.join(prev.withColumnRenamed("v", "_p"), "i")
                        .agg(F.max(F.abs(F.col("v") - F.col("_p")))).first()[0])
            if delta is not None and delta < tol:
                return vec
        prev = vec
        m = checkpointed(_matmul(m, m))


def region_influence_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of regions over "a video reached region A's chart before region B's"."""
    items = inputs.items(spark, root)
    first = items.groupBy("id", "region").agg(F.min("date").alias("first_day"))
    first = checkpointed(first)
    weights = earlier_counts(first)
    index = checkpointed(region_index(first))
    a = index.select(F.col("region").alias("region_a"), F.col("ri").alias("i"))
    b = index.select(F.col("region").alias("region_b"), F.col("ri").alias("j"))
    edges = weights.join(a, "region_a").join(b, "region_b").select("i", "j", F.col("w").cast("double").alias("w"))
    scores = pagerank(edges, index.count(), damping).join(index.withColumnRenamed("ri", "i"), "i")
    # Scores equal in exact arithmetic differ in their last bits; order on 12 decimals.
    scored = scores.select("region", F.col("v").alias("rank"), F.round("v", 12).alias("_order"))
    ranked = global_rank(scored, [F.col("_order").desc(), F.col("region")], rank_name="position")
    return ranked.select("region", "rank", "position")


# Reference SQL (DuckDB) for the region overlap result.
REGION_OVERLAP_SQL = with_views("items") + """
, s AS (SELECT DISTINCT region, id FROM items),
  n AS (SELECT region, count(*) AS n FROM s GROUP BY region)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared,
       CAST(count(*) AS DOUBLE) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
FROM s a JOIN s b ON a.id = b.id AND a.region < b.region
JOIN n na ON na.region = a.region JOIN n nb ON nb.region = b.region
GROUP BY a.region, b.region"""
