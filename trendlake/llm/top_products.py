"""Exact top-k search by inner product.

Vectors are filed in blocks by descending length.  Queries first get a lower bound for their k-th
score from the longest vectors.  A block is then searched only by the queries that its longest
vector could satisfy, and inside it the leading components after an SVD rotation, with a
Cauchy-Schwarz bound on the rest, rule out most vectors before exact scores are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import read_table, stored

#: Vectors of a block; a task holds one block of queries and one of candidates.
BLOCK = 8192
#: Longest vectors that give the first bounds.
HEAD = 2048
#: Candidates scored at a time.
STEP = 1024
#: Share of the components that make the partial sums.
LEADING = 4


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter vectors filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum of the outer products of all vectors: ``width`` x ``width`` numbers, whatever their number."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = to_matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    parts = vectors.select("vector").mapInArrow(partial, "row long, sums array<double>").select("row", F.posexplode("sums").alias("col", "x"))
    out = np.zeros((width, width))
    for row, col, x in parts.groupBy("row", "col").agg(F.sum("x")).collect():
        out[row, col] = x
    return out


def best_scores(queries: tuple, candidates: tuple, bounds: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The k best candidates of each query that reach its bound, as query rows, candidate ids and scores.

    ``queries`` and ``candidates`` are ids and vectors, candidates by descending length.
    """
    (query_ids, q), (ids, x) = queries, candidates
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1] < 2 ** 53
    numbers = float if exact else np.int64  # float products of these numbers are exact
    q, lead = q.astype(numbers), max(1, q.shape[1] // LEADING)
    turned = q.astype(float) @ rotation
    q_head, q_norm = turned[:, :lead], np.linalg.norm(turned, axis=1)
    q_rest = np.linalg.norm(turned[:, lead:], axis=1)
    bounds = bounds.astype(float)
    top_ids, top = np.zeros((len(q), 0), np.int64), np.zeros((len(q), 0), np.int64)
    for start in range(0, len(x), STEP):
        part, part_ids = x[start:start + STEP].astype(numbers), ids[start:start + STEP]
        turned = part.astype(float) @ rotation
        norm = np.linalg.norm(turned, axis=1)
        slack = 1e-9 * q_norm * norm.max(initial=0) + 1e-6  # for rounding
        live = np.flatnonzero(q_norm * norm.max(initial=0) + slack >= bounds)
        if not len(live):
            break  # later vectors are shorter still
        most = q_head[live] @ turned[:, :lead].T + np.outer(q_rest[live], np.linalg.norm(turned[:, lead:], axis=1))
        possible = most + slack[live, None] >= bounds[live, None]
        possible &= query_ids[live, None] != part_ids
        columns = np.flatnonzero(possible.any(axis=0))
        if not len(columns):
            continue
        scores = (q[live] @ part[columns].T).astype(np.int64)
        scores = np.where(possible[:, columns], scores, np.iinfo(np.int64).min)
        merged = np.full((len(q), k), np.iinfo(np.int64).min)
        merged_ids = np.zeros((len(q), k), np.int64)
        merged[:, :top.shape[1]], merged_ids[:, :top.shape[1]] = top, top_ids
        both = np.concatenate([merged[live], scores], axis=1)
        both_ids = np.concatenate([merged_ids[live], np.broadcast_to(part_ids[columns], scores.shape)], axis=1)
        order = np.lexsort((both_ids, -both.astype(np.longdouble)), axis=1)[:, :k]
        merged[live], merged_ids[live] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
        top, top_ids = merged, merged_ids
        bounds = np.maximum(bounds, np.where(top[:, -1] > np.iinfo(np.int64).min, top[:, -1].astype(float), -np.inf))
    row, column = np.nonzero(top > np.iinfo(np.int64).min)
    yield row, top_ids[row, column], top[row, column]


def scaled(embeddings: DataFrame, scale: float) -> DataFrame:
    """``vec_id``, ``vector`` (each component times ``scale``, rounded down) and ``norm`` of every usable vector, row for row."""
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", whole.alias("vector"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))))


def top_products(embeddings: DataFrame, is_query, k: int = 20, scale: float = 64.0, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.  ``embeddings`` has ``vec_id`` and ``embedding``; rows for
    which the column ``is_query`` holds are the queries.  Components are scaled and rounded down, so scores
    are exact; ties go to the smaller ``vec_id``.  Vectors that are null, or hold a null or a number that
    isn't finite, take no part, nor do those without an id.  A vector shorter than others counts as
    filled with zeros.  A query with fewer than ``k`` other vectors gets all of them.  Rows that repeat id and
    vector count once.  Different vectors of one id are queries and partners of their own, but never of one another.
    """
    vectors = stored(scaled(embeddings, scale).distinct(), "vectors")
    # Of equal vectors, only the k smallest ids besides a query's own can be among its best.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    offers = stored(vectors.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth"), "offers")
    n, width = offers.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, width = max(1, math.ceil(n / block)), max(1, width)
    rotation = np.linalg.svd(gram_matrix(vectors, width))[0]
    ranged = stored(offers.repartitionByRange(blocks, F.desc("norm"), "vec_id").withColumn("cb", F.spark_partition_id()), "blocks")
    head = ranged.orderBy(F.desc("norm"), "vec_id").limit(HEAD).select("vec_id", "vector").toArrow().combine_chunks()
    ids = head["vec_id"].to_numpy()
    first = (ids, to_matrix(pa.array(head["vector"].to_pylist(), pa.list_(pa.int64())), width))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = (batch.column(0).to_numpy(), to_matrix(batch.column(1), width))
            bounds = np.full(len(batch), -np.inf)
            for row, _, score in best_scores(query, first, bounds, rotation, k):
                for at in np.flatnonzero(np.bincount(row, minlength=len(batch)) == k):
                    bounds[at] = score[row == at].min()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds)], ["vec_id", "vector", "norm", "bound"])

    queries = vectors.where(is_query).mapInArrow(bounded, "vec_id long, vector array<long>, norm double, bound double")
    parts = max(1, math.ceil(vectors.where(is_query).count() / block))
    queries = stored(queries.withColumn("qb", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                     .withColumn("query", F.xxhash64("vector")), "queries")
    # Pairs of blocks in which some query could still reach its bound.
    sizes = ranged.groupBy("cb").agg(F.max("norm").alias("longest"))
    wanted = stored(queries.select("vec_id", "query", "qb", "norm", "bound").join(
        F.broadcast(sizes), F.col("norm") * F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("bound")).select("vec_id", "query", "qb", "cb"), "wanted")
    pairs = stored(wanted.select("qb", "cb").distinct(), "pairs")
    asked = wanted.join(queries.select("vec_id", "query", "vector", "bound"), ["vec_id", "query"]).select("qb", "cb", "vec_id", "query", "vector", "bound")
    offered = ranged.join(pairs, "cb").select("qb", "cb", "vec_id", "vector", "norm")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        matrix = lambda t: to_matrix(t["vector"].combine_chunks(), width)
        out = []
        if len(left) and len(right):
            query_ids, queries = left["vec_id"].to_numpy(), left["query"].to_numpy()
            out = [(query_ids[row], queries[row], found, score) for row, found, score in best_scores(
                (query_ids, matrix(left)), (right["vec_id"].to_numpy(), matrix(right)), left["bound"].to_numpy(), rotation, k)]
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["query_id", "query", "vec_id", "score"], columns, strict=True)))

    found = asked.groupBy("qb", "cb").cogroup(offered.groupBy("qb", "cb")).applyInArrow(search, "query_id long, query long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth id of ``embeddings``, its 20 best partners among all vectors."""
    return top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
