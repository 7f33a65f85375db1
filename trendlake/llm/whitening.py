"""Whitening of embeddings: leading directions of the data, each scaled to unit variance.

Components are rounded to fixed-point numbers, so that equal vectors are recognised and sums are exact.
The covariance is gathered around the exact mean by all tasks.  Only sums go to the driver, at most one
number for each pair of dimensions; it finds the leading eigenvectors and ships them to the tasks, which project the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.eigen import leading_eigenpairs
from trendlake.llm.storage import read_table, stored
from trendlake.llm.top_products import scaled, to_matrix

#: Vectors that a task turns into doubles at a time.
ROWS = 4096
#: An eigenvalue below this share of the total variance is rounding, and its direction is no component.
LEAST_SHARE = 1e-12
#: Numbers are squared in two parts of this many bits, whose products fit 64 bits.
LOW_BITS = 26

WHITENED = "n long, deviation decimal(38,0), component int, whitened double, explained double, identity_error double"


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n`` of the vectors' projections on ``directions``, centred before multiplying."""
    width = directions.shape[1]
    places = np.flatnonzero(np.triu(np.ones((width, width))))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = (to_matrix(batch.column(0).slice(start, ROWS), len(mean)) - mean) @ directions
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "x"])

    sums = vectors.select("vector").mapInArrow(partial, "place long, x double").groupBy("place").agg(F.sum("x").alias("x")).toArrow()
    upper = np.zeros(width * width)
    upper[sums["place"].to_numpy()] = sums["x"].to_numpy() / n
    upper = upper.reshape(width, width)
    return np.triu(upper) + np.triu(upper, 1).T


def squared_lengths(rows: np.ndarray) -> list[int]:
    """Exact squared lengths of rows of whole numbers below 2 ** 51."""
    high, low = rows >> LOW_BITS, rows & ((1 << LOW_BITS) - 1)
    parts = [np.einsum("ij,ij->i", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(h << 2 * LOW_BITS) + (m << LOW_BITS + 1) + s for h, m, s in zip(*parts, strict=True)]


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Whitened coordinates of every vector on the leading ``components`` directions of variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; a shorter vector counts as filled with zeros.  Each
    distinct vector counts once in mean and covariance.  Returns one row per vector and component, for repeated rows
    too: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` distinct vectors,
    ``deviation`` (squared length of n times the vector less the sum of all), ``whitened``, ``explained`` (share of
    the total variance) and ``identity_error`` (how far the whitened vectors' covariance is from the identity).
    Directions without variance are no components, so a table of equal vectors, or an empty one, gives no rows.
    Deviations are exact as long as n times a number stays below 2 ** 51.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros(len(sums), np.int64)
    total[sums["at"].to_numpy()] = sums["x"].to_numpy()
    width, mean = len(total), total / max(n, 1)
    spread = covariance(distinct, n, mean, np.eye(width)) if width else np.zeros((0, 0))
    variances, directions = leading_eigenpairs(spread, components)
    kept = variances > LEAST_SHARE * np.trace(spread)
    variances, directions = variances[kept], directions[:, kept] / np.sqrt(variances[kept])
    k, explained = len(variances), variances / np.trace(spread)
    error = float(np.abs(covariance(distinct, n, mean, directions) - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches if k else ():
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                rows, count = to_matrix(batch.column(1), width), len(batch)
                deviations = pa.array([Decimal(d) for d in squared_lengths(n * rows - total)], pa.decimal128(38, 0))
                which = np.repeat(np.arange(count), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(which)), pa.array(np.full(count * k, n)), deviations.take(pa.array(which)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)), pa.array(((rows - mean) @ directions).ravel()),
                    pa.array(np.tile(explained, count)), pa.array(np.full(count * k, error))],
                    ["vec_id", "n", "deviation", "component", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(project, f"vec_id {kind}, {WHITENED}")


def whitened_embeddings(spark: SparkSession, root: str, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Whitened coordinates of all usable ``embeddings``, rounded down to multiples of 1 / ``scale``.

    Vectors that are null, or hold a null or a number that isn't finite, take no part.
    """
    whitened = whiten(scaled(read_table(spark, root, "embeddings"), scale), components)
    return whitened.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
