"""Whitening against a plain calculation on one machine, and the eigenvectors against their definition."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from trendlake.llm import whitening
from trendlake.llm.eigen import leading_eigenpairs
from trendlake.llm.top_products import scaled

SCHEMA = "vec_id long, embedding array<float>, vector string, component string, n int"


@pytest.mark.parametrize("n", [1, 2, 3, 40])
@pytest.mark.parametrize("spectrum", ["random", "equal", "two levels", "nearly equal", "zero"])
def test_leading_eigenpairs(n, spectrum):
    rng = np.random.default_rng(n)
    values = {"random": rng.random(n), "equal": np.ones(n), "two levels": np.r_[np.ones(n // 2 + 1), np.zeros(n)][:n],
              "nearly equal": np.r_[1e6, 1e6 * (1 - 1e-9), rng.random(n)][:n], "zero": np.zeros(n)}[spectrum]
    turn = np.linalg.qr(rng.standard_normal((n, n)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    size = max(values.max(), 1)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=0, atol=1e-13 * size)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(min(n, 4)), rtol=0, atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 7)) * [3, 2, 1.5, 1, .5, .2, .1] + 40).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(data)] + [(1000, data[3]), (3, data[3]), (1001, None), (1002, [1.0, None, *data[0][2:]]),
                                                   (1003, [float("nan"), *data[0][1:]]), (1004, [float("inf"), *data[0][1:]])]
    frame = spark.createDataFrame([(i, v, "own", "own", 1) for i, v in rows], SCHEMA).repartition(5)
    used = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    distinct = np.array(sorted({tuple(x) for _, x in used}))
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = whitening.whiten(scaled(frame, 256.0), 4).collect()
    assert Counter((r.vec_id, r.component) for r in found) == Counter((i, c) for i, _ in used for c in (1, 2, 3, 4))
    x_of = dict(used)
    for c in (1, 2, 3, 4):
        rows_of = [r for r in found if r.component == c]
        expected = [(x_of[r.vec_id] - sums / n) @ vectors[:, -c] / np.sqrt(values[-c]) for r in rows_of]
        sign = np.sign(expected[0] * rows_of[0].whitened)
        assert np.allclose([r.whitened for r in rows_of], sign * np.array(expected), atol=1e-9)
        assert np.allclose([r.explained for r in rows_of], values[-c] / values.sum())
    for r in found:
        assert r.n == n and r.identity_error < 1e-10
        assert int(r.deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(x_of[r.vec_id], sums))


def test_exact_squares_of_large_numbers():
    rows = np.array([[2 ** 50 + 12345, -2 ** 50 + 7, 3], [0, 0, -1]])
    assert whitening.squared_lengths(rows) == [sum(int(x) ** 2 for x in row) for row in rows]


def test_tables_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], "own", "own", 1)] * 3, [(1, [], "own", "own", 1)]):
        assert whitening.whiten(scaled(spark.createDataFrame(rows, SCHEMA), 256.0), 4).collect() == []
