"""Leading eigenpairs of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections.  Sturm counts, which tell how many
eigenvalues lie below a number, close in on the leading eigenvalues by bisection.  Inverse iteration gives their
vectors; vectors of values that lie close together are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer to each other than this share of the matrix's size form a cluster.
CLUSTER_GAP = 1e-3
#: Steps of inverse iteration; from a random start the first one or two suffice.
INVERSE_STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflection vectors of the tridiagonal form of ``matrix``."""
    a = np.array(matrix, float)
    n, reflections = len(a), []
    for k in range(n - 2):
        v = np.zeros(n)
        v[k + 1:] = a[k + 1:, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        p = a @ v
        w = 2 * (p - (v @ p) * v)
        a -= np.outer(v, w) + np.outer(w, v)
        reflections.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), reflections


def values_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each shift."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    q = diagonal[0] - shifts
    count = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        q = np.where(np.abs(q) < least, -least, q)
        q = d - shifts - e * e / q
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, the largest first, as exact as its size allows."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = n - 1 - np.arange(k)  # eigenvalues below the one looked for
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = values_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (tridiagonal - shift) x = right by elimination with row exchanges; pivots below ``least`` are raised to it."""
    n = len(diagonal)
    # Each row holds its entries on the diagonal and in the two columns after it.
    rows = np.zeros((n, 3))
    rows[:, 0] = diagonal - shift
    rows[:-1, 1] = off
    x = right.copy()
    for i in range(n - 1):
        below = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(rows[i, 0]) < least:
            rows[i, 0] = least
        factor = below[0] / rows[i, 0]
        rows[i + 1] = [below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0]
        x[i + 1] -= factor * x[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in reversed(range(n)):
        for j in (1, 2):
            if i + j < n:
                x[i] -= rows[i, j] * x[i + j]
        x[i] /= rows[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Fewer than ``k`` come back from a smaller matrix.  A vector's largest entry is positive.
    """
    matrix = np.asarray(matrix, float)
    k = min(k, len(matrix))
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, off, k)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    least = size * np.finfo(float).eps
    vectors, start = np.zeros((len(matrix), k)), np.random.default_rng(0)
    for i, value in enumerate(values):
        first = i
        while first and values[first - 1] - values[first] <= CLUSTER_GAP * size:
            first -= 1
        cluster, x = vectors[:, first:i], start.standard_normal(len(matrix))
        for _ in range(INVERSE_STEPS):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x), least)
            for _ in range(2):  # a second pass removes what rounding left of the first
                x /= np.linalg.norm(x)
                x -= cluster @ (cluster.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    for v in reversed(reflections):
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(k)])
