"""Leading eigenvalues and eigenvectors of a symmetric matrix, without computing the others.

The matrix is made tridiagonal by Householder reflections. There the number of eigenvalues
below a value is a count of signs (a Sturm count), so bisection finds any of them by its rank.
Inverse iteration gives the vectors; those of close eigenvalues are kept orthogonal.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3
PASSES = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal, the entries beside it, and the unit vectors of the reflections."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        column = a[k + 1:, k].copy()
        length = np.linalg.norm(column)
        if length == 0 or not column[1:].any():
            mirrors.append(np.zeros(len(column)))
            continue
        to = -np.copysign(length, column[0])
        column[0] -= to
        v = column / np.linalg.norm(column)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        half = np.outer(v, p - (v @ p) * v)
        rest -= 2 * (half + half.T)
        a[k + 1, k] = to
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``values``."""
    least = np.finfo(float).tiny / EPS
    pivot = diagonal[0] - values
    count = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - values - b * b / np.where(np.abs(pivot) < least, least, pivot)
        count += pivot < 0
    return count


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and their unit vectors as rows.
    There are fewer where the matrix has a lower rank."""
    size = len(matrix)
    if not size or not np.any(matrix):
        return np.zeros(0), np.zeros((0, size))
    diagonal, beside, mirrors = tridiagonal(matrix)
    reach = np.abs(np.concatenate(([0], beside))) + np.abs(np.concatenate((beside, [0])))
    norm = float(np.max(np.abs(diagonal) + reach))
    rank = size - np.arange(min(count, size))
    low, high = np.full(len(rank), -norm), np.full(len(rank), norm * (1 + 4 * EPS))
    while np.any(high - low > 2 * EPS * norm):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) >= rank
        if np.all((middle == low) | (middle == high)):
            break
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    values = (low + high) / 2
    values = values[values > 8 * size * EPS * norm]

    banded = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    draw = np.random.default_rng(1)
    vectors = np.zeros((len(values), size))
    for i, value in enumerate(values):
        close = vectors[:i][values[:i] - value <= CLUSTER * norm]
        # Beside the eigenvalue, not on it, so that the system can be solved.
        shifted = banded - (value + 4 * (i + 1) * EPS * norm) * np.eye(size)
        v = draw.standard_normal(size)
        for _ in range(PASSES):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= close.T @ (close @ v)
        vectors[i] = v / np.linalg.norm(v)
    for k in reversed(range(len(mirrors))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ mirrors[k], mirrors[k])
    return values, vectors
