"""Whitening compared with plain sums and numpy's own eigenvalues."""

import math

import numpy as np
import pytest

from barline.llm import whitening
from barline.llm.eigen import count_below, leading_components, tridiagonal

SCHEMA = "vec_id bigint, embedding array<float>, n string, x string, component string"


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(np.array(values, float)) @ q.T


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5, 0.2, 0.1, 0.01], [3, 3, 3, 3, 1, 1, 1, 0, 0], [1, 1 - 1e-9, 1 - 2e-9, 1e-3],
    [2], [2, 1], [7, 0, 0], [1e9, 1e6, 1]])
def test_components_are_eigenvectors(values):
    matrix = symmetric(values)
    got, axes = leading_components(matrix, 5)
    best = [v for v in sorted(values, reverse=True) if v > 1e-12 * max(values)][:5]
    assert np.allclose(got, best, rtol=1e-9, atol=1e-13 * max(values))
    assert np.allclose(axes @ axes.T, np.eye(len(got)), atol=1e-11)
    assert np.abs(matrix @ axes.T - axes.T * got).max() < 1e-12 * max(values)


def test_components_of_plain_matrices():
    assert len(leading_components(np.zeros((4, 4)), 3)[0]) == 0
    got, axes = leading_components(np.diag([1.0, 4.0, 4.0, 2.0]), 3)
    assert np.allclose(got, [4, 4, 2]) and np.allclose(np.abs(axes[2]), [0, 0, 0, 1])


def test_sturm_count():
    matrix = symmetric([1, 2, 2, 5, 9])
    diagonal, beside, _ = tridiagonal(matrix)
    assert count_below(diagonal, beside, np.array([0.5, 1.5, 3, 6, 10])).tolist() == [0, 1, 3, 4, 5]


def plain(vectors, components):
    """Exact integer statistics, and eigenvalues from numpy."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    return deviation, centred @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12))).tolist()
    vectors += [vectors[0]] * 40
    bad = [None, [], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 11]
    rows = [(i, v, "clash", "clash", "clash") for i, v in enumerate(vectors + bad)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), 5).toPandas()
    assert sorted(set(got.vec_id)) == list(range(340)) and len(got) == 5 * 340
    deviation, whitened, explained = plain(vectors, 5)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == deviation
    assert np.allclose(np.abs(table), np.abs(whitened), atol=1e-9)
    assert np.allclose(np.abs(np.sum(np.sign(table) * np.sign(whitened), axis=0)), 340)
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, explained)
    assert (got.n == 340).all() and got.identity_error.max() < 1e-10


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        rows = [(i, v, "", "", "") for i, v in enumerate(vectors)]
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    rows = [(None, [1.0, 2.0], "", "", ""), (1, [3.0, 2.0], "", "", "")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["vec_id"], round(abs(r["whitened"]), 9)) for r in got} == {(None, 1.0), (1, 1.0)}


def test_sums_beyond_long_numbers():
    far = whitening.centred(np.array([[1 << 41, 5]]), 1 << 22, np.array([7, 9]))
    assert far.tolist() == [[(1 << 63) - 7, 5 * (1 << 22) - 9]]
    assert whitening.squares(far) == [None]
    assert whitening.squares(np.array([[3, 4]])) == [25]
