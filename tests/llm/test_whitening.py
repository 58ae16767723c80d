"""Whitened vectors against numpy over the distinct vectors, and eigenvectors of awkward matrices."""

import math

import numpy as np
import pytest

from hashline.llm import eigen, whitening


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_eigenvectors_equal_numpys(size):
    rng = np.random.default_rng(size)
    a = np.cov(rng.normal(size=(3 * size + 5, size)).T, bias=True).reshape(size, size)
    values, vectors = eigen.leading(a, 16)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:16])
    assert np.allclose(a @ vectors, vectors * values)


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1], [1] * 8, [3, 3 - 1e-9, 3 - 2e-9, 1, 0, 0], [7, 0, 0, 0, 0, 0]])
def test_equal_and_close_eigenvalues_keep_their_vectors_apart(values):
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(len(values), len(values))))
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = eigen.leading(a, 5)
    assert np.allclose(found, values[:5])
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-9)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-8)


def rows():
    """Made-up vectors: one has a third of all rows, and some can't be used."""
    rng = np.random.default_rng(11)
    some = (rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.2]).tolist()
    some += [some[0]] * 150 + [some[1]]
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] + [0.0] * 5, [1.0, 2.0], [None] * 6]
    return [(i, v, "x") for i, v in enumerate(some + bad)] + [(3, some[3], "again")]


def test_rows_are_whitened_by_the_distinct_vectors(spark):
    data = rows()
    got = whitening.whitened(spark.createDataFrame(data, "vec_id long, embedding array<float>, component string").repartition(5)).collect()
    used = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v, _ in data[:451]}
    fit = np.unique(np.array(list(used.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 6 * 452 and {r.vec_id for r in got} == set(used)
    signs = {}
    for r in got:
        x, k = used[r.vec_id], r.component - 1
        assert r.n == n and int(r.deviation) == sum(int(d) ** 2 for d in n * x - sums)
        assert r.explained == pytest.approx(values[k] / values.sum())
        assert r.identity_error < 1e-9
        want = float((x - sums / n) @ vectors[:, k] / np.sqrt(values[k]))
        if abs(want) > 1e-3:
            assert signs.setdefault(k, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-7)


def test_sums_stay_exact_for_very_many_vectors():
    x = np.array([[5, 2**39], [-7, 3]])
    axes = whitening.Axes(10**10, np.array([1, 2]), np.array([10**10 - 1, 3]), np.eye(2))
    sums = [10**10 + 10**10 - 1, 2 * 10**10 + 3]
    want = [sum((10**10 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert axes.deviations(x).tolist() == want


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    for data in ([], [(1, [1.5, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]):
        assert whitening.whitened(spark.createDataFrame(data, schema)).count() == 0
    two = whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component) for r in two) == [(1, 1), (2, 1)]
