"""Whitening held against numpy's own eigenvectors. All vectors are made up."""

import numpy as np
import pytest

from panelkit.llm.whitening import fit_whitening, leading_eigenpairs, usable_vectors, whiten, whitening_error

RANDOM = np.random.default_rng(3)


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 0]), np.zeros((4, 4)), np.ones((6, 6)), 5 * np.eye(10), np.array([[2.0]]), np.diag([1.0, 1 - 1e-13, 1e-30]),
    np.cov(RANDOM.standard_normal((40, 200))), np.cov(RANDOM.standard_normal((40, 20))),
], ids=["equal", "nothing", "one direction", "all equal", "one number", "almost equal", "full rank", "half rank"])
def test_leading_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 32)
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:32], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


@pytest.fixture(scope="module")
def vectors(spark):
    x = RANDOM.standard_normal((300, 5)) @ RANDOM.standard_normal((5, 5)) + 1000
    x[:, 4] = x[:, 3]  # one component has no variance
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0, 1.0], [1.0, float("inf"), 1.0, 1.0, 1.0], [1.0, 2.0]]
    rows = [(i, v, "own") for i, v in enumerate([*x.tolist(), x[0].tolist(), *odd])] + [(None, x[1].tolist(), None)]
    return x[[*range(300), 0, 1]], spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")


def test_whitened_vectors_equal_numpy(vectors):
    x, df = vectors
    usable = usable_vectors(df)
    fit = fit_whitening(usable)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ components[:, :0:-1] / np.sqrt(values[:0:-1])
    rows = sorted(whiten(usable, fit).collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [r.vec_id for r in rows] == [*range(301), None]
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-7)
    assert np.allclose(fit.explained, values[:0:-1] / values.sum())
    assert whitening_error(usable, fit) < 1e-7


def test_equal_vectors_and_no_vectors_have_no_components(spark, vectors):
    _, df = vectors
    same = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, embedding array<long>")
    fit = fit_whitening(same)
    assert fit.sums.tolist() == [2, 4] and [r.whitened for r in whiten(same, fit).collect()] == [[], []]
    none = usable_vectors(df.limit(0))
    assert whiten(none, fit_whitening(none)).count() == 0
