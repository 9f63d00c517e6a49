"""Whitening against numpy's eigenvectors of the covariance matrix, and exact sums in Python integers."""

import math
import os

import numpy as np
import pytest

from danmuflow.llm.bidiagonal import right_singular
from danmuflow.llm.queries import embedding_whitening
from danmuflow.llm.whitening import fit_whitening, whiten


def spread_out(rng, values):
    q = [np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in range(2)]
    return q[0] @ np.diag(values) @ q[1]


def matrices():
    rng = np.random.default_rng(5)
    yield "random", rng.normal(size=(40, 40))
    yield "repeated values", spread_out(rng, np.repeat([5.0, 4.0, 4.0 - 1e-9, 1e-3], 6))
    yield "identity", np.eye(9)
    yield "zero", np.zeros((4, 4))
    yield "one", np.array([[-2.0]])
    yield "rank 3", np.vstack([rng.normal(size=(3, 12)), np.zeros((9, 12))])
    yield "graded", spread_out(rng, 10.0 ** -np.arange(10.0))


@pytest.mark.parametrize("name,matrix", list(matrices()))
def test_singular_values_and_vectors(name, matrix):
    n = len(matrix)
    values, vectors = right_singular(matrix, n)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = max(want[0], 1e-300)
    assert np.abs(values - want).max() <= 1e-13 * scale
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-13


def check(rows, result):
    """``rows`` are (id, vector); ``result`` maps an id to its (component, n, deviation, whitened, explained, error) rows."""
    grid = {i: tuple(math.floor(64 * float(c)) + 1_000_000 for c in v) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = sorted(set(grid.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = (n * np.array(fit) - np.array(sums)) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert set(result) == set(grid)
    signs = None
    for i, x in grid.items():
        got = sorted(result[i])
        k = len(got)
        assert [g[0] for g in got] == list(range(1, k + 1))
        assert {g[1] for g in got} == {n} and {g[2] for g in got} == {sum((n * a - s) ** 2 for a, s in zip(x, sums))}
        want = (np.array(x) - np.array(sums) / n) @ vectors[:, :k] / np.sqrt(values[:k])
        whitened = np.array([g[3] for g in got])
        if signs is None and np.abs(want).min() > 1e-3:
            signs = np.sign(want * whitened)
        if signs is not None:
            assert np.abs(whitened - signs * want).max() < 1e-6
        assert np.allclose([g[4] for g in got], values[:k] / values.sum(), rtol=1e-9) and got[0][5] < 1e-9
    return k


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_on_tables(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/embeddings.parquet").select("vec_id", "embedding").distinct().collect()]
    result = {}
    for r in embedding_whitening(spark, d).distinct().collect():
        result.setdefault(r[0], []).append(tuple(r)[1:])
    assert check(rows, result) == 16


def test_deviation_beyond_a_long_is_null(spark):
    df = spark.createDataFrame([(1, [2.0 ** 40]), (2, [-(2.0 ** 40)]), (3, [0.0])], "id int, embedding array<double>")
    assert {r.id: r.deviation for r in whiten(df, fit_whitening(df)).collect()} == {1: None, 2: None, 3: 0}
