"""Whitening against plain computations on small vectors made up for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from adfunnel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def error_of(matrix, values, vectors):
    a, x = np.asarray(matrix, np.longdouble), vectors.astype(np.longdouble)
    return max(np.abs(a @ x - x * values).max() / np.abs(a).max(), np.abs(x.T @ x - np.eye(len(a))).max())


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 5, 40), np.geomspace(1e-9, 1, 40),
    np.repeat([1.0, 2.0, 3.0, 4.0], 10),                                   # equal eigenvalues
    np.concatenate([1 + np.arange(20) * 1e-9, 2 + np.arange(20) * 1e-12]),  # clustered ones
])
def test_eigenvectors_beyond_double_precision(spectrum):
    q = np.linalg.qr(np.random.default_rng(5).normal(size=(40, 40)))[0].astype(np.longdouble)
    matrix = (q * spectrum) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.eigenvectors(matrix)
    assert error_of(matrix, values, vectors) < 1e-16
    assert (np.diff(values) <= 0).all() and np.allclose(values.astype(float), np.sort(spectrum)[::-1], atol=1e-14)


def test_eigenvectors_of_trivial_matrices():
    for matrix in (np.zeros((3, 3)), np.eye(3), np.array([[7.0]])):
        values, vectors = whitening.eigenvectors(matrix)
        assert error_of(matrix + np.eye(len(matrix)), values + 1, vectors) < 1e-16


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 4).astype(np.float32)
    table = [(i, r.tolist(), 1, "x") for i, r in enumerate(rows)] + [(7, rows[7].tolist(), 1, "x")] * 3
    odd = [(900, None, 1, "x"), (901, [None] + [0.0] * 5, 1, "x"), (902, [math.nan] * 6, 1, "x"),
           (903, [math.inf] * 6, 1, "x"), (904, [], 1, "x"), (905, [1.0] * 5, 1, "x"), (906, [1e30] * 6, 1, "x")]
    return table, odd


def test_whitened_vectors(spark, data):
    table, odd = data
    got = whitening.whiten(spark.createDataFrame(table + odd, SCHEMA).repartition(5), components=4).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in r[1]] for r in table])
    n, sums = len(x), x.sum(0)
    exact = {r[0]: int(((n * x[i] - sums).astype(object) ** 2).sum()) for i, r in enumerate(table)}
    assert len(got) == 4 * n and all(int(r["deviation"]) == exact[r["vec_id"]] and r["n"] == n for r in got)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(4):
        mine = {r["vec_id"]: r["whitened"] for r in got if r["component"] == k + 1}
        plain = (x - sums / n) @ vectors[:, -1 - k] / math.sqrt(values[-1 - k])
        found = np.array([mine[r[0]] for r in table])
        assert min(np.abs(found - plain).max(), np.abs(found + plain).max()) < 1e-9
        share = {r["explained"] for r in got if r["component"] == k + 1}
        assert len(share) == 1 and math.isclose(share.pop(), values[-1 - k] / values.sum(), rel_tol=1e-9)
    assert {r["identity_error"] for r in got} == {got[0]["identity_error"]} and got[0]["identity_error"] < 1e-9


def test_deviation_beyond_64_bits():
    sums = [3 * 10**17 + 5, -(10**17)]
    model = whitening.Whitening(whitening.Grid(), 10**12, sums, np.eye(2), np.ones(2), 2.0)
    rows = np.array([[12.5, -7.25]])
    want = sum((10**12 * (math.floor(Fraction(1024) * Fraction(c)) + 100_000) - s) ** 2 for c, s in zip([12.5, -7.25], sums))
    assert model.deviations(rows) == [want]
    assert int(whitening._decimals([want])[0].as_py()) == want > 2**63


def test_without_variance_or_rows(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 3.0], 1, "")], SCHEMA)).collect()
    assert [(r["component"], r["whitened"] is None) for r in same if r["vec_id"] == 1] == [(1, False), (2, True)]
    alone = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "")], SCHEMA)).collect()
    assert [(r["whitened"], int(r["deviation"]), r["explained"]) for r in alone] == [(None, 0, 0.0)] * 2
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, None, 1, "")], SCHEMA)).collect() == []
