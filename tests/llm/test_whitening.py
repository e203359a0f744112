"""Whitening against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "kept")
                                  for i, v in enumerate(vectors)], SCHEMA)


def compare(spark, vectors: np.ndarray, expected: int) -> None:
    found = whitening.whitening_report(table(spark, vectors)).toPandas()
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:expected], axes[:, ::-1][:, :expected]
    got = np.zeros((n, expected))
    got[found.vec_id, found.component - 1] = found.whitened
    want = centred @ axes / np.sqrt(values)
    assert len(found) == n * expected
    np.testing.assert_allclose(got * np.sign((got * want).sum(0)), want, atol=1e-6)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-6
    np.testing.assert_allclose(found.groupby("component").explained.first(), values / np.trace(centred.T @ centred / n), rtol=1e-8)
    assert (found.deviation == ((n * x - x.sum(0)) ** 2).sum(1)[found.vec_id]).all()


def test_components_of_many_vectors(spark):
    pick = np.random.default_rng(1)
    compare(spark, pick.standard_normal((400, 40)) * np.logspace(1, -1, 40), 32)


def test_equal_vectors_in_numbers(spark):
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((200, 8)) * 3
    vectors[:90] = vectors[0]
    compare(spark, vectors, 8)


def test_directions_without_spread_are_left_out(spark):
    pick = np.random.default_rng(3)
    vectors = np.round(pick.standard_normal((100, 3)) * 8)
    compare(spark, np.hstack([vectors, vectors[:, :2], np.ones((100, 1))]), 3)


def test_equal_deviations(spark):
    found = whitening.whitening_report(table(spark, [*np.eye(5), *-np.eye(5)])).toPandas()
    assert len(found) == 50 and found.identity_error.max() < 1e-12
    np.testing.assert_allclose(found.explained, 0.2)


def test_unusable_vectors_and_lengths(spark):
    rows = [None, [], [None, 1], [float("nan"), 1], [float("inf"), 0], [1, 2], [2, 1], [1, 2], [3], [5], [7, 7, 7]]
    found = whitening.whitening_report(table(spark, rows)).toPandas().sort_values("vec_id")
    assert list(zip(found.vec_id, found.component, found.n)) == [(5, 1, 3), (6, 1, 3), (7, 1, 3), (8, 1, 2), (9, 1, 2)]
    np.testing.assert_allclose(found.whitened.abs(), [2 ** -0.5, 2 ** 0.5, 2 ** -0.5, 1, 1])
    assert whitening.whitening_report(table(spark, rows[:5])).count() == 0
