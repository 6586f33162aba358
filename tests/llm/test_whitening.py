"""Whitened vectors against numpy's eigendecomposition."""

import numpy as np
import pytest

from sensorlake.llm import whitening

SCHEMA = "id long, vector array<long>, component string"


def compare(spark, vectors: np.ndarray, count: int = 4) -> None:
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, []), (-3, [None] * vectors.shape[1]), (-4, [1, 2, 3]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(data + odd, "id long, vector array<long>").repartition(3)
    found = whitening.whiten(table, count=count).collect()
    fit = np.unique(vectors, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    power, directions = np.linalg.eigh(centred.T @ centred / n)
    power, directions = power[::-1][:count], directions[:, ::-1][:, :count]
    expected = (vectors - sums / n) @ directions / np.sqrt(power)
    assert len(found) == (len(vectors) + 1) * count
    signs = {}
    for row in found:
        at, c = row.id or 0, row.component - 1
        sign = signs.setdefault(c, np.sign(row.whitened * expected[at, c]) or 1.0)
        assert row.whitened == pytest.approx(sign * expected[at, c], abs=1e-9)
        assert row.n == n and row.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(vectors[at], sums))
        assert row.explained == pytest.approx(power[c] / np.trace(centred.T @ centred / n), rel=1e-10)
        assert row.identity_error < 1e-9


def test_components_equal_an_eigendecomposition(spark):
    pick = np.random.default_rng(3)
    spread = np.array([90, 60, 59, 30, 29, 28, *[20] * 18])
    vectors = np.floor(pick.standard_normal((500, 24)) * spread + 7).astype(np.int64)
    vectors[20:60] = vectors[:40]  # repeated vectors count once
    compare(spark, vectors)


def test_few_directions(spark):
    pick = np.random.default_rng(4)
    flat = pick.integers(-9, 9, (60, 2)) @ pick.integers(-5, 5, (2, 6))
    compare(spark, flat, count=2)
    table = spark.createDataFrame([(1, flat[1].tolist(), "own"), (2, flat[2].tolist(), "own")], SCHEMA)
    assert {r["n"] for r in whitening.whiten(table.drop("component")).collect()} == {2}


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "id long, vector array<long>")
    assert [(r.id, r.component, r.n, r.deviation, r.whitened) for r in whitening.whiten(same).orderBy("id").collect()] == [(1, None, 1, 0, None), (2, None, 1, 0, None)]
    assert whitening.whiten(same.limit(0)).count() == 0
    large = spark.createDataFrame([(1, [2**40, 0]), (2, [0, 1])], "id long, vector array<long>")
    assert [r.deviation for r in whitening.whiten(large).collect()] == [None, None]
