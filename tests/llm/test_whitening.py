"""Whitened components against an eigenvalue routine on the same vectors."""

import numpy as np
import pytest

from basketry.llm import whitening
from basketry.llm.bidiagonal import right_singular

SCHEMA = "vec_id long, embedding array<float>, n int"


def plain(vectors, count=16):
    """Exact deviations, whitened components and explained shares."""
    x = np.floor(64 * np.array(vectors, "f4").astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    return ((n * x - sums)**2).sum(axis=1), (n * x - sums) / n @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("rows,size", [(700, 24), (40, 5)])
def test_components(spark, rows, size, monkeypatch):
    monkeypatch.setattr(whitening, "_MERGED", 2)
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((rows, size)) * np.linspace(3, 0.5, size) + 1).astype("f4").tolist()
    vectors += vectors[:1] * rows  # copies count once
    bad = [None, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [], [1.0]]
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors + bad)], SCHEMA).repartition(7)
    got = whitening.whitened_report(table).orderBy("vec_id", "component").collect()
    deviation, white, explained = plain(vectors)
    count = min(size, 16)
    assert [(r.vec_id, r.component) for r in got] == [(k, c + 1) for k in range(len(vectors)) for c in range(count)]
    assert [r.deviation for r in got[::count]] == deviation.tolist()
    mine = np.reshape([r.whitened for r in got], (-1, count))
    assert np.allclose(mine * np.sign((mine * white).sum(axis=0)), white, atol=1e-9)
    assert np.allclose([r.explained for r in got[:count]], explained, rtol=1e-10)
    assert {r.n for r in got} == {rows} and max(r.identity_error for r in got) < 1e-10


def test_nothing_to_learn(spark):
    for rows in ([], [(1, None, 0)], [(1, [], 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        assert whitening.whitened_report(spark.createDataFrame(rows, SCHEMA)).collect() == []


def matrices():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((48, 48)))[0]
    yield from (rng.standard_normal((n, n)) for n in (1, 2, 3, 48, 130))
    yield from (np.eye(6), np.zeros((4, 4)), turn, np.outer(turn[0], turn[1]), turn * np.repeat([5, 5 + 1e-12, 3, 0], 12) @ turn.T)
    yield rng.standard_normal((30, 30)) * np.logspace(0, -12, 30)


@pytest.mark.parametrize("matrix", list(matrices()))
def test_singular_values_and_vectors(matrix):
    values, right = right_singular(matrix, 16)
    count, largest = right.shape[1], max(values[0], 1e-300)
    assert np.allclose(values, np.linalg.svd(matrix)[1], atol=1e-13 * largest)
    assert np.allclose(right.T @ right, np.eye(count), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ right), right * values[:count]**2, atol=1e-13 * largest**2)
