"""Whitening against numpy's own solver, on small made-up vectors."""

import numpy as np
import pytest

from examlens.llm.bidiagonal import right_singular
from examlens.llm.whitening import whiten


def _matrices():
    rng = np.random.default_rng(7)
    turn = [np.linalg.qr(rng.normal(size=(40, 40)))[0] for _ in range(2)]
    yield "random", rng.normal(size=(40, 40))
    yield "graded", rng.normal(size=(40, 40)) * 10.0**-np.minimum(np.arange(40), 4)
    yield "equal values", turn[0] @ np.diag([3.0] * 12 + [1.0] * 28) @ turn[1]
    yield "identity", np.eye(40)
    yield "close values", turn[0] @ np.diag(1 + 1e-9 * np.arange(40)) @ turn[1]
    yield "low rank", rng.normal(size=(40, 3)) @ rng.normal(size=(3, 40))
    yield "zeros", np.zeros((5, 5))
    yield "one", np.array([[2.0]])


@pytest.mark.parametrize("name, matrix", list(_matrices()), ids=lambda x: x if isinstance(x, str) else "")
def test_singular_values_and_vectors(name, matrix):
    values, vectors = right_singular(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)**2
    assert len(values) == np.linalg.matrix_rank(matrix, tol=1e-13 * max(expected[0], 1e-9)**0.5)
    assert values == pytest.approx(expected[:len(values)], rel=1e-10)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max(initial=0) <= 1e-9 * expected[0]


def test_whitened_rows(spark):
    rng = np.random.default_rng(8)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 20).round().astype(int) + 10**6
    data = [(i if i else None, row.tolist(), 0) for i, row in enumerate(rows)]
    odd = [(1000, None, 1), (1001, [1, None, 1, 1, 1, 1], 1), (1002, [1, 2], 1), (1003, [], 1)]
    table = spark.createDataFrame(data + odd + data[:3], "vec_id long, values array<long>, component int")
    found = whiten(table, components=4).collect()
    used = np.vstack([rows, rows[:3]])
    n, total = len(used), used.sum(axis=0)
    assert len(found) == 4 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9

    centred = used - total / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1] / np.sqrt(variances[::-1]))
    for r in found:
        i = r.vec_id or 0
        assert abs(r.whitened) == pytest.approx(expected[i, r.component - 1], abs=1e-8)
        assert r.deviation == sum((n * int(x) - int(s))**2 for x, s in zip(used[i], total))
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())


def test_vectors_that_do_not_vary(spark):
    flat = spark.createDataFrame([(1, [5, 1]), (2, [5, 1]), (3, [5, 3])], "vec_id long, values array<long>")
    assert {r.component for r in whiten(flat).collect()} == {1}
    assert whiten(flat.where("vec_id < 3")).count() == whiten(flat.limit(0)).count() == 0


def test_deviations_of_large_entries_are_exact(spark):
    rows = [(i, [(-1)**i * (1 << 45) + i, i * i]) for i in range(10)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, values array<long>")).where("component = 1").collect()
    total = [sum(v[k] for _, v in rows) for k in (0, 1)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: sum((10 * x - s)**2 for x, s in zip(v, total)) for i, v in rows}
