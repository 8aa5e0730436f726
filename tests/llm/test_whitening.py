"""Whitening against a general eigenvalue solver and exact sums."""

from fractions import Fraction

import numpy as np
import pytest

from shelfmetrics.llm.whitening import orthogonal_columns, pivoted_cholesky, principal_components, whiten_embeddings


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 5), (8, 3), (33, 33)])
def test_components_equal_a_general_solver(size, rank):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 3, size=(size, 1))
    matrix = a @ a.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-13 * np.trace(matrix))
    turned = orthogonal_columns(factor)
    norms = np.sqrt((turned**2).sum(axis=0))
    norms[norms == 0] = 1
    assert np.abs((turned / norms).T @ (turned / norms) - np.diag((turned**2).sum(axis=0) > 0)).max() < 1e-13
    components, variances = principal_components(matrix, 4)
    values, vectors = np.linalg.eigh(matrix)
    assert np.allclose(variances, values[::-1][: min(4, rank)], rtol=1e-12)
    for own, other in zip(components, vectors.T[::-1]):
        assert abs(own @ other) == pytest.approx(1, abs=1e-10)


def odd_rows():
    rng = np.random.default_rng(5)
    basis = rng.normal(size=(6, 6)) * [[3], [1.5], [0.8], [0.4], [0.1], [0.05]]
    rows = [(i, (rng.normal(size=6) @ basis).astype(np.float32).tolist()) for i in range(200)]
    rows += [(300 + i, rows[0][1]) for i in range(100)]
    return rows + [(500, None), (501, [1.0, None] * 3), (502, [float("nan")] * 6), (503, [float("-inf")] * 6), (504, [0.5, -0.25]), (505, []), (0, rows[3][1])]


def test_rows_are_whitened_over_distinct_vectors(spark):
    rows = odd_rows()
    table = spark.createDataFrame([(i, v, None, 7) for i, v in rows], "vec_id long, embedding array<float>, x string, component int").repartition(5)
    got = whiten_embeddings(table, count=4).collect()
    usable = [(i, tuple(int(np.floor(256 * float(c))) for c in [*v, *[0.0] * (6 - len(v))])) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({v for _, v in usable}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(usable) and {r["n"] for r in got} == {n}
    want = sorted((i, k + 1, sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums))) for i, v in usable for k in range(4))
    assert sorted((r["vec_id"], r["component"], int(r["deviation"])) for r in got) == want
    by_id = {i: v for i, v in usable if i != 0}
    for k in range(1, 5):
        own = [(r["whitened"], (np.array(by_id[r["vec_id"]]) - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])) for r in got if r["component"] == k and r["vec_id"]]
        one, other = np.array(own).T
        assert min(np.abs(one - other).max(), np.abs(one + other).max()) < 1e-9
        assert {round(r["explained"] / (values[-k] / values.sum()), 9) for r in got if r["component"] == k} == {1}
    assert max(r["identity_error"] for r in got) < 1e-10


def test_far_values_keep_exact_deviations(spark):
    table = spark.createDataFrame([(i, [v, 1.0]) for i, v in enumerate([1e9, -3e9, 5e8, 0.0])], "vec_id long, embedding array<double>")
    xs = [int(v * 256) for v in (1e9, -3e9, 5e8, 0.0)]
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten_embeddings(table).collect()}
    assert got == {i: int(16 * (x - Fraction(sum(xs), 4)) ** 2) for i, x in enumerate(xs)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
