"""The threshold algorithm against scoring every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmetrics.llm import vector_search


def by_brute_force(rows, k):
    vectors = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in vectors if i % 10 == 0):
        scored = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 60])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block // 4)
    rng = np.random.default_rng(1)
    rows = [(i, np.round(rng.normal(size=6), 1).astype(np.float32).tolist()) for i in range(300)]  # rounding gives ties
    rows += [(400, rows[0][1]), (401, rows[0][1]), (410, None), (420, []), (430, [0.0] * 6), (440, [1.0, None] * 3), (450, [float("nan")] * 6), (460, [float("inf")] * 6), (470, [1.0, 2.0]), (471, [1.0, -2.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, block int")
    got = sorted(map(tuple, vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).collect()))
    assert got == by_brute_force(rows, 5)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).count() == 0
