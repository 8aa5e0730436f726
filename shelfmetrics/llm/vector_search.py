"""Exact nearest vectors by inner product, with the threshold algorithm.

The vectors are dealt to blocks. A block keeps one list per dimension, sorted by that
component. A query reads all lists in step from the end that raises its score, and
scores each vector as it first appears. What the query would score with the components
at the current depth bounds every vector not seen yet; once this bound is below the
k-th best score, the block has nothing more to offer. The best of all blocks are merged.

Queries meet the vectors in blocks of both, so no task holds more than one block of
each however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.session import materialize

VECTOR_BLOCK, QUERY_BLOCK = 16_384, 2_048
FIRST_DEPTH = 32


def best_of_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order].astype(np.float64), ids[order]  # sums stay far below 2**53, so they are exact
    lists = np.argsort(vectors, axis=0, kind="stable").T
    values = np.take_along_axis(vectors.T, lists, axis=1)
    n, out = len(ids), []
    for query, own in zip(queries.astype(np.float64), query_ids, strict=True):
        used, up = np.flatnonzero(query), query > 0
        seen, scores = ids == own, np.full(n, -np.inf)
        read, depth = 0, min(FIRST_DEPTH, n)
        while True:
            new = np.zeros(n, bool)
            new[lists[used[up[used]], n - depth : n - read]] = True
            new[lists[used[~up[used]], read:depth]] = True
            rows = np.flatnonzero(new & ~seen) if len(used) and depth < n else np.flatnonzero(~seen)
            scores[rows], seen[rows] = vectors[rows] @ query, True
            if depth == n:
                break
            bound = query[used] @ np.where(up[used], values[used, n - depth], values[used, depth - 1])
            if n > k and np.partition(scores, n - k)[n - k] > bound:
                break
            read, depth = depth, min(2 * depth, n)
        found = np.flatnonzero(scores > -np.inf)
        best = found[np.lexsort((ids[found], -scores[found]))[:k]]
        out.append((np.full(len(best), own), ids[best], scores[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _matches(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not vectors.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        matrix = [np.stack(t[c].to_numpy()) for t, c in ((vectors, "vector"), (queries, "query_vector"))]
        found = best_of_block(matrix[0], vectors["vec_id"].to_numpy(), matrix[1], queries["query_id"].to_numpy(), k)
        return pa.table([pa.array(x) for x in found], names=names)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors of every query row.

    Components are floor(``scale`` * x), so scores are whole numbers and exact. Reads
    ``vec_id`` (not null) and ``embedding``. Vectors that are null or empty or hold a
    null or a value that is not finite take no part; vectors of different lengths never
    meet; a query does not find its own id. With fewer than ``k`` others a query has
    as many rows; an empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("length"), is_query.alias("asks"))
    usable = materialize(usable, "vectors")
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = usable.select("vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("query_block"))
    queries = usable.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"), F.col("length").alias("query_length"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("of_query_block"), every(blocks).alias("of_block"),
    )
    pairs = dealt.groupBy("length", "block", "query_block").cogroup(queries.groupBy("query_length", "of_block", "of_query_block"))
    found = pairs.applyInArrow(_matches(k), "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
