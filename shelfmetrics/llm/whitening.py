"""Whitening of embeddings: leading components with unit variance that do not correlate.

Components are fitted on the distinct vectors, so a vector that a large part of the rows
repeat counts once. Passes over these vectors, each of which hands on one small total per
task, give first their sums and then the scatter of the centred vectors. What remains is
as large as the square of the dimension, whatever the number of vectors, and is solved at
once: a Cholesky factorisation that always takes the largest remaining diagonal entry
turns the covariance into a triangular factor, and rotations of pairs of the factor's
columns (one-sided Jacobi) make all columns orthogonal. Their squared norms are then the
eigenvalues and their directions the components, without the factor's ever being
multiplied out again, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.session import materialize

# Totals of all tasks are merged in as many groups before the driver adds up the rest.
MERGES = 32
SWEEPS = 60
EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What was fitted on ``n`` distinct vectors with the given ``sums``; components in rows, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, times the square of ``n``."""
        widest = (float(np.abs(vectors).max(initial=0)) * self.n + float(np.abs(self.sums).max(initial=0))) ** 2
        if widest * vectors.shape[1] >= 2.0**63:
            vectors = vectors.astype(object)
        apart = vectors * self.n - self.sums
        return (apart * apart).sum(axis=1).tolist()


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``a`` with ``a @ a.T`` equal to a positive semidefinite matrix, one column for each rank.

    Taken in the order of the pivots, the factor's rows form a lower triangle.
    """
    left = matrix.diagonal().copy()
    least = len(matrix) * EPSILON * left.max(initial=0)
    factor, done = np.zeros(matrix.shape), np.zeros(len(matrix), bool)
    for k in range(len(matrix)):
        pivot = int(np.where(done, -np.inf, left).argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[done] = 0
        factor[:, k], done[pivot] = column, True
        left -= column**2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor's columns, rotated in pairs until all are orthogonal; ``a @ a.T`` stays the same."""
    a = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(a.shape[1]), a.shape[1] // 2
    for _ in range(SWEEPS):
        settled = True
        for _ in range(max(1, len(order) - 1)):  # every column meets every other once
            i, j = order[:half], order[half:][::-1]
            one, other = a[:, i], a[:, j]
            alpha, beta, gamma = (one**2).sum(axis=0), (other**2).sum(axis=0), (one * other).sum(axis=0)
            turn = np.abs(gamma) > np.sqrt(len(order)) * EPSILON * np.sqrt(alpha * beta)
            if turn.any():
                settled = False
                zeta = (beta - alpha)[turn] / (2 * gamma[turn])
                t = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                c = 1 / np.hypot(1, t)
                a[:, i[turn]], a[:, j[turn]] = c * one[:, turn] - c * t * other[:, turn], c * t * one[:, turn] + c * other[:, turn]
            order[1:] = np.roll(order[1:], 1)
        if settled:
            break
    return a


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` unit components in rows and their variances, by falling variance; none of variance 0."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:count]
    first = first[variances[first] > 0]
    return (columns[:, first] / np.sqrt(variances[first])).T, variances[first]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum, over all batches of the column ``x``, of an array whose size does not depend on the batch."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch["x"])) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tolist()])], names=["total"])

    def merged(table: pa.Table) -> pa.Table:
        return pa.table({"total": [sum(_matrix(chunk).sum(axis=0) for chunk in table["total"].chunks).tolist()]})

    tasks = vectors.select("x").mapInArrow(per_task, f"total array<{kind}>").withColumn("merge", F.pmod(F.spark_partition_id(), F.lit(MERGES)))
    groups = tasks.groupBy("merge").applyInArrow(lambda table: merged(table.select(["total"])), f"total array<{kind}>")
    return np.sum([row["total"] for row in groups.collect()], axis=0)


def fit_whitening(distinct: DataFrame, count: int) -> tuple[Whitening, float]:
    """Components of the vectors in column ``x``, none null and all of one length, each given once.

    Also returns how far the whitened vectors' own covariance, measured over all of
    them, is from the identity in its worst entry.
    """
    totals = _total(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    n, sums = int(totals[-1]), totals[:-1]

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return (centred.T @ centred).ravel()

    covariance = _total(distinct, scatter, "double").reshape(len(sums), -1) / n
    components, variances = principal_components(covariance, count)
    fitted = Whitening(n, sums, components, variances, variances / max(np.trace(covariance), np.finfo(float).tiny))
    if not len(variances):
        return fitted, 0.0

    def own_scatter(x: np.ndarray) -> np.ndarray:
        whitened = fitted.apply(x)
        return (whitened.T @ whitened).ravel()

    own = _total(distinct, own_scatter, "double").reshape(len(variances), -1) / n
    return fitted, float(np.abs(own - np.eye(len(own))).max())


def whiten_embeddings(embeddings: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """The leading whitened components of every vector, a row for each.

    Entries are rounded down to multiples of 1 / ``scale`` first. Returns ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean in whole units, times ``n`` squared, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see :func:`fit_whitening`).

    Reads ``vec_id`` (not null) and ``embedding`` only. A vector that is null or holds a
    null or a value that is not finite gives no row; repeated rows each give theirs; a
    vector shorter than the longest counts as ending in zeros. Components without
    variance do not exist, so equal vectors, a single one or an empty table give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(F.col("embedding").isNotNull() & finite)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not longest:
        return embeddings.sparkSession.createDataFrame([], schema)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size("embedding"))
    vectors = usable.select("vec_id", F.concat(whole, padding).alias("x"))
    fitted, identity_error = fit_whitening(materialize(vectors.select("x").distinct(), "distinct_vectors"), count)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.variances)
        for batch in batches:
            x = _matrix(batch["x"]) if batch.num_rows else np.zeros((0, longest), np.int64)
            columns = {
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), k),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(k * len(x), fitted.n),
                "deviation": pa.array([d for d in map(Decimal, fitted.deviations(x)) for _ in range(k)], pa.decimal128(38, 0)),
                "whitened": fitted.apply(x).ravel(),
                "explained": np.tile(fitted.explained, len(x)),
                "identity_error": np.full(k * len(x), identity_error),
            }
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], names=list(columns))

    return vectors.mapInArrow(rows, schema)
