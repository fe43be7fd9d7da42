"""Whitening of integer vectors by the principal components of their covariance.

The scatter matrix is summed exactly, in whole numbers.  A Cholesky factorisation
with pivoting turns it into a triangular factor, and one-sided Jacobi rotations make
that factor's columns orthogonal: their squared norms are then the eigenvalues of the
scatter, and the normalised columns its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.llm.tables import with_fields, write_table

COMPONENTS = 16
# Vectors worked on at once.
BLOCK_ROWS = 4096
_EXACT = 2**53  # doubles hold every whole number below


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L of a positive semidefinite matrix, L @ L.T, with as many columns as its rank.

    Rows stay in the matrix's order; sorted by pivot they form a triangle.
    """
    left = np.diag(matrix).copy()
    size = len(left)
    factor = np.zeros((size, size))
    least = size * np.finfo(float).eps * left.max(initial=0.0)
    for k in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = column / np.sqrt(left[pivot])
        factor[left == -np.inf, k] = 0  # earlier pivots: above the diagonal
        factor[pivot, k] = np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate columns in pairs until all are orthogonal to working precision.

    A round pairs each column with another, so that all its rotations are independent.
    """
    a = factor if factor.shape[1] % 2 == 0 else np.c_[factor, np.zeros(len(factor))]
    a, half = a.copy(), a.shape[1] // 2
    ring = np.arange(a.shape[1])
    worst = 1.0
    while half and worst > 4 * np.finfo(float).eps:
        worst = 0.0
        for _ in range(max(1, len(ring) - 1)):
            p, q = ring[:half], ring[half:][::-1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            angle = np.divide(np.abs(xy), size, out=np.zeros(half), where=size > 0)
            worst = max(worst, angle.max())
            turn = angle > np.finfo(float).eps
            zeta = np.divide(yy - xx, 2 * xy, out=np.zeros(half), where=turn)
            t = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
            t[~turn] = 0
            c = 1 / np.hypot(1.0, t)
            a[:, p], a[:, q] = c * (x - t * y), c * (t * x + y)
            ring = np.r_[ring[0], ring[-1], ring[1:-1]]
    return a


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding error, largest first, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(covariance) * np.finfo(float).eps * values.max(initial=0.0)]
    return values[order], columns[:, order] / np.sqrt(values[order])


def _nearest(total: int, n: int) -> int:
    """The whole number nearest to total / n."""
    return (2 * total + n) // (2 * n)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            yield rows, rows.column(column).flatten().to_numpy().reshape(rows.num_rows, -1)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x in whole numbers."""
    top = int(np.abs(x).max(initial=0))
    if top * top * len(x) < _EXACT:
        x = x.astype(float)
        return (x.T @ x).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def _sum_products(vectors: DataFrame, column: str, middle: np.ndarray) -> np.ndarray:
    """Exact sums over all vectors of [1, x - middle] times itself, as one matrix.

    Each task sends one small matrix, which Spark adds up entry by entry.
    """
    size = len(middle) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for _, x in _blocks(batches, column):
            total += _exact_products(np.c_[np.ones(len(x), np.int64), x - middle])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size * size), pa.int32()), pa.array([str(v) for v in total.ravel()])], ["at", "v"]
        )

    sums = (
        vectors.select(column).mapInArrow(products, "at int, v string")
        .groupBy("at").agg(F.sum(F.col("v").cast("decimal(38,0)")).cast("string").alias("v")).collect()
    )
    matrix = np.zeros(size * size, object)
    for at, value in sums:
        matrix[at] = int(value)
    return matrix.reshape(size, size)


def with_whitened(df: DataFrame, column: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """Whiten the vectors of a column of ``array<bigint>``: one row for each vector and component.

    The components are those of the distinct vectors, each counted once, with the
    number of them as divisor.  Added columns, which replace any of the same names:
    ``component`` from 1 by falling variance, ``n`` (distinct vectors), ``deviation``
    (squared distance of n times the vector from the vectors' sum; null beyond 64
    bits), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error``, the largest difference between the covariance of the whitened
    distinct vectors and the identity matrix.

    Rows whose vector is null or holds a null are left out.  Repeated rows are all
    returned.  Directions whose variance is lost in rounding beside the largest have
    no component, so a table with fewer than two distinct vectors gives no rows.  All vectors must have the same length.
    The driver receives a matrix with as many rows as a vector has entries.
    """
    added = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    names = [field.split()[0] for field in added.split(", ")]
    df = df.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull()))
    df = df.drop(*(set(names) - {column}))
    schema = with_fields(df, added)
    fit = write_table(df.select(column).distinct(), "distinct_vectors")
    first = fit.first()
    if first is None:
        return df.sparkSession.createDataFrame([], schema)
    # Centred on the whole number next to each mean; the rest of the mean is exact as well.
    start = np.array(first[0], np.int64)
    sums = _sum_products(fit, column, start)
    n = sums[0, 0]
    middle = start + np.array([_nearest(s, n) for s in sums[0, 1:]], np.int64)
    sums = _sum_products(fit, column, middle)
    rest = sums[0, 1:]
    covariance = ((n * sums[1:, 1:] - np.outer(rest, rest)) / (n * n)).astype(float)
    values, vectors = principal_components(covariance)
    explained = values / np.trace(covariance)
    keep = min(components, len(values))
    weights = vectors[:, :keep] / np.sqrt(values[:keep])
    mean = (rest / n).astype(float)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - mean) @ weights

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((keep + 1, keep + 1))
        for _, x in _blocks(batches, column):
            w = np.c_[np.ones(len(x)), whitened(x)]
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "v"])

    found = fit.mapInArrow(squares, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).collect()
    check = np.zeros((keep + 1) ** 2)
    for at, value in found:
        check[at] = value / n
    check = check.reshape(keep + 1, keep + 1)
    error = np.abs(check[1:, 1:] - np.outer(check[0, 1:], check[0, 1:]) - np.eye(keep)).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _blocks(batches, column):
            count = rows.num_rows
            away, exact = x - middle, rest
            if (int(np.abs(away).max(initial=0)) + n) ** 2 * len(middle) < 2**63:
                exact = rest.astype(np.int64)
            else:
                away = away.astype(object)
            # The squares of n * away - rest, multiplied out so that large numbers occur once a row.
            squared, mixed = (away * away).sum(1).astype(object), (away @ exact).astype(object)
            far = n * n * squared - 2 * n * mixed + (rest * rest).sum()
            far = pa.array([v if v < 2**63 else None for v in far], pa.int64())
            each = pa.array(np.repeat(np.arange(count), keep))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(each) for c in rows.columns),
                 pa.array(np.tile(np.arange(1, keep + 1, dtype=np.int32), count)),
                 pa.array(np.full(count * keep, n, np.int64)), far.take(each), pa.array(whitened(x).ravel()),
                 pa.array(np.tile(explained[:keep], count)), pa.array(np.full(count * keep, error))],
                [*rows.schema.names, *names],
            )

    return df.mapInArrow(project, schema)
