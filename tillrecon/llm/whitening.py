"""Whitened vectors: uncorrelated components of unit variance, from an exact covariance.

The covariance of two dimensions follows from three variances, those of either and of their
sum: cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. So tasks only add up squares, in whole
numbers, and the result doesn't depend on how the rows are split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Entries are fixed-point numbers with this many steps to one, moved up to be positive.
STEPS, RAISED = 64, 1_000_000
_LONG = (1 << 63) - 1


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def exact(x: np.ndarray, bound: int) -> np.ndarray:
    """``x`` itself if results up to ``bound`` fit 64 bits, else as Python's integers."""
    return x if bound <= _LONG else x.astype(object)


def squares(x: np.ndarray) -> np.ndarray:
    """Sum of the squares of every dimension (on the diagonal) and of every sum of two dimensions (above it)."""
    rows, size = x.shape
    x = exact(x, 4 * rows * int(np.abs(x).max(initial=0)) ** 2)
    found = np.zeros((size, size), object)
    for i in range(size):
        found[i, i] = int((x[:, i] ** 2).sum())
        found[i, i + 1 :] = ((x[:, i : i + 1] + x[:, i + 1 :]) ** 2).sum(axis=0)
    return found


def _add_up(size: int, kind: pa.DataType, term: Callable[[np.ndarray], np.ndarray]):
    """One total over a task's rows for every place in ``term``'s matrix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((term(_matrix(b, size)) for b in batches if b.num_rows), start=0)
        if np.ndim(total):
            places = np.arange(total.size)
            values = [Decimal(int(v)) for v in total.ravel()] if pa.types.is_decimal(kind) else total.ravel()
            yield pa.record_batch([pa.array(places), pa.array(values, kind)], names=["place", "total"])

    return run


def _totals(rows: DataFrame, size: int, shape: tuple[int, ...], term: Callable[[np.ndarray], np.ndarray], whole: bool) -> np.ndarray:
    """The sum of ``term`` over all rows; one number for each place comes to the driver."""
    kind, ddl = (pa.decimal128(38, 0), "decimal(38,0)") if whole else (pa.float64(), "double")
    parts = rows.select("x").mapInArrow(_add_up(size, kind, term), f"place bigint, total {ddl}")
    out = np.zeros(int(np.prod(shape)), object if whole else np.float64)
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():
        out[place] = int(total) if whole else total
    return out.reshape(shape)


def covariance(n: int, rest: np.ndarray, squared: np.ndarray) -> np.ndarray:
    """The covariance matrix from sums of squares and, by dimension, the sums ``rest`` of what was squared."""
    size = len(rest)
    variance = np.zeros((size, size), object)  # times n squared, in whole numbers
    for i in range(size):
        for j in range(i, size):
            variance[i, j] = n * int(squared[i, j]) - (int(rest[i]) + (int(rest[j]) if i < j else 0)) ** 2
    out = np.zeros((size, size))
    for i in range(size):
        out[i, i] = variance[i, i] / n**2
        for j in range(i + 1, size):
            out[i, j] = out[j, i] = (variance[i, j] - variance[i, i] - variance[j, j]) / (2 * n**2)
    return out


def main_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none that is zero but for rounding."""
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1], vectors[:, ::-1]
    there = int((values > max(values[0], 0) * len(values) * np.finfo(float).eps).sum())
    return values[: min(most, there)], vectors[:, : min(most, there)]


def _entries(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + RAISED)


OUT_DDL = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row and component.

    Each entry c becomes the whole number x = floor(64 c) + 1000000. ``component`` numbers the
    principal directions of x from 1 by falling variance, of which ``explained`` is the share;
    ``whitened`` is the row's place along it in standard deviations. ``n`` rows were fitted,
    S is their sum; ``deviation`` is the sum over dimensions of (n x - S) squared, null where
    that exceeds 64 bits. ``identity_error`` is how far the covariance of all whitened rows is
    from the identity at most.

    Rows whose vector is null or empty or holds null or non-finite entries are left out, and so
    are those of another length than most. Directions without any variance have no rows: a
    single row or equal rows give none. Repeated rows and null ids are kept like any others.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(finite & (F.size(v) > 0)).select(F.col(id_col).alias("vec_id"), _entries(v).alias("x"))
    sizes = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    id_type = usable.schema["vec_id"].dataType.simpleString()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, {OUT_DDL}")
    size, n = sizes["size"], sizes["count"]
    rows = usable.where(F.size("x") == size)

    # Squares of distances from the mean's whole part; the part left over is put right exactly.
    sums = _totals(rows, size, (size,), lambda x: exact(x, len(x) * int(np.abs(x).max())).sum(axis=0), True)
    middle = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) % n for s in sums], object)
    matrix = covariance(n, rest, _totals(rows, size, (size, size), lambda x: squares(x - middle), True))
    values, directions = main_components(matrix, components)
    explained, scaled = values / np.trace(matrix) if len(values) else values, directions / np.sqrt(values)
    mean = (rest / n).astype(np.float64)
    place = lambda x: ((x - middle) - mean) @ scaled

    products = _totals(rows, size, (len(values), len(values)), lambda x: place(x).T @ place(x), False)
    error = float(np.abs(products / n - np.eye(len(values))).max(initial=0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, count = _matrix(batch, size), len(values)
            apart = x - middle
            wide = exact(apart, size * (n * (int(np.abs(apart).max(initial=0)) + 1)) ** 2)
            deviation = ((n * wide - rest.astype(wide.dtype)) ** 2).sum(axis=1)
            deviation = pa.array([int(d) if d <= _LONG else None for d in deviation], pa.int64())
            each = np.repeat(np.arange(len(x)), count)
            many = len(each)
            columns = [
                batch.column("vec_id").take(pa.array(each)), np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), np.full(many, n),
                deviation.take(pa.array(each)), place(x).ravel(), np.tile(explained, len(x)), np.full(many, error),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return rows.mapInArrow(run, f"vec_id {id_type}, {OUT_DDL}")
