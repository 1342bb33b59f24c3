"""Whiten vectors: project them on their leading principal components, each
scaled to unit variance.

Spark adds up means and covariances, task by task; the driver only sees one
matrix of the vectors' dimension. Its leading eigenvalues are found by
spectrum slicing: the signs of the pivots of an LDL' factorisation tell how
many eigenvalues lie above any shift, so bisection isolates each one, Rayleigh
quotient iteration then refines it with its eigenvector, and a last count
proves that the n-th component found is the n-th.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

#: Components with less than this share of the largest variance are constant
#: up to rounding, and can't be scaled to unit variance.
LEAST_VARIANCE = 1e-10


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues
    of the symmetric ``matrix`` (Householder reflections)."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        rest = a[i + 1 :, i:]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[i:, i + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each shift: the
    positive pivots of the shifted matrix's LDL' factorisation."""
    least = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - b * b / pivot
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns. Equal eigenvalues get vectors at
    right angles. Fails rather than return a pair under a wrong number."""
    size = len(matrix)
    count = min(count, size)
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    scale = float(reach.max())
    if scale == 0:
        return np.zeros(count), np.eye(size)[:, :count]
    exact = 8 * size * np.finfo(float).eps * scale
    number = np.arange(count)
    low, high = np.full(count, -2 * scale), np.full(count, 2 * scale)
    while True:
        width = high - low
        around = eigenvalues_above(diagonal, beside, np.concatenate((low - width, high + width)))
        alone = around[:count] - around[count:] == 1
        todo = ~alone & (width > exact)
        if not todo.any():
            break
        middle = (low + high) / 2
        above = eigenvalues_above(diagonal, beside, middle) > number
        low, high = np.where(todo & above, middle, low), np.where(todo & ~above, middle, high)

    values, vectors = np.zeros(count), np.zeros((size, count))
    starts = np.random.default_rng(1).standard_normal((size, count))
    for i in range(count):
        x, shift = starts[:, i], (low[i] + high[i]) / 2
        for _ in range(200):
            x = solved(matrix, shift, x)
            for _ in range(2):
                x = x - vectors[:, :i] @ (vectors[:, :i].T @ x)
            x /= np.linalg.norm(x)
            image = matrix @ x
            quotient = float(x @ image)
            error = np.linalg.norm(image - quotient * x)
            if error <= exact:
                break
            # Outside its interval the quotient would lead to a neighbour.
            inside = low[i] <= quotient <= high[i] and error < high[i] - low[i]
            shift = quotient if inside else (low[i] + high[i]) / 2
        values[i], vectors[:, i] = quotient, x
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    slack = 4 * exact
    if (eigenvalues_above(diagonal, beside, values - slack) <= number).any() or (eigenvalues_above(diagonal, beside, values + slack) > number).any():
        raise ArithmeticError("the eigenvalues found are not the largest ones")
    return values, vectors


def solved(matrix: np.ndarray, shift: float, x: np.ndarray) -> np.ndarray:
    """Solve (matrix - shift) y = x, moving a shift that is an exact eigenvalue."""
    while True:
        try:
            y = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
            if np.isfinite(y).all():
                return y / np.abs(y).max()
        except np.linalg.LinAlgError:
            pass
        shift += np.finfo(float).eps * max(abs(shift), float(np.abs(matrix).max()))


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the number of vectors it was fitted on, their
    exact sums by dimension, the leading components (a column each) with
    their variances, and the variance in all dimensions together."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def directions(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / (self.total_variance or 1.0)


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all finite, and as many as most have."""
    usable = vectors.filter(is_usable(F.col(column)))
    sizes = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    return usable.filter(F.size(column) == (sizes[0]["size"] if sizes else 0))


def matrix_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A batch's vectors as rows of a matrix."""
    entries = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, column: str, part, kind: str) -> np.ndarray:
    """Add up ``part(matrix)``, a flat array, over all vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix_of(batch, column))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["total"])

    totals = vectors.select(column).mapInArrow(add, f"total array<{kind}>").select(F.posexplode("total").alias("place", "value"))
    rows = totals.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return rows["value"].to_numpy()


def covariance(vectors: DataFrame, column: str, n: int, mean: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections on ``directions``.
    The mean is taken off before anything is multiplied."""

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        if directions is not None:
            centred = centred @ directions
        return (centred.T @ centred).ravel()

    total = summed(vectors, column, products, "double") / n
    size = int(len(total) ** 0.5)
    return total.reshape(size, size)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Learn from every usable vector (see :func:`usable_vectors`), which is
    read twice. Components without variance are left out: as many as there
    are dimensions at most, and none for equal vectors or no vectors."""
    n = vectors.count()
    if not n:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    whole = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    sums = summed(vectors, column, lambda m: m.sum(axis=0, dtype=np.int64 if whole else np.float64), "long" if whole else "double")
    spread = covariance(vectors, column, n, sums / n)
    values, found = leading_eigenpairs(spread, components)
    varied = values > LEAST_VARIANCE * max(values[0], 0)
    return Whitening(n, sums, values[varied], found[:, varied], float(np.trace(spread)))


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, an array with a number for each
    component. A column of that name is replaced; other columns stay."""
    mean, directions = fit.mean, fit.directions
    own = vectors.drop("whitened")
    names = own.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            projected = (matrix_of(batch, column) - mean) @ directions
            ends = np.arange(0, projected.size + 1, max(projected.shape[1], 1)) if projected.size else np.zeros(batch.num_rows + 1)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(projected.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*names, "whitened"])

    return own.mapInArrow(project, StructType([*own.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def whitening_error(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> float:
    """How far the whitened vectors' covariance, measured over all of them,
    is from the identity: the largest difference of an entry."""
    if not len(fit.variances):
        return 0.0
    measured = covariance(vectors, column, fit.n, fit.mean, fit.directions)
    return float(np.abs(measured - np.eye(len(measured))).max())
