"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors A are never gathered.  One distributed pass sums their Gram
matrix; its Cholesky factor (of the matrix plus a small shift, so that it exists
for any input) turns every vector by a triangular solve, and the next pass sums
the Gram matrix of the turned vectors, until they are orthonormal.  The product R
of the factors has the singular values and right singular vectors of A, at the
accuracy of a QR decomposition rather than that of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000  # of the integers that stand for the entries of a vector
LARGEST_ENTRY = 2.0 ** 31  # entries beyond it count as non-finite, so that sums stay exact
MOST_PASSES = 6  # three are enough unless directions have hardly any variance
NO_VARIANCE = 1e-12  # of the largest singular value: what is smaller is rounding
LARGEST_LONG = (1 << 63) - 1


@dataclass
class Whitening:
    """Statistics of the fitted vectors and their leading principal directions."""

    size: int  # entries of a vector
    n: int
    sums: np.ndarray  # of the integers, per entry
    directions: np.ndarray  # entry x component, unit length
    variances: np.ndarray  # per component, falling; 0 where there is none
    total_variance: float

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Rows less the mean; the difference is taken before the division to stay exact."""
        mean, rest = self.sums // max(self.n, 1), self.sums % max(self.n, 1)
        return (values - mean) - rest / max(self.n, 1)

    def deviations(self, values: np.ndarray) -> list[int | None]:
        """Sum of the squares of n * x - S per row, exact; None where no long can hold it."""
        if not len(values):
            return []
        largest = max(int(values.max()) * self.n - int(self.sums.min()),
                      int(self.sums.max()) - int(values.min()) * self.n)
        if largest ** 2 * self.size <= LARGEST_LONG:
            return ((values * self.n - self.sums) ** 2).sum(1).tolist()
        exact = ((values.astype(object) * self.n - self.sums.astype(object)) ** 2).sum(1)
        return [value if value <= LARGEST_LONG else None for value in exact]

    def whitened(self, values: np.ndarray) -> np.ndarray:
        """Coordinates of unit variance; 0 for components without variance."""
        scale = np.divide(1, np.sqrt(self.variances), out=np.zeros(len(self.variances)),
                          where=self.variances > 0)
        return self.centred(values) @ (self.directions * scale)


def integer_rows(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a column as (row numbers, integers), one pair per vector length.

    Null and empty vectors and those with null or non-finite entries are left out.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        if len(rows) * length == len(entries):
            values = entries.reshape(-1, length)
        else:
            values = entries[starts[rows][:, None] + np.arange(length)]
        usable = (np.abs(values) <= LARGEST_ENTRY).all(1)
        yield rows[usable], np.floor(values[usable] * SCALE).astype(np.int64) + OFFSET


def _vectors_of(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    for rows, values in integer_rows(column):
        if values.shape[1] == size:
            return rows, values
    return np.empty(0, np.int64), np.empty((0, size), np.int64)


def _sizes_and_sums(vectors: DataFrame) -> tuple[int, int, np.ndarray]:
    """Length, number and sums of the vectors of the most common length (ties: the longer)."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values in integer_rows(batch.column(0)):
                n, size = values.shape
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * size), pa.array(range(size)), pa.array([n] * size),
                     pa.array(values.sum(0))], names=["size", "entry", "n", "total"])

    by_entry = vectors.select("embedding").mapInArrow(
        summed, "size long, entry long, n long, total long").groupBy("size", "entry").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = by_entry.groupBy("size").agg(
        F.max("n").alias("n"),
        F.sort_array(F.collect_list(F.struct("entry", "total"))).alias("sums")
    ).filter("n > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if found is None:
        return 0, 0, np.zeros(0, np.int64)
    return found["size"], found["n"], np.array([total for _, total in found["sums"]], np.int64)


def gram(vectors: DataFrame, size: int, width: int,
         rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of row.T @ row over all vectors, each first turned into ``width`` numbers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(_vectors_of(batch.column(0), size)[1])
            total += rows.T @ rows
        upper = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0] * width + upper[1]), pa.array(total[upper])],
            names=["entry", "value"])

    sums = vectors.select("embedding").mapInArrow(partial, "entry long, value double").groupBy(
        "entry").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[sums["entry"]] = sums["value"]
    total = total.reshape(width, width)
    return total + np.triu(total, 1).T


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Whitening of the column ``embedding`` (array of numbers) of ``vectors``.

    Vectors of another length than the most common one are left out, as are those
    that ``integer_rows`` leaves out.  What reaches the driver is one matrix of
    entries x entries per pass.  Repeated rows count as often as they occur.
    """
    size, n, sums = _sizes_and_sums(vectors)
    model = Whitening(size, n, sums, np.eye(size, 0), np.zeros(0), 0.0)
    if not n:
        return model
    factor = np.eye(size)
    for step in range(MOST_PASSES):
        # Rows are turned by the inverse of the factors so far, a triangular solve.
        turn = np.linalg.inv(factor)
        products = gram(vectors, size, size, lambda values: model.centred(values) @ turn)
        orthonormal = np.abs(products - np.eye(size)).max() < 1e-14 * size
        if orthonormal or not products.any() or step == MOST_PASSES - 1:
            break
        shift = 0.0 if step else 11 * size * np.finfo(float).eps * np.trace(products)
        try:
            factor = np.linalg.cholesky(products + shift * np.eye(size)).T @ factor
        except np.linalg.LinAlgError:  # directions without variance stay as they are
            break
    # What is left between the turned rows and orthonormal ones is a last factor.
    values, axes = np.linalg.eigh(products)
    rest = np.sqrt(np.clip(values, 0, None))[:, None] * axes.T
    _, lengths, directions = np.linalg.svd(rest @ factor)
    variances = np.where(lengths > lengths[0] * NO_VARIANCE, lengths, 0) ** 2 / n
    model.total_variance = float(variances.sum())
    model.directions, model.variances = directions[:components].T, variances[:components]
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance less the identity.

    It is measured on all vectors; components without variance are not counted.
    """
    used = model.variances > 0
    if not used.any():
        return 0.0
    products = gram(vectors, model.size, len(used), model.whitened)
    return float(np.abs(products / model.n - np.eye(len(used)))[np.ix_(used, used)].max())


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one number per component) of usable vectors."""
    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _vectors_of(batch.column(1), model.size)
            whitened = model.whitened(values)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)),
                 pa.array(model.deviations(values), pa.int64()),
                 pa.ListArray.from_arrays(ends, whitened.ravel())],
                names=["vec_id", "deviation", "whitened"])

    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), "embedding").mapInArrow(
        turned, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding of ``folder``, one row each."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit(vectors)
    shares = [F.lit(float(share)) for share in model.variances / (model.total_variance or 1.0)]
    explained = F.get(F.array(*shares).cast("array<double>"), F.col("position"))
    return whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened")).select(
            "vec_id", (F.col("position") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            explained.alias("explained"),
            F.lit(identity_error(vectors, model)).alias("identity_error"))
