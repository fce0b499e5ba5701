"""Whitening of embeddings: principal components of equal variance, by Cholesky and Jacobi.

Tasks add up the scatter matrix of the centred distinct vectors. Its size depends on the vectors' length
alone, so it is factored on the driver: a Cholesky decomposition with pivoting gives a triangular factor, and
one-sided Jacobi rotations make that factor's columns orthogonal. Their squared lengths are the eigenvalues of
the scatter matrix, and the columns of length one are its eigenvectors. The small differences between large
eigenvalues never have to be taken, so small components stay accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialscope.llm.storage import stored

#: Vectors are rounded down to multiples of one part in so many, so that sums are exact in any order.
STEPS = 256


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """A matrix F with F F' = scatter; its rows, put in pivot order, are a lower triangle.

    There are as many columns as the scatter matrix has rank.
    """
    rest, columns = scatter.copy(), []
    least = np.trace(scatter) * len(scatter) * np.finfo(float).eps
    for _ in range(len(scatter)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after plane rotations of its columns that make them orthogonal, longest first.

    Every round rotates disjoint pairs of columns at once; a sweep of rounds meets each pair once.
    """
    size = factor.shape[1] + factor.shape[1] % 2
    turned = np.pad(factor, ((0, 0), (0, size - factor.shape[1])))
    order = np.arange(size)
    for _ in range(60):
        most = 0.0
        for _ in range(size - 1):
            a, b = order[: size // 2], order[size // 2 :][::-1]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            scale = np.sqrt(xx * yy)
            apart = np.abs(xy) > 1e-16 * scale
            most = max(most, np.max(np.abs(xy[apart]) / scale[apart], initial=0.0))
            ratio = (yy - xx) / (2 * np.where(apart, xy, 1.0))
            tangent = np.where(apart, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio)), 0.0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, a], turned[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.r_[order[0], order[-1], order[1:-1]]
        if most < 1e-15:
            break
    return turned[:, np.argsort(-(turned**2).sum(0), kind="stable")][:, : factor.shape[1]]


def components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, largest first, and its eigenvectors as columns; zero ones are left out."""
    turned = orthogonal_columns(triangular_factor(scatter))
    values = (turned**2).sum(0)
    return values, turned / np.sqrt(values)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column without nulls as rows of ``size`` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed_products(rows: DataFrame, size: int, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of r r' over the rows r that ``prepared`` makes of the vectors ``x``; each task sends one matrix."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                ready = prepared(matrix(batch.column(0)[start : start + 4096], size))
                total = total + ready.T @ ready
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "part"])

    parts = rows.select("x").mapInArrow(add, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part"))
    found = np.array([tuple(r) for r in parts.collect()]).reshape(-1, 3)
    total = np.zeros((int(found[:, 0].max(initial=-1)) + 1,) * 2)
    i, j = found[:, 0].astype(int), found[:, 1].astype(int)
    total[i, j] = total[j, i] = found[:, 2]
    return total


def usable(vector: str) -> Column:
    """Not null or empty, and without components that are null or not finite."""
    ordinary = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ordinary & (F.size(vector) > 0), F.lit(False))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row, the sum of (n x - sums) squared, exactly; None where it does not fit 64 bits."""
    if x.shape[1] * (n * max(-int(x.min(initial=0)), int(x.max(initial=0))) + max(abs(sums))) ** 2 < 2**63:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(1).tolist()
    return [d if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, most: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's first ``most`` whitened components, one row each, with the share of the variance they explain.

    Components are learned from the distinct vectors, each counted once, after rounding down to steps of 1/256;
    ``n`` is their number and ``deviation`` a vector's exact squared distance from their mean, times n squared, in
    steps. ``identity_error`` is the largest entry by which the covariance of all whitened components returned
    differs from the identity. Vectors that are null, empty or hold null or non-finite components are dropped,
    and so are those of another length than most vectors have (of equally frequent lengths, the largest).
    Components without variance give rows with null in ``whitened``. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("x")).where(usable("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = length.size
    rows = rows.where(F.size("x") == size).withColumn("x", F.transform("x", lambda c: F.floor(c * STEPS)))
    fit = stored(rows.select("x").distinct())
    exact_sum = F.sum(F.col("c").cast("decimal(20,0)"))
    totals = fit.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(exact_sum.alias("total"), F.count("*").alias("n")).orderBy("i").collect()
    n, sums = totals[0].n, np.array([int(r.total) for r in totals], object)
    mean = (sums / n).astype(float)

    scatter = summed_products(fit, size, lambda x: x - mean)
    values, axes = components(scatter)
    most, found = min(most, size), min(most, len(values))
    explained = [*(values[:found] / np.trace(scatter)), *[0.0 if len(values) else None] * (most - found)]
    scaled = axes[:, :found] / np.sqrt(values[:found] / n)
    spread = summed_products(fit, size, lambda x: (x - mean) @ scaled) / n if found else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(found)).max()) if found else None

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, x = batch.num_rows, matrix(batch.column(1), size)
            whitened = np.full((count, most), np.nan)
            whitened[:, :found] = (x - mean) @ scaled
            again = pa.array(np.repeat(np.arange(count), most))
            same = lambda value, kind: pa.array([value] * (count * most), kind)
            columns = [
                batch.column(0).take(again),
                pa.array(np.tile(np.arange(1, most + 1, dtype=np.int32), count)),
                same(n, pa.int64()),
                pa.array(deviations(x, n, sums), pa.int64()).take(again),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(explained * count, pa.float64()),
                same(error, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, *schema_names])

    schema_names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.select("id", "x").mapInArrow(project, schema)
