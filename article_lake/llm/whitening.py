"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The covariance matrix itself is never decomposed, because forming it loses the small components. Instead,
passes over the centred rows sum up their Gram matrix; its Cholesky factor turns the rows, by a triangular
solve, into ever more orthogonal ones. The product of the factors has the same singular values and right
vectors as the centred table. A driver-sized problem is left: a square matrix with one row per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.session import run_folder

#: Passes after which rows of lower rank, which never become orthogonal, are taken as they are.
MOST_PASSES = 6
#: The rows are orthogonal once their Gram matrix is this close to a projection.
ORTHOGONAL = 1e-6
#: Components with less than this share of all variance are rounding noise.
LEAST_SHARE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of whole-numbered vectors.

    ``count`` vectors had the ``sums``; row ``i`` of ``directions`` is a unit eigenvector of their covariance,
    with ``variances[i]``, largest first. ``shares`` are parts of the total variance, and ``error`` is the
    largest deviation of the whitened vectors' covariance from the identity.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    error: float


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` whose vector is not null, holds no null or non-finite number and has the most common length."""
    value = F.col(column).cast("array<double>")
    fine = rows.where(F.coalesce(F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False)))
    size = fine.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return fine.where(F.size(column) == (size["size"] if size else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _deviations(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the distance from the mean, exactly."""
    return count * vectors - sums


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part`` over all vectors of ``rows``: within each task, then in groups of tasks, then here."""
    slots = isqrt(rows.rdd.getNumPartitions()) + 1

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            slot = TaskContext.get().partitionId() % slots
            yield pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([total.astype(kind).tobytes()], pa.binary())], ["slot", "part"])

    def by_slot(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p, kind) for p in table["part"].to_pylist())
        return pa.table({"part": pa.array([total.tobytes()], pa.binary())})

    summed = rows.mapInArrow(by_task, "slot long, part binary").groupBy("slot").applyInArrow(by_slot, "part binary").collect()
    return sum(np.frombuffer(r["part"], kind) for r in summed)


def _triangle(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular ``R`` with ``R'R = gram``, which is shifted as far as rounding demands."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Learn up to ``most`` components from the distinct vectors of ``vectors``, a column ``array<long>``.

    Vectors must have one length and no nulls. Equal vectors count once. Directions without variance are left
    out, so few vectors give few components; without any vector there is no whitening.
    """
    column = vectors.columns[0]
    folder = run_folder(vectors.sparkSession, "whitening")
    vectors.distinct().write.parquet(folder)  # read once in every pass
    rows = vectors.sparkSession.read.schema(vectors.schema).parquet(folder)
    count = rows.count()
    if not count:
        return None
    sums = _total(rows, lambda x: x.sum(axis=0), np.int64)
    size = len(sums)

    def gram(change: np.ndarray | None) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = _deviations(x, count, sums) / count
            turned = centred if change is None else np.linalg.solve(change.T, centred.T).T
            return (turned.T @ turned).ravel()

        return _total(rows, part, np.float64).reshape(size, size)

    first = gram(None)
    if not np.trace(first):
        return Whitening(count, sums, np.empty((0, size)), np.empty(0), np.empty(0), 0.0)
    factor = _triangle(first, 100 * size * np.finfo(float).eps * np.trace(first))
    for _ in range(MOST_PASSES):
        left = gram(factor)
        factor = _triangle(left, 0.0) @ factor
        if np.abs(left @ left - left).max() <= ORTHOGONAL:
            break
    _, values, directions = np.linalg.svd(factor)
    variances = values**2 / count
    directions = directions[:most]

    def projected(x: np.ndarray) -> np.ndarray:
        along = _deviations(x, count, sums) / count @ directions.T
        return (along.T @ along).ravel()

    measured = _total(rows, projected, np.float64).reshape(len(directions), -1) / count
    real = np.diag(measured) > LEAST_SHARE * variances.sum()
    own = variances[: len(directions)][real]
    white = measured[np.ix_(real, real)] / np.sqrt(np.outer(own, own))
    return Whitening(count, sums, directions[real], own, own / variances.sum(), float(np.abs(white - np.eye(len(own))).max(initial=0)))


def whiten(vector: Column, model: Whitening) -> Column:
    """Each vector's ``whitened`` components and its ``deviation``: the squared distance from the mean times the
    square of the count, exact, or null where it needs more than 64 bits."""

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        away = _deviations(_matrix(vectors), model.count, model.sums) if len(vectors) else np.empty((0, len(model.sums)), np.int64)
        large = (away.astype(float) ** 2).sum(axis=1) >= 2.0**62
        exact = (np.where(large[:, None], 0, away) ** 2).sum(axis=1)
        for i in np.flatnonzero(large):
            wide = sum(v * v for v in away[i].tolist())
            exact[i], large[i] = (wide, False) if wide < 2**63 else (0, True)
        white = away / model.count @ model.directions.T / np.sqrt(model.variances)
        offsets = np.arange(len(away) + 1, dtype=np.int32) * len(model.variances)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
        return pa.StructArray.from_arrays([pa.array(exact, mask=large), lists], ["deviation", "whitened"])

    return project(vector)
