"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one.  The centred
vectors A of a whole table are factored into A = Q R without ever leaving the
executors:

1.  Every task adds up the Gram matrix of its rows, and Spark adds the sums.
    The Cholesky factor of the Gram matrix, shifted by a little more than its
    rounding error so that it always exists, is a first R.
2.  A triangular solve with R turns the rows into almost orthogonal ones.  Two
    more passes over these remove what the shift and rounding left, and the
    factors of all passes multiply up to R.
3.  R is as small as one vector squared.  Its singular vectors and values are
    those of A: the axes and, squared and divided by the number of rows, the
    variances along them.

Working on R instead of the covariance keeps small variances accurate beside
large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm.staging import staged
from immolytics.sources.tables import read_dataset

PASSES = 3
COMPONENTS = 16
# Steps per unit and offset of the whole numbers that stand for embeddings.
STEPS = 64
OFFSET = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """Centre, axes and variances of ``count`` vectors.

    ``axes`` has a unit vector per column, by falling variance.
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    count: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        centre = np.array(self.sums, float) / self.count
        return (rows - centre) @ self.axes / np.sqrt(self.variances)


def _solved(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The Q of rows = Q r for an upper triangular ``r``."""
    q = np.empty_like(rows)
    for j in range(len(r)):
        q[:, j] = (rows[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def _gram(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of what ``of`` makes of the rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = of(_matrix(batch.column(0)))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["cells"])

    partials = vectors.mapInArrow(partial, "cells array<double>").select(F.posexplode("cells").alias("cell", "value"))
    cells = np.array([r.value for r in sorted(partials.groupBy("cell").agg(F.sum("value").alias("value")).collect())])
    return cells.reshape(round(len(cells) ** 0.5), -1)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """An upper triangular factor of ``gram``, shifted as little as possible
    beyond ``shift``."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table with one column of equally long vectors, each
    row counting once.

    It has at most ``components`` axes, and fewer where the vectors vary in
    fewer directions.  None if there are no vectors or all are equal.  The
    table is read six times, so it should be stored.
    """
    entry = vectors.select(F.posexplode(vectors.columns[0]).alias("place", "value"))
    totals = sorted(entry.groupBy("place").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).collect())
    if not totals:
        return None
    count, sums = totals[0].n, [r["sum"] for r in totals]
    centre, factors = np.array(sums, float) / count, []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = rows - centre
        for r in factors:
            rows = _solved(rows, r)
        return rows

    total = 0.0
    for _ in range(PASSES):
        gram = _gram(vectors, orthogonal)
        if not factors:
            total, size = np.trace(gram), len(gram)
            if total == 0:
                return None
        # The first shift covers the rounding error of the sums over all rows.
        error = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2
        factors.append(_factor(gram, 0.0 if factors else min(error, 1e-3) * total))
    r = np.eye(size)
    for factor in factors:
        r = factor @ r
    _, spread, axes = np.linalg.svd(r)
    kept = min(components, int((spread > 100 * size * np.finfo(float).eps * spread[0]).sum()))
    variances = spread[:kept] ** 2 / count
    found = Whitening(count, sums, axes[:kept].T, variances, variances * count / total, 0.0)
    error = np.abs(_gram(vectors, found.apply) / count - np.eye(kept)).max()
    return Whitening(count, sums, found.axes, variances, found.explained, float(error))


def with_whitened(rows: DataFrame, whitening: Whitening, vector: str, name: str = "whitened") -> DataFrame:
    """``rows`` with the whitened ``vector`` in the column ``name``, which is
    replaced if present; null where ``vector`` is null."""

    def of(vectors: pa.Array) -> pa.Array:
        given = vectors.drop_null()
        whitened = iter(whitening.apply(_matrix(given)) if len(given) else [])
        return pa.array([next(whitened) if known else None for known in vectors.is_valid().to_pylist()], pa.list_(pa.float64()))

    return rows.withColumn(name, F.arrow_udf(of, "array<double>")(F.col(f"`{vector}`")))


def complete(vector: Column) -> Column:
    """Whether a vector is given and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each.

    Embeddings count in steps of 1/64, and equal ones once.  Those that are
    null or hold a null or infinite entry are left out.  ``deviation`` is the
    squared distance from the centre times the squared number of vectors, null
    beyond 64 bits.
    """
    embeddings = read_dataset(spark, data_dir, "embeddings").select("vec_id", "embedding").where(complete(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")).cast("bigint") + OFFSET)
    counted = embeddings.select("vec_id", steps.alias("steps"))
    whitening = fit(staged(counted.select("steps").distinct(), "vectors"))
    if whitening is None:
        schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    apart = F.zip_with("steps", F.lit(whitening.sums), lambda x, total: (whitening.count * x - total).cast("decimal(19,0)"))
    squared = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda sum_, d: (sum_ + d * d).cast("decimal(38,0)"))
    each = with_whitened(counted.withColumn("deviation", squared.try_cast("bigint")), whitening, "steps")
    rows = each.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()), F.col("place")).alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )
