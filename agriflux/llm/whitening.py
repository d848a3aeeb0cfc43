"""Whitening of embedding vectors: uncorrelated components of variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``count`` and ``sums`` (per dimension) of the vectors learned from, and for each component its
    unit direction (a column of ``directions``), its variance and its share of the total variance.
    ``identity_error`` is the largest entry of the whitened vectors' measured covariance minus the identity."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def transform(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ self.directions / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """True for vectors that are there and hold neither nulls nor infinite or undefined numbers."""
    infinite = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))


def as_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def totals(df: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``measure`` over blocks of all vectors; its size must depend on their length alone."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            if batch.num_rows:
                part = measure(as_rows(batch.column(0))).ravel()
                total = part + (total if total.size else 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], names=["place", "value"])

    table = (df.select(vector).mapInArrow(add, "place long, value double")
             .groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place"))
    return table["value"].to_numpy()


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, one column after the other."""
    solved = np.empty_like(rows, order="F")
    for at in range(len(factor)):
        solved[:, at] = (rows[:, at] - solved[:, :at] @ factor[:at, at]) / factor[at, at]
    return solved


def upper_factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Cholesky factor of a Gram matrix; a small shift makes a singular one positive definite."""
    size = len(gram)
    shift = 11 * size * (size + 1) * EPSILON * max(np.trace(gram), np.finfo(float).tiny / EPSILON)
    try:
        return np.linalg.cholesky(gram + shift * shifted * np.eye(size)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit(df: DataFrame, vector: str, components: int = 8, passes: int = 3) -> Whitening | None:
    """Learn the ``components`` directions of greatest variance from all vectors of ``df``.

    Shifted CholeskyQR: the centred vectors are the rows of a tall matrix. Each pass adds up the Gram
    matrix of the rows, orthogonalised by triangular solves with the factors found so far, and takes its
    Cholesky factor; the first is shifted so that it exists for any input. The product of all factors is
    the R of a QR decomposition as accurate as one by reflections, and its singular values and vectors
    are those of the centred vectors. Only matrices of the vectors' length reach the driver.

    ``df`` is read ``passes + 2`` times, so pass a stored table. Vectors must be ``usable`` and of one length (others
    fail). Sums of whole numbers are exact up to 2**53. Fewer components come back if the vectors vary
    in fewer directions; None if there are no vectors or all are equal.
    """
    sums = totals(df, vector, lambda rows: np.append(len(rows), rows.sum(0)))
    if sums.size < 2:
        return None
    count, sums = int(sums[0]), sums[1:]
    mean, size, factors = sums / count, len(sums), []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows.T @ rows

    product = np.eye(size)
    for number in range(passes):
        found = upper_factor(totals(df, vector, gram).reshape(size, size), shifted=number == 0)
        factors = [*factors, found]
        product = found @ product
    _, spread, directions = np.linalg.svd(product)
    variances = spread ** 2 / count
    # below this, variance is rounding error of the mean
    varied = int((variances > size * (EPSILON * np.abs(mean).max()) ** 2 + size * EPSILON ** 2 * variances[0]).sum())
    kept = min(components, varied)
    if not kept:
        return None
    model = Whitening(count, sums, directions[:kept].T, variances[:kept], variances[:kept] / variances.sum())

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = np.hstack([np.ones((len(rows), 1)), model.transform(rows)])
        return rows.T @ rows

    second = totals(df, vector, moments).reshape(kept + 1, kept + 1) / count
    covariance = second[1:, 1:] - np.outer(second[0, 1:], second[0, 1:])
    return Whitening(*list(vars(model).values())[:-1], float(np.abs(covariance - np.eye(kept)).max()))


def whitened(vector: Column, model: Whitening) -> Column:
    """A usable vector's whitened components, in falling order of variance."""
    @F.pandas_udf("array<double>")
    def transform(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(list(model.transform(np.stack(vectors.to_numpy()).astype(float))), dtype=object)

    return transform(vector)
