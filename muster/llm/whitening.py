"""Whitening of vectors: uncorrelated components of unit variance.

The covariance matrix of the distinct vectors is factored as ``L L'`` by
Cholesky steps that always take the largest variance left.  Turning pairs of
columns of L until all are at right angles (one-sided Jacobi) gives the
principal components without squaring the matrix again: a column's squared length is
the variance along it, and its direction is the component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import matrix, saved, vector_column

# Share of the largest variance below which a direction counts as constant.
LEAST_VARIANCE = 1e-13


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor ``G`` with ``G G' = covariance`` and one column for each direction with variance."""
    rest, columns = covariance.copy(), []
    least = LEAST_VARIANCE * covariance.diagonal().max(initial=0)
    while len(columns) < len(rest):
        pivot = rest.diagonal().argmax()
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).reshape(-1, len(rest)).T


def jacobi_components(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and components (as rows) of ``factor factor'``."""
    columns = factor.T.copy()
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b, c = columns[i] @ columns[i], columns[j] @ columns[j], columns[i] @ columns[j]
                if abs(c) <= 4 * np.finfo(float).eps * np.sqrt(a * b):
                    continue
                turned = True
                slope = (b - a) / (2 * c)
                tangent = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = (cosine * (columns[i] - tangent * columns[j]),
                                          cosine * (columns[j] + tangent * columns[i]))
    variances = (columns ** 2).sum(1)
    order = np.argsort(-variances, kind="stable")
    return variances[order], columns[order] / np.sqrt(variances[order])[:, None]


@dataclass
class Whitening:
    """What whitening learned: ``vectors`` distinct vectors with ``sums``, and their components."""

    vectors: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``vectors * x - sums``, exact: the distance from the mean, times the number of vectors."""
        return self.vectors * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.vectors @ (self.components / np.sqrt(self.variances)[:, None]).T


def whole_vectors(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``(vec_id, x)`` with each component c as the whole number ``floor(scale * c) + shift``.

    Vectors that are null, or hold null or non-finite components, are dropped, and so
    are those whose length is not the most frequent one (of equals, the longest).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (lengths["length"] if lengths else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift).alias("x"))


def products(fit: DataFrame, centred, dimensions: int, count: int) -> np.ndarray:
    """The covariance of ``centred(x)`` over all rows; only its entries reach the driver."""
    above = np.triu_indices(dimensions)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            values = centred(matrix(batch.column("x")))
            total += values.T @ values
        yield pa.RecordBatch.from_pydict({"i": pa.array(above[0], pa.int32()), "j": pa.array(above[1], pa.int32()), "v": total[above]})

    out = np.zeros((dimensions, dimensions))
    for row in fit.mapInArrow(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[row["i"], row["j"]] = out[row["j"], row["i"]] = row["v"] / count
    return out


def fit_whitening(fit: DataFrame, most: int = 16) -> Whitening:
    """Learn up to ``most`` components from distinct vectors ``fit (x)`` of one length.

    Directions without variance give no component.
    """
    first = fit.first()
    dimensions = len(first["x"]) if first else 0
    sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(dimensions)]).first()
    model = Whitening(sums[0], np.array(sums[1:], np.int64), np.zeros(0), np.zeros((0, dimensions)), 0.0)
    if not dimensions:
        return model
    covariance = products(fit, lambda x: model.offsets(x) / model.vectors, dimensions, model.vectors)
    variances, components = jacobi_components(pivoted_cholesky(covariance))
    return Whitening(model.vectors, model.sums, variances[:most], components[:most], float(np.trace(covariance)))


def whitened_vectors(vectors: DataFrame, most: int = 16) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for each usable row.

    ``vectors`` has ``vec_id, embedding``; see ``whole_vectors`` for the rows that
    count.  Components are learned from the distinct vectors, ``n`` of them.
    ``whitened`` has a vector's place along each, by falling variance, and
    ``explained`` the components' shares of all variance; both are shorter than
    ``most`` if fewer directions vary.  ``deviation`` is the exact squared length of
    ``n * x - sum``, or null if it does not fit a long.  ``identity_error`` is the
    largest error of the whitened vectors' covariance, measured over all of them.
    Repeated rows stay repeated; other columns are ignored.
    """
    rows = saved(whole_vectors(vectors), "whole_vectors")
    fit = saved(rows.select("x").distinct(), "distinct_whole_vectors")
    model = fit_whitening(fit, most)
    size = len(model.variances)
    error = np.abs(products(fit, model.whitened, size, model.vectors) - np.eye(size)).max() if size else 0.0

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), len(model.sums))
            far = model.offsets(x)
            # Whole numbers wrap around without harm as long as the true sum fits.
            deviation = pa.array((far ** 2).sum(1), mask=(far.astype(float) ** 2).sum(1) > 9.2e18)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, vector_column(model.whitened(x))],
                                             ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    explained = [float(v / model.total_variance) for v in model.variances]
    return (rows.mapInArrow(whiten, f"vec_id {kind}, deviation long, whitened array<double>")
            .select("vec_id", F.lit(model.vectors).cast("long").alias("n"), "deviation", "whitened",
                    F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
