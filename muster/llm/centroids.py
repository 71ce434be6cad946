"""Exact k-means over whole-number vectors, with distances bounded by Ptolemy's inequality.

For a vector x, a centroid c and two pivots p and s,
``|x-p| |c-s| <= |x-c| |p-s| + |x-s| |c-p|`` and the same with p and s swapped, so
``|x-c| >= | |x-p| |c-s| - |x-s| |c-p| | / |p-s|``.  Distances from vectors to
the pivots are computed once and written beside the vectors.  In each round the
bounds leave few centroids for most vectors, and only these are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import matrix, saved, vector_column

# Coordinates up to here give squared distances that fit a long at 64 dimensions.
LARGEST = 1 << 27
# Share of a bound that rounding could have added, far above that of a double's few steps.
ROUNDING = 1e-13
# Pivot pairs that are compared; more give tighter bounds for more work.
PAIRS = 6


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(-1)


class Bounds:
    """Lower bounds of distances to ``centres``, from distances to fixed ``pivots``."""

    def __init__(self, pivots: np.ndarray, centres: np.ndarray):
        self.centres = centres
        self.to_pivots = np.sqrt(squared_distances(centres[:, None], pivots[None]).astype(float))
        apart = np.sqrt(squared_distances(pivots[:, None], pivots[None]).astype(float))
        pairs = [(apart[p, s], p, s) for p, s in combinations(range(len(pivots)), 2) if apart[p, s]]
        self.pairs = sorted(pairs, reverse=True)[:PAIRS]

    def below(self, pivot_distances: np.ndarray) -> np.ndarray:
        """For each vector and centre, a number that its distance is sure to reach."""
        low = np.zeros((len(pivot_distances), len(self.centres)))
        for apart, p, s in self.pairs:
            one = pivot_distances[:, p, None] * self.to_pivots[:, s]
            other = pivot_distances[:, s, None] * self.to_pivots[:, p]
            np.maximum(low, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=low)
        return low * (1 - ROUNDING)

    def nearest(self, vectors: np.ndarray, pivot_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each vector's nearest centre, the first of equals, its squared distance, and the distances computed."""
        low = self.below(pivot_distances)
        nearest = low.argmin(1)
        best = squared_distances(vectors, self.centres[nearest])
        compared, first = len(vectors), nearest.copy()
        for number, centre in enumerate(self.centres):
            left = np.flatnonzero((low[:, number] <= np.sqrt(best.astype(float)) * (1 + ROUNDING)) & (first != number))
            distance = squared_distances(vectors[left], centre)
            closer = (distance < best[left]) | ((distance == best[left]) & (number < nearest[left]))
            nearest[left[closer]], best[left[closer]] = number, distance[closer]
            compared += len(left)
        return nearest, best, compared


def clustered_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                      scale: int = 1024, seed: int = 3) -> DataFrame:
    """``(vec_id, cluster, distance, centroid)`` for each usable row of ``vectors (vec_id, embedding)``.

    Usable vectors have exactly ``dimensions`` components, none of them null or
    non-finite; each component x becomes the whole number ``floor(scale * x)``.
    The first centroids are the vectors whose ids hash lowest with ``seed``, or
    all if there are fewer.  Every round assigns each vector to its nearest
    centroid, the first of equals, and moves each centroid that has vectors to
    the rounded-down mean of them.  ``distance`` is squared.  All arithmetic on
    vectors is exact, so the result does not depend on how rows are spread; a
    component beyond ``LARGEST`` stops the job.  Repeated rows count each,
    a null ``vec_id`` never names a first centroid unless ids are too few, and
    other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("x"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = rows.orderBy(drawn.asc_nulls_last(), "x").limit(clusters).collect()
    pivots = centres = np.array([row["x"] for row in starts], np.int64).reshape(-1, dimensions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), dimensions)
            if np.abs(x).max(initial=0) > LARGEST:
                raise ValueError(f"a component is beyond {LARGEST} after scaling")
            far = np.sqrt(squared_distances(x[:, None], pivots[None]).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), vector_column(x.astype(np.int32)), vector_column(far)],
                                             ["vec_id", "x", "far"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    measured = saved(rows.mapInArrow(measure, f"vec_id {kind}, x array<int>, far array<double>"), "measured_vectors")
    for _ in range(rounds):
        moved = _moved(measured, pivots, centres)
        if (moved == centres).all():
            break
        centres = moved

    bounds = Bounds(pivots, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance, _ = bounds.nearest(matrix(batch.column("x"), dimensions), matrix(batch.column("far"), len(pivots)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = measured.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    named = vectors.sparkSession.createDataFrame(
        [(number, centre.tolist()) for number, centre in enumerate(centres)], "cluster int, centroid array<long>")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "centroid")


def _moved(measured: DataFrame, pivots: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centroids after one round; only their sums and counts reach the driver."""
    bounds, dimensions = Bounds(pivots, centres), centres.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
        for batch in batches:
            x = matrix(batch.column("x"), dimensions)
            nearest, _, _ = bounds.nearest(x, matrix(batch.column("far"), len(pivots)))
            for number in np.unique(nearest):
                sums[number] += x[nearest == number].sum(0)
            counts += np.bincount(nearest, minlength=len(centres))
        for number in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array(np.full(dimensions, number), pa.int32()), "dimension": pa.array(range(dimensions), pa.int32()),
                "total": sums[number], "members": np.full(dimensions, counts[number])})

    parts = measured.mapInArrow(add, "cluster int, dimension int, total long, members long")
    moved = centres.copy()
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        moved[row["cluster"], row["dimension"]] = row["total"] // row["members"]
    return moved
