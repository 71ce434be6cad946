"""Clusters and whitening against plain versions, over small vectors made up for the tests."""

import hashlib
from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from muster.llm import centroids, jobs, whitening

COLUMNS = "vec_id long, embedding array<float>, label int, x string, cluster int, length int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, 64)) * 0.3
    points = [np.float32(centres[i % 9] + rng.normal(size=64) * 0.1).tolist() for i in range(300)]
    table = [(i, p, 0) for i, p in enumerate(points)]
    table += [(1000 + i, points[4], 1) for i in range(150)]             # copies of one vector
    table += [(7, points[7], 0), (None, points[8], None)]               # a repeated row, and a null id
    table += [(2000, None, 0), (2001, [], 0), (2002, points[0][:5], 0), (2003, [None] + points[0][1:], 0),
              (2004, [float("nan")] + points[0][1:], 0), (2005, [float("-inf")] + points[0][1:], 0), (2006, [0.0] * 64, 0)]
    return table


def base_dir(spark, scratch_dir, name, table):
    frame = spark.createDataFrame([(*row, "x", 1, 2) for row in table], COLUMNS)
    frame.write.mode("overwrite").parquet(f"{scratch_dir}/{name}/embeddings.parquet")
    return f"{scratch_dir}/{name}"


def usable(table, length=64):
    return [(i, e) for i, e, _ in table
            if e is not None and len(e) == length and all(x is not None and isfinite(x) for x in e)]


def plain_clusters(table):
    """Rounds of exact k-means in plain whole numbers."""
    kept = [(i, [floor(1024 * x) for x in e]) for i, e in usable(table)]

    def drawn(row):
        return hashlib.sha256(f"3:{row[0]}".encode()).hexdigest() if row[0] is not None else "z"

    centres = [x for _, x in sorted(kept, key=drawn)[:8]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centres))

    for _ in range(10):
        teams = {}
        for _, x in kept:
            teams.setdefault(nearest(x)[1], []).append(x)
        for n, team in teams.items():
            centres[n] = [sum(column) // len(team) for column in zip(*team)]
    return [(i, *nearest(x)) for i, x in kept], centres


def test_clusters_equal_plain_rounds(spark, scratch_dir, rows):
    expected, centres = plain_clusters(rows)
    got = jobs.embedding_clusters(spark, base_dir(spark, scratch_dir, "clusters", rows)).collect()
    assert Counter((r["vec_id"], r["distance"], r["cluster"]) for r in got) == Counter(expected)
    sums = Counter()
    for _, distance, cluster in expected:
        sums[cluster] += distance
    for r in got:
        assert (r["cluster_inertia"], r["inertia"]) == (sums[r["cluster"]], sum(sums.values()))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_bounds_hold_and_save_comparisons():
    rng = np.random.default_rng(2)
    centres = rng.integers(-900, 900, (8, 64))
    centres[5] = centres[2]                                             # a tie for every vector near it
    x = centres[rng.integers(0, 8, 4000)] + rng.integers(-40, 40, (4000, 64))
    x[:8] = centres
    pivots = centres + rng.integers(-60, 60, centres.shape)
    true = centroids.squared_distances(x[:, None], centres[None])
    far = np.sqrt(centroids.squared_distances(x[:, None], pivots[None]).astype(float))
    bounds = centroids.Bounds(pivots, centres)
    assert (bounds.below(far) <= np.sqrt(true.astype(float))).all()
    nearest, distance, compared = bounds.nearest(x, far)
    assert (nearest == true.argmin(1)).all() and (distance == true.min(1)).all()
    assert compared < 0.5 * true.size


def test_few_or_no_vectors(spark, rows):
    frame = spark.createDataFrame([(*row, "x", 1, 2) for row in rows[:3]], COLUMNS)
    assert sorted((r["vec_id"], r["distance"]) for r in centroids.clustered_vectors(frame).collect()) == [(0, 0), (1, 0), (2, 0)]
    none = frame.where("vec_id < 0")
    assert centroids.clustered_vectors(none).count() == 0
    assert whitening.whitened_vectors(none).count() == 0
    alone = whitening.whitened_vectors(frame.where("vec_id = 1")).first()
    assert (alone["n"], alone["deviation"], alone["whitened"], alone["identity_error"]) == (1, 0, [], 0.0)


def test_whitening_equals_eigenvectors(spark, scratch_dir, rows):
    kept = [(i, [floor(64 * c) + 1_000_000 for c in e]) for i, e in usable(rows)]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    offsets = len(fit) * fit - fit.sum(0)
    centred = offsets / len(fit)
    variances, components = np.linalg.eigh(centred.T @ centred / len(fit))
    got = jobs.whitened_embeddings(spark, base_dir(spark, scratch_dir, "whitening", rows)).collect()
    assert len(got) == 16 * len(kept)
    by_row = {(r["vec_id"], r["component"]): r for r in got}
    for i, x in kept:
        off = [len(fit) * c - s for c, s in zip(x, fit.sum(0).tolist())]
        for k in range(1, 17):
            r = by_row[i, k]
            assert (r["n"], r["deviation"]) == (len(fit), sum(o * o for o in off)) and r["identity_error"] < 1e-9
            assert r["explained"] == pytest.approx(variances[-k] / variances.sum(), rel=1e-9)
            assert abs(r["whitened"]) == pytest.approx(
                abs(np.array(off) / len(fit) @ components[:, -k]) / variances[-k] ** 0.5, abs=1e-7)


def test_constant_and_repeated_dimensions_give_no_component(spark):
    rng = np.random.default_rng(4)
    points = [(i, [float(a), 5.0, float(a), float(b)]) for i, (a, b) in enumerate(rng.normal(size=(50, 2)).round(3) * 9)]
    points += [(99, [1.0])]                                             # of a rare length
    rows = whitening.whitened_vectors(spark.createDataFrame(points, "vec_id int, embedding array<double>")).collect()
    assert len(rows) == 50
    white = np.array([r["whitened"] for r in rows])
    assert white.shape == (50, 2) and np.abs(white.T @ white / 50 - np.eye(2)).max() < 1e-9
    assert sum(rows[0]["explained"]) == pytest.approx(1)


def test_deviation_that_does_not_fit_is_null(spark):
    frame = spark.createDataFrame([(1, [0.0]), (2, [3e7]), (3, [1.0])], "vec_id int, embedding array<double>")
    found = {r["vec_id"]: r["deviation"] for r in whitening.whitened_vectors(frame).collect()}
    assert found[1] == (64 * 30_000_001) ** 2 and found[2] is None


def test_long_components_are_refused(spark):
    frame = spark.createDataFrame([(1, [1e6] * 64)], "vec_id int, embedding array<double>")
    with pytest.raises(Exception, match="beyond"):
        centroids.clustered_vectors(frame.withColumn("far", F.lit(1))).collect()
