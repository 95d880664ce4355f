"""Encodings that are fitted once: groups of table rows, and new songs placed among older ones."""

from __future__ import annotations

import os

import numpy as np
import pytest

import brute
from granula.operators.dbscan import dbscan
from granula.plans import points, songs


def brute_groups(rows, numeric: list[str], categorical: list[str], eps: float, min_pts: int) -> dict:
    """Groups from a matrix with a column for each value, standardised by hand."""
    columns = [np.array([r[c] for r in rows], float) for c in numeric]
    for c in categorical:
        columns += [np.array([r[c] == value for r in rows], float) for value in sorted({r[c] for r in rows} - {None})]
    x = np.stack(columns, 1)
    spread = x.std(0, ddof=1)
    x = np.where(spread > 0, (x - x.mean(0)) / np.where(spread > 0, spread, 1), 0)
    found = brute.dbscan([r["id"] for r in rows], x, eps, min_pts)
    return {i: (cluster, role) for i, (cluster, _, role) in found.items()}


@pytest.fixture(scope="module")
def mixed_rows(spark):
    """Made-up rows with missing numbers and categories, texts that differ in case, and a constant column."""
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.integers(0, 8)), float(rng.integers(0, 3)), 7.0, str(rng.choice(["a", "A", "b b", ""])), None if i % 9 == 0 else f"k{i % 31}")
            for i in range(400)]
    rows += [(1000, None, 1.0, 7.0, "a", "k1"), (1001, float("nan"), 1.0, 7.0, "a", "k1"), (1002, float("inf"), 1.0, 7.0, "a", "k1")]
    return spark.createDataFrame(rows, "id long, size double, price double, same double, kind string, brand string")


def test_dense_and_sparse_vectors_cluster_alike(spark):
    from pyspark.ml.linalg import Vectors

    x = np.random.default_rng(4).integers(0, 3, (150, 4)).astype(float)
    sparse = [(i, Vectors.sparse(4, {k: v for k, v in enumerate(row) if v})) for i, row in enumerate(x)]
    for rows in (sparse, [(i, Vectors.dense(row)) for i, row in enumerate(x)], [(i, row.tolist()) for i, row in enumerate(x)]):
        got = dbscan(spark.createDataFrame(rows, ["id", "features"]), 1.1, 4).labels.collect()
        assert {r["id"]: (r["cluster"], r["is_core"], r["role"]) for r in got} == brute.dbscan(range(150), x, 1.1, 4)


def test_core_points_have_a_k_distance_below_the_radius(spark, odd):
    near = points.point_k_distance(spark, odd).join(points.point_core_flags(spark, odd), "point_id")
    assert near.count() > 0 and near.where("is_core != (k_distance < 2)").count() == 0
