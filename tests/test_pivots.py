"""Joins by pivots against measuring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from brute import pair_matrix
from granula.operators import pivots
from granula.operators.neighbors import epsilon_join


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 50)
    monkeypatch.setattr(pivots, "POINTS_PER_PIVOT", 15)


def mixed_points(dim: int, rows: int = 400) -> np.ndarray:
    """A crowd, copies of one point, a sparse background and points exactly 2 apart."""
    rng = np.random.default_rng(dim)
    crowd = rng.normal(0, 0.3, (rows // 2, dim))
    crowd[: rows // 8] = crowd[0]
    line = np.zeros((10, dim))
    line[:, 0] = 20 + 2 * np.arange(10)
    return np.round(np.concatenate([crowd, rng.uniform(-6, 6, (rows // 2, dim)), line]) * 1024) / 1024


def frame(spark, x: np.ndarray):
    return spark.createDataFrame([(i * 7 % 10_007, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>").repartition(5)


@pytest.mark.parametrize("dim", [1, 3, 14, 50])
def test_pairs_equal_brute_force(spark, small_blocks, dim):
    x = mixed_points(dim)
    points = frame(spark, x).selectExpr("*", "id % 2 = 0 as even")
    ids = np.arange(len(x)) * 7 % 10_007
    distance = pair_matrix(x)
    want = {(min(ids[i], ids[j]), max(ids[i], ids[j])): distance[i, j] for i, j in np.argwhere(distance < 2) if i < j}
    got = pivots.pivot_join(points, 2.0, dim=dim, carry=["even"]).collect()
    assert len(got) == len(want) and {(r["src"], r["dst"]): r["distance"] for r in got} == want
    assert all(r["src_even"] == (r["src"] % 2 == 0) and r["dst_even"] == (r["dst"] % 2 == 0) for r in got)


def test_pairs_equal_the_grid_join(spark, small_blocks):
    points = frame(spark, mixed_points(14))
    assert set(map(tuple, pivots.pivot_join(points, 1.5, dim=14).collect())) == set(map(tuple, epsilon_join(points, 1.5, dim=14).collect()))


@pytest.mark.parametrize(("dim", "k"), [(1, 3), (3, 19), (14, 19), (14, 409), (14, 410)])
def test_kth_distances_equal_brute_force(spark, small_blocks, dim, k):
    x = mixed_points(dim)
    distance = np.sort(pair_matrix(x), axis=1)
    got = {r["id"]: r["k_distance"] for r in pivots.kth_distances(frame(spark, x), k, dim=dim).collect()}
    assert got == {i * 7 % 10_007: distance[i, k] if k < len(x) else None for i in range(len(x))}


def test_nearest_within(spark, small_blocks):
    x, y = mixed_points(14), mixed_points(14, 200) + 0.5
    distance = np.sqrt(((y[:, None] - x[None]) ** 2).sum(2))
    got = {r["id"]: r for r in pivots.nearest_within(frame(spark, y), frame(spark, x), 2.0, dim=14).collect()}
    assert set(got) == {i * 7 % 10_007 for i in range(len(y)) if distance[i].min() < 2}
    assert all(np.isclose(got[i * 7 % 10_007]["distance"], distance[i].min()) for i in range(len(y)) if distance[i].min() < 2)


def test_empty_tables(spark):
    none = frame(spark, mixed_points(3)).where("false")
    some = frame(spark, mixed_points(3))
    assert pivots.pivot_join(none, 1.0, dim=3).count() == 0
    assert pivots.kth_distances(none, 2, dim=3).count() == 0
    assert pivots.nearest_within(some, none, 1.0, dim=3).count() == pivots.nearest_within(none, some, 1.0, dim=3).count() == 0
