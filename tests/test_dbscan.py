"""DBSCAN rules on hand-checked cases, and exact agreement with a brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from granula.operators import dbscan as db
from granula.operators.graph import connected_components, forest_of
from granula.operators.neighbors import epsilon_join, valid_points, validate_points


def points_df(spark, coords, ids=None):
    ids = ids or list(range(1, len(coords) + 1))
    rows = [(int(i), [float(c)] if not isinstance(c, (list, tuple)) else [float(x) for x in c])
            for i, c in zip(ids, coords)]
    return spark.createDataFrame(rows, "id long, features array<double>")


def labels_in_order(res, ids):
    got = {r["id"]: r["cluster"] for r in res.labels.collect()}
    return [got[i] for i in ids]


CASES = [
    # coords, eps, min_pts, ids, symmetric, forward
    ([0, 1, 2, 3, 10, 11, 12, 30], 1.5, 3, None, [2, 2, 2, 2, 6, 6, 6, -1], [-1] * 8),
    ([0, -1, 1], 1.5, 3, None, [1, 1, 1], [1, 1, 1]),
    ([0, -1, 1], 1.5, 3, [3, 1, 2], [3, 3, 3], [-1, -1, -1]),
    ([0, 2], 2, 2, None, [-1, -1], [-1, -1]),
    ([5, 5, 5], 0.5, 3, None, [1, 1, 1], [1, 1, 1]),
    ([0, 1, 2, 10, 19, 28, 36, 37, 38], 10, 4, None, [2, 2, 2, 2, 2, 6, 6, 6, 6], [-1] * 9),
    ([0, 0.5, 9], 1, 1, None, [1, 1, 3], [1, 1, -1]),
]


@pytest.mark.parametrize("coords,eps,min_pts,ids,sym,fwd", CASES)
def test_edge_cases(spark, coords, eps, min_pts, ids, sym, fwd):
    ids = ids or list(range(1, len(coords) + 1))
    pts = points_df(spark, coords, ids)
    for mode, expected in (("symmetric", sym), ("forward", fwd)):
        res = db.dbscan(pts, eps, min_pts, dim=1, mode=mode)
        assert labels_in_order(res, ids) == expected, mode


def test_duplicates_core_counts(spark):
    pts = points_df(spark, [5, 5, 5])
    sym = db.dbscan(pts, 0.5, 3, dim=1).labels
    fwd = db.dbscan(pts, 0.5, 3, dim=1, mode="forward").labels
    assert sym.where("is_core").count() == 3
    assert fwd.where("is_core").count() == 1


def test_empty_input(spark):
    pts = spark.createDataFrame([], "id long, features array<double>")
    res = db.dbscan(pts, 1.0, 3, dim=2)
    assert res.labels.count() == 0


def test_rejects_bad_parameters(spark):
    pts = points_df(spark, [0, 1])
    with pytest.raises(ValueError):
        db.dbscan(pts, 0, 3, dim=1)
    with pytest.raises(ValueError):
        db.dbscan(pts, 1.0, 0, dim=1)
    with pytest.raises(ValueError):
        epsilon_join(pts, float("nan"), dim=1)


def test_validation_statuses(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (1, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    got = {r["id"]: (r["status"], r["copies"]) for r in validate_points(df, id_col="id", vec_col="v", dim=2).collect()}
    assert got == {1: ("ok", 2), 2: ("null_vector", 1), 3: ("wrong_width", 1), 4: ("null_element", 1),
                   5: ("non_finite", 1), 6: ("non_finite", 1)}
    assert [r["id"] for r in valid_points(df, id_col="id", vec_col="v", dim=2).collect()] == [1]


def test_pairs_match_all_pairs_with_hot_tiles(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(0, 0.3, (150, 3)), rng.uniform(-4, 4, (100, 3))])
    ids = list(range(100, 100 + len(x)))
    pts = points_df(spark, x.tolist(), ids)
    # A tiny tile size forces the dense cell to be split into blocks.
    pairs = epsilon_join(pts, 0.8, dim=3, tile_rows=20, bucket_dims=[0, 1, 2]).collect()
    got = {(r["src"], r["dst"]) for r in pairs}
    d = brute.pair_matrix(x)
    want = {(ids[i], ids[j]) for i in range(len(x)) for j in range(i + 1, len(x)) if d[i, j] < 0.8}
    assert got == want
    assert len(pairs) == len(got)


def test_matches_brute_force_with_tiles(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(0, 0.4, (120, 4)), rng.normal(3, 0.4, (80, 4)),
                        rng.uniform(-5, 8, (60, 4))])
    ids = [int(i) for i in rng.permutation(10_000)[: len(x)]]
    pts = points_df(spark, x.tolist(), ids)
    for mode in ("symmetric", "forward"):
        res = db.dbscan(pts, 1.0, 6, dim=4, mode=mode, tile_rows=25)
        got = {r["id"]: (r["cluster"], r["is_core"], r["role"]) for r in res.labels.collect()}
        assert got == brute.dbscan(ids, x, 1.0, 6, mode)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_points_match_brute_force(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/feature_points.parquet")
    pts = valid_points(raw, id_col="point_id", vec_col="value", dim=14)
    pdf = pts.toPandas()
    x = np.stack(pdf["value"].to_numpy())
    ids = pdf["point_id"].to_numpy()
    res = db.dbscan(pts, 2.0, 20, dim=14, id_col="point_id", vec_col="value")
    got = {r["id"]: (r["cluster"], r["is_core"], r["role"]) for r in res.labels.collect()}
    assert len(ids) == len(set(ids.tolist()))
    assert got == brute.dbscan(ids, x, 2.0, 20, "symmetric")


def test_forward_cores_subset_of_symmetric(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (200, 2))
    pts = points_df(spark, x.tolist())
    sym = {r["id"] for r in db.dbscan(pts, 0.4, 5, dim=2).labels.where("is_core").collect()}
    fwd = {r["id"] for r in db.dbscan(pts, 0.4, 5, dim=2, mode="forward").labels.where("is_core").collect()}
    assert fwd <= sym


def test_components_long_chain(spark):
    n = 3000
    order = np.random.default_rng(5).permutation(n) * 7 + 11
    edges = [(int(order[i]), int(order[i + 1])) for i in range(n - 1)]
    v = spark.createDataFrame([(int(i),) for i in order] + [(1,)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long").repartition(16)
    comp = connected_components(v, e)
    got = comp.groupBy("component").count().collect()
    assert sorted((r["component"], r["count"]) for r in got) == sorted([(1, 1), (int(order.min()), n)])


def test_forest_of_keeps_components():
    u = np.array([5, 6, 9, 2, 7], dtype=np.int64)
    v = np.array([6, 7, 10, 3, 5], dtype=np.int64)
    xs, roots = forest_of(u, v)
    got = dict(zip(xs.tolist(), roots.tolist()))
    assert got == {6: 5, 7: 5, 10: 9, 3: 2}


def test_resume_from_state(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (150, 2))
    pts = points_df(spark, x.tolist())
    first = db.dbscan(pts, 0.3, 4, dim=2, state_dir=scratch + "/state")
    a = sorted(tuple(r) for r in first.labels.collect())
    # A second call with the same folder reads the finished stages back.
    again = db.dbscan(pts, 0.3, 4, dim=2, state_dir=scratch + "/state")
    assert sorted(tuple(r) for r in again.labels.collect()) == a
    from granula.operators.state import RunState

    state = RunState.at(spark, scratch + "/state")
    assert state.has("flags") and state.has("reduced") and state.has("components")


def test_roles_and_sizes(spark):
    pts = points_df(spark, [0, 1, 2, 3, 10, 11, 12, 30])
    res = db.dbscan(pts, 1.5, 3, dim=1)
    roles = {r["role"]: r["n_points"] for r in db.point_roles(res.labels).collect()}
    # Cores are ids 2, 3 and 6 (coordinates 1, 2 and 11); ids 1, 4, 5 and 7 are border.
    assert roles == {"core": 3, "border": 4, "noise": 1}
    sizes = {r["cluster"]: (r["n_points"], r["n_core"], r["n_border"])
             for r in db.cluster_sizes(res.labels).collect()}
    assert sizes == {2: (4, 2, 2), 6: (3, 1, 2)}
    summary = db.clustering_summary(res.labels).collect()[0].asDict()
    assert summary == {"n_points": 8, "n_clusters": 2, "n_core": 3, "n_border": 4, "n_noise": 1,
                       "largest_cluster": 4}
    assert res.labels.where(F.col("cluster").isNull()).count() == 0


def test_component_sizes_match_brute_force(spark, odd):
    from collections import Counter

    from granula.plans import points as plans

    pdf = plans.clean_points(spark, odd, keep=()).toPandas()
    ref = brute.dbscan(pdf["point_id"].to_numpy(), np.stack(pdf["value"].to_numpy()), plans.EPS, plans.MIN_PTS)
    cores = {i: v[0] for i, v in ref.items() if v[2] == "core"}
    sizes = Counter(cores.values())
    got = plans.core_point_components(spark, odd)
    assert got.columns == ["point_id", "component", "component_size"]
    assert sorted(map(tuple, got.collect())) == sorted((i, c, sizes[c]) for i, c in cores.items())


def test_parameter_sweep_matches_brute_force(spark, sf001):
    from collections import Counter

    from granula.plans import points as plans

    got = {(r["eps"], r["min_pts"]): r.asDict() for r in plans.parameter_sweep(spark, sf001).collect()}
    pdf = plans.clean_points(spark, sf001, keep=()).toPandas()
    x = np.stack(pdf["value"].to_numpy())
    ids = pdf["point_id"].to_numpy()
    for eps, min_pts in plans.SWEEP_SETTINGS:
        ref = brute.dbscan(ids, x, eps, min_pts)
        roles = Counter(v[2] for v in ref.values())
        sizes = Counter(v[0] for v in ref.values() if v[0] != -1)
        row = got[(eps, min_pts)]
        assert (row["n_core"], row["n_border"], row["n_noise"]) == (roles["core"], roles["border"], roles["noise"])
        assert row["n_clusters"] == len(sizes)
        assert row["largest_cluster"] == (max(sizes.values()) if sizes else 0)
