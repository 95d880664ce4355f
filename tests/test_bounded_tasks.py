"""Distance joins beside crowded cells, quartiles from value counts, and ids of streamed rows."""

from __future__ import annotations

import numpy as np
import pytest

from granula.operators import neighbors, profile
from granula.plans.songs import GENRES, SONG_SCHEMA, read_songs
from granula.streaming.songs import read_clean_table, start_song_ingest


def test_sparse_cell_beside_crowded_cell(spark):
    rnd = np.random.default_rng(5)
    crowd = np.column_stack([rnd.uniform(0, 0.99, 900), rnd.uniform(0, 0.99, 900)])
    points = np.vstack([crowd, [[-0.02, 0.5], [1.02, 0.5], [0.5, -0.3], [0.5, 1.4]]])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, features array<double>")
    got = neighbors.epsilon_join(df, 1.0, dim=2, n_bucket_dims=2, tile_rows=100).select("src", "dst").collect()
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    want = {(i, j) for i, j in zip(*np.nonzero(apart < 1.0)) if i < j}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_blocks_follow_both_sides(spark):
    # One point in cell 1, to which the 900 points of cell 0 or 2 are sent.
    rows = [(0,)] * 900 + [(1,)] + [(2,)] * 900
    copies = "named_struct('_c0', _c0, '_same', true), named_struct('_c0', _c0 - 1, '_same', false)"
    hot = neighbors._hot_cells(spark.createDataFrame(rows, "_c0 long"), ["_c0"], copies, 100, spark)
    assert {tuple(r) for r in hot.collect()} == {(0, 9, 10), (1, 1, 10), (2, 9, 9)}


def test_largest_cells_are_sent_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_HOT_CELLS", 2)
    rows = [(c,) for c, n in ((0, 900), (10, 500), (20, 300), (30, 200), (40, 5)) for _ in range(n)]
    points = spark.createDataFrame(rows, "_c0 long")
    hot = neighbors._hot_cells(points, ["_c0"], "named_struct('_c0', _c0, '_same', true)", 100, spark)
    largest, others = neighbors._shared_counts(hot, ["_c0"])
    assert {r["_c0"] for r in largest.collect()} == {0, 10} and {r["_c0"] for r in others.collect()} == {20, 30}
    got = neighbors._with_counts(points, (largest, others), ["_c0"]).groupBy("_c0", "_nr").count().collect()
    assert {tuple(r) for r in got} == {(0, 9, 900), (10, 5, 500), (20, 3, 300), (30, 2, 200), (40, None, 5)}


def test_quartiles_of_many_values(spark):
    rnd = np.random.default_rng(2)
    x, few = rnd.normal(size=5001), rnd.integers(0, 3, 5001).astype(float)
    rows = [(float(a), float(b), None) for a, b in zip(x, few)] + [(float("nan"), float("inf"), None)]
    df = spark.createDataFrame(rows, "x double, few double, none double").repartition(7)
    got = {r["measure"]: r for r in profile.describe(df, ["x", "few", "none"]).collect()}
    for name, values in (("x", x), ("few", few)):
        assert got[name]["count"] == 5001
        assert [got[name][q] for q in ("q25", "q50", "q75")] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))
    assert got["none"]["count"] == 0 and got["none"]["q50"] is None


def test_streamed_ids_go_on_after_a_restart(spark, odd, scratch):
    songs = read_songs(spark, odd).select(SONG_SCHEMA.names)
    expected = songs.where(songs["playlist_genre"].isin(GENRES)).count()
    for part in songs.randomSplit([0.4, 0.3, 0.3], 1):
        part.repartition(2).write.mode("append").parquet(f"{scratch}/in")
        start_song_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    ids = sorted(r["id"] for r in read_clean_table(spark, f"{scratch}/out").select("id").collect())
    assert ids == list(range(expected))
