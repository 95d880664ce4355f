"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from granula.plans import points, runs, songs

CASES = {
    "run_mean_runtime": (runs.run_mean_runtime, runs.MEAN_RUNTIME_SQL),
    "run_speed_up": (runs.run_speed_up, runs.SPEED_UP_SQL),
    "run_size_up": (runs.run_size_up, runs.SIZE_UP_SQL),
    "run_scale_up": (runs.run_scale_up, runs.SCALE_UP_SQL),
    "run_log_dedupe": (runs.run_log_dedupe, runs.RUN_LOG_DEDUPE_SQL),
    "song_shape": (songs.song_shape, songs.SONG_SHAPE_SQL),
    "genre_values": (songs.genre_values, songs.GENRE_VALUES_SQL),
    "genre_value_count": (songs.genre_value_count, songs.GENRE_VALUE_COUNT_SQL),
    "genre_counts": (songs.genre_counts, songs.GENRE_COUNTS_SQL),
    "song_key_cardinality": (songs.song_key_cardinality, songs.SONG_KEY_CARDINALITY_SQL),
    "top_subgenres_by_popularity": (songs.top_subgenres_by_popularity, songs.TOP_SUBGENRES_SQL),
    "point_pairs_within_eps": (points.point_pairs_within_eps, points.PAIRS_WITHIN_EPS_SQL),
    "point_core_flags": (points.point_core_flags, points.CORE_FLAGS_SQL),
    "point_validation": (points.point_validation, points.POINT_VALIDATION_SQL),
}
TABLES = ["songs", "feature_points", "run_timings", "subgenres"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    want = _duck(folder, sql)
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
