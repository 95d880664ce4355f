"""Agreement of two labelings against direct counts, the crowded catalog's pairs, and the growth tables."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import brute
from granula.plans import points, runs
from granula.streaming.runlog import start_scale_up


def expected(rows):
    n = len(rows)
    together = [(a == c, b == d) for (a, b), (c, d) in combinations(rows, 2)]
    in_a, in_b, in_both = (sum(x) for x in zip(*[(a, b, a and b) for a, b in together]))
    chance = in_a * in_b / len(together)
    room = (in_a + in_b) / 2 - chance

    def entropy(values):
        return -sum(c / n * math.log(c / n) for c in Counter(values).values())

    a, b, both = entropy([r[0] for r in rows]), entropy([r[1] for r in rows]), entropy(rows)
    return (n, (in_both - chance) / room if room else 1.0, 1 - (both - a) / b if b else 1.0,
            1 - (both - b) / a if a else 1.0)


def test_pairs_of_the_crowded_catalog(spark, odd):
    rows = points.valid_points(points.read_points(spark, odd, points.CROWDED_TABLE), id_col="point_id",
                               vec_col="value", dim=points.DIM, keep=()).orderBy("point_id").collect()
    ids = [r["point_id"] for r in rows]
    near = np.argwhere(np.triu(brute.pair_matrix(np.array([r["value"] for r in rows])) < points.SAME_TRACK, 1))
    got = [(r["src"], r["dst"]) for r in points.point_pairs_tiled(spark, odd).collect()]
    assert sorted(got) == sorted((ids[i], ids[j]) for i, j in near)


def test_growth_tables_survive_a_restart(spark, odd, scratch):
    log = runs.read_runs(spark, odd)
    for _ in range(2):  # the second wave repeats every line
        log.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_scale_up(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    for series, table, ratio in (("scaleup", runs.run_scale_up(spark, odd), "scale_up"),
                                 ("sizeup", runs.run_size_up(spark, odd), "size_up")):
        key = lambda r: r[:3]
        mine = sorted(map(tuple, got.where(f"series = '{series}'").select(
            "job", "cores", "percentage", "mean_runtime", "ratio", "ideal").collect()), key=key)
        want = sorted(map(tuple, table.select("job", "cores", "percentage", "mean_runtime", ratio, "ideal").collect()), key=key)
        assert len(mine) == len(want) > 0
        for x, y in zip(mine, want):
            assert x == pytest.approx(y)
