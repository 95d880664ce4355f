"""Neighbour counts and links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from granula.operators.graph import forest_of
from granula.operators.nearby import HOME, Blocks, _cells, count_neighbors, count_until, link_neighbors


@pytest.fixture(scope="module")
def crowd() -> tuple[np.ndarray, np.ndarray]:
    """Ids and points: a crowd, copies, a grid whose gaps equal the radius, scattered points and far ones."""
    rnd = np.random.default_rng(5)
    grid = np.stack(np.meshgrid(*[np.arange(4) * 0.5] * 4), -1).reshape(-1, 4) + 3
    x = np.concatenate([rnd.normal(0, 0.05, (700, 4)), np.repeat(rnd.normal(1, 1, (20, 4)), 10, axis=0), grid,
                        rnd.uniform(-4, 4, (500, 4)), [[1e9, 0, 0, 0], [1e9, 0.25, 0, 0], [-1e200, 0, 0, 0]]])
    return rnd.permutation(len(x)) * 3 + 1, x


def all_gaps(x: np.ndarray) -> np.ndarray:
    total = np.zeros((len(x), len(x)))
    with np.errstate(over="ignore"):
        for column in x.T:
            gap = column[:, None] - column
            total += gap * gap
    return np.sqrt(total)


def frame(spark, ids, x, *more):
    names = ", cores long" if more else ""
    return spark.createDataFrame([(int(i), v.tolist(), *map(int, m)) for i, v, *m in zip(ids, x, *more)], "id long, features array<double>" + names).repartition(7)


@pytest.mark.parametrize("home_rows", [None, 150])
def test_counts_equal_all_pairs(spark, crowd, home_rows):
    ids, x = crowd
    radii = [0.2, 0.5]
    got = count_neighbors(frame(spark, ids, x), radii, dim=4, home_rows=home_rows).toPandas().set_index("id").loc[ids]
    gaps = all_gaps(x)
    np.fill_diagonal(gaps, np.inf)
    for i, radius in enumerate(radii):
        near = gaps < radius
        assert got[f"n_{i}"].tolist() == near.sum(1).tolist()
        assert got[f"f_{i}"].tolist() == (near & (ids[:, None] < ids)).sum(1).tolist()


@pytest.mark.parametrize("forward", [False, True])
def test_counts_may_end_when_there_are_enough(spark, crowd, forward):
    ids, x = crowd
    near = all_gaps(x) < 0.5
    np.fill_diagonal(near, False)
    want = (near & (ids[:, None] < ids) if forward else near).sum(1)
    for home_rows in (300, None):
        got = count_until(frame(spark, ids, x), 0.5, 9, dim=4, forward=forward, home_rows=home_rows).toPandas().set_index("id").loc[ids]
        found = got["f_0" if forward else "n_0"].to_numpy()
        assert (np.minimum(found, 9) == np.minimum(want, 9)).all()
    # The crowd isn't counted to the end.
    assert found.sum() < want.sum() / 2


@pytest.mark.parametrize("forward", [False, True])
def test_links_equal_all_pairs(spark, crowd, forward):
    ids, x = crowd
    radii, gaps = [0.5, 0.3], all_gaps(x)
    cores = [(gaps < r).sum(1) > n for r, n in zip(radii, (4, 9))]
    points = frame(spark, ids, x, cores[0] + 2 * cores[1])
    got = link_neighbors(points, radii, dim=4, forward=forward, home_rows=300).toPandas()
    for k, (radius, core) in enumerate(zip(radii, cores)):
        a, b = np.nonzero((gaps < radius) & core[:, None] & core)
        want = dict(zip(*map(np.ndarray.tolist, forest_of(ids[a], ids[b]))))
        links = got[(got.setting == k) & (got.kind == 0)]
        assert dict(zip(*map(np.ndarray.tolist, forest_of(links.a.to_numpy(), links.b.to_numpy())))) == want
        # Far fewer links than pairs of core points.
        assert len(links) < len(a) / 10
        i, j = np.nonzero((gaps < radius) & ~core[:, None] & core & (~np.array(forward) | (ids[:, None] > ids)))
        borders = got[(got.setting == k) & (got.kind == 1)]
        assert sorted(zip(borders.a, borders.b)) == sorted(zip(ids[i], ids[j]))


def test_no_points(spark):
    none = spark.createDataFrame([], "id long, features array<double>, cores long")
    assert count_neighbors(none, [1.0], dim=2).count() == 0 and link_neighbors(none, [1.0], dim=2).count() == 0


def test_few_pairs_of_scattered_points_are_measured():
    rnd = np.random.default_rng(2)
    x, ids = rnd.uniform(-8, 8, (8_000, 14)), np.arange(8_000)
    blocks = Blocks(ids, x, 2.0)
    met = [(near.size, np.count_nonzero(near)) for _, _, near in blocks.meet(blocks, 2.0)]
    assert sum(size for size, _ in met) < 0.5 * len(x) ** 2
    assert sum(found for _, found in met) == np.count_nonzero(all_gaps(x[:, :]) < 2.0)


def test_groups_in_many_coordinates_meet_few_others(spark):
    """Groups that no three coordinates tell apart are still kept apart."""
    rnd = np.random.default_rng(3)
    x = np.repeat(rnd.choice([-4.0, 4.0], (80, 14)), 500, axis=0) + rnd.normal(0, 0.2, (40_000, 14))
    cells, keys = _cells(frame(spark, np.arange(len(x)), x).withColumnRenamed("features", "v"), 2.0, 14, 20_000)
    rows = cells.groupBy(*keys).agg(F.count_if(F.col("_part") == HOME).alias("homes"), F.count_if(F.col("_part") != HOME).alias("others"))
    assert rows.selectExpr("sum(homes * others)").first()[0] < 0.1 * len(x) ** 2
