"""Prefix sums over many partitions, restartable clustering, exact sample sizes, timed runs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from granula.operators import dbscan, graph
from granula.operators.state import RunState
from granula.operators.tables import running_before
from granula.plans import points, runs
from granula.sources.runlog import RunLog


def test_running_before_many_rows(spark):
    rows = spark.range(0, 60_000, 1, 16).select(
        F.xxhash64("id").alias("at"), F.lit(1).alias("one"), F.col("id").cast("string").alias("extra"))
    got = running_before(rows, [], ["at"], "one", "before").toPandas().sort_values("at")
    assert (got["before"].to_numpy() == np.arange(60_000)).all()


def test_progress_belongs_to_its_input(spark, data_root, scratch):
    spark.conf.set("spark.granula.state.dir", scratch + "/state")
    try:
        sizes = [points.cluster_sizes(spark, f"{data_root}/{sf}").toPandas() for sf in ("sf0.001", "sf0.01", "sf0.001")]
    finally:
        spark.conf.unset("spark.granula.state.dir")
    key = list(sizes[0].columns)
    first, other, again = (s.sort_values(key, ignore_index=True) for s in sizes)
    assert first.equals(again) and not first.equals(other)


def test_stopped_clustering_goes_on(spark, data_root, monkeypatch):
    data = f"{data_root}/sf0.001"
    want = points.cluster_sizes(spark, data).toPandas().sort_values("cluster", ignore_index=True)
    flags, parts = dbscan.neighbor_flags, dbscan.connected_components
    calls = []
    monkeypatch.setattr(dbscan, "neighbor_flags", lambda *a, **k: calls.append("flags") or flags(*a, **k))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(dbscan, "connected_components", stop)
    with pytest.raises(KeyboardInterrupt):
        points.cluster_sizes(spark, data)
    monkeypatch.setattr(dbscan, "connected_components", parts)
    for expected in (["flags"], ["flags", "flags"]):
        # The first run goes on after the counts of the stopped one. The next starts anew: nothing is left to resume.
        got = points.cluster_sizes(spark, data).toPandas().sort_values("cluster", ignore_index=True)
        assert got.equals(want) and calls == expected


def test_components_go_on_after_a_round(spark, scratch, monkeypatch):
    chain = spark.range(1, 400).select((F.col("id") * 7919 % 400).alias("src"), ((F.col("id") + 1) * 7919 % 400).alias("dst"))
    nodes = spark.range(400)
    rounds = []
    step = graph.small_star

    def limited(edges):
        if len(rounds) == 1:
            raise KeyboardInterrupt
        rounds.append(1)
        return step(edges)

    monkeypatch.setattr(graph, "small_star", limited)
    with pytest.raises(KeyboardInterrupt):
        graph.connected_components(nodes, chain, state=RunState.resuming(spark, scratch + "/job"), forest=False)
    monkeypatch.setattr(graph, "small_star", step)
    state = RunState.resuming(spark, scratch + "/job")
    assert state.last_round("cc")[0] == 1
    got = graph.connected_components(nodes, chain, state=state, forest=False).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 400)]
    state.finish()
    assert RunState.resuming(spark, scratch + "/job").last_round("cc") is None


def test_timing_run_restores_settings(spark, data_root, scratch):
    log = RunLog(spark, scratch + "/log", runs.RUN_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    pts = points.clean_points(spark, f"{data_root}/sf0.001", keep=())
    got = runs.timing_run(spark, pts, cores=2, fraction=1.0, log=log, job="test", series="sizeup").first()
    assert got["cores"] == 2 and got["runtime"] > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
