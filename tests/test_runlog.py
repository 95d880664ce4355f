"""Run-log ratios against published means, de-duplication and the append-only log."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from granula.operators import scaling as sc
from granula.plans.runs import RUN_SCHEMA, append_batches
from granula.session import settings
from granula.sources.runlog import RunLog
from granula.streaming.runlog import start_speed_up

T0 = dt.datetime(2024, 3, 1)


def log_rows(spark, rows):
    return spark.createDataFrame(
        [(i + 1, job, series, c, f, r, T0 + dt.timedelta(minutes=i)) for i, (job, series, c, f, r) in enumerate(rows)],
        RUN_SCHEMA)


def test_ratios_from_published_means(spark):
    rows = [("j", "speedup", 1, 1.0, 274.27), ("j", "speedup", 2, 1.0, 159.64),
            ("j", "sizeup", 8, 0.1, 6.65), ("j", "sizeup", 8, 1.0, 46.38),
            ("j", "scaleup", 1, 0.1, 20.35), ("j", "scaleup", 10, 1.0, 48.05)]
    means = sc.mean_runtime(log_rows(spark, rows), ["job", "series", "cores", "percentage"])

    def by(series):
        return means.where(f"series = '{series}'").drop("series")

    sp = {r["cores"]: r["speed_up"] for r in sc.speed_up(by("speedup")).collect()}
    assert sp[2] == pytest.approx(1.718, abs=5e-4)
    sz = {r["percentage"]: (r["size_up"], r["ideal"]) for r in sc.size_up(by("sizeup")).collect()}
    assert sz[1.0][0] == pytest.approx(6.97, abs=5e-3) and sz[1.0][1] == pytest.approx(10.0)
    su = {r["cores"]: r["scale_up"] for r in sc.scale_up(by("scaleup")).collect()}
    assert su[10] == pytest.approx(0.424, abs=5e-4)


def test_duplicates_and_failures(spark):
    base = log_rows(spark, [("j", "speedup", 1, 1.0, 10.0), ("j", "speedup", 1, 1.0, None),
                            ("j", "speedup", 2, 1.0, 6.0)])
    log = base.unionByName(base.limit(1))
    m = {r["cores"]: r for r in sc.mean_runtime(log).collect()}
    assert (m[1]["n_runs"], m[1]["n_failed"], m[1]["mean_runtime"]) == (2, 1, 10.0)
    ordered = sc.ordered_runs(log).orderBy("seq").collect()
    assert [r["seq"] for r in ordered] == [1, 2, 3]
    assert [r["copies"] for r in ordered] == [2, 1, 1]
    report = {(r["series"], r["cores"]): r for r in sc.scalability_report(log).collect()}
    assert report[("speedup", 1)]["n_runs"] == 1
    assert report[("speedup", 2)]["ratio"] == pytest.approx(10.0 / 6.0)


def test_missing_baseline_gives_null(spark):
    log = log_rows(spark, [("j", "speedup", 2, 1.0, 6.0)])
    means = sc.mean_runtime(log, ["job", "cores", "percentage"])
    assert sc.speed_up(means).collect()[0]["speed_up"] is None


def test_append_only_log_resumes(spark, scratch):
    log = RunLog(spark, scratch + "/log", RUN_SCHEMA)
    batches = [(b, log_rows(spark, [("j", "speedup", 1, 1.0, float(b))])) for b in range(4)]
    assert append_batches(log, batches[:2]) == 2
    # An interrupted batch: written but not committed, so not visible.
    batches[2][1].write.mode("overwrite").parquet(f"{log.path}/data/batch=2")
    assert log.read().count() == 2
    assert append_batches(log, batches) == 2
    assert sorted(r["runtime"] for r in log.read().collect()) == [0.0, 1.0, 2.0, 3.0]


def test_many_batches_are_appended_at_once(spark, scratch):
    log = RunLog(spark, scratch + "/log", RUN_SCHEMA)
    rows = log_rows(spark, [("j", "speedup", 1, 1.0, float(i)) for i in range(90)]).selectExpr("*", "int(runtime / 3) AS batch")
    log.append_numbered(rows.where("batch < 10"))
    first = log.read().inputFiles()
    # An interrupted batch: some rows written, not committed.
    rows.where("batch = 10").drop("batch").limit(1).write.parquet(f"{log.path}/data/batch=10")
    assert log.read().count() == 30
    log.append_numbered(rows)
    log.append_numbered(rows)
    assert log.committed() == set(range(30)) and set(first) <= set(log.read().inputFiles())
    assert sorted((r["runtime"], r["batch"]) for r in log.read().collect()) == [(float(i), i // 3) for i in range(90)]
    assert len(spark.read.parquet(f"{log.path}/_commits").inputFiles()) <= 3


def test_stream_state_has_no_more_parts_than_cores(spark, scratch):
    log_rows(spark, [("j", "speedup", c, 1.0, 8.0 / c) for c in (1, 2, 1)]).write.parquet(scratch + "/in")
    with settings(spark, {"spark.sql.shuffle.partitions": 50}):
        start_speed_up(spark, scratch + "/in", scratch + "/out", scratch + "/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    assert {r["cores"]: r["speed_up"] for r in spark.read.parquet(scratch + "/out").collect()} == {1: 1.0, 2: 2.0}
    parts = [name for name in os.listdir(scratch + "/ck/state/0") if name.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism
