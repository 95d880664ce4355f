"""Run-log analytics: mean runtimes and speed-up, size-up and scale-up ratios.

A run log holds one row per timed run: ``run_id, job, series, cores,
percentage, runtime, logged_at``. A run logged twice appears as identical
rows with one ``run_id`` and counts once. ``T(c, f)`` is the mean runtime of a
job's runs on ``c`` cores over data fraction ``f``. All ratios are computed
on the aggregated settings (a handful per job), joined back by key, so the
raw log is read once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granula.operators.tables import running_before

RUN_COLUMNS = ["run_id", "job", "series", "cores", "percentage", "runtime", "logged_at"]
SETTING = ["job", "series", "cores", "percentage"]


def dedupe_runs(log: DataFrame) -> DataFrame:
    """One row per run_id with its columns and ``copies`` (the lines it was logged on)."""
    return log.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies"))


def ordered_runs(log: DataFrame) -> DataFrame:
    """De-duplicated runs numbered by ``seq`` from 1 in order of logged_at, then run_id.

    The numbering is a distributed prefix count over range partitions, not a
    window over the whole log.
    """
    runs = dedupe_runs(log).withColumn("_one", F.lit(1))
    numbered = running_before(runs, [], ["logged_at", "run_id"], "_one", "_before")
    return numbered.select(*RUN_COLUMNS, "copies", (F.col("_before") + 1).cast("long").alias("seq"))


def mean_runtime(log: DataFrame, keys=SETTING, drop_failed: bool = False) -> DataFrame:
    """Per setting: n_runs, n_failed (null runtime), mean, min and max of the runtimes.

    Runs count once per run_id. With ``drop_failed`` the failed runs are
    left out before counting.
    """
    runs = log.select("run_id", *keys, "runtime").dropDuplicates(["run_id"])
    if drop_failed:
        runs = runs.where(F.col("runtime").isNotNull())
    return runs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.count_if(F.col("runtime").isNull()).cast("long").alias("n_failed"),
        F.avg("runtime").alias("mean_runtime"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"))


def speed_up(means: DataFrame) -> DataFrame:
    """Speed-up against one core at the same fraction: ``T(1, f) / T(c, f)``, ideal ``c``.

    ``means`` holds one series' settings: job, cores, percentage, mean_runtime.
    """
    base = means.where(F.col("cores") == 1).select("job", "percentage",
                                                   F.col("mean_runtime").alias("_base"))
    out = means.join(base, ["job", "percentage"], "left")
    ratio = F.try_divide(F.col("_base"), F.col("mean_runtime"))
    return out.select("job", "cores", "percentage", "mean_runtime", ratio.alias("speed_up"),
                      F.col("cores").cast("double").alias("ideal"),
                      F.try_divide(ratio, F.col("cores").cast("double")).alias("efficiency"))


def size_up(means: DataFrame) -> DataFrame:
    """Size-up against the smallest fraction with a mean on the same cores:
    ``T(c, f) / T(c, f0)``, ideal ``f / f0``."""
    w = Window.partitionBy("job", "cores")
    f0 = F.min(F.when(F.col("mean_runtime").isNotNull(), F.col("percentage"))).over(w)
    t0 = F.min_by(F.when(F.col("mean_runtime").isNotNull(), F.col("mean_runtime")),
                  F.when(F.col("mean_runtime").isNotNull(), F.col("percentage"))).over(w)
    out = means.withColumn("_f0", f0).withColumn("_t0", t0)
    return out.select("job", "cores", "percentage", "mean_runtime",
                      F.try_divide(F.col("mean_runtime"), F.col("_t0")).alias("size_up"),
                      F.try_divide(F.col("percentage"), F.col("_f0")).alias("ideal"))


def scale_up(means: DataFrame) -> DataFrame:
    """Scale-up against the job's smallest setting (fewest cores, then smallest
    fraction) with a mean: ``T(base) / T(c, f)``, ideal 1."""
    ok = means.where(F.col("mean_runtime").isNotNull())
    base = ok.groupBy("job").agg(F.min(F.struct("cores", "percentage", "mean_runtime")).alias("_b"))
    out = means.join(base, "job", "left")
    return out.select("job", "cores", "percentage", "mean_runtime",
                      F.try_divide(F.col("_b.mean_runtime"), F.col("mean_runtime")).alias("scale_up"),
                      F.lit(1.0).alias("ideal"))


def scalability_report(log: DataFrame) -> DataFrame:
    """Speed-up, size-up and scale-up of every job in one table.

    Failed runs are left out first. ``ratio`` follows the series: speedup
    against one core at the same fraction, sizeup against the smallest
    fraction on the same cores, scaleup against the smallest setting; null
    when that baseline has no runs. ``ideal`` is cores, the fraction ratio, or 1.
    """
    means = mean_runtime(log, drop_failed=True).select(*SETTING, "n_runs", "mean_runtime")
    sp = means.where(F.col("series") == "speedup")
    sz = means.where(F.col("series") == "sizeup")
    sc = means.where(F.col("series") == "scaleup")
    base_sp = sp.where(F.col("cores") == 1).select("job", "percentage", F.col("mean_runtime").alias("_b"))
    sp_out = sp.join(base_sp, ["job", "percentage"], "left").select(
        *SETTING, "n_runs", "mean_runtime", F.try_divide(F.col("_b"), F.col("mean_runtime")).alias("ratio"),
        F.col("cores").cast("double").alias("ideal"))
    base_sz = sz.groupBy("job", "cores").agg(F.min(F.struct("percentage", "mean_runtime")).alias("_b"))
    sz_out = sz.join(base_sz, ["job", "cores"], "left").select(
        *SETTING, "n_runs", "mean_runtime",
        F.try_divide(F.col("mean_runtime"), F.col("_b.mean_runtime")).alias("ratio"),
        F.try_divide(F.col("percentage"), F.col("_b.percentage")).alias("ideal"))
    base_sc = sc.groupBy("job").agg(F.min(F.struct("cores", "percentage", "mean_runtime")).alias("_b"))
    sc_out = sc.join(base_sc, "job", "left").select(
        *SETTING, "n_runs", "mean_runtime",
        F.try_divide(F.col("_b.mean_runtime"), F.col("mean_runtime")).alias("ratio"),
        F.lit(1.0).alias("ideal"))
    other = means.where(~F.col("series").isin("speedup", "sizeup", "scaleup")).select(
        *SETTING, "n_runs", "mean_runtime", F.lit(None).cast("double").alias("ratio"),
        F.lit(None).cast("double").alias("ideal"))
    return sp_out.unionByName(sz_out).unionByName(sc_out).unionByName(other)
