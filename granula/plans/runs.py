"""Jobs over the scalability run log (``run_timings``) and timed clustering runs.

The log holds ``run_id, job, series, cores, percentage, runtime, logged_at``;
``percentage`` is a data fraction in (0, 1]. Lines logged twice share a
run_id and count once; a null runtime marks a failed run.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granula.operators import dbscan as db
from granula.operators import scaling as sc
from granula.operators.evaluate import keyed_sample
from granula.operators.neighbors import JOIN_PARTITIONS_CONF
from granula.operators.state import materialize
from granula.session import settings
from granula.sources.csv import csv_scan_schema
from granula.sources.runlog import RunLog

TABLE = "run_timings"
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("job", T.StringType()),
    T.StructField("series", T.StringType()), T.StructField("cores", T.IntegerType()),
    T.StructField("percentage", T.DoubleType()), T.StructField("runtime", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])
#: Layout of the headerless per-series log files.
LOG_FILE_SCHEMA = "cores int, percentage double, runtime double"


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{TABLE}.parquet")


def _series_means(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    runs = read_runs(spark, data_dir).where(F.col("series") == series)
    return sc.mean_runtime(runs, ["job", "cores", "percentage"])


def run_mean_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures and mean, min and max runtime per job, series and setting."""
    return sc.mean_runtime(read_runs(spark, data_dir))


def run_speed_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed-up of each job's speedup series against one core."""
    return sc.speed_up(_series_means(spark, data_dir, "speedup"))


def run_size_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-up of each job's sizeup series against its smallest fraction."""
    return sc.size_up(_series_means(spark, data_dir, "sizeup"))


def run_scale_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale-up of each job's scaleup series against its smallest setting."""
    return sc.scale_up(_series_means(spark, data_dir, "scaleup"))


def scalability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed-up, size-up and scale-up tables of every job, with ideal values."""
    return sc.scalability_report(read_runs(spark, data_dir))


def run_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with its copies, numbered by time of logging."""
    return sc.ordered_runs(read_runs(spark, data_dir))


def read_run_logs(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Read headerless ``cores,percentage,runtime`` log files, one per series.

    ``files`` maps a series name to its file or folder. Empty runtime fields
    read as null.
    """
    parts = [csv_scan_schema(spark, path, LOG_FILE_SCHEMA).select(
        F.lit(series).alias("series"), "cores", "percentage", "runtime")
        for series, path in files.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_batches(log: RunLog, batches) -> int:
    """Append ``(batch number, DataFrame)`` pairs in order; committed batches are skipped.

    Returns the number of batches written by this call. Safe to call again
    after a stop: it resumes after the last committed batch.
    """
    written = 0
    for number, df in batches:
        if log.append(number, df):
            written += 1
    return written


def new_run_id() -> int:
    """A random positive 63-bit run id."""
    return uuid.uuid4().int >> 65


def timing_run(spark: SparkSession, points: DataFrame, *, cores: int, fraction: float, log: RunLog,
               job: str, series: str, eps: float = 2.0, min_pts: int = 20, seed: int = 123456,
               dim: int = 14, id_col: str = "point_id", vec_col: str = "value") -> DataFrame:
    """Time one clustering of a keyed ``fraction`` sample spread over ``cores`` partitions.

    The clock covers sampling and clustering through to a written result;
    loading and validation happen before it starts. Every join and shuffle has
    ``cores`` partitions, so no more tasks run at a time. One line is appended to
    ``log`` with a new run id; the result row is ``cores, percentage, runtime``.
    """
    if cores < 1:
        raise ValueError("cores must be a positive integer")
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    points = materialize(points, "timed_points")
    with settings(spark, {JOIN_PARTITIONS_CONF: cores, "spark.sql.shuffle.partitions": cores}):
        start = time.perf_counter()
        sample = keyed_sample(points, id_col, fraction, seed).repartition(cores)
        res = db.dbscan(sample, eps, min_pts, dim=dim, id_col=id_col, vec_col=vec_col)
        materialize(res.labels, "timed_labels")
        runtime = time.perf_counter() - start
    line = spark.createDataFrame(
        [(new_run_id(), job, series, int(cores), float(fraction), float(runtime), datetime.now())],
        RUN_SCHEMA)
    log.append(len(log.committed()) + int(time.time() * 1000), line)
    return spark.createDataFrame([(int(cores), float(fraction), float(runtime))], LOG_FILE_SCHEMA)


# --- reference SQL (DuckDB dialect) over the run_timings table -------------------------

#: Runs, failures and runtime statistics per job, series and setting.
MEAN_RUNTIME_SQL = """
WITH runs AS (SELECT DISTINCT run_id, job, series, cores, percentage, runtime FROM run_timings)
SELECT job, series, cores, percentage, count(*) AS n_runs,
       count(*) FILTER (WHERE runtime IS NULL) AS n_failed,
       avg(runtime) AS mean_runtime, min(runtime) AS min_runtime, max(runtime) AS max_runtime
FROM runs GROUP BY job, series, cores, percentage
"""

#: Speed-up against one core at the same fraction.
SPEED_UP_SQL = """
WITH runs AS (SELECT DISTINCT run_id, job, cores, percentage, runtime FROM run_timings WHERE series = 'speedup'),
m AS (SELECT job, cores, percentage, avg(runtime) AS t FROM runs GROUP BY job, cores, percentage)
SELECT m.job, m.cores, m.percentage, m.t AS mean_runtime, b.t / m.t AS speed_up,
       CAST(m.cores AS DOUBLE) AS ideal, b.t / m.t / m.cores AS efficiency
FROM m LEFT JOIN m AS b ON b.job = m.job AND b.percentage = m.percentage AND b.cores = 1
"""

#: Size-up against the smallest fraction with a mean on the same cores.
SIZE_UP_SQL = """
WITH runs AS (SELECT DISTINCT run_id, job, cores, percentage, runtime FROM run_timings WHERE series = 'sizeup'),
m AS (SELECT job, cores, percentage, avg(runtime) AS t FROM runs GROUP BY job, cores, percentage),
b AS (SELECT job, cores, arg_min(t, percentage) AS t0, min(percentage) AS f0 FROM m WHERE t IS NOT NULL GROUP BY job, cores)
SELECT m.job, m.cores, m.percentage, m.t AS mean_runtime, m.t / b.t0 AS size_up, m.percentage / b.f0 AS ideal
FROM m LEFT JOIN b ON b.job = m.job AND b.cores = m.cores
"""

#: Scale-up against the job's smallest setting with a mean.
SCALE_UP_SQL = """
WITH runs AS (SELECT DISTINCT run_id, job, cores, percentage, runtime FROM run_timings WHERE series = 'scaleup'),
m AS (SELECT job, cores, percentage, avg(runtime) AS t FROM runs GROUP BY job, cores, percentage),
b AS (SELECT job, arg_min(t, cores * 10.0 + percentage) AS t0 FROM m WHERE t IS NOT NULL GROUP BY job)
SELECT m.job, m.cores, m.percentage, m.t AS mean_runtime, b.t0 / m.t AS scale_up, 1.0 AS ideal
FROM m LEFT JOIN b ON b.job = m.job
"""

#: One row per run with its copies, numbered by time of logging.
RUN_LOG_DEDUPE_SQL = """
WITH runs AS (
  SELECT run_id, job, series, cores, percentage, runtime, logged_at, count(*) AS copies
  FROM run_timings GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY logged_at, run_id) AS seq FROM runs
"""
