"""Streaming summaries of the run log: mean runtimes and speed-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granula.operators import scaling as sc
from granula.plans.runs import RUN_SCHEMA
from granula.streaming.start import start_stream


def read_run_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def running_means(stream: DataFrame) -> DataFrame:
    """Streaming n_runs, n_failed and mean runtime per job, series and setting.

    Repeated lines are dropped by run_id however far apart they arrive: the
    seen ids stay in the state store (no watermark, so late lines are never
    dropped either; use the RocksDB state store for large logs).
    """
    runs = stream.dropDuplicates(["run_id"])
    return runs.groupBy(*sc.SETTING).agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.sum(F.when(F.col("runtime").isNull(), 1).otherwise(0)).cast("long").alias("n_failed"),
        F.avg("runtime").alias("mean_runtime"))


def start_mean_runtime(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                       files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the mean runtime table current; each micro-batch replaces it whole."""
    means = running_means(read_run_stream(spark, source_dir, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    return start_stream(spark, means.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def start_speed_up(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                   files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep each job's speed-up table current.

    The state holds the running means; every micro-batch recomputes the
    ratios from the complete means, so a new one-core run updates every ratio
    that depends on it.
    """
    means = running_means(read_run_stream(spark, source_dir, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The table reads the means twice; kept, they are taken from the state once.
        batch.persist()
        speed = sc.speed_up(batch.where(F.col("series") == "speedup").select(
            "job", "cores", "percentage", "mean_runtime"))
        speed.write.mode("overwrite").parquet(result_dir)
        batch.unpersist()

    return start_stream(spark, means.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def growth_tables(means: DataFrame) -> DataFrame:
    """Scale-up and size-up of every job in one table, from the mean runtimes of all series."""
    def of(series: str) -> DataFrame:
        return means.where(F.col("series") == series).select("job", "cores", "percentage", "mean_runtime")

    def named(table: DataFrame, series: str, ratio: str) -> DataFrame:
        return table.select("job", F.lit(series).alias("series"), "cores", "percentage", "mean_runtime",
                            F.col(ratio).alias("ratio"), "ideal")

    return named(sc.scale_up(of("scaleup")), "scaleup", "scale_up").unionByName(
        named(sc.size_up(of("sizeup")), "sizeup", "size_up"))


def start_scale_up(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                   files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Keep each job's scale-up and size-up table current; a new baseline run updates every ratio on it."""
    means = running_means(read_run_stream(spark, source_dir, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several parts of the table read the means; kept, they are taken from the state once.
        batch.persist()
        growth_tables(batch).write.mode("overwrite").parquet(result_dir)
        batch.unpersist()

    return start_stream(spark, means.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)
