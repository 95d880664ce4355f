"""An append-only run log with exactly-once batches.

Each batch is written to its own folder and then recorded in a commit table.
Readers see only committed batches, so a batch is either wholly in the log or
not at all. A restarted writer skips committed batches and rewrites only the
folder of a batch that was interrupted before its commit; committed lines are
never rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.LongType(), False),
                               T.StructField("n_rows", T.LongType(), False)])


class RunLog:
    """A run log folder: ``data/batch=<n>`` parquet folders plus a ``_commits`` table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def committed(self) -> set[int]:
        """Numbers of the committed batches."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/_commits").collect()
        except AnalysisException:
            return set()
        return {int(r["batch"]) for r in rows}

    def append(self, batch: int, df: DataFrame) -> bool:
        """Append batch ``batch`` unless it is already committed; True if written now."""
        if batch in self.committed():
            return False
        folder = f"{self.path}/data/batch={batch}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite").parquet(folder)
        n = self.spark.read.parquet(folder).count()
        self.spark.createDataFrame([(batch, n)], _COMMIT_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.path}/_commits")
        return True

    def append_numbered(self, rows: DataFrame, batch_col: str = "batch") -> None:
        """Append many batches at once: each row to the one that ``batch_col`` numbers.

        Batches already committed are skipped; the others are committed together after all of their rows are written. The time
        hardly depends on the number of batches. Rows of a batch should lie together, as each partition writes a file for every batch it holds.
        """
        done = self.spark.createDataFrame([(b,) for b in sorted(self.committed())], "_done long")
        number = F.col(batch_col).cast("long")
        new = rows.join(F.broadcast(done), number == F.col("_done"), "left_anti")
        new.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], number.alias("batch")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.path}/data")
        numbers = new.select(number.alias("batch")).distinct()
        written = self.spark.read.schema(f"{self.schema.fields[0].name} {self.schema.fields[0].dataType.simpleString()}, batch long").parquet(
            f"{self.path}/data").groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows"))
        written.join(numbers, "batch", "left_semi").repartition(1).write.mode("append").parquet(f"{self.path}/_commits")

    def read(self) -> DataFrame:
        """The committed lines with the ``batch`` number they arrived in."""
        done = sorted(self.committed())
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        if not done:
            return self.spark.createDataFrame([], self.schema).withColumn("batch", F.lit(None).cast("long"))
        paths = [f"{self.path}/data/batch={b}" for b in done]
        data = self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths)
        return data.select(*cols, F.col("batch").cast("long"))
