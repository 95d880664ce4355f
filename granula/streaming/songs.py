"""Streaming song ingest and running genre counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granula.plans.songs import CLEAN_COLUMNS, GENRES, MEASURES, SONG_SCHEMA, _catalog_counts
from granula.functions.text import parse_double
from granula.streaming.start import start_stream


def read_song_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw song files landing in ``source_dir`` as a stream, all text."""
    reader = spark.readStream.schema(SONG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _with_ids(rows: DataFrame, first: int) -> tuple[DataFrame, int]:
    """``rows`` with consecutive ids from ``first`` on, and the next free id.

    Each partition's ids start after those of the partitions before it. Only the number of
    rows in each partition reaches the driver.
    """
    part_bits = 33  # monotonically_increasing_id holds the row in the lower 33 bits
    sizes = sorted(rows.groupBy(F.spark_partition_id().alias("p")).count().collect())
    starts = []
    for part, count in sizes:
        starts.append((part, first))
        first += count
    numbered = rows.withColumn("_place", F.monotonically_increasing_id())
    table = F.broadcast(rows.sparkSession.createDataFrame(starts, "_p long, _start long"))
    row = F.col("_place").bitwiseAND(F.lit((1 << part_bits) - 1))
    return (numbered.join(table, F.shiftright("_place", part_bits) == F.col("_p"))
            .withColumn("id", F.col("_start") + row).drop("_place", "_p", "_start")), first


def start_song_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                      files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Clean each arriving chunk as the batch ingest does and append it to the clean table.

    Each micro-batch writes its rows to ``table_dir/data/batch_id=<n>`` and its
    counts of read, kept and dropped rows to ``table_dir/chunks/batch_id=<n>``,
    replacing the folder if the batch is replayed after a restart, so every
    row lands exactly once. The counts carry the next free row id, from which the
    following micro-batch goes on.
    """
    listed = F.col("playlist_genre").isin(GENRES)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = session.read.parquet(f"{table_dir}/chunks/batch_id={batch_id - 1}").first()["next_id"] if batch_id else 0
        # Kept, so that ids are given out over the same partitions that were counted.
        batch = batch.persist()
        clean, next_id = _with_ids(batch.where(listed), first)
        clean.select("id", *[parse_double(c).alias(c) for c in MEASURES], "playlist_genre", "playlist_subgenre",
                     "track_album_release_date").write.mode("overwrite").parquet(f"{table_dir}/data/batch_id={batch_id}")
        counts = batch.agg(F.count(F.lit(1)).alias("n_read"), F.count_if(listed).alias("n_kept"))
        counts.select(F.lit(batch_id).cast("long").alias("batch"), "n_read", "n_kept",
                      (F.col("n_read") - F.col("n_kept")).alias("n_dropped"),
                      F.lit(next_id).cast("long").alias("next_id")).write.mode(
            "overwrite").parquet(f"{table_dir}/chunks/batch_id={batch_id}")
        batch.unpersist()

    stream = read_song_stream(spark, source_dir, files_per_batch)
    return start_stream(spark, stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean rows written so far by :func:`start_song_ingest`."""
    return spark.read.parquet(f"{table_dir}/data").select(*CLEAN_COLUMNS)


def start_genre_counts(spark: SparkSession, source_dir: str, catalog: DataFrame, result_dir: str,
                       checkpoint: str, files_per_batch: int | None = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Running clean-row counts per (genre, subgenre), catalog pairs with zero included.

    The counts live in the stream's state store; every micro-batch replaces
    the result table with the complete current counts, so a replayed batch
    cannot double count. The catalog is a small fixed table.
    """
    stream = read_song_stream(spark, source_dir, files_per_batch)
    counts = (stream.where(F.col("playlist_genre").isin(GENRES) & F.col("playlist_subgenre").isNotNull())
              .groupBy("playlist_genre", "playlist_subgenre").agg(F.count(F.lit(1)).alias("n_rows")))

    def write(batch: DataFrame, batch_id: int) -> None:
        _catalog_counts(batch, catalog).write.mode("overwrite").parquet(result_dir)

    return start_stream(spark, counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)
