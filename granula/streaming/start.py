"""How the streams start."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from granula.session import settings


def start_stream(spark, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start ``writer``, with the state of a new stream kept in no more parts than there are cores.

    Every micro-batch reads and writes each part, full or empty, so with the partitions of a large shuffle
    small batches would take as long as large ones. A stream that goes on keeps the parts it has.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    with settings(spark, {"spark.sql.shuffle.partitions": max(parts, 1)}):
        return writer.start()
