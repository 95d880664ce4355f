"""Matrices of sums over vector columns that merge across partitions.

Each partition adds up its vectors with NumPy and emits one matrix; the matrices are added in
a grouped aggregate. What reaches the driver is one matrix, whatever the number of rows or partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors multiplied at a time.
_ROWS = 8192


def vectors_of(column: pa.Array, dim: int) -> np.ndarray:
    """An Arrow list column of ``dim``-wide vectors without nulls as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, dim)


def centred_products(df: DataFrame, vec_col: str, centre: Sequence[float]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, and over all rows the sum of ``vector - centre`` and that of its outer product with itself.

    Vectors are arrays of ``len(centre)`` numbers without nulls. With a centre near the mean the
    products are free of cancellation. Without rows all sums are zero.
    """
    dim, centre = len(centre), np.asarray(centre, float)
    upper = np.triu_indices(dim + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                x = vectors_of(batch.column(0).slice(start, _ROWS), dim) - centre
                # With a one before each vector, the first row of the products has the count and the sums.
                x = np.column_stack([np.ones(len(x)), x])
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "value": total[upper]})

    sums = df.select(vec_col).mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((dim + 1, dim + 1))
    if len(sums):
        total[upper] = sums.sort_values("cell")["value"]
    return int(total[0, 0]), total[0, 1:], total[1:, 1:] + np.triu(total[1:, 1:], 1).T
