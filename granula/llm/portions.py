"""Small portions of Arrow batches, so that a task's memory doesn't follow the batch size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 256


def portions(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
