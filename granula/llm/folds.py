"""Folds of a table by document id, for held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(id_col: str | Column, folds: int) -> Column:
    """``crc32`` of the id as text, modulo ``folds``; a null id counts as empty text."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def sampled(id_col: str | Column, rows: int, most: int) -> Column:
    """Condition that keeps about ``most`` of ``rows`` rows, the same ones each time."""
    share = min(1.0, most / max(rows, 1))
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.abs(F.xxhash64(column) % 1_000_000) < int(share * 1_000_000)
