"""Strict text-to-number parsing.

Spark's own cast accepts forms a CSV profile should reject (Java suffixes such
as ``1d``, hexadecimal floats) and only trims spaces. These expressions accept
exactly a signed decimal or exponent number, or the words NaN, Inf and
Infinity, after removing surrounding white space; everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal or exponent number: '7', '-5.1', '5.', '.5', '1e-05'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special values, any case, optional sign.
NAN_PATTERN = r"^(?i)[+-]?nan$"
INF_PATTERN = r"^(?i)[+]?inf(inity)?$"
NEG_INF_PATTERN = r"^(?i)-inf(inity)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_double(c: str | Column) -> Column:
    """Text to double: numbers, NaN and ±Infinity; null for anything else.

    A magnitude beyond the double range becomes ±Infinity, as Java parsing
    gives it.
    """
    s = strip_ws(c)
    return (
        F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .when(s.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(s.rlike(INF_PATTERN), F.lit(float("inf")))
        .when(s.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor ±Infinity."""
    # NaN counts as larger than infinity. Naming the value once matters where it is itself a long expression.
    return F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))


def extract_year(c: str | Column) -> Column:
    """Release year: the first four characters of a date text as an int.

    Shorter texts are taken whole. After trimming white space the characters
    must form an integer with optional sign, else the year is null.
    """
    head = strip_ws(F.substring(_col(c), 1, 4))
    return F.when(head.rlike(INTEGER_PATTERN), head.try_cast("int"))
