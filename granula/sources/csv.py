"""CSV readers and writers.

Quotes are escaped by doubling them (``"Say ""Hi"", Bob"``), the RFC 4180
convention: Spark's default backslash escape would split such a field and
shift every later column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _reader(spark: SparkSession, sep: str, multi_line: bool):
    return (spark.read.option("sep", sep).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("multiLine", str(multi_line).lower()))


def text_schema(columns: Sequence[str]) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None, sep: str = ",",
             multi_line: bool = False) -> DataFrame:
    """Read a CSV with a header line, every column as text.

    With ``columns`` the schema is declared (and must match the header order);
    without, names come from the header. Empty fields read as null. Set
    ``multi_line`` only for files with line breaks inside quoted fields: it
    makes each file a single task.
    """
    reader = _reader(spark, sep, multi_line).option("header", "true")
    if columns is not None:
        reader = reader.schema(text_schema(columns))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",",
                      multi_line: bool = False) -> DataFrame:
    """Read a CSV with a header and infer column types from the values.

    Inference reads the data an extra time; prefer a declared schema for
    large inputs.
    """
    return (_reader(spark, sep, multi_line).option("header", "true").option("inferSchema", "true")
            .csv(path))


def csv_scan_schema(spark: SparkSession, path: str, schema: T.StructType | str,
                    sep: str = ",") -> DataFrame:
    """Read a headerless CSV with the given column names and types; empty fields are null."""
    return _reader(spark, sep, False).option("header", "false").schema(schema).csv(path)


def csv_write(df: DataFrame, path: str, header: bool = True, quote_all: bool = False,
              mode: str = "overwrite") -> None:
    """Write CSV with doubled-quote escaping; nulls become empty fields."""
    (df.write.mode(mode).option("header", str(header).lower()).option("quote", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"').option("quoteAll", str(quote_all).lower()).csv(path))


def csv_append(df: DataFrame, path: str) -> None:
    """Append headerless records to a CSV log folder; earlier files are never rewritten."""
    csv_write(df, path, header=False, mode="append")
