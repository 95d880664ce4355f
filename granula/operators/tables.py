"""Table operators: projection, casting, allow-list filters, row ids, de-duplication.

All of them are thin, declarative DataFrame plans, so Catalyst pushes filters
and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from granula.functions.text import parse_double
from granula.operators.state import materialize


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping``, renamed to its values, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove identifier and intermediate columns."""
    return df.drop(*cols)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric (``kind='numeric'``) or text (``'categorical'``) columns."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind == "categorical":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'categorical', got {kind!r}")
    return df.select(*keep)


def column_kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """``(column, position, kind)`` per column: numeric or categorical (text and the rest)."""
    return [(f.name, i + 1, "numeric" if isinstance(f.dataType, T.NumericType) else "categorical")
            for i, f in enumerate(df.schema.fields)]


def cast_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse many text columns to double in one projection; bad text becomes null.

    Column order is kept. See :func:`granula.functions.text.parse_double`.
    """
    wanted = set(cols)
    return df.select(*[parse_double(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def filter_allowed(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``values`` exactly; nulls are dropped."""
    return df.where(F.col(col).isin(list(values)))


def add_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique non-negative long id per row, first column; not consecutive.

    The id encodes the partition and the row's place in it, so it is stable
    only for a fixed partitioning of the input: materialise the result before
    several jobs read it.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column."""
    return df.na.fill(dict(values))


def distinct_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (null equal to null) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return a.unionByName(b)


def head(df: DataFrame, n: int, order_by: Sequence[str], position: str = "position") -> DataFrame:
    """The first ``n`` rows in the given order (ascending, nulls first), numbered from 1.

    The sort with limit runs as a top-k per partition; only ``n`` rows are numbered.
    """
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*cols).limit(n)
    w = Window.orderBy(*cols)
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def running_before(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], weight: str | dict[str, str],
                   out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows with the same ``keys`` that
    come earlier in ``order`` (one or more columns, ascending). Rows must be
    unique in ``keys + order``: pre-aggregate ties. Several sums at once are named
    as ``{out: weight}``.

    A distributed prefix sum: rows are range-partitioned on ``keys + order``,
    each partition sums its own rows, and per-partition totals (one small row
    per partition and key) supply the offsets. No window spans more than one
    range partition, so no single task holds a whole group.
    """
    order = [order] if isinstance(order, str) else list(order)
    sums = {out: weight} if isinstance(weight, str) else weight
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Written once: each range partitioning samples its own bounds, so totals and rows must share one.
    ranged = materialize(df.repartitionByRange(parts, *[F.col(c) for c in [*keys, *order]]).withColumn(
        "_p", F.spark_partition_id()), "ranged")
    earlier = lambda value, window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("_p", *keys).orderBy(*order)
    with_local = ranged.select("*", *[earlier(w, within).alias(f"_local_{o}") for o, w in sums.items()])
    # One row per range partition and key: a small table.
    totals = ranged.groupBy("_p", *keys).agg(*[F.sum(w).alias(o) for o, w in sums.items()])
    across = Window.partitionBy(*keys).orderBy("_p") if keys else Window.orderBy("_p")
    offsets = totals.select("_p", *keys, *[earlier(o, across).alias(f"_off_{o}") for o in sums])
    return (with_local.join(offsets, ["_p", *keys], "left")
            .select(*df.columns, *[(F.col(f"_local_{o}") + F.coalesce(f"_off_{o}", F.lit(0))).alias(o) for o in sums]))


#: A key counts as frequent if it has more than one in this many rows, so there are fewer frequent keys than this.
FREQUENT_SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, on: Sequence[str], times: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row for each key ``on`` and in ``times`` how many ``rows`` have it.

    The few frequent keys are broadcast, so their rows stay where they are; only the others are shuffled by key.
    Both inputs are read more than once: write them first. ``times`` is not returned.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    frequent = F.col(times) * FREQUENT_SHARE > total
    hot = F.broadcast(table.where(frequent).drop(times))
    others = rows.join(F.broadcast(hot.select(*on)), list(on), "left_anti")
    return rows.join(hot, list(on)).unionByName(others.join(table.where(~frequent).drop(times), list(on)))
