"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this width distances are written out term by term, which code
#: generation turns into straight-line arithmetic; wider vectors use
#: ``aggregate(zip_with(...))`` so the expression tree stays small.
UNROLL_MAX_DIM = 32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_elements(df: DataFrame, vec_col: str) -> Column:
    """A column of dense or sparse ML vectors as ``array<double>``; an array column as it is."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT

    return vector_to_array(vec_col) if isinstance(df.schema[vec_col].dataType, VectorUDT) else F.col(vec_col)


def squared_distance_sql(a: str, b: str, dim: int) -> str:
    """SQL text of the sum of squared differences of array columns ``a`` and ``b``.

    Parsed once by Spark, which is much cheaper to build than the same tree of
    Column calls; terms are added from the first coordinate to the last.
    """
    if dim > UNROLL_MAX_DIM:
        return (f"aggregate(slice(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 1, {dim}), "
                f"0D, (acc, x) -> acc + x)")
    terms = [f"(({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}]))" for i in range(dim)]
    return " + ".join(terms) if terms else "0D"


def euclidean_distance_sql(a: str, b: str, dim: int) -> str:
    """SQL text of the Euclidean distance of array columns ``a`` and ``b``."""
    return f"sqrt({squared_distance_sql(a, b, dim)})"


def squared_distance(a: str | Column, b: str | Column, dim: int | None = None) -> Column:
    """Sum of squared coordinate differences over the first ``dim`` coordinates.

    The terms are added from the first coordinate to the last, in double.
    """
    if isinstance(a, str) and isinstance(b, str) and dim is not None:
        return F.expr(squared_distance_sql(a, b, dim))
    a, b = _col(a), _col(b)
    if dim is not None and dim <= UNROLL_MAX_DIM:
        total = None
        for i in range(dim):
            d = a[i] - b[i]
            total = d * d if total is None else total + d * d
        return total if total is not None else F.lit(0.0)
    pairs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    if dim is not None:
        pairs = F.slice(pairs, 1, dim)
    return F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(a: str | Column, b: str | Column, dim: int | None = None) -> Column:
    """Euclidean distance: the square root of :func:`squared_distance`."""
    return F.sqrt(squared_distance(a, b, dim))


def pivot_distance(c: str, pivot: Sequence[float]) -> Column:
    """Distance from each vector to one constant vector, inlined as literals."""
    terms = [f"(({c}[{i}] - ({float(x)!r}D)) * ({c}[{i}] - ({float(x)!r}D)))" for i, x in enumerate(pivot)]
    return F.expr("sqrt(" + (" + ".join(terms) if terms else "0D") + ")")


def pair_combinations(c: str | Column) -> Column:
    """Every unordered pair of elements of an array, as ``array<struct<a, b>>``.

    Pairs follow the array order: element i pairs with every element after it.
    """
    arr = _col(c)
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
