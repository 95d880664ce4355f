"""Column expressions shared by the operators; all of them run inside Spark's code generation."""

from granula.functions.text import extract_year, parse_double, strip_ws
from granula.functions.vectors import (
    euclidean_distance,
    pair_combinations,
    pivot_distance,
    squared_distance,
    vector_elements,
)

__all__ = [
    "euclidean_distance",
    "extract_year",
    "pair_combinations",
    "parse_double",
    "pivot_distance",
    "squared_distance",
    "strip_ws",
    "vector_elements",
]
