"""Conversions and arithmetic for lengths and monetary amounts.

Lengths are summed and compared as integer millimetres, so ties are exact and sums are order-independent. They are
converted to metres only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, try_divide, when

MONEY_TYPE = "decimal(31,2)"

# Path lengths are exact below this many millimetres and saturate at this value.
OVERFLOW_LENGTH_MM = 2**61

# Keeps the fitness of a zero-length route finite.
FITNESS_EPSILON_M = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above every number."""
    return F.abs(value) < float("inf")


def millimetres(length_m: Column | str) -> Column:
    """Convert metres to integer millimetres, rounding half up."""
    return floor(as_column(length_m) * 1000 + 0.5)


def checked_length_mm(path_length_mm: Column | str) -> Column:
    """Return a path length, failing the job on overflow. An oversized edge only fails if a result path uses it."""
    length = as_column(path_length_mm)
    return when(
        length >= OVERFLOW_LENGTH_MM,
        raise_error("a drive is too long to be measured exactly"),
    ).otherwise(length)


def metres(length_mm: Column | str) -> Column:
    return as_column(length_mm) / 1000.0


def rounded_metres(length_mm: Column | str, scale: int, precision: int = 18) -> Column:
    """Convert millimetres to decimal metres, rounding half up."""
    return (as_column(length_mm).cast("decimal(20,0)") / 1000).cast(
        f"decimal({precision},{scale})"
    )


def rounded_kilometres(length_mm: Column | str) -> Column:
    """Convert millimetres to decimal kilometres, rounding half up to the nearest metre."""
    return (as_column(length_mm).cast("decimal(20,0)") / 1_000_000).cast(
        "decimal(18,3)"
    )


def fitness(length_mm: Column | str) -> Column:
    """Return the reciprocal of a route's length in metres, so shorter routes score higher."""
    return 1.0 / (metres(length_mm) + FITNESS_EPSILON_M)


def percent(part: Column, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part.cast("double"), as_column(total).cast("double")) * 100


def money_sum(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TYPE)
