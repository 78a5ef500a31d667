"""Expression helpers that use only Spark's built-in functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    explode,
    flatten,
    get,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    try_element_at,
)

_CHUNK_SIZE = 256


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Uses `explode` because the optimizer would inline a plain projection into every filter on one of the fields.
    """
    name = temp_column_name()
    df = df.select("*", explode(array(struct)).alias(name))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is referenced repeatedly or inside lambdas."""
    return get(transform(array(value), body), 0)


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative results of `combine` over an integer array, starting with the initial value 0.

    Appending copies the array, so results are accumulated in chunks.
    """

    def add_chunk(chunks: Column, start: Column) -> Column:
        chunk = aggregate(
            F.slice(numbers, start + 1, _CHUNK_SIZE),
            array(try_element_at(try_element_at(chunks, lit(-1)), lit(-1))),
            lambda acc, x: array_append(acc, combine(try_element_at(acc, lit(-1)), x)),
        )
        return array_append(chunks, F.slice(chunk, 2, _CHUNK_SIZE))

    starts = sequence(lit(0), size(numbers), lit(_CHUNK_SIZE))
    return flatten(
        aggregate(starts, array(array(lit(0))).cast("array<array<int>>"), add_chunk)
    )
