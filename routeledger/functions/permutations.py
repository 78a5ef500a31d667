"""Crossover and mutation operators for visit orders. Indices `i` < `j` are zero-based; null indices are a no-op."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, coalesce, concat, lit, transform, when


def order_crossover(keeper: Column, donor: Column, i: Column, j: Column) -> Column:
    """Apply order crossover (Davis, 1985).

    The child inherits the segment from `i` to `j` from `keeper`. Its other positions are filled with the remaining
    entries in `donor` order; both arrays are traversed starting after `j` and wrapping around.
    """
    size = F.size(keeper)
    start = coalesce(i, lit(0))
    stop = coalesce(j + 1, size)
    segment = F.slice(keeper, start + 1, stop - start)
    fill = array_except(F.slice(concat(donor, donor), stop + 1, size), segment)
    return concat(
        F.slice(fill, size - stop + 1, start), segment, F.slice(fill, 1, size - stop)
    )


def swap_entries(order: Column, i: Column, j: Column) -> Column:
    """Swap the entries at `i` and `j`."""
    return _reflect_positions(order, i, j, lambda index: (index == i) | (index == j))


def reverse_segment(order: Column, i: Column, j: Column) -> Column:
    """Reverse the entries from `i` to `j`, inclusive."""
    return _reflect_positions(order, i, j, lambda index: index.between(i, j))


def _reflect_positions(
    order: Column, i: Column, j: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Replace each entry whose index satisfies `predicate` with the entry at the mirrored index, `i + j - index`."""
    mirrored = transform(
        order,
        lambda x, index: when(predicate(index), order[i + j - index]).otherwise(x),
    )
    return when(i.isNull(), order).otherwise(mirrored)
