"""Detect the few rows with unknown or duplicate ids without shuffling the full table.

A scan of the id columns finds the offending ids and materializes them. Spark then knows their size, so it uses a
broadcast join if they are few and a shuffle join otherwise. Id sets are stored as bitmaps in blocks of 64 ids, which
supports any integer id and never needs more rows than a plain list.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from routeledger.operators.rows import union_all
from routeledger.sources.scratch import materialize

ID_TYPES = ("tinyint", "smallint", "int", "bigint")


class IdSet(NamedTuple):
    """A bitmap-backed set of values of the column `name`. Never contains null."""

    name: str
    blocks: DataFrame

    def flag(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's id is in the set."""
        joined = rows.join(self.blocks, _block(self.name) == col("_block"), "left")
        is_member = (col("_bits").bitwiseAND(_bit_mask(self.name)) != 0).eqNullSafe(
            True
        )
        return joined.withColumn(flag_col, is_member).drop("_block", "_bits")

    def inside(self, rows: DataFrame) -> DataFrame:
        return self.flag(rows, "_is_inside").filter("_is_inside").drop("_is_inside")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those whose id is in the set or null, and the rest."""
        flagged = self.flag(rows, "_is_inside")
        is_member_or_null = col("_is_inside") | col(self.name).isNull()
        return flagged.filter(is_member_or_null).drop("_is_inside"), flagged.filter(
            ~is_member_or_null
        ).drop("_is_inside")


def unknown_ids(rows: DataFrame, parents: Mapping[str, DataFrame]) -> dict[str, IdSet]:
    """For each foreign key in `parents`, return the ids in `rows` missing from the parent's column of that name."""
    if not parents:
        return {}

    def build_entry(name: str, child_bits: Column, parent_bits: Column) -> Column:
        return struct(
            lit(name).alias("name"),
            _block(name),
            child_bits.alias("wanted"),
            parent_bits.alias("known"),
        )

    empty_mask = lit(0).cast("long")
    entries = [
        rows.select(
            inline(
                array(
                    *(
                        build_entry(name, _bit_mask(name), empty_mask)
                        for name in parents
                    )
                )
            )
        )
    ]
    entries += [
        parent.select(inline(array(build_entry(name, empty_mask, _bit_mask(name)))))
        for name, parent in parents.items()
    ]
    missing_bits = (
        bit_or("wanted").bitwiseAND(bitwise_not(bit_or("known"))).alias("_bits")
    )
    blocks = materialize(
        union_all(entries)
        .groupBy("name", "_block")
        .agg(missing_bits)
        .filter("_bits != 0")
    )
    return {
        name: IdSet(name, blocks.filter(col("name") == name).drop("name"))
        for name in parents
    }


def split_by_parent(
    rows: DataFrame, parent: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (unmatched, matched) by looking up the key column `name` in `parent`."""
    return unknown_ids(rows, {name: parent})[name].split(rows)


def find_suspect_ids(rows: DataFrame, name: str, is_suspect: Column) -> IdSet:
    """Return the ids that are duplicated or have a row matching `is_suspect`.

    If an id occurs more than twice, all other ids present in its block are included too.
    """
    mask = _bit_mask(name)
    present_bits = bit_or(mask)
    suspect_bits = bit_or(when(is_suspect, mask).otherwise(0))
    even_count_bits = present_bits.bitwiseXOR(bit_xor(mask))
    # Distinct ids plus ids with an even count add up to the row count only if no id occurs more than twice.
    duplicate_bits = when(
        count("*") == bit_count(present_bits) + bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(present_bits)
    blocks = rows.groupBy(_block(name)).agg(
        duplicate_bits.bitwiseOR(suspect_bits).alias("_bits")
    )
    return IdSet(name, materialize(blocks.filter("_bits != 0")))


def without_repeats(rows: DataFrame, name: str) -> DataFrame:
    """Drop exact duplicate rows, shuffling only those whose id `name` is null or possibly duplicated."""
    possible_duplicates, unique_rows = find_suspect_ids(rows, name, lit(False)).split(
        rows
    )
    return unique_rows.unionByName(possible_duplicates.distinct())


def _block(name: str) -> Column:
    return shiftright(col(name).cast("long"), 6).alias("_block")


def _bit_mask(name: str) -> Column:
    return expr(f"shiftleft(1L, int({name} & 63))")
