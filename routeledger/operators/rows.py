"""DataFrame helpers shared by most operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from routeledger.session import fixed_task_count
from routeledger.sources.scratch import materialize


def once(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from a feed and deduplicate the rows. The columns must include the feed's key.

    Rows with the same key are exact duplicates, so it is safe to project first and shuffle only the selected columns.
    """
    return feed.select(*columns).distinct()


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def prepare_skew_lookup(lookup: DataFrame, *key_cols: str) -> DataFrame:
    """Prepare a lookup already partitioned by its join key for a join whose other side may be skewed.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from the join's own shuffle.
    A pre-partitioned side would skip that shuffle, so wrap its key in a no-op that Spark treats as a new expression.
    """
    return lookup.withColumns({name: greatest(name, name) for name in key_cols})


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping key, allowing AQE to handle skewed keys in `df`."""
    key_cols = [key] if isinstance(key, str) else list(key)
    return df.join(prepare_skew_lookup(aggregated, *key_cols), key_cols, how)


class OversizedGroups(NamedTuple):
    """Groups that are too large for one task, with their total row count.

    There are usually few, in which case `listed` holds their keys so rows can be filtered without a join.
    """

    key: str
    groups: DataFrame
    listed: list[int] | None
    row_count: int

    def inside(self, df: DataFrame) -> DataFrame:
        if self.listed:
            return df.filter(col(self.key).isin(self.listed))
        return df.join(self.groups, self.key, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        if self.listed:
            return df.filter(~col(self.key).isin(self.listed))
        return df.join(self.groups, self.key, "left_anti")


def find_oversized_groups(
    df: DataFrame, key: str, max_rows: int, max_listed_keys: int = 1000
) -> OversizedGroups | None:
    """Return the groups with more than `max_rows` rows, or None. `key` must be non-null. Triggers a Spark job."""
    groups = df.groupBy(key).count().filter(col("count") > max_rows)
    sizes = dict(groups.orderBy(key).limit(max_listed_keys + 1).collect())
    if len(sizes) <= max_listed_keys:
        return (
            OversizedGroups(key, groups, list(sizes), sum(sizes.values()))
            if sizes
            else None
        )
    groups = materialize(groups)
    return OversizedGroups(key, groups, None, groups.agg(F.sum("count")).first()[0])


def repartition_fixed(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Repartition small but compute-intensive rows into a fixed number of partitions.

    AQE sizes partitions by bytes and would coalesce these rows onto a few cores; an explicit count prevents that.
    """
    return df.repartition(fixed_task_count(df.sparkSession), *key_cols)
