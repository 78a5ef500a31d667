"""Row numbers and running sums that avoid shuffling a whole table or group to a single task.

Rows are range-partitioned by sort order. Each partition is aggregated independently and only the totals are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from routeledger.sources.scratch import materialize

SPAN = "_span"

# `monotonically_increasing_id` stores the partition id in its upper bits and the row index in this many lower bits.
_ROW_BITS = 33


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Split the rows into range partitions of similar size by `order_by` and add the partition id as `SPAN`.

    Range boundaries are sampled, so the result is materialized to keep them stable across task retries.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(SPAN, spark_partition_id()))


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add each value's inclusive running sum within its group as `<name>`, and the group total as `<name>_total`.

    `df` must have a `SPAN` column that is non-decreasing along `order_by` within each group. The values and
    `group_cols` must not be null.
    """
    partition_key = [*group_cols, SPAN]
    group_window = Window.partitionBy(*group_cols)
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_totals = df.groupBy(*partition_key).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = partition_totals.select(
        *partition_key,
        *(
            (F.sum(name).over(group_window.orderBy(SPAN)) - col(name)).alias(
                f"_before_{name}"
            )
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    local_sums = df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    result = local_sums.join(offsets, partition_key).withColumns(
        {name: col(name) + col(f"_before_{name}") for name in values}
    )
    return result.drop(SPAN, *(f"_before_{name}" for name in values))


def assign_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add consecutive ids starting at `after` + 1, ordered by `order_by`, which must uniquely identify each row."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_mark", monotonically_increasing_id()))
    indexed = indexed.withColumn(SPAN, shiftright("_mark", _ROW_BITS))
    # One row per partition, so the window and the broadcast stay small regardless of table size.
    partition_stats = indexed.groupBy(SPAN).agg(
        count("*").alias("_size"), F.max("_mark").alias("_last_mark")
    )
    last_id = F.sum("_size").over(Window.orderBy(SPAN)) + after
    partition_ends = partition_stats.select(
        SPAN, "_last_mark", last_id.alias("_last_id")
    )
    new_id = col("_last_id") - (col("_last_mark") - col("_mark"))
    return indexed.join(broadcast(partition_ends), SPAN).select(
        *df.columns, new_id.alias(id_col)
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the highest existing id, or 0 if there is none, as the offset for new ids."""
    return df.agg(coalesce(F.max(id_col), lit(0))).first()[0]
