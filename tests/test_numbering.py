from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from routeledger.operators.numbering import (
    SPAN,
    assign_ids,
    assign_range_partitions,
    running_sums,
)
from routeledger.operators.rows import find_oversized_groups
from tests.support import assert_rows_equal


def test_ids_have_no_gaps_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual_df = assign_ids(
        spark.range(1000).repartition(5), "new_id", [desc("id")], after=2**40
    )
    assert_rows_equal(
        actual_df, [(value, 2**40 + 1000 - value) for value in range(1000)]
    )


def test_running_sums_with_skewed_group_split_across_partitions(spark):
    groups = {"large": range(900), "small": range(5), "tiny": range(1)}
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    partitioned_df = assign_range_partitions(df, ["name", "value"], 6)
    assert (
        max(row["count"] for row in partitioned_df.groupBy(SPAN).count().collect())
        < 300
    )
    assert_rows_equal(
        running_sums(partitioned_df, ["name"], ["value"], so_far=col("value")),
        [
            (name, value, running_sum, sum(values))
            for name, values in groups.items()
            for value, running_sum in zip(values, accumulate(values), strict=True)
        ],
    )


@pytest.mark.parametrize("most_listed", [1, 1000])
def test_find_oversized_groups(spark, most_listed):
    df = spark.createDataFrame(
        [(key,) for key in [1, 1, 1, 2, 2, 3, 3, 3, 3]], "key int"
    )
    oversized_groups = find_oversized_groups(df, "key", 2, most_listed)
    assert oversized_groups.row_count == oversized_groups.inside(df).count() == 7
    assert_rows_equal(oversized_groups.outside(df), [(2,), (2,)])
    assert find_oversized_groups(df, "key", 4, most_listed) is None
