"""Test that physical plans use operators that scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from routeledger.jobs import JOBS
from routeledger.operators.graphs import linking
from routeledger.operators.rows import join_aggregate
from routeledger.sources.scratch import materialize

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf(NO_BROADCAST_CONF)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "haversine_matrix",
        "clip_network",
        "network_distances",
        "snap_to_network",
        "overlapping_stops",
        "score_routes_by_road",
        "crossover_routes",
        "convergence",
        "check_unique",
        "check_foreign_keys",
        "missed_savings",
        "approx_similar_vendors",
        "approx_active_assortment",
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, small_data, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_data))
    assert not re.search(
        "CartesianProduct|Broadcast|SinglePartition|BatchEvalPython", plan
    )


def test_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(JOBS["active_vendors"](spark, small_data))
    assert (
        "EqualTo(is_active,true)" in plan
        and "EqualTo(is_primary,true)" in plan
        and "website" not in plan
    )
    plan = plan_of(JOBS["check_shelf_life"](spark, small_data))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<receipt_line_id:bigint,expires_on:date,made_on:date>"
    ]
    assert "LessThanOrEqual(expires_on,2026-07-01)" in plan


def test_top_routes_applies_group_limit_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(JOBS["top_routes"](spark, small_data))
    )


def test_join_aggregate_splits_skewed_partition(spark, plan_of, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 9, 0, id) AS key"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.max(col("id") + col("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_vendor_name_blocking_keys_are_not_broadcast(
    spark, small_data, capsys, monkeypatch
):
    plans = []

    def explain_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(linking, "materialize", explain_and_materialize)
    JOBS["duplicate_vendors"](spark, small_data)
    assert "overlay" in plans[0] and "Broadcast" not in plans[0]
