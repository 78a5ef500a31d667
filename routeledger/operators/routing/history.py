"""Per-generation search history and convergence metrics.

A history has one row per route and generation, with the generation's minimum and mean distance as `best_mm` and
`mean_mm`. Window functions here run over these aggregated rows, never over the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from routeledger.functions.units import fitness, metres
from routeledger.operators.routing.scoring import CANDIDATE_KEY, POPULATION_KEY
from routeledger.operators.rows import once

# Progress is reported in the first generation and then at this interval.
PROGRESS_INTERVAL = 50

# Number of generations shown in the final report.
LAST_GENERATIONS = 10

_SKETCH_BITS = 14


def generation_stats(scored: DataFrame) -> DataFrame:
    """Aggregate scored candidates into a history, including each generation's size, diversity and maximum distance."""
    return scored.groupBy(*POPULATION_KEY).agg(
        F.count("*").alias("candidate_count"),
        count_distinct("visits").alias("distinct_orders"),
        F.min("dist_mm").alias("best_mm"),
        F.max("dist_mm").alias("worst_mm"),
        (F.sum("dist_mm") / F.count("*")).alias("mean_mm"),
    )


def convert_to_metres(history: DataFrame) -> DataFrame:
    """Convert a history's distances to metres and add `best_fitness` for reporting."""
    return history.select(
        *POPULATION_KEY,
        metres("best_mm").alias("best_m"),
        metres("mean_mm").alias("mean_m"),
        fitness("best_mm").alias("best_fitness"),
    )


def convergence(history: DataFrame, patience: int) -> DataFrame:
    """Compute each generation's running best, whether it strictly improved, and how long the search has stalled."""
    running_window = (
        Window.partitionBy("route_id")
        .orderBy("generation")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_best = F.min("best_mm").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    generation = col("generation")
    tracked = history.withColumn("earlier_mm", previous_best).withColumn(
        "improved", coalesce(col("best_mm") < col("earlier_mm"), lit(True))
    )
    tracked = tracked.withColumn(
        "stall",
        generation - F.max(when(col("improved"), generation)).over(running_window),
    )
    return tracked.select(
        *POPULATION_KEY,
        metres("best_mm").alias("best_m"),
        metres(least("best_mm", "earlier_mm")).alias("running_best_m"),
        "improved",
        "stall",
        (col("stall") >= patience).alias("should_stop"),
        ((generation == 1) | (generation % PROGRESS_INTERVAL == 0)).alias(
            "is_progress"
        ),
    )


def convergence_series(history: DataFrame) -> DataFrame:
    """Return the four series of the convergence chart in long format, as `metric` and `value`."""
    wide = convert_to_metres(history).withColumn(
        "overall_best_m", F.min("best_m").over(Window.partitionBy("route_id"))
    )
    return wide.unpivot(
        POPULATION_KEY,
        ["best_m", "mean_m", "overall_best_m", "best_fitness"],
        "metric",
        "value",
    )


def last_generations(history: DataFrame, count: int = LAST_GENERATIONS) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("route_id").orderBy(desc("generation"))
    )
    return convert_to_metres(
        history.withColumn("age", recency_rank).filter(col("age") <= count)
    )


def best_generation(history: DataFrame) -> DataFrame:
    """Return the first generation in which each search reached its minimum distance."""
    best = history.groupBy("route_id").agg(
        F.min(struct("best_mm", "generation")).alias("best")
    )
    return best.select(
        "route_id",
        col("best.generation").alias("best_generation"),
        metres("best.best_mm").alias("best_m"),
    )


def search_diversity(candidates: DataFrame) -> DataFrame:
    """Count each route's logged candidates and estimate their distinct visit orders, within about 1%.

    Only a hash of each visit order is shuffled. The array is cast to a string first because array hashing skips nulls.
    """
    logged = candidates.filter(col("visits").isNotNull())
    order_hashes = once(
        logged,
        *CANDIDATE_KEY,
        xxhash64(col("visits").cast("string")).alias("order_hash"),
    )
    return order_hashes.groupBy("route_id").agg(
        F.count("*").alias("candidate_count"),
        hll_sketch_estimate(hll_sketch_agg("order_hash", _SKETCH_BITS)).alias(
            "distinct_orders"
        ),
    )
