"""Jobs that validate, score and summarise the candidates logged by earlier searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeledger.functions.units import fitness, metres
from routeledger.operators.routing import distances, history, scoring, stops
from routeledger.operators.routing.scoring import CANDIDATE_KEY, POPULATION_KEY
from routeledger.plans.distances import read_streets
from routeledger.search_params import DEFAULT_SEARCH
from routeledger.sources.feeds import read_feed, read_feed_repartitioned
from routeledger.sources.tables import Output

__all__ = [
    "validate_routes",
    "score_routes",
    "score_routes_by_road",
    "generation_stats",
    "population_stats",
    "top_routes",
    "best_routes",
    "best_generation",
    "convergence",
    "convergence_series",
    "last_generations",
    "approx_search_diversity",
]


def read_routes(
    spark: SparkSession, data_dir: str, with_names: bool = False
) -> DataFrame:
    return stops.pack_routes(read_feed(spark, data_dir, "route_stops"), with_names)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_repartitioned(spark, data_dir, "route_candidates", *CANDIDATE_KEY)


def read_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid logged candidates with their great-circle distances."""
    return scoring.score_routes(read_log(spark, data_dir), read_routes(spark, data_dir))


def validate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged candidate visits every via stop of its route exactly once."""
    return scoring.validate_routes(
        read_log(spark, data_dir), read_routes(spark, data_dir)
    )


def score_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance and fitness of every valid logged candidate."""
    return _with_fitness(read_scored_log(spark, data_dir))


def score_routes_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid logged candidate's road distance, fitness and number of great-circle fallback legs."""
    streets = read_streets(spark, data_dir)
    valid = scoring.valid_candidates(read_log(spark, data_dir), streets.routes)
    scored = scoring.score_on_distances(
        valid, streets.routes, distances.road_matrix(streets)
    )
    return _with_fitness(scored, "fallback_legs")


def generation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best distance, mean distance and best fitness per generation of each logged search."""
    return history.convert_to_metres(_read_history(spark, data_dir))


def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged generation's size, distinct visit order count, distance statistics and best fitness."""
    distance_cols = (
        metres(f"{name}_mm").alias(f"{name}_m") for name in ("best", "worst", "mean")
    )
    return _read_history(spark, data_dir).select(
        *POPULATION_KEY,
        "candidate_count",
        "distinct_orders",
        *distance_cols,
        fitness("best_mm").alias("best_fitness"),
    )


def top_routes(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_SEARCH.elite
) -> DataFrame:
    """Return the `count` shortest candidates (the elite) of every logged generation."""
    elite = scoring.top_routes(read_scored_log(spark, data_dir), count)
    return elite.select(
        *POPULATION_KEY, "place", "cand_id", "visits", metres("dist_mm").alias("dist_m")
    )


def best_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's shortest logged candidate, taking the earliest on ties."""
    summaries = scoring.summarize_logged_searches(read_scored_log(spark, data_dir))
    return summaries.select(
        "route_id",
        "best_generation",
        "cand_id",
        "visits",
        metres("dist_mm").alias("dist_m"),
    )


def best_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first generation in which each logged search reached its minimum distance."""
    return history.best_generation(_read_history(spark, data_dir))


def convergence(
    spark: SparkSession, data_dir: str, patience: int = DEFAULT_SEARCH.patience
) -> DataFrame:
    """Compute each logged search's running best, generations without improvement and early stopping flag."""
    return history.convergence(_read_history(spark, data_dir), patience)


def convergence_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the series for each search's convergence chart: best, mean and overall best distance, and best fitness."""
    series = history.convergence_series(_read_history(spark, data_dir))
    return Output(spark, out_dir).publish(
        "convergence_series", series.orderBy(*POPULATION_KEY)
    )


def last_generations(
    spark: SparkSession, data_dir: str, count: int = history.LAST_GENERATIONS
) -> DataFrame:
    """Return statistics for the last `count` generations of each logged search."""
    return history.last_generations(_read_history(spark, data_dir), count)


def approx_search_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visit orders in each logged search, including invalid ones."""
    return history.search_diversity(read_feed(spark, data_dir, "route_candidates"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.generation_stats(read_scored_log(spark, data_dir))


def _with_fitness(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        *CANDIDATE_KEY,
        metres("dist_mm").alias("dist_m"),
        fitness("dist_mm").alias("fitness"),
        *extra_cols,
    )
