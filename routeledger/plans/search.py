"""Jobs that run the genetic route search, as single operators or end to end, and evaluate and refine its results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, size

from routeledger.functions.units import metres
from routeledger.operators.routing import (
    breeding,
    history,
    rebalancing,
    refinement,
    scoring,
    search,
)
from routeledger.operators.routing.scoring import CANDIDATE_KEY, POPULATION_KEY
from routeledger.plans.distances import read_junctions
from routeledger.plans.search_logs import read_log, read_routes, read_scored_log
from routeledger.search_params import DEFAULT_SEARCH, SearchParams
from routeledger.sources.feeds import fingerprint_feeds
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output

__all__ = [
    "sample_routes",
    "select_parents",
    "crossover_routes",
    "swap_stops",
    "reverse_segments",
    "mutate_routes",
    "next_generation",
    "optimize_routes",
    "resume_route_search",
    "tune_search_parameters",
    "optimality_gap",
    "improve_routes_by_reversal",
    "rebalance_stops_between_routes",
]


def sample_routes(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Sample each route's initial population as uniformly random permutations of its via stops."""
    population = breeding.sample_routes(read_routes(spark, data_dir), params)
    return population.select(
        "route_id", "cand_id", size("visits").alias("via_count"), "visits"
    )


def select_parents(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Select parents from every logged population using tournament selection."""
    tournaments = breeding.select_parents(
        materialize(read_scored_log(spark, data_dir).drop("visits")), params
    )
    entrant_count = size("entrants").alias("entrant_count")
    dist_m = metres("dist_mm").alias("dist_m")
    return tournaments.select(
        *POPULATION_KEY, "slot", entrant_count, "entrants", "winner_id", dist_m
    )


def crossover_routes(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Apply order crossover to each pair of adjacent logged candidates to produce two children."""
    pairs = breeding.crossover_routes(
        breeding.pair_adjacent_candidates(_read_valid_log(spark, data_dir)), params
    )
    return pairs.select(
        *POPULATION_KEY, "parent_a", "parent_b", "cut_i", "cut_j", "child_a", "child_b"
    )


def swap_stops(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Apply only the swap mutation to every valid logged candidate."""
    return breeding.swap_stops(_read_valid_log(spark, data_dir), params)


def reverse_segments(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Apply only the reversal mutation to every valid logged candidate."""
    return breeding.reverse_segments(_read_valid_log(spark, data_dir), params)


def mutate_routes(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Apply swap and then reversal mutation to every valid logged candidate, each with its own probability."""
    mutated = breeding.mutate_routes(
        _read_valid_log(spark, data_dir).withColumn("via_count", size("visits")), params
    )
    return mutated.select(
        *CANDIDATE_KEY,
        "via_count",
        "swap_i",
        "swap_j",
        "reverse_i",
        "reverse_j",
        "visits",
    )


def next_generation(
    spark: SparkSession, data_dir: str, params: SearchParams = DEFAULT_SEARCH
) -> DataFrame:
    """Advance every logged population one generation, keeping its elite and replacing the rest with offspring."""
    evolved = breeding.next_generation(
        materialize(read_scored_log(spark, data_dir)),
        read_routes(spark, data_dir),
        params,
    )
    return evolved.withColumn("dist_m", metres("dist_mm")).drop("dist_mm")


def optimize_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: SearchParams = DEFAULT_SEARCH,
) -> DataFrame:
    """Optimize each route's visit order for great-circle distance, and write `solutions` and `history`."""
    result = search.optimize_routes(read_routes(spark, data_dir), [params])
    solutions = result.solutions.select(
        "route_id", size("visits").alias("via_count"), *_solution_columns()
    )
    tables = {
        "solutions": solutions,
        "history": history.convert_to_metres(result.history),
    }
    return Output(spark, out_dir).publish_all(tables)["solutions"]


def resume_route_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: SearchParams = DEFAULT_SEARCH,
    save_every: int = search.CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Resume the logged searches from their latest populations and run them to completion.

    State is checkpointed under `search_state`. A rerun with the same `out_dir` resumes from the latest checkpoint.
    """
    out = Output(spark, out_dir)
    fingerprint = fingerprint_feeds(
        spark,
        data_dir,
        "route_stops",
        "route_candidates",
        settings=(params, save_every),
    )

    def save_checkpoint(name: str, df: DataFrame) -> DataFrame:
        return out.publish(f"search_state/{name}", df, fingerprint)

    scored = save_checkpoint("scored_log", read_scored_log(spark, data_dir))
    solutions = search.resume_searches(
        scored, read_routes(spark, data_dir), params, save_every, save_checkpoint
    ).solutions
    result_cols = (
        metres("saved_mm").alias("saved_best_m"),
        "visits",
        metres("dist_mm").alias("best_m"),
    )
    resumed = solutions.select(
        "route_id", "resumed_from", *result_cols, "best_generation", "last_generation"
    )
    return out.publish("resumed_solutions", resumed, fingerprint)


def tune_search_parameters(
    spark: SparkSession,
    data_dir: str,
    populations: Sequence[int] = (50, 100),
    swap_pcts: Sequence[int] = (5, 20),
    params: SearchParams = DEFAULT_SEARCH,
) -> DataFrame:
    """Run a grid search over population size and swap probability, and rank the combinations per route."""
    grid = [
        (population, swap_pct) for population in populations for swap_pct in swap_pcts
    ]
    trials = [
        replace(params, population=population, swap=swap_pct / 100)
        for population, swap_pct in grid
    ]
    solutions = search.optimize_routes(read_routes(spark, data_dir), trials).solutions
    population, swap_pct = (
        lit(list(values))[col("trial")] for values in zip(*grid, strict=True)
    )
    rank = row_number().over(
        Window.partitionBy("route_id").orderBy("dist_mm", "population", "swap_pct")
    )
    labelled = solutions.withColumns({"population": population, "swap_pct": swap_pct})
    return labelled.select(
        "route_id", "population", "swap_pct", *_solution_columns(), rank.alias("place")
    )


def optimality_gap(
    spark: SparkSession, data_dir: str, exact_vias: int = refinement.MAX_EXACT_VIAS
) -> DataFrame:
    """Compare each route's best logged candidate to a random baseline, a lower bound and, if small, the optimum."""
    best = scoring.summarize_logged_searches(read_scored_log(spark, data_dir))
    return refinement.optimality_gap(read_routes(spark, data_dir), best, exact_vias)


def improve_routes_by_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each route's best logged candidate with 2-opt until no segment reversal shortens it."""
    best = scoring.summarize_logged_searches(read_scored_log(spark, data_dir))
    refined = refinement.improve_with_two_opt(read_routes(spark, data_dir), best)
    return refined.select(
        "route_id",
        metres("start_mm").alias("start_m"),
        "visits",
        metres("dist_mm").alias("dist_m"),
    )


def rebalance_stops_between_routes(
    spark: SparkSession,
    data_dir: str,
    squad_stops: int = rebalancing.SQUAD_STOPS,
    tolerance: float = rebalancing.LOAD_TOLERANCE,
) -> DataFrame:
    """Reassign and reorder collection points across neighbouring routes to cut distance while balancing load."""
    junctions = read_junctions(spark, data_dir)
    return rebalancing.rebalance_routes(
        read_routes(spark, data_dir), junctions, squad_stops, tolerance
    )


def _read_valid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.valid_candidates(
        read_log(spark, data_dir), read_routes(spark, data_dir)
    )


def _solution_columns() -> list[Column | str]:
    return [
        "visits",
        metres("dist_mm").alias("best_m"),
        "best_generation",
        col("last_generation").alias("generations_run"),
    ]
