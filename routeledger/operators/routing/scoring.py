"""Validate and score candidate visit orders.

A candidate is valid if its `visits` are a permutation of its route's vias. Its length is the sum of the legs from the
start through the visits to the end; there is no return leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    element_at,
    inline,
    lit,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
)

from routeledger.functions.units import millimetres
from routeledger.operators.routing.distances import HAVERSINE, PAIR, leg_lengths
from routeledger.operators.routing.stops import tour_indices
from routeledger.operators.rows import join_aggregate

POPULATION_KEY = ["route_id", "generation"]
CANDIDATE_KEY = [*POPULATION_KEY, "cand_id"]


def validate_routes(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each candidate's validation `verdict` with counts of missing vias and extra visits."""
    joined = join_aggregate(
        candidates, routes.select("route_id", "vias"), "route_id", "left"
    )
    joined = joined.withColumn("visited", array_size(array_intersect("vias", "visits")))
    missing, extra = (
        array_size(col_name) - col("visited") for col_name in ("vias", "visits")
    )
    verdict = (
        when(col("vias").isNull(), "no_route")
        .when(col("visits").isNull(), "no_visits")
        .when((missing == 0) & (extra == 0), "valid")
        .otherwise("invalid")
    )
    counts = missing.alias("missing_count"), extra.alias("extra_count")
    return joined.select(*CANDIDATE_KEY, verdict.alias("verdict"), *counts).distinct()


def valid_candidates(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    """Return deduplicated valid candidates."""
    return (
        _join_valid_candidates(candidates, routes)
        .select(*candidates.columns)
        .distinct()
    )


def score_routes(
    candidates: DataFrame, routes: DataFrame, validate: bool = True
) -> DataFrame:
    """Return deduplicated valid candidates with their total distance in `dist_mm`.

    Pass `validate=False` if the candidates are already valid and distinct. Legs use great-circle distances unless the
    packed routes include a distance matrix.
    """
    valid = (
        _join_valid_candidates(candidates, routes)
        if validate
        else join_aggregate(candidates, routes, "route_id")
    )
    length = aggregate(
        leg_lengths(routes, col("places")),
        lit(0).cast("long"),
        lambda total, leg: total + leg,
    )
    scored = valid.withColumn("places", tour_indices()).select(
        *candidates.columns, length.alias("dist_mm")
    )
    return scored.distinct() if validate else scored


def score_on_distances(
    candidates: DataFrame, routes: DataFrame, distances: DataFrame
) -> DataFrame:
    """Compute each candidate's `dist_mm` and `fallback_legs` from a distance table (`PAIR`, `dist_m`, `source`).

    Candidates must be valid and distinct. Legs are joined to the table to avoid storing a route's matrix in one row.
    """
    stop_ids = col("stop_ids")
    visits = col("visits")
    from_ids = array_prepend(visits, stop_ids[0])
    to_ids = array_append(visits, element_at(stop_ids, -1))
    legs = inline(arrays_zip(from_ids.alias("from_id"), to_ids.alias("to_id")))
    joined = (
        join_aggregate(candidates, routes, "route_id")
        .select(*CANDIDATE_KEY, legs)
        .join(distances, PAIR, "left")
    )
    length = coalesce(
        millimetres("dist_m"), raise_error("the distances lack a leg of a candidate")
    )
    return joined.groupBy(*CANDIDATE_KEY).agg(
        F.sum(length).alias("dist_mm"),
        count_if(col("source") == HAVERSINE).cast("int").alias("fallback_legs"),
    )


def top_routes(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` shortest candidates per population, ranked in `place`, breaking ties by lowest `cand_id`."""
    rank_window = Window.partitionBy(*POPULATION_KEY).orderBy("dist_mm", "cand_id")
    return scored.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def summarize_logged_searches(scored: DataFrame) -> DataFrame:
    """Aggregate logged candidates into one search result per route.

    `visits`, `dist_mm`, `best_generation` and `cand_id` come from the shortest candidate (the earliest if tied).
    The first candidate serves as the random baseline (`random_visits`, `random_mm`).
    """
    searches = scored.groupBy("route_id").agg(
        F.min(struct("dist_mm", "generation", "cand_id", "visits")).alias("best"),
        F.min(struct("generation", "cand_id", "dist_mm", "visits")).alias("earliest"),
        count_distinct("generation").cast("int").alias("generations_run"),
    )
    return searches.select(
        "route_id",
        "best.visits",
        "best.dist_mm",
        col("best.generation").alias("best_generation"),
        "best.cand_id",
        "generations_run",
        col("earliest.visits").alias("random_visits"),
        col("earliest.dist_mm").alias("random_mm"),
    )


def _join_valid_candidates(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    return candidates.join(routes, "route_id").filter(
        sort_array("visits") == col("vias")
    )
