"""Reports on completed route searches.

Search results have one row per route with the best order (`visits`, `dist_mm`, `best_generation`), `generations_run`,
and a random baseline (`random_visits`, `random_mm`). A tour is a packed route with its array columns in visit order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from routeledger.functions.units import (
    checked_length_mm,
    metres,
    millimetres,
    percent,
    rounded_kilometres,
    rounded_metres,
)
from routeledger.operators.routing.distances import HAVERSINE, leg_lengths
from routeledger.operators.routing.stops import tour_indices, stop_role
from routeledger.operators.rows import join_aggregate

_STREET_KEY = ["area_id", "src", "dst"]


def build_tours(routes: DataFrame, solutions: DataFrame) -> DataFrame:
    """Build a tour for each route that has a solution, with the leg lengths in `driven_mm`."""
    solved = routes.join(solutions.select("route_id", "visits"), "route_id").withColumn(
        "places", tour_indices()
    )
    stop_indices = col("places")

    def reorder_array(name: str) -> Column:
        return transform(stop_indices, lambda index: col(name)[index]).alias(name)

    arrays = [
        reorder_array(name)
        for name in ("stop_ids", "lats", "lngs", "names", "node_ids")
        if name in routes.columns
    ]
    lengths = leg_lengths(routes, stop_indices).alias("driven_mm")
    return solved.select(
        "route_id", "area_id", "center_lat", "center_lng", lengths, *arrays
    )


def itinerary(tours: DataFrame) -> DataFrame:
    """Explode each tour into one row per stop, numbered from 0."""
    step = col("step")
    return tours.select("*", posexplode("stop_ids").alias("step", "stop_id")).select(
        "route_id",
        step,
        "stop_id",
        stop_role(step, 0, size("stop_ids") - 1).alias("role"),
        col("names")[step].alias("name"),
        col("lats")[step].alias("lat"),
        col("lngs")[step].alias("lng"),
    )


def route_legs(tours: DataFrame, digits: int = 1) -> DataFrame:
    """Explode each tour into legs numbered from 1. With `digits=3`, `dist_m` sums exactly to the tour length."""
    step = col("step")
    stop_ids = col("stop_ids")
    names = col("names")
    return tours.select(
        "*", posexplode_outer("driven_mm").alias("step", "dist_mm")
    ).select(
        "route_id",
        (step + 1).alias("leg_no"),
        stop_ids[step].alias("from_id"),
        stop_ids[step + 1].alias("to_id"),
        names[step].alias("from_name"),
        names[step + 1].alias("to_name"),
        rounded_metres("dist_mm", digits, precision=11 + digits).alias("dist_m"),
    )


def saved_pct(dist_col: str = "dist_mm") -> Column:
    """Return the percentage of distance saved relative to the random baseline (`random_mm`)."""
    return percent(col("random_mm") - col(dist_col), "random_mm").alias("saved_pct")


def route_improvement(results: DataFrame) -> DataFrame:
    return results.select(
        "route_id",
        metres("random_mm").alias("random_m"),
        metres("dist_mm").alias("best_m"),
        saved_pct(),
    )


def compare_routes(results: DataFrame) -> DataFrame:
    """Unpivot each search result into a "random" row and an "optimized" row."""

    def case_struct(name: str, visits_col: str, dist_col: str) -> Column:
        text = col(visits_col).cast("string")
        return struct(
            lit(name).alias("case_name"),
            text.alias("visits_text"),
            col(dist_col).alias("case_mm"),
        )

    cases = array(
        case_struct("random", "random_visits", "random_mm"),
        case_struct("optimized", "visits", "dist_mm"),
    )
    return results.select("route_id", "random_mm", inline(cases)).select(
        "route_id",
        "case_name",
        "visits_text",
        rounded_metres("case_mm", 2).alias("dist_m"),
        rounded_kilometres("case_mm").alias("dist_km"),
        saved_pct("case_mm"),
    )


def run_summary(
    results: DataFrame, settings: Mapping[str, object] | None = None
) -> DataFrame:
    """Return one row of rounded metrics per search result, with `settings` (literals or columns) appended.

    The distance `source` defaults to haversine if the results have no such column.
    """
    random_mm = col("random_mm").cast("decimal(16,0)")
    best_mm = col("dist_mm").cast("decimal(16,0)")
    return results.select(
        "route_id",
        size("visits").alias("via_count"),
        "source" if "source" in results.columns else lit(HAVERSINE).alias("source"),
        "generations_run",
        "best_generation",
        rounded_metres("random_mm", 2).alias("random_m"),
        rounded_metres("dist_mm", 2).alias("best_m"),
        rounded_kilometres("random_mm").alias("random_km"),
        rounded_kilometres("dist_mm").alias("best_km"),
        try_divide((random_mm - best_mm) * 100, random_mm)
        .try_cast("decimal(5,2)")
        .alias("saved_pct"),
        *(lit(value).alias(name) for name, value in (settings or {}).items()),
    )


def street_usage(traced_legs: DataFrame) -> DataFrame:
    """Count traversals and distinct routes per street and direction."""
    traversals = _explode_hops(traced_legs).filter(col("dst").isNotNull())
    return traversals.groupBy(*_STREET_KEY).agg(
        count("*").alias("pass_count"), count_distinct("route_id").alias("route_count")
    )


def closure_impact(traced_legs: DataFrame) -> DataFrame:
    """For each street used, count the legs its closure disconnects and sum the others' detours from `detours_mm`."""
    undirected_key = least("src", "dst").alias("node_a"), greatest("src", "dst").alias(
        "node_b"
    )
    extra_mm = checked_length_mm(col("detours_mm")[col("hop")]) - col("road_mm")
    return (
        _explode_hops(traced_legs)
        .filter(col("dst").isNotNull())
        .groupBy("area_id", *undirected_key)
        .agg(
            count("*").alias("leg_count"),
            count_distinct("route_id").alias("route_count"),
            count_if(extra_mm.isNull()).alias("cut_legs"),
            metres(coalesce(F.sum(extra_mm), lit(0))).alias("extra_m"),
        )
    )


def drive_times(traced_legs: DataFrame, timed_edges: DataFrame) -> DataFrame:
    """Return each route's road distance, haversine fallback distance and on-road driving time.

    The time is null if any edge used has no speed. Parallel edges resolve to the shortest, then the lowest `edge_key`.
    """
    shortest_edge_time = min_by("travel_s", struct(millimetres("length_m"), "edge_key"))
    street_times = timed_edges.groupBy(*_STREET_KEY).agg(
        shortest_edge_time.alias("travel_s")
    )
    is_first_hop = coalesce("hop", lit(0)) == 0
    has_all_times = count("travel_s") == count("dst")
    return (
        join_aggregate(_explode_hops(traced_legs), street_times, _STREET_KEY, "left")
        .groupBy("route_id")
        .agg(
            metres(coalesce(F.sum(when(is_first_hop, col("road_mm"))), lit(0))).alias(
                "road_m"
            ),
            F.sum(when(col("source") == HAVERSINE, col("dist_m")).otherwise(0.0)).alias(
                "straight_m"
            ),
            count("dst").alias("edge_passes"),
            when(has_all_times, coalesce(F.sum("travel_s"), lit(0.0))).alias("drive_s"),
        )
    )


def _explode_hops(traced_legs: DataFrame) -> DataFrame:
    """Explode each leg into one row per `hop` from `src` to `dst`. A leg with no hops yields one row with nulls."""
    path = col("path")
    hops = traced_legs.select(
        "*", posexplode_outer(F.slice(path, 2, size(path))).alias("hop", "dst")
    )
    return hops.withColumn("src", path[col("hop")])
