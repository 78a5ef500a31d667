"""Reports on the best tour (stop sequence) found by each logged search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from routeledger.operators.routing import (
    distances,
    history,
    maps,
    network,
    reports,
    scoring,
)
from routeledger.operators.routing.streets import clip_streets
from routeledger.operators.rows import once
from routeledger.plans.distances import read_junctions
from routeledger.plans.search_logs import read_routes, read_scored_log
from routeledger.sources.feeds import read_feed
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output

__all__ = [
    "itinerary",
    "route_legs",
    "route_improvement",
    "compare_routes",
    "run_summary",
    "publish_route_reports",
    "leg_geometry",
    "route_drive_times",
    "street_usage",
    "road_closure_impact",
    "export_route_map",
]


def itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's stops in visit order, with names and coordinates."""
    return reports.itinerary(_read_tours(spark, data_dir, with_names=True))


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legs of each route's best tour, with stop names and distances in metres."""
    return reports.route_legs(_read_tours(spark, data_dir, with_names=True))


def route_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of distance saved by each route's best tour relative to a random baseline."""
    return reports.route_improvement(_read_outcomes(spark, data_dir))


def compare_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's best tour with a random baseline, in metres and kilometres."""
    return reports.compare_routes(_read_outcomes(spark, data_dir))


def run_summary(
    spark: SparkSession,
    data_dir: str,
    seed: int | None = None,
    generations: int | None = None,
    crossover: float | None = None,
    swap: float | None = None,
    reversal: float | None = None,
    elite: int | None = None,
    tournament: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Return one summary row per logged search, including its parameters where known.

    `population` is the size of the largest logged generation. The other parameters cannot be inferred from the log,
    so they are null unless provided.
    """
    candidates = once(
        read_feed(spark, data_dir, "route_candidates"), *scoring.CANDIDATE_KEY
    )
    population_sizes = candidates.groupBy(*scoring.POPULATION_KEY).count()
    population_sizes = population_sizes.groupBy("route_id").agg(
        F.max("count").cast("int").alias("population")
    )
    settings = {
        "seed": lit(seed).cast("long"),
        "population": col("population"),
        "generations": lit(generations).cast("int"),
        "crossover": lit(crossover).cast("double"),
        "swap": lit(swap).cast("double"),
        "reversal": lit(reversal).cast("double"),
        "elite": lit(elite).cast("int"),
        "tournament": lit(tournament).cast("int"),
        "patience": lit(patience).cast("int"),
    }
    return reports.run_summary(
        _read_outcomes(spark, data_dir).join(population_sizes, "route_id"), settings
    )


def publish_route_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the final reports for the logged searches, overwriting any previous output.

    Writes `summary`, `comparison`, `legs`, `itinerary` and `last_generations`.
    """
    scored = materialize(read_scored_log(spark, data_dir))
    outcomes = materialize(scoring.summarize_logged_searches(scored))
    tours = reports.build_tours(read_routes(spark, data_dir, with_names=True), outcomes)
    tables = {
        "summary": reports.run_summary(outcomes),
        "comparison": reports.compare_routes(outcomes),
        "legs": reports.route_legs(tours),
        "itinerary": reports.itinerary(tours),
        "last_generations": history.last_generations(history.generation_stats(scored)),
    }
    return Output(spark, out_dir).publish_all(tables)["summary"]


def leg_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road geometry of each leg of each route's best tour, or a straight line if no path exists."""
    return _read_traced_legs(spark, data_dir).select(
        "route_id", "leg_no", "from_id", "to_id", "source", "dist_m", "points"
    )


def route_drive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drive time of each route's best tour from the speeds of the edges it traverses."""
    edges = network.edge_travel_times(
        network.impute_edge_speeds(read_feed(spark, data_dir, "road_edges"))
    )
    return reports.drive_times(_read_traced_legs(spark, data_dir), edges)


def street_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the best tours traverse each street, to show where routes overlap."""
    return reports.street_usage(_read_traced_legs(spark, data_dir))


def road_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each street in the best tours, compute the extra distance and unreachable legs if only that street closes.

    Closing a street removes all edges between its two nodes. Visit orders and snapped nodes are held fixed.
    """
    return reports.closure_impact(_read_traced_legs(spark, data_dir, with_detours=True))


def export_route_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each route's best tour as map data: `map_features` (one GeoJSON Feature per line) and `map_centres`."""
    out = Output(spark, out_dir)
    tours = materialize(_read_tours(spark, data_dir, with_names=True))
    legs = distances.trace_legs(clip_streets(tours, read_junctions(spark, data_dir)))
    out.publish("map_centres", tours.select("route_id", "center_lat", "center_lng"))
    return maps.extract_feature_properties(
        out.publish_lines("map_features", maps.route_features(tours, legs))
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.summarize_logged_searches(read_scored_log(spark, data_dir))


def _read_tours(
    spark: SparkSession, data_dir: str, with_names: bool = False
) -> DataFrame:
    return reports.build_tours(
        read_routes(spark, data_dir, with_names), _read_outcomes(spark, data_dir)
    )


def _read_traced_legs(
    spark: SparkSession, data_dir: str, with_detours: bool = False
) -> DataFrame:
    streets = clip_streets(
        materialize(_read_tours(spark, data_dir)), read_junctions(spark, data_dir)
    )
    return distances.trace_legs(streets, with_detours)
