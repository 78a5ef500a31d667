"""End-to-end collection route planning, from raw stops and streets to reports and a map."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from routeledger.functions.units import metres
from routeledger.operators.routing import (
    breeding,
    distances,
    history,
    maps,
    network,
    reports,
    search,
    stops,
)
from routeledger.operators.routing.streets import clip_streets
from routeledger.plans.stops import build_stop_tables
from routeledger.search_params import DEFAULT_SEARCH, SearchParams
from routeledger.sources.feeds import fingerprint_feeds, read_feed
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.tables import Output, run_concurrently

__all__ = ["plan_collection_routes"]


def plan_collection_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: SearchParams = DEFAULT_SEARCH,
    clip_m: float = network.CLIP_M,
    use_roads: bool = True,
    save_every: int = search.CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Compute road distances and optimize the stop order for each collection route, then write reports and a map.

    Writes `rejected_stops`, `rejected_edges`, `distances`, `snaps`, `solutions`, `history`, `summary`, `comparison`,
    `legs`, `itinerary`, `last_generations`, `convergence_series`, `map_centres` and `map_features`.

    Each table is tagged with a fingerprint of the inputs and settings it depends on. A rerun with the same `out_dir`
    skips completed tables and reuses the distances even if the search parameters change. If `use_roads` is false,
    the `road_edges` feed is not read and great-circle distances are used throughout.
    """
    out = Output(spark, out_dir)
    feed_names = ["route_stops", "road_edges"] if use_roads else ["route_stops"]
    distance_tag = fingerprint_feeds(spark, data_dir, *feed_names, settings=clip_m)
    search_tag = fingerprint_feeds(
        spark, data_dir, *feed_names, settings=(clip_m, params, save_every)
    )

    raw_stops = read_feed(spark, data_dir, "route_stops")
    if use_roads:
        raw_edges = read_feed(spark, data_dir, "road_edges")
    else:
        raw_edges = spark.createDataFrame([], FEED_SCHEMAS["road_edges"])
    validated = {
        "routes": stops.pack_routes(raw_stops, with_names=True),
        "junctions": network.junctions(raw_edges),
        "rejected_stops": build_stop_tables(raw_stops)["rejected_stops"],
        "rejected_edges": network.invalid_edges(raw_edges),
    }
    stored = out.publish_all(validated, distance_tag)

    save_streets = partial(out.publish, "search_state/streets", tag=distance_tag)
    streets = clip_streets(
        stored["routes"], stored["junctions"], clip_m, save=save_streets
    )
    matrix = distances.road_matrix(streets).select(*distances.PAIR, "dist_m", "source")
    matrix = out.publish_all(
        {"distances": matrix, "snaps": distances.snapped_nodes(streets)}, distance_tag
    )["distances"]
    routes = out.publish(
        "search_state/problems",
        distances.with_matrix(streets.routes.drop("box"), matrix),
        distance_tag,
    )

    def save_state(name: str, df: DataFrame) -> DataFrame:
        return out.publish(f"search_state/{name}", df, search_tag)

    result = search.optimize_routes(routes, [params], save_every, save_state)
    outcomes = (
        result.solutions.withColumnRenamed("last_generation", "generations_run")
        .join(breeding.random_baselines(routes, params), "route_id")
        .join(routes.select("route_id", "source"), "route_id")
    )
    tours = reports.build_tours(routes, result.solutions)
    outcomes, tours = run_concurrently(
        spark,
        [
            partial(save_state, "outcomes", outcomes),
            partial(save_state, "tours", tours),
        ],
    )

    tables = _build_report_tables(outcomes, tours, result.history, params)
    tour_streets = streets._replace(
        routes=tours.join(streets.routes.select("route_id", "box"), "route_id")
    )
    features = maps.route_features(tours, distances.trace_legs(tour_streets))
    write_map = partial(out.publish_lines, "map_features", features, search_tag)
    published, _ = run_concurrently(
        spark, [partial(out.publish_all, tables, search_tag), write_map]
    )
    return published["solutions"]


def _build_report_tables(
    outcomes: DataFrame, tours: DataFrame, generations: DataFrame, params: SearchParams
) -> dict[str, DataFrame]:
    solutions = outcomes.select(
        "route_id",
        size("visits").alias("via_count"),
        "source",
        "visits",
        metres("dist_mm").alias("best_m"),
        "best_generation",
        "generations_run",
        "random_visits",
        metres("random_mm").alias("random_m"),
        reports.saved_pct(),
    )
    return {
        "solutions": solutions,
        "history": history.convert_to_metres(generations),
        "summary": reports.run_summary(outcomes, asdict(params)),
        "comparison": reports.compare_routes(outcomes),
        "legs": reports.route_legs(tours, digits=3),
        "itinerary": reports.itinerary(tours),
        "last_generations": history.last_generations(generations),
        "convergence_series": history.convergence_series(generations).orderBy(
            "route_id", "generation"
        ),
        "map_centres": tours.select("route_id", "center_lat", "center_lng"),
    }
