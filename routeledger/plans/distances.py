"""Jobs that build, refresh and audit route distance matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from routeledger.operators.routing import distances, network, stops
from routeledger.operators.routing.distances import PAIR
from routeledger.operators.routing.streets import Streets, clip_streets
from routeledger.sources.feeds import read_feed, read_optional_feed
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import DELETED_COLUMN, Output

__all__ = [
    "haversine_matrix",
    "network_distances",
    "build_distance_matrix",
    "refresh_distance_matrix",
    "detour_audit",
]

_GREAT_CIRCLE_SCHEMA = "route_id bigint, from_id int, to_id int, from_lat double, from_lng double, dist_m double"


def read_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read road junctions. Without a `road_edges` feed, the result is empty and great-circle distances are used."""
    return network.junctions(read_optional_feed(spark, data_dir, "road_edges"))


def read_streets(
    spark: SparkSession, data_dir: str, clip_m: float = network.CLIP_M
) -> Streets:
    routes = stops.pack_routes(read_feed(spark, data_dir, "route_stops"))
    return clip_streets(routes, read_junctions(spark, data_dir), clip_m)


def read_road_matrix(
    spark: SparkSession, data_dir: str, clip_m: float = network.CLIP_M
) -> DataFrame:
    return distances.road_matrix(read_streets(spark, data_dir, clip_m))


def haversine_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise great-circle distances between the stops of each route."""
    routes = stops.pack_routes(read_feed(spark, data_dir, "route_stops"))
    return distances.great_circle_matrix(routes).select(*PAIR, "dist_m")


def network_distances(
    spark: SparkSession, data_dir: str, clip_m: float = network.CLIP_M
) -> DataFrame:
    """Compute shortest-path distances for the stop pairs connected by each route's road network."""
    return (
        read_road_matrix(spark, data_dir, clip_m)
        .filter(col("source") == distances.ROAD)
        .select(*PAIR, "dist_m")
    )


def build_distance_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clip_m: float = network.CLIP_M,
) -> DataFrame:
    """Write each route's pairwise road distances, falling back to great-circle distance where no path exists.

    Writes `snaps` and `distances`. The latter is range-partitioned by route, so reading one route skips the other
    files. The path search has no iteration limit, so "no path" never means that the search stopped early.
    """
    streets = read_streets(spark, data_dir, clip_m)
    matrix = distances.road_matrix(streets).select(*PAIR, "dist_m", "source")
    tables = {"distances": matrix, "snaps": distances.snapped_nodes(streets)}
    return Output(spark, out_dir).publish_all(tables)["distances"]


def refresh_distance_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored great-circle matrix for added, moved and removed stops."""
    return refresh_matrix(
        read_feed(spark, data_dir, "route_stops"), Output(spark, out_dir)
    )


def refresh_matrix(raw_stops: DataFrame, out: Output) -> DataFrame:
    """Merge only the changed pairs into `great_circle_distances`, and return every pair with its `action`.

    The matrix diagonal stores the coordinates it was computed from, so there is no separate table to keep in sync.
    """
    table = out.table("great_circle_distances", PAIR, _GREAT_CIRCLE_SCHEMA)
    existing = table.read()
    if not table.exists():
        table.replace(
            distances.great_circle_matrix(stops.pack_routes(raw_stops)).select(
                *existing.columns
            )
        )
        return table.read().select(*PAIR, lit("inserted").alias("action"), "dist_m")
    diagonal = existing.filter(col("from_id") == col("to_id"))
    old_stops = diagonal.withColumnsRenamed(
        {"from_id": "stop_id", "from_lat": "lat", "from_lng": "lng"}
    )
    changes = materialize(
        distances.find_changed_pairs(old_stops, stops.usable_stops(raw_stops))
    )
    if not changes.isEmpty():
        table.merge(
            changes.select(
                *existing.columns, (col("action") == "deleted").alias(DELETED_COLUMN)
            )
        )
    unchanged = existing.join(changes, PAIR, "left_anti").withColumn(
        "action", lit("kept")
    )
    return changes.unionByName(unchanged).select(*PAIR, "action", "dist_m")


def detour_audit(
    spark: SparkSession, data_dir: str, clip_m: float = network.CLIP_M
) -> DataFrame:
    """Report each route's detour factor and count the pairs with asymmetric or missing road distances."""
    return distances.detour_audit(read_road_matrix(spark, data_dir, clip_m))
