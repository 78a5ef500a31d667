"""Jobs that load and analyse the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routeledger.operators.routing import network, simplification, stops
from routeledger.sources.feeds import read_feed, read_feeds
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output

__all__ = [
    "load_road_network",
    "simplify_road_network",
    "network_size",
    "impute_edge_speeds",
    "edge_travel_times",
    "clip_network",
    "snap_to_network",
    "road_components",
    "stranded_stops",
    "stop_coverage",
]


def load_road_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nodes and edges of the drivable network, and quarantine invalid rows with a rejection reason.

    Both tables are sorted by area, which enables file skipping while still letting a large area span many files.
    """
    raw = read_feed(spark, data_dir, "road_edges")
    out = Output(spark, out_dir)
    nodes = network.network_nodes(raw).orderBy("area_id", "node_id")
    published = out.publish_all(
        {"road_nodes": nodes, "rejected_edges": network.invalid_edges(raw)}
    )
    edges = network.with_node_coordinates(
        network.drivable_edges(raw, "length_m", "highway", "maxspeed_kph"),
        published["road_nodes"],
    )
    return out.publish(
        "road_edges", edges.select(*raw.columns).orderBy(*network.EDGE_KEY)
    )


def simplify_road_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Contract each chain of drivable edges between junctions into a single segment with its length and geometry.

    Writes `road_stretches` and `road_junctions`, both sorted by area.
    """
    raw = read_feed(spark, data_dir, "road_edges")
    out = Output(spark, out_dir)
    segments = simplification.build_segments(
        materialize(network.drivable_edges(raw, "length_m"))
    )
    published = out.publish(
        "road_stretches", segments.orderBy(*simplification.SEGMENT_KEY)
    )
    junctions = simplification.get_segment_endpoints(
        published, network.network_nodes(raw)
    )
    out.publish("road_junctions", junctions.orderBy("area_id", "node_id"))
    return published


def network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node count, edge count and total length in metres of each area's drivable network."""
    return network.network_size(read_feed(spark, data_dir, "road_edges"))


def impute_edge_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds of drivable edges from the road class mean, falling back to the area mean."""
    return network.impute_edge_speeds(read_feed(spark, data_dir, "road_edges")).drop(
        "length_m"
    )


def edge_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drivable edge's travel time in seconds at its posted or imputed speed."""
    edges = network.impute_edge_speeds(read_feed(spark, data_dir, "road_edges"))
    return network.edge_travel_times(edges).drop("highway", "length_m")


def clip_network(
    spark: SparkSession, data_dir: str, clip_m: float = network.CLIP_M
) -> DataFrame:
    """Clip the drivable network to a bounding box around each route's centroid."""
    raw_stops, raw_edges = read_feeds(spark, data_dir, "route_stops", "road_edges")
    return network.clip_network(raw_edges, stops.route_centroids(raw_stops), clip_m)


def snap_to_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each stop to the nearest node in the full drivable network of its route's area."""
    raw_stops, raw_edges = read_feeds(spark, data_dir, "route_stops", "road_edges")
    snapped_stops = network.snap_to_network(
        stops.usable_stops(raw_stops), network.network_nodes(raw_edges)
    )
    return snapped_stops.select(*stops.STOP_KEY, "node_id", "gap_m")


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each area's network and flag the largest, so the others can be pruned."""
    return network.road_components(read_feed(spark, data_dir, "road_edges"))


def stranded_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stops that a truck cannot reach or return from, taking one-way streets into account."""
    raw_stops, raw_edges = read_feeds(spark, data_dir, "route_stops", "road_edges")
    snapped_stops = network.snap_to_network(
        stops.usable_stops(raw_stops), network.network_nodes(raw_edges)
    )
    return network.stranded_stops(
        materialize(snapped_stops.filter(col("node_id").isNotNull())), raw_edges
    )


def stop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's nearest collection point by road distance, to identify underserved streets."""
    raw_stops, raw_edges = read_feeds(spark, data_dir, "route_stops", "road_edges")
    snapped_stops = network.snap_to_network(
        stops.collection_points(raw_stops), network.network_nodes(raw_edges)
    )
    return network.stop_coverage(snapped_stops, raw_edges)
