"""Jobs that depend only on the route stops feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routeledger.operators.routing import stops, zones
from routeledger.sources.feeds import read_feed
from routeledger.sources.tables import Output

__all__ = [
    "load_stops",
    "route_centroids",
    "convert_dms_coordinates",
    "overlapping_stops",
    "cluster_stop_zones",
]


def build_stop_tables(raw_stops: DataFrame) -> dict[str, DataFrame]:
    """Split the feed into `stops`, with their roles, and `rejected_stops`, with the rejection reason."""
    validated = stops.validate_stops(raw_stops).sortWithinPartitions(*stops.STOP_KEY)
    is_valid = col("fault").isNull()
    return {
        "stops": validated.filter(is_valid).select(
            *stops.STOP_KEY, "area_id", "name", "lat", "lng", "role"
        ),
        "rejected_stops": validated.filter(~is_valid).select(
            *raw_stops.columns, col("fault").alias("reason")
        ),
    }


def load_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stops of valid routes as start, via or end, and quarantine invalid routes with a reason."""
    return Output(spark, out_dir).publish_all(
        build_stop_tables(read_feed(spark, data_dir, "route_stops"))
    )["stops"]


def route_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's centroid, which is used to clip its road network and centre its map."""
    return stops.route_centroids(read_feed(spark, data_dir, "route_stops")).drop(
        "area_id"
    )


def convert_dms_coordinates(
    spark: SparkSession, data_dir: str, tolerance: float = stops.DMS_TOLERANCE_DEGREES
) -> DataFrame:
    """Parse each stop's degrees-minutes-seconds (DMS) reading and compare it with the stored coordinates."""
    return stops.convert_dms(read_feed(spark, data_dir, "route_stops"), tolerance)


def overlapping_stops(
    spark: SparkSession, data_dir: str, reach_m: float = stops.OVERLAP_M
) -> DataFrame:
    """Find collection points of different routes that are close enough for one truck to serve both."""
    return stops.overlapping_stops(
        stops.collection_points(read_feed(spark, data_dir, "route_stops")), reach_m
    )


def cluster_stop_zones(
    spark: SparkSession, data_dir: str, zone_points: int = zones.ZONE_POINTS
) -> DataFrame:
    """Cluster each area's collection points into compact zones, about one per truck."""
    return zones.cluster_zones(
        stops.collection_points(read_feed(spark, data_dir, "route_stops")), zone_points
    )
