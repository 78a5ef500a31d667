"""Build routes from the raw stop feed.

A route is usable if it has at least two stops and all of them have valid coordinates. Every stop must be visited, so
one invalid position invalidates the route. Its lowest `stop_id` is the start, its highest is the end, and the rest are
vias. A route takes its area from its start stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    concat,
    count,
    element_at,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from routeledger.functions.geo import (
    is_valid_coordinate,
    mean_degrees,
    array_mean_degrees,
    parse_dms,
)
from routeledger.operators.proximity import pairs_within
from routeledger.operators.rows import join_aggregate, once

STOP_KEY = ["route_id", "stop_id"]

# Maximum difference at which a DMS field reading still matches the stored position: about 45 m.
DMS_TOLERANCE_DEGREES = 0.0004

# Maximum distance at which a truck can serve two collection points without moving.
OVERLAP_M = 25.0


def validate_stops(raw_stops: DataFrame) -> DataFrame:
    """Deduplicate stops and add `role`, `route_area_id` and `fault` (the route's rejection reason, null if usable)."""
    routes = raw_stops.groupBy("route_id").agg(
        F.min("stop_id").alias("start_id"),
        F.max("stop_id").alias("end_id"),
        min_by("area_id", "stop_id").alias("route_area_id"),
        _route_rejection_reason().alias("fault"),
    )
    stops = join_aggregate(raw_stops.dropDuplicates(STOP_KEY), routes, "route_id")
    role = stop_role(col("stop_id"), col("start_id"), col("end_id"))
    return stops.withColumn("role", role).drop("start_id", "end_id")


def usable_stops(raw_stops: DataFrame) -> DataFrame:
    return validate_stops(raw_stops).filter(col("fault").isNull()).drop("fault")


def collection_points(raw_stops: DataFrame) -> DataFrame:
    """Return the via stops of all usable routes."""
    return usable_stops(raw_stops).filter(col("role") == "via")


def stop_role(position: Column, first: Column | int, last: Column) -> Column:
    return (
        when(position == first, "start").when(position == last, "end").otherwise("via")
    )


def route_centroids(raw_stops: DataFrame) -> DataFrame:
    """Return the area, stop count and arithmetic mean position of each usable route."""
    has_valid_coords = is_valid_coordinate("lat", "lng")
    routes = (
        once(raw_stops, *STOP_KEY, "area_id", "lat", "lng")
        .groupBy("route_id")
        .agg(
            min_by("area_id", "stop_id").alias("area_id"),
            count("*").cast("int").alias("stop_count"),
            mean_degrees(when(has_valid_coords, col("lat"))).alias("center_lat"),
            mean_degrees(when(has_valid_coords, col("lng"))).alias("center_lng"),
            _route_rejection_reason().alias("fault"),
        )
    )
    return routes.filter(col("fault").isNull()).drop("fault")


def pack_routes(raw_stops: DataFrame, with_names: bool = False) -> DataFrame:
    """Aggregate stops into one row per usable route, the input format for scoring, search and reporting.

    `stop_ids`, `lats`, `lngs` and the optional `names` are arrays sorted by stop id, and `vias` holds the intermediate
    stop ids. `area_id`, `center_lat` and `center_lng` locate the route's streets. The row is comparable in size to one
    visit order, which already has to fit in a single value.
    """
    fields = {"stop_id": "stop_ids", "lat": "lats", "lng": "lngs"} | (
        {"name": "names"} if with_names else {}
    )
    routes = raw_stops.groupBy("route_id").agg(
        min_by("area_id", "stop_id").alias("area_id"),
        sort_array(collect_set(struct(*fields))).alias("stops"),
        _route_rejection_reason().alias("fault"),
    )
    array_cols = (col("stops")[field].alias(name) for field, name in fields.items())
    routes = routes.filter(col("fault").isNull()).select(
        "route_id", "area_id", *array_cols
    )
    return routes.withColumns(
        {
            "vias": F.slice("stop_ids", 2, greatest(size("stop_ids") - 2, lit(0))),
            "center_lat": array_mean_degrees("lats"),
            "center_lng": array_mean_degrees("lngs"),
        }
    )


def tour_indices() -> Column:
    """Return the zero-based indices of the start, `visits` and end in the packed route's arrays.

    `visits` must be valid. A via's index is its rank among the visits, which needs no sort when ids are consecutive.
    """
    ids = col("stop_ids")
    is_consecutive = element_at(ids, -1).cast("long") - ids[0] == size(ids) - 1

    def argsort(values: Column | str) -> Column:
        return sort_array(
            transform(
                values, lambda value, index: struct(value, (index + 1).alias("at"))
            )
        )["at"]

    offsets = transform("visits", lambda stop_id: stop_id - ids[0])
    via_indices = when(is_consecutive, offsets).otherwise(argsort(argsort("visits")))
    return concat(array(lit(0)), via_indices, array(size(ids) - 1))


def convert_dms(
    raw_stops: DataFrame, tolerance: float = DMS_TOLERANCE_DEGREES
) -> DataFrame:
    """Convert each stop's DMS field reading to decimal degrees and compare it with the stored position."""
    stops = once(raw_stops, *STOP_KEY, "lat", "lng", "dms").withColumn(
        "reading", parse_dms("dms")
    )
    lat = col("reading.lat")
    lng = col("reading.lng")
    outcome = (
        when(col("dms").isNull(), "missing")
        .when(col("reading").isNull(), "unreadable")
        .when(
            (F.abs(lat - col("lat")) <= tolerance)
            & (F.abs(lng - col("lng")) <= tolerance),
            "agrees",
        )
        .otherwise("differs")
    )
    return stops.select(
        *STOP_KEY, lat.alias("dms_lat"), lng.alias("dms_lng"), outcome.alias("outcome")
    )


def overlapping_stops(points: DataFrame, radius_m: float = OVERLAP_M) -> DataFrame:
    """Find pairs of collection points on different routes that are at most `radius_m` apart."""
    pairs = pairs_within(
        points.select(*STOP_KEY, "lat", "lng"),
        radius_m,
        col("a.route_id") < col("b.route_id"),
    )
    return pairs.select(
        col("a.route_id").alias("route_a"),
        col("a.stop_id").alias("stop_a"),
        col("b.route_id").alias("route_b"),
        col("b.stop_id").alias("stop_b"),
        "dist_m",
    )


def _route_rejection_reason() -> Column:
    """Return an aggregate expression for a route's rejection reason. Duplicate rows do not affect the result."""
    has_bad_position = ~bool_and(is_valid_coordinate("lat", "lng"))
    return when(has_bad_position, "bad_position").when(
        F.min("stop_id") == F.max("stop_id"), "too_few_stops"
    )
