"""Tours as GeoJSON features: a line for each leg and a marker for each stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    from_json,
    inline,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from routeledger.operators.routing.reports import itinerary, route_legs

# Colours and Spanish label formats for the route map.
LEG_COLOR, LEG_LABEL = "#1a73e8", "Tramo %d: %s → %s | %d m"
START_COLOR, START_LABEL = "green", "INICIO | %s"
END_COLOR, END_LABEL = "red", "FIN | %s"
VIA_COLOR, VIA_LABEL = "blue", "Paso %d: %s"

_FEATURE_SCHEMA = """
    geometry struct<type: string>, properties struct<route_id: bigint, seq: int, label: string, color: string>
"""


def route_features(tours: DataFrame, traced_legs: DataFrame) -> DataFrame:
    """Build one GeoJSON `feature` per leg and per stop, with the properties `route_id`, `seq`, `label` and `color`."""
    names = route_legs(tours).select("route_id", "leg_no", "from_name", "to_name")
    return _leg_lines(traced_legs.join(names, ["route_id", "leg_no"])).unionByName(
        _stop_markers(itinerary(tours))
    )


def extract_feature_properties(features: DataFrame) -> DataFrame:
    """Parse each feature's properties into columns and add its `kind`: "leg" or "stop"."""
    parsed = features.select(
        inline(array(from_json("feature", _FEATURE_SCHEMA))), "feature"
    )
    kind = when(col("geometry.type") == "Point", "stop").otherwise("leg").alias("kind")
    return parsed.select(
        "properties.route_id",
        kind,
        "properties.seq",
        "properties.label",
        "properties.color",
        "feature",
    )


def _leg_lines(legs: DataFrame) -> DataFrame:
    points = col("points")
    # A GeoJSON LineString needs at least two positions, so repeat the point when both stops snap to the same node.
    line_points = when(size(points) == 1, concat(points, points)).otherwise(points)
    coordinates = transform(
        line_points, lambda point: array(point["lng"], point["lat"])
    )
    label = format_string(
        LEG_LABEL,
        "leg_no",
        _null_to_empty("from_name"),
        _null_to_empty("to_name"),
        floor(col("dist_m") + 0.5),
    )
    return legs.select(
        _build_feature("LineString", coordinates, "leg_no", label, lit(LEG_COLOR))
    )


def _stop_markers(stops: DataFrame) -> DataFrame:
    is_start = col("role") == "start"
    is_end = col("role") == "end"
    name = _null_to_empty("name")
    color = when(is_start, START_COLOR).when(is_end, END_COLOR).otherwise(VIA_COLOR)
    label = (
        when(is_start, format_string(START_LABEL, name))
        .when(is_end, format_string(END_LABEL, name))
        .otherwise(format_string(VIA_LABEL, "step", name))
    )
    return stops.select(
        _build_feature("Point", array("lng", "lat"), "step", label, color)
    )


def _build_feature(
    geometry_type: str, coordinates: Column, seq_col: str, label: Column, color: Column
) -> Column:
    geometry = struct(
        lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    properties = struct(
        "route_id",
        col(seq_col).alias("seq"),
        label.alias("label"),
        color.alias("color"),
    )
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )
    return to_json(feature).alias("feature")


def _null_to_empty(col_name: str) -> Column:
    return coalesce(col_name, lit(""))
