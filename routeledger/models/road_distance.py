"""Estimate the driving distance between two coordinates without a road network.

The estimate is the great-circle distance multiplied by two detour factors. One depends on trip length, since short
trips are less direct. The other depends on area and bearing, since a trip diagonal to a street grid is longer than
one aligned with it. Both are medians, which makes them robust to outliers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    percentile_approx,
    pmod,
    radians,
)

from routeledger.functions.geo import great_circle_m

# Number of bearing sectors per 90 degrees. A street grid is symmetric under a 90-degree rotation.
_SECTORS = 8

# Smoothing strength: the trip count at which a group's detour factor and the global factor get equal weight.
_PRIOR_TRIPS = 30


def fit(trips: DataFrame) -> dict[str, DataFrame]:
    """Fit detour lookup tables from trips with `area_id`, `from_lat`, `from_lng`, `to_lat`, `to_lng` and `road_m`."""
    features_df = (
        _with_trip_features(trips)
        .filter(col("direct_m") > 0)
        .withColumn("detour", col("road_m") / col("direct_m"))
    )
    detour_aggs = percentile_approx("detour", 0.5, 1000).alias("detour"), count(
        "*"
    ).alias("trips")
    return {
        "lengths": features_df.groupBy("band").agg(*detour_aggs),
        "headings": features_df.groupBy("area_id", "sector").agg(*detour_aggs),
    }


def predict(trips: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Add `predicted_m`, which is never less than the great-circle distance."""
    global_detour = max(
        model["lengths"].agg(percentile("detour", 0.5, col("trips"))).first()[0] or 1.0,
        1.0,
    )

    def get_smoothed_factors(table: str) -> DataFrame:
        weight = col("trips") / (col("trips") + _PRIOR_TRIPS)
        return (
            model[table]
            .withColumn(table, 1 + weight * (col("detour") / global_detour - 1))
            .drop("detour", "trips")
        )

    joined_df = (
        _with_trip_features(trips)
        .join(get_smoothed_factors("lengths"), "band", "left")
        .join(get_smoothed_factors("headings"), ["area_id", "sector"], "left")
    )
    detour = greatest(global_detour * col("lengths") * col("headings"), lit(1.0))
    return joined_df.fillna(1.0, list(model)).select(
        *trips.columns, (col("direct_m") * detour).alias("predicted_m")
    )


def _with_trip_features(trips: DataFrame) -> DataFrame:
    distance_df = trips.withColumn(
        "direct_m", great_circle_m("from_lat", "from_lng", "to_lat", "to_lng")
    )
    return distance_df.withColumns(
        {"band": floor(2 * log2(col("direct_m") + 1)), "sector": _bearing_sector()}
    )


def _bearing_sector() -> Column:
    delta_north = col("to_lat") - col("from_lat")
    delta_east = (col("to_lng") - col("from_lng")) * cos(radians("from_lat"))
    return pmod(
        floor(atan2(delta_north, delta_east) / (math.pi / 2) * _SECTORS), lit(_SECTORS)
    )
