"""Predict speed limits from streets with a posted limit.

Limits tend to stay constant along a street, and each area sets its own limits by road class. The model is a hierarchy
of lookup tables from local to global, and each edge uses the most specific table with a match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    percentile_approx,
    when,
)

from routeledger.operators.routing.network import drivable_edges, posted_kph


def edges_with_folds(raw_edges: DataFrame) -> DataFrame:
    """Return drivable edges with their `posted_kph` and `fold`. Both directions of a street are held out together."""
    edges = drivable_edges(raw_edges, "highway", posted_kph().alias("posted_kph"))
    fold = (
        when(col("posted_kph").isNull(), "unposted")
        .when(least("src", "dst") % 5 == 0, "test")
        .otherwise("train")
    )
    return edges.withColumn("fold", fold)


def fit(posted_edges: DataFrame) -> dict[str, DataFrame]:
    """Fit lookup tables of road class speeds per junction, per area and overall, plus each area's speed ratio (`pace`)."""
    endpoints = posted_edges.withColumn("node_id", explode(array("src", "dst")))
    junctions = endpoints.groupBy("area_id", "node_id", "highway").agg(
        F.min("posted_kph").alias("junction_kph")
    )
    area_classes = posted_edges.groupBy("area_id", "highway").agg(
        _median("posted_kph").alias("area_class_kph")
    )
    classes = area_classes.groupBy("highway").agg(
        _median("area_class_kph").alias("class_kph")
    )
    speed_ratio = _median(col("area_class_kph") / col("class_kph")).alias("pace")
    areas = area_classes.join(classes, "highway").groupBy("area_id").agg(speed_ratio)
    return {
        "junctions": junctions,
        "area_classes": area_classes,
        "classes": classes,
        "areas": areas,
    }


def predict(edges: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Add `predicted_kph`. Road classes with no posted limits fall back to the lowest known class speed."""
    min_class_kph = model["classes"].agg(F.min("class_kph")).first()[0]
    joined_df = edges
    for endpoint in ("src", "dst"):
        endpoint_speeds = model["junctions"].withColumnsRenamed(
            {"node_id": endpoint, "junction_kph": f"{endpoint}_kph"}
        )
        joined_df = joined_df.join(
            endpoint_speeds, [endpoint, "area_id", "highway"], "left"
        )
    joined_df = (
        joined_df.join(model["area_classes"], ["area_id", "highway"], "left")
        .join(model["classes"], "highway", "left")
        .join(model["areas"], "area_id", "left")
    )
    junction_kph = coalesce(
        col("src_kph") / 2 + col("dst_kph") / 2, "src_kph", "dst_kph"
    )
    fallback_kph = coalesce("class_kph", lit(min_class_kph).cast("double")) * coalesce(
        "pace", lit(1.0)
    )
    return joined_df.select(
        *edges.columns,
        coalesce(junction_kph, "area_class_kph", fallback_kph).alias("predicted_kph"),
    )


def _median(value: Column | str) -> Column:
    return percentile_approx(value, 0.5, 1000)
