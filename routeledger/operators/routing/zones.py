"""Cluster each area's collection points into compact zones using k-means."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, floor, lit, percentile_approx

from routeledger.functions.geo import great_circle_m, mean_degrees, z_order
from routeledger.kernels.zoning import cluster
from routeledger.operators.numbering import assign_range_partitions, running_sums
from routeledger.operators.proximity import nearest
from routeledger.operators.routing.stops import STOP_KEY
from routeledger.operators.rows import join_aggregate, union_all
from routeledger.sources.scratch import materialize

# Typical number of collection points per truckload.
ZONE_POINTS = 19

# Maximum number of zones clustered in one task.
BLOCK_ZONES = 256

# An area has converged when at most this fraction of its points is over `_SLACK_M` closer to another zone's centroid.
_MISPLACED_SHARE = 0.05
_SLACK_M = 1.0
_MAX_PASSES = 50

_ZONE = ["area_id", "zone_no"]


def cluster_zones(
    points: DataFrame,
    points_per_zone: int = ZONE_POINTS,
    block_zones: int = BLOCK_ZONES,
    seed: int = 42,
) -> DataFrame:
    """Assign a `zone_no` and zone centroid to each point that has an area, with one zone per `points_per_zone` points.

    Each area is partitioned into spatial blocks, usually just one, that are clustered independently. Area-wide k-means
    iterations then reassign points across block boundaries until convergence. The job fails if an area never converges.
    """
    points = points.filter(col("area_id").isNotNull()).select(
        *STOP_KEY, "area_id", "lat", "lng"
    )

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("route_id", "ascending"), ("stop_id", "ascending")])
        labels = cluster(
            block["lat"].to_numpy(),
            block["lng"].to_numpy(),
            math.ceil(len(block) / points_per_zone),
            seed,
        )
        zone_numbers = pa.array(
            labels + block["block"][0].as_py() * block_zones, pa.int32()
        )
        return block.drop_columns("block").append_column("zone_no", zone_numbers)

    sort_cols = [z_order("lat", "lng"), *STOP_KEY]
    numbered = running_sums(
        assign_range_partitions(points, ["area_id", *sort_cols]),
        ["area_id"],
        sort_cols,
        place=lit(1),
    )
    blocks = numbered.select(
        *points.columns,
        floor((col("place") - 1) / (points_per_zone * block_zones)).alias("block"),
    )
    assignments = blocks.groupBy("area_id", "block").applyInArrow(
        cluster_block, points.withColumn("zone_no", lit(0)).schema
    )
    return _run_kmeans(materialize(assignments)).select(
        *STOP_KEY, *_ZONE, "center_lat", "center_lng"
    )


def _run_kmeans(assignments: DataFrame) -> DataFrame:
    """Reassign points to the nearest centroid until each area converges, and return them with their zone centroids."""
    centroid_dist_m = great_circle_m("lat", "lng", "center_lat", "center_lng")
    converged = []
    search_radius_m = 1.5 * max(
        _with_centroids(assignments)
        .agg(percentile_approx(centroid_dist_m, 0.9, 100))
        .first()[0]
        or 0,
        1,
    )
    is_misplaced = (centroid_dist_m > col("gap_m") + _SLACK_M).cast("int")
    for _ in range(_MAX_PASSES):
        centroids = _compute_centroids(assignments).toDF(
            "area_id", "nearest_zone", "lat", "lng"
        )
        with_nearest = materialize(
            nearest(
                _with_centroids(assignments),
                centroids,
                "area_id",
                "nearest_zone",
                search_radius_m,
            )
        )
        misplaced_shares = with_nearest.groupBy("area_id").agg(
            avg(is_misplaced).alias("share")
        )
        unconverged = materialize(
            misplaced_shares.filter(col("share") > _MISPLACED_SHARE)
        )
        converged.append(with_nearest.join(unconverged, "area_id", "left_anti"))
        if unconverged.isEmpty():
            return union_all(converged)
        reassigned = with_nearest.join(unconverged, "area_id", "left_semi").withColumn(
            "zone_no", col("nearest_zone")
        )
        assignments = reassigned.select(*assignments.columns)
    raise RuntimeError(
        f"the zones of area {unconverged.first().area_id} did not settle in {_MAX_PASSES} passes"
    )


def _with_centroids(assignments: DataFrame) -> DataFrame:
    return join_aggregate(assignments, _compute_centroids(assignments), _ZONE)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(*_ZONE).agg(
        mean_degrees("lat").alias("center_lat"), mean_degrees("lng").alias("center_lng")
    )
