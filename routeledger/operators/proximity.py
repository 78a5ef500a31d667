"""Spatial joins implemented as equi-joins on an Earth-centred 3D grid of cubic cells."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from routeledger.functions.geo import EARTH_RADIUS_M, great_circle_m, to_cartesian
from routeledger.operators.rows import join_aggregate, repartition_fixed
from routeledger.sources.scratch import materialize

_AXES = ("x", "y", "z")
_CELL = [f"cell_{axis}" for axis in _AXES]
_PARENT = [f"parent_{axis}" for axis in _AXES]

# The search for a distant target starts with cells at least this large, 216 of which cover the whole Earth. Each
# refinement step halves the cell size up to this many times.
_MAX_CELL_SIZE_M = EARTH_RADIUS_M / 2.9
_REFINEMENT_STEP = 5

# A group's remote probes are salted into this many buckets, and its top-level cells are replicated to each bucket.
_REMOTE_SALT_BUCKETS = 64

# Tolerance for floating-point error in Cartesian coordinates, which is about a nanometre.
_SLACK_M = 0.001

# Maximum number of points in a dense cell that one task compares with their neighbours.
_POINTS_PER_SALT_BUCKET = 256


def nearest(
    probes: DataFrame,
    targets: DataFrame,
    group_col: str,
    target_id: str,
    initial_radius_m: float = 100.0,
) -> DataFrame:
    """Join each probe to the nearest target in its group, at any distance, adding the great-circle distance `gap_m`.

    Both inputs need `lat` and `lng`. Ties go to the lowest `target_id`; a probe without targets gets nulls. A single
    join resolves probes with a target within `initial_radius_m`; only the rest need the slower hierarchical search.
    """
    cell_size_m = 2.5 * initial_radius_m
    target_points = targets.groupBy("lat", "lng", group_col).agg(
        F.min(target_id).alias(target_id)
    )
    target_points = materialize(
        _assign_grid_cells(target_points, cell_size_m).withColumnsRenamed(
            {"lat": "spot_lat", "lng": "spot_lng"}
        )
    )
    distance = great_circle_m("lat", "lng", "spot_lat", "spot_lng")
    best_match = F.min(
        when(col(target_id).isNotNull(), struct(distance.alias("gap_m"), target_id))
    ).alias("best")

    def find_nearest_in_cells(cells: DataFrame, probe_cols: Sequence[str]) -> DataFrame:
        pairs = cells.select(*probe_cols, *_CELL).join(
            target_points, [*_CELL, group_col], "left"
        )
        return (
            pairs.groupBy(*probe_cols)
            .agg(best_match)
            .select(*probe_cols, f"best.{target_id}", "best.gap_m")
        )

    initial_matches = materialize(
        find_nearest_in_cells(
            _cells_within(probes, initial_radius_m, cell_size_m), probes.columns
        )
    )
    is_resolved = (col("gap_m") <= initial_radius_m).eqNullSafe(True)
    remote_probes = initial_matches.filter(~is_resolved)
    position_key = ["lat", "lng", group_col]
    upper_bounds = remote_probes.groupBy(*position_key).agg(
        F.min("gap_m").alias("enough")
    )
    remote_matches = find_nearest_in_cells(
        _refine_candidate_cells(upper_bounds, target_points, group_col, cell_size_m),
        position_key,
    )
    return initial_matches.filter(is_resolved).unionByName(
        join_aggregate(
            remote_probes.drop(target_id, "gap_m"), remote_matches, position_key, "left"
        )
    )


def pairs_within(points: DataFrame, radius_m: float, condition: Column) -> DataFrame:
    """Return the pairs of points at most `radius_m` apart, as structs `a` and `b` with their distance `dist_m`.

    `condition` filters on `a` and `b`. Dense cells are salted to spread them across tasks.
    """
    cell_size_m = 4 * radius_m + 1
    point = struct(*points.columns)
    targets = _assign_grid_cells(points, cell_size_m).select(*_CELL, point.alias("b"))
    salt_counts = targets.groupBy(*_CELL).agg(
        ceil(count("*") / _POINTS_PER_SALT_BUCKET).alias("lanes")
    )
    targets = join_aggregate(targets, salt_counts, _CELL).select(
        *_CELL, "b", pmod(xxhash64("b"), "lanes").alias("lane")
    )
    probes = join_aggregate(
        _cells_within(points, radius_m, cell_size_m), salt_counts, _CELL
    ).select(
        *_CELL,
        point.alias("a"),
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
    )
    pairs = (
        repartition_fixed(probes, *_CELL, "lane")
        .join(targets, [*_CELL, "lane"])
        .filter(condition)
    )
    distances = pairs.select(
        "a", "b", great_circle_m("a.lat", "a.lng", "b.lat", "b.lng").alias("dist_m")
    )
    return distances.filter(col("dist_m") <= radius_m)


def _refine_candidate_cells(
    positions: DataFrame, target_points: DataFrame, group_col: str, cell_size_m: float
) -> DataFrame:
    """Return the finest-level cells that may contain each position's nearest target.

    `enough` is an upper bound on the distance to the nearest target, or null if unknown. From coarse to fine, a cell
    is pruned when the bounding box of its targets lies beyond that bound, and the boxes' farthest corners tighten it.
    """
    position_key = ["lat", "lng", group_col]
    bbox_aggs = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for agg_fn in (F.min, F.max)
        for axis in _AXES
    ]
    axis_offsets = [
        (col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"))
        for axis in _AXES
    ]
    min_distance = _norm(
        greatest(*offsets, lit(0.0)) for offsets in axis_offsets
    ).alias("at_least")
    max_distance = _norm(least(*offsets) for offsets in axis_offsets).alias("at_most")
    upper_bound = least(
        "enough", F.min("at_most").over(Window.partitionBy(*position_key))
    )
    is_candidate = col("enough").isNull() | (
        col("at_least") <= col("enough") + _SLACK_M
    )

    candidates, parent_level = positions.withColumns(to_cartesian("lat", "lng")), None
    for level in (
        *range(
            math.ceil(math.log2(_MAX_CELL_SIZE_M / cell_size_m)), 0, -_REFINEMENT_STEP
        ),
        0,
    ):
        boxes = target_points.groupBy(
            *(shiftright(cell, level).alias(cell) for cell in _CELL), group_col
        ).agg(*bbox_aggs)
        if parent_level is None:
            replicated_boxes = boxes.withColumn(
                "lane", explode(sequence(lit(0), lit(_REMOTE_SALT_BUCKETS - 1)))
            )
            salt = pmod(F.hash("lat", "lng"), lit(_REMOTE_SALT_BUCKETS))
            cells = candidates.withColumn("lane", salt).join(
                replicated_boxes, [group_col, "lane"]
            )
        else:
            parent_cols = dict(zip(_CELL, _PARENT, strict=True))
            boxes = boxes.withColumns(
                {
                    parent_cols[cell]: shiftright(cell, parent_level - level)
                    for cell in _CELL
                }
            )
            cells = candidates.withColumnsRenamed(parent_cols).join(
                boxes, [*_PARENT, group_col]
            )
        cells = cells.select(
            *position_key, *_AXES, *_CELL, "enough", min_distance, max_distance
        ).filter(is_candidate)
        candidates, parent_level = (
            cells.withColumn("enough", upper_bound).filter(is_candidate),
            level,
        )
    return candidates


def _assign_grid_cells(points: DataFrame, cell_size_m: float) -> DataFrame:
    cartesian_points = points.withColumns(to_cartesian("lat", "lng"))
    return cartesian_points.withColumns(
        {f"cell_{axis}": floor(col(axis) / cell_size_m) for axis in _AXES}
    )


def _cells_within(points: DataFrame, radius_m: float, cell_size_m: float) -> DataFrame:
    """Explode each point into one row per cell within `radius_m` of it along every axis."""
    df = points.withColumns(to_cartesian("lat", "lng"))
    for axis in _AXES:
        first, last = (
            floor((col(axis) + sign * (radius_m + _SLACK_M)) / cell_size_m)
            for sign in (-1, 1)
        )
        df = df.withColumn(f"cell_{axis}", explode(sequence(first, last)))
    return df


def _norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
