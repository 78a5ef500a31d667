"""Rebalance collection points across the routes in each area.

An area's routes are partitioned into spatial groups (the `squad` column); a typical area has only one. Stops are first
exchanged within each group. Groups whose road networks may overlap are then rebalanced together in small batches (the
`crew` column). Batches are reassigned until every adjacent pair has been processed together since either group last
changed, so all neighbouring routes are compared regardless of group boundaries.

Each batch is treated as one large route on the combined network of its members, and its distances are computed by the
task that rebalances it. Every accepted change reduces the total distance, which guarantees convergence.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from routeledger.functions.geo import z_order
from routeledger.functions.units import OVERFLOW_LENGTH_MM, metres
from routeledger.kernels.legs import GreatCircleLegs
from routeledger.kernels.paths import StreetGraph
from routeledger.kernels.tours import relocate_and_swap_vias, path_length, two_opt
from routeledger.operators.numbering import assign_range_partitions, running_sums
from routeledger.operators.routing.network import CLIP_M, box_tiles
from routeledger.operators.routing.streets import (
    Streets,
    clip_streets,
    compute_road_distances,
)
from routeledger.session import fixed_task_count
from routeledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Target number of stops per group. Routes are never split, so a group's last route may take it over the target.
SQUAD_STOPS = 500

# Maximum groups per batch. A larger batch covers more pairs per iteration, but its matrix must fit in one task.
CREW_SQUADS = 6

# Allowed relative deviation of a route's via count from the area mean, widened if needed to include its initial count.
LOAD_TOLERANCE = 0.1

_LENGTHS = ("listed", "reordered", "rebalanced")
_PAIR = ["squad", "partner"]


def rebalance_routes(
    routes: DataFrame,
    junctions: DataFrame,
    squad_stops: int = SQUAD_STOPS,
    tolerance: float = LOAD_TOLERANCE,
) -> DataFrame:
    """Return rebalanced `visits` for each packed route, identifying each stop by its original route and stop id.

    Each route keeps its start and end. `listed_m` is its original length, `reordered_m` its length after 2-opt alone,
    and `rebalanced_m` its length after exchanging stops. An area's total and maximum route lengths never increase.
    Routes without an area have no shared road network and are optimized individually.
    """
    plan = materialize(
        _group_routes(routes, squad_stops, tolerance).withColumn("crew", col("squad"))
    )
    junctions = materialize(junctions)
    plan = _rebalance_across_groups(_work(plan, junctions), junctions)

    visits = transform(
        F.slice("stops", 2, F.size("stops") - 2),
        lambda stop: stop.dropFields("lat", "lng"),
    )
    return plan.select(
        "route_id",
        "area_id",
        visits.alias("visits"),
        "vias_before",
        F.size(visits).alias("vias_after"),
        F.size(array_remove(visits["route_id"], col("route_id"))).alias(
            "vias_taken_over"
        ),
        *(metres(f"{name}_mm").alias(f"{name}_m") for name in _LENGTHS),
    )


def _group_routes(routes: DataFrame, squad_stops: int, tolerance: float) -> DataFrame:
    """Return each route with its `stops`, load bounds and group id (`squad`, the group's minimum `route_id`)."""
    region = struct("area_id", when(col("area_id").isNull(), col("route_id")))
    spatial_order = [z_order("center_lat", "center_lng"), "route_id"]
    partitioned = assign_range_partitions(
        routes.withColumn("region", region), ["region", *spatial_order]
    )
    with_totals = running_sums(
        partitioned, ["region"], spatial_order, so_far=F.size("stop_ids"), routes=lit(1)
    )
    load = F.size("vias")
    mean_load = col("so_far_total") / col("routes_total") - 2
    with_totals = with_totals.withColumn(
        "cut", floor((col("so_far") - F.size("stop_ids")) / squad_stops)
    )
    groups = with_totals.groupBy("region", "cut").agg(F.min("route_id").alias("squad"))
    stops = arrays_zip(
        array_repeat("route_id", F.size("stop_ids")), "stop_ids", "lats", "lngs"
    )
    return with_totals.join(groups, ["region", "cut"]).select(
        "route_id",
        "area_id",
        "squad",
        "center_lat",
        "center_lng",
        stops.cast(
            "array<struct<route_id: bigint, stop_id: int, lat: double, lng: double>>"
        ).alias("stops"),
        load.alias("vias_before"),
        least(load, floor(mean_load * (1 - tolerance))).alias("fewest"),
        greatest(load, ceil(mean_load * (1 + tolerance))).alias("most"),
        *(lit(None).cast("long").alias(f"{name}_mm") for name in _LENGTHS),
        lit(False).alias("has_changed"),
    )


def _rebalance_across_groups(plan: DataFrame, junctions: DataFrame) -> DataFrame:
    """Rebalance adjacent groups in batches until no pair is pending. Isolated groups pass through unchanged."""
    adjacent_pairs = materialize(
        _find_adjacent_groups(plan).withColumn("is_waiting", lit(True))
    )
    if adjacent_pairs.isEmpty():
        return plan
    paired_groups = adjacent_pairs.select(
        explode(array(*_PAIR)).alias("squad")
    ).distinct()
    isolated = plan.join(paired_groups, "squad", "left_anti")
    plan = plan.join(paired_groups, "squad", "left_semi")
    junctions = materialize(
        junctions.join(
            adjacent_pairs.select("area_id").distinct(), "area_id", "left_semi"
        )
    )
    for iteration in count(1):
        assignments = _assign_batches(adjacent_pairs.filter("is_waiting"), CREW_SQUADS)
        plan = materialize(plan.drop("crew").join(assignments, "squad", "left"))
        rebalanced = _work(plan.filter(col("crew").isNotNull()), junctions)
        plan = plan.filter(col("crew").isNull()).unionByName(rebalanced)
        adjacent_pairs = materialize(_update_pending_pairs(adjacent_pairs, rebalanced))
        _log.info("Regrouping turn %d is done", iteration)
        if adjacent_pairs.filter("is_waiting").isEmpty():
            break
    return isolated.unionByName(plan)


def _find_adjacent_groups(plan: DataFrame) -> DataFrame:
    tile_key = ["tile_row", "tile_column", "area_id"]
    group_tiles = box_tiles(plan, CLIP_M).select(*tile_key, "squad").distinct()
    pairs = group_tiles.join(
        group_tiles.withColumnRenamed("squad", "partner").hint("merge"), tile_key
    )
    return (
        pairs.filter(col("squad") < col("partner"))
        .groupBy("area_id", *_PAIR)
        .agg(F.count("*").alias("tiles"))
    )


def _assign_batches(pending_pairs: DataFrame, size: int) -> DataFrame:
    """Assign pending groups to batches (`crew`), greedily adding the unassigned group with the most shared tiles."""

    def assign_within_area(pairs: pa.Table) -> pa.Table:
        overlap, batch_by_group = defaultdict(Counter), {}
        for pair in pairs.to_pylist():
            overlap[pair["squad"]][pair["partner"]] = overlap[pair["partner"]][
                pair["squad"]
            ] = pair["tiles"]
        for seed_group in sorted(
            overlap, key=lambda group: (-overlap[group].total(), group)
        ):
            batch, scores = [], Counter([seed_group])
            for _ in range(size):
                if unassigned := [
                    group
                    for group in scores
                    if group not in batch_by_group and group not in batch
                ]:
                    batch.append(
                        min(unassigned, key=lambda group: (-scores[group], group))
                    )
                    scores.update(overlap[batch[-1]])
            if len(batch) > 1:
                batch_by_group |= dict.fromkeys(batch, seed_group)
        return pa.table(
            {"squad": list(batch_by_group), "crew": list(batch_by_group.values())}
        )

    return pending_pairs.groupBy("area_id").applyInArrow(
        assign_within_area, "squad bigint, crew bigint"
    )


def _update_pending_pairs(
    adjacent_pairs: DataFrame, rebalanced: DataFrame
) -> DataFrame:
    """Clear `is_waiting` for pairs processed in the same batch, and set it for other pairs if either group changed."""
    group_status = rebalanced.groupBy("squad", "crew").agg(bool_or("has_changed"))
    pairs = adjacent_pairs
    for side in _PAIR:
        pairs = pairs.join(
            group_status.toDF(side, f"{side}_crew", f"{side}_changed"), side, "left"
        )
    in_same_batch = (col("squad_crew") == col("partner_crew")).eqNullSafe(True)
    is_pending = (
        col("is_waiting") | col("squad_changed") | col("partner_changed")
    ).eqNullSafe(True)
    return pairs.withColumn("is_waiting", is_pending & ~in_same_batch).select(
        *adjacent_pairs.columns
    )


def _work(plan: DataFrame, junctions: DataFrame) -> DataFrame:
    """Exchange stops between the routes in each batch (`crew`). Batches that do not improve are left unchanged."""

    def rebalance_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            row
            for record_batch in record_batches
            for row in record_batch.to_struct_array()
        ):
            yield from _rebalance_batch(
                pa.Table.from_struct_array(row["members"].values),
                *_build_leg_matrix(row),
            ).to_batches()

    plan = plan.withColumn("has_changed", lit(False))
    centres = plan.select(
        col("crew").alias("route_id"), "area_id", "center_lat", "center_lng"
    )
    members = sort_array(
        collect_list(struct("route_id", *plan.drop("route_id").columns))
    ).alias("members")
    stops = flatten("members.stops")
    batches = (
        plan.groupBy("crew", "area_id")
        .agg(members)
        .withColumnRenamed("crew", "route_id")
        .withColumns(
            {
                "lats": stops["lat"],
                "lngs": stops["lng"],
                "stop_ids": sequence(lit(0), F.size(stops) - 1),
            }
        )
    )
    batches = _with_dense_road_matrix(clip_streets(batches, junctions, centres=centres))
    # Unlike hash partitioning, range partitioning gives each batch its own task when there are only a few.
    partitioned = batches.repartitionByRange(
        fixed_task_count(plan.sparkSession), xxhash64("route_id")
    )
    return materialize(
        partitioned.mapInArrow(
            rebalance_partition, batches.schema["members"].dataType.elementType
        )
    )


def _with_dense_road_matrix(streets: Streets) -> DataFrame:
    """Add a precomputed distance matrix (`roads_mm`) to batches whose network is too dense to search in one task."""
    if streets.dense is None:
        return streets.routes.withColumn("roads_mm", lit(None).cast("array<bigint>"))
    dense_batches = streets.routes.filter(
        col("box").isNull() & get("node_ids", 0).isNotNull()
    )
    roads_mm = flatten(
        sort_array(collect_list(struct("first", "roads_mm")))["roads_mm"]
    ).alias("roads_mm")
    matrices = (
        compute_road_distances(streets._replace(routes=dense_batches))
        .groupBy("route_id")
        .agg(roads_mm)
    )
    return streets.routes.join(matrices.hint("merge"), "route_id", "left")


def _build_leg_matrix(crew: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distance matrix and a mask of unroutable legs, which fall back to great-circle distance."""
    great_circle = GreatCircleLegs(
        crew["lats"].values.to_numpy(), crew["lngs"].values.to_numpy()
    )
    if crew["box"].is_valid:
        graph = StreetGraph(crew["box"].values)
        node_indices = graph.node_ids.searchsorted(crew["node_ids"].values.to_numpy())
        roads_mm = graph.lengths_mm(node_indices, node_indices)
    else:
        roads_mm = (
            crew["roads_mm"].values
            if crew["roads_mm"].is_valid
            else pa.nulls(len(great_circle) ** 2, pa.int64())
        )
    legs = np.array(roads_mm.fill_null(-1)).reshape(len(great_circle), -1)
    if legs.max() >= OVERFLOW_LENGTH_MM:
        raise ValueError("a drive is too long to be measured exactly")
    unroutable = legs < 0
    for origin in np.flatnonzero(unroutable.any(axis=1)):
        targets = np.flatnonzero(unroutable[origin])
        legs[origin, targets] = great_circle[origin, targets]
    return legs, unroutable


def _rebalance_batch(
    crew: pa.Table, legs: np.ndarray, unroutable: np.ndarray
) -> pa.Table:
    stops = crew["stops"].chunk(0).flatten()
    stop_counts = crew["stops"].chunk(0).value_lengths().to_numpy()
    original = np.split(np.arange(len(stops)), stop_counts.cumsum()[:-1])
    reordered = [two_opt(legs, path) for path in original]
    rebalanced = relocate_and_swap_vias(
        legs, unroutable, reordered, crew["fewest"].to_numpy(), crew["most"].to_numpy()
    )
    paths = dict(zip(_LENGTHS, (original, reordered, rebalanced), strict=True))
    updates = {
        f"{name}_mm": [path_length(legs, path) for path in paths[name]]
        for name in _LENGTHS
    }
    if not crew["rebalanced_mm"].null_count:
        before_mm = crew["rebalanced_mm"].to_pylist()
        after_mm = updates["rebalanced_mm"]
        if sum(after_mm) >= min(sum(before_mm), sum(updates["reordered_mm"])) or max(
            after_mm
        ) > max(before_mm):
            return crew
        updates = {
            "rebalanced_mm": after_mm,
            "has_changed": [
                not same for same in map(np.array_equal, original, rebalanced)
            ],
        }
    order = np.concatenate(rebalanced)
    offsets = np.cumsum([0, *map(len, rebalanced)])
    updates["stops"] = pa.ListArray.from_arrays(offsets, stops.take(order))
    return pa.table(
        {name: updates.get(name, crew[name]) for name in crew.column_names}, crew.schema
    )
