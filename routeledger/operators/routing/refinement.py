"""Evaluate route solutions and improve them with local search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from routeledger.functions.units import metres, percent
from routeledger.kernels.legs import GreatCircleLegs, Legs
from routeledger.kernels.tours import (
    mean_tour_length,
    path_length,
    optimal_tour_length,
    minimum_spanning_tree_length,
    two_opt,
)
from routeledger.operators.routing.distances import ensure_matrix
from routeledger.operators.rows import repartition_fixed

# The exact optimum is only computed for routes with at most this many vias.
MAX_EXACT_VIAS = 10


def optimality_gap(
    routes: DataFrame, solutions: DataFrame, max_exact_vias: int = MAX_EXACT_VIAS
) -> DataFrame:
    """Compare each packed route's solution, if any, with the mean random tour length, a lower bound and the optimum.

    The lower bound is the length of the stops' minimum spanning tree. `gap_pct` is relative to the optimum when
    known, and to the lower bound otherwise.
    """

    def compute_bounds(route: NamedTuple, legs: Legs) -> tuple:
        via_count = len(legs) - 2
        optimum = optimal_tour_length(legs) if via_count <= max_exact_vias else None
        return (
            route.route_id,
            via_count,
            mean_tour_length(legs),
            minimum_spanning_tree_length(legs),
            optimum,
        )

    schema = "route_id bigint, via_count int, mean_mm double, tree_mm bigint, optimum_mm bigint"
    metrics = _map_routes(routes, compute_bounds, schema).join(
        solutions.select("route_id", "dist_mm"), "route_id", "left"
    )
    reference_mm = coalesce("optimum_mm", "tree_mm")
    return metrics.select(
        "route_id",
        "via_count",
        metres("dist_mm").alias("best_m"),
        metres("mean_mm").alias("mean_random_m"),
        metres("tree_mm").alias("lower_bound_m"),
        metres("optimum_mm").alias("optimum_m"),
        percent(col("dist_mm") - reference_mm, reference_mm).alias("gap_pct"),
    )


def improve_with_two_opt(routes: DataFrame, solutions: DataFrame) -> DataFrame:
    """Apply 2-opt to each solution until it reaches a local optimum. `start_mm` is the initial length."""

    def improve_route(route: NamedTuple, legs: Legs) -> tuple:
        path = two_opt(
            legs,
            np.concatenate(
                [[0], np.searchsorted(route.stop_ids, route.visits), [len(legs) - 1]]
            ),
        )
        return (
            route.route_id,
            route.dist_mm,
            route.stop_ids[path[1:-1]],
            path_length(legs, path),
        )

    initial_solutions = routes.join(
        solutions.select("route_id", "visits", "dist_mm"), "route_id"
    )
    schema = "route_id bigint, start_mm bigint, visits array<int>, dist_mm bigint"
    return _map_routes(initial_solutions, improve_route, schema, "visits", "dist_mm")


def _map_routes(
    routes: DataFrame,
    func: Callable[[NamedTuple, Legs], tuple],
    schema: str,
    *columns: str,
) -> DataFrame:
    """Apply `func` to each route (including the extra `columns`) and its leg distances, returning one row per route."""

    def process_route(route: NamedTuple) -> tuple:
        if route.leg_mm is None:
            return func(route, GreatCircleLegs(route.lats, route.lngs))
        return func(route, route.leg_mm.reshape(len(route.stop_ids), -1))

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(process_route, batch.itertuples()))

    inputs = ensure_matrix(repartition_fixed(routes)).select(
        "route_id", "stop_ids", "lats", "lngs", "leg_mm", *columns
    )
    return inputs.mapInPandas(process_partition, schema)
