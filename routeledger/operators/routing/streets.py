"""Clip the street network around each route and run shortest-path searches on it.

Streets are clipped to a bounding box around the route's centre, and each stop is snapped once to the nearest node.
Every box is sized first. A small box is packed into its route's row and searched in a single task. A dense box stays
in a DataFrame and uses a distributed block search, with the same result.

Origins are batched into stripes so that a very long route is split across tasks. Each search adds an array column
to the stripes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeledger.functions.geo import great_circle_m, z_order
from routeledger.functions.units import OVERFLOW_LENGTH_MM
from routeledger.kernels.paths import StreetGraph
from routeledger.operators.graphs.blocks import (
    NODE_KEY,
    MAX_EDGES_PER_TASK,
    join_endpoint_labels,
)
from routeledger.operators.graphs.reach import nearest_sources
from routeledger.operators.routing.network import CLIP_M, clip_points
from routeledger.operators.rows import join_aggregate, repartition_fixed
from routeledger.session import fixed_task_count
from routeledger.sources.scratch import materialize

ORIGINS_PER_STRIPE = 64

# Keep output batches small because the stripes of a long route hold large arrays.
_ROWS_PER_BATCH = 16

_JUNCTION_COLUMNS = ["node_id", "lat", "lng", "exits"]
_STRIPE_KEY = ["route_id", "first"]


class Streets(NamedTuple):
    """`routes` holds packed routes with their stops' snapped `node_ids` and their junctions in `box`.

    Both are null for a route without streets. `box` is also null when the route's junctions are stored in `dense`.
    """

    routes: DataFrame
    dense: DataFrame | None
    task_edges: int


def clip_streets(
    routes: DataFrame,
    junctions: DataFrame,
    clip_m: float = CLIP_M,
    centres: DataFrame | None = None,
    task_edges: int = MAX_EDGES_PER_TASK,
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> Streets:
    """Clip each route's streets and snap its stops. A route with multiple `centres` gets the union of their streets."""
    location_cols = ["route_id", "area_id", "center_lat", "center_lng"]
    clipped = clip_points(
        junctions, (centres or routes).select(*location_cols), clip_m
    ).select("route_id", *_JUNCTION_COLUMNS)
    clipped = clipped.dropDuplicates(["node_id", "route_id"]) if centres else clipped
    # Salt each box into parts small enough for one task. Nearly all boxes need only one part.
    part_counts = clipped.groupBy("route_id").agg(
        ceil(F.sum(size("exits") + 1) / task_edges).alias("parts")
    )
    part_counts = part_counts.where(col("parts") > 1)
    num_parts = coalesce("parts", lit(1))
    key = ["route_id", "part"]
    salted = join_aggregate(clipped, part_counts, "route_id", "left").withColumn(
        "part", pmod(xxhash64("node_id"), num_parts)
    )
    boxes = (
        repartition_fixed(salted, *key)
        .groupBy(*key)
        .agg(collect_list(struct(*_JUNCTION_COLUMNS)).alias("box"))
    )
    replicated = join_aggregate(routes, part_counts, "route_id", "left").withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    )

    def snap(graph: StreetGraph, lats: np.ndarray, lngs: np.ndarray) -> np.ndarray:
        return graph.node_ids[graph.nearest(lats, lngs)]

    with_boxes = (
        repartition_fixed(replicated, *key).join(boxes, key, "left").drop("part")
    )
    snapped = save(
        _search_in_tasks(with_boxes, snap, "node_ids array<bigint>", "lats", "lngs")
    )
    single_part = snapped.where(col("parts").isNull()).drop("parts")
    multi_part = snapped.where(col("parts").isNotNull())
    if multi_part.select("route_id").isEmpty():
        return Streets(single_part, None, task_edges)
    dense_routes = routes.join(_merge_nearest_nodes(multi_part), "route_id")
    dense_junctions = multi_part.select("route_id", inline("box"))
    return Streets(
        single_part.unionByName(materialize(dense_routes), allowMissingColumns=True),
        dense_junctions,
        task_edges,
    )


def split_into_stripes(routes: DataFrame) -> DataFrame:
    """Explode routes into one row per stripe, with the index of its first origin in `first`."""
    return routes.withColumn(
        "first",
        explode(sequence(lit(0), size("stop_ids") - 1, lit(ORIGINS_PER_STRIPE))),
    )


def explode_origins(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one row per origin, with its stop index in `i`."""
    last = least(col("first") + ORIGINS_PER_STRIPE, size("stop_ids")) - 1
    return stripes.withColumn("i", explode(sequence("first", last)))


def compute_road_distances(streets: Streets) -> DataFrame:
    """Return stripes with `roads_mm`, the row-major origin-to-stop distance matrix. Unreachable pairs are null."""
    stripe_size = ORIGINS_PER_STRIPE

    def search_local(graph: StreetGraph, node_ids: np.ndarray, first: int) -> pa.Array:
        node_indices = graph.node_ids.searchsorted(node_ids)
        return graph.lengths_mm(node_indices[first : first + stripe_size], node_indices)

    def search_distributed(stripes: DataFrame) -> DataFrame:
        trips = _as_trips(explode_origins(stripes))
        costs = _compute_path_costs(
            _build_trip_edges(trips, streets), trips, "origin", streets
        )
        cells = trips.select(
            *_STRIPE_KEY, "graph", "i", posexplode("node_ids").alias("j", "node")
        )
        return (
            cells.join(costs, NODE_KEY, "left")
            .groupBy(*_STRIPE_KEY)
            .agg(_collect_sorted("cost", "i", "j").alias("roads_mm"))
        )

    return _search(streets, search_local, search_distributed, "roads_mm array<bigint>")


def trace_shortest_paths(streets: Streets, with_detours: bool = False) -> DataFrame:
    """Return stripes with `legs`: the distance (`road_mm`) and node path (`course`) from each origin to the next stop.

    Ties are broken by fewest edges, then lowest node ids. `with_detours` populates `detours_mm` with the leg's
    distance when each street on its path is closed in turn, or null if the closure makes the next stop unreachable.
    """
    stripe_size = ORIGINS_PER_STRIPE

    def search_local(
        graph: StreetGraph, node_ids: np.ndarray, first: int
    ) -> list[tuple]:
        legs = []
        for endpoints in pairwise(
            graph.node_ids.searchsorted(
                node_ids[first : first + stripe_size + 1]
            ).tolist()
        ):
            length, path = graph.drive(*endpoints)
            path_nodes = list(
                zip(
                    *(
                        values[path].tolist()
                        for values in (graph.node_ids, graph.lat, graph.lng)
                    ),
                    strict=True,
                )
            )
            legs.append(
                (
                    length,
                    path_nodes,
                    [
                        graph.drive(*endpoints, street)[0]
                        for street in pairwise(path)
                        if with_detours
                    ],
                )
            )
        return legs

    def search_distributed(stripes: DataFrame) -> DataFrame:
        trips = _as_trips(
            explode_origins(stripes).where(col("i") < size("stop_ids") - 1)
        )
        legs = materialize(_reconstruct_paths(trips, streets))
        if with_detours:
            legs = legs.join(_compute_detours(legs, streets), ["route_id", "i"], "left")
        detours = coalesce(
            "detours_mm" if with_detours else lit(None), array().cast("array<bigint>")
        )
        legs = legs.withColumn(
            "leg", struct("road_mm", "course", detours.alias("detours_mm"))
        )
        return legs.groupBy(*_STRIPE_KEY).agg(_collect_sorted("leg", "i").alias("legs"))

    path_schema = "array<struct<node_id: bigint, lat: double, lng: double>>"
    schema = f"legs array<struct<road_mm: bigint, course: {path_schema}, detours_mm: array<bigint>>>"
    return _search(streets, search_local, search_distributed, schema)


def _search(
    streets: Streets,
    search_local: Callable,
    search_distributed: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Search every stripe. Local searches are range-partitioned by route so their output can be read by route."""
    stripes = split_into_stripes(
        streets.routes.select(
            "route_id", "area_id", "stop_ids", "lats", "lngs", "node_ids", "box"
        )
    )
    is_dense = col("box").isNull() & get("node_ids", 0).isNotNull()
    partitioned = stripes.where(~is_dense).repartitionByRange(
        fixed_task_count(stripes.sparkSession), *_STRIPE_KEY
    )
    local_results = _search_in_tasks(
        partitioned.sortWithinPartitions(*_STRIPE_KEY),
        search_local,
        schema,
        "node_ids",
        "first",
        keep_box=False,
    )
    if streets.dense is None:
        return local_results
    dense_stripes = stripes.where(is_dense).drop("box")
    return local_results.unionByName(
        dense_stripes.join(search_distributed(dense_stripes), _STRIPE_KEY, "left")
    )


def _search_in_tasks(
    df: DataFrame,
    search_fn: Callable,
    result_ddl: str,
    *input_cols: str,
    keep_box: bool = True,
) -> DataFrame:
    """Add an array column by applying `search_fn` to each row's `box` and `input_cols`; null if `box` is null."""
    result_schema = StructType.fromDDL(result_ddl)
    base_schema = (df if keep_box else df.drop("box")).schema
    (field,), base_cols, batch_size = (
        to_arrow_schema(result_schema),
        base_schema.names,
        _ROWS_PER_BATCH,
    )

    def search_row(box: pa.ListScalar, *values: pa.Scalar) -> pa.Array:
        if not box.is_valid:
            return pa.nulls(1, field.type)
        args = (
            value.values.to_numpy() if pa.types.is_list(value.type) else value.as_py()
            for value in values
        )
        result = pa.array(
            search_fn(StreetGraph(box.values), *args), field.type.value_type
        )
        return pa.ListArray.from_arrays([0, len(result)], result, field.type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            results = map(
                search_row, chunk["box"], *(chunk[name] for name in input_cols)
            )
            yield chunk.select(base_cols).append_column(
                field, pa.concat_arrays(list(results))
            )

    return df.mapInArrow(process_batches, StructType([*base_schema, *result_schema]))


def _merge_nearest_nodes(parts: DataFrame) -> DataFrame:
    """Select each stop's nearest node from the candidates found in each part of a dense box."""
    candidates = parts.select(
        "route_id",
        posexplode(arrays_zip("node_ids", "lats", "lngs")).alias("i", "stop"),
    )
    nodes = parts.select("route_id", inline("box"))
    with_coords = candidates.withColumn("node_id", col("stop.node_ids")).join(
        nodes, ["node_id", "route_id"]
    )
    nearest = min_by(
        "node_id",
        struct(great_circle_m("stop.lats", "stop.lngs", "lat", "lng"), "node_id"),
    )
    stops = with_coords.groupBy("route_id", "i").agg(nearest.alias("node_id"))
    return stops.groupBy("route_id").agg(
        _collect_sorted("node_id", "i").alias("node_ids")
    )


def _collect_sorted(value_col: str, *sort_cols: str) -> Column:
    return sort_array(collect_list(struct(*sort_cols, value_col)))[value_col]


def _as_trips(df: DataFrame) -> DataFrame:
    """Assign each dense-box search a unique `graph` id, an `origin` node (stop `i`) and a `target` (the next stop)."""
    endpoints = {
        "origin": get("node_ids", col("i")),
        "target": get("node_ids", col("i") + 1),
    }
    return materialize(
        df.withColumns({"graph": monotonically_increasing_id(), **endpoints})
    )


def _build_trip_edges(
    trips: DataFrame, streets: Streets, *extra_cols: str
) -> DataFrame:
    """Build each trip's edge list. A self-loop keeps the origin in the graph even if it is isolated."""
    z_index = z_order("lat", "lng").alias("place")
    out_edges = streets.dense.select(
        "route_id", col("node_id").alias("src"), z_index, inline("exits")
    )
    internal_edges = out_edges.join(
        streets.dense.select("route_id", col("node_id").alias("dst")),
        ["dst", "route_id"],
        "left_semi",
    )
    cost = least("length_mm", lit(OVERFLOW_LENGTH_MM)).alias("cost")
    edges = internal_edges.join(
        trips.select("route_id", "graph", *extra_cols), "route_id"
    ).select("graph", "src", "dst", cost, "place", *extra_cols)
    return edges.union(
        trips.select("graph", "origin", "origin", lit(0), lit(0), *extra_cols)
    )


def _compute_path_costs(
    edges: DataFrame, trips: DataFrame, source_col: str, streets: Streets
) -> DataFrame:
    sources = trips.select(
        "graph", col(source_col).alias("node"), lit(0).alias("source")
    )
    return materialize(
        nearest_sources(materialize(edges), sources, streets.task_edges).drop("source")
    )


def _reconstruct_paths(trips: DataFrame, streets: Streets) -> DataFrame:
    """Filter edges to shortest paths, then to those with the fewest hops, and backtrack from the target."""

    def filter_tight_edges(edges: DataFrame, costs: DataFrame) -> DataFrame:
        tight_edges = join_endpoint_labels(edges, costs, "cost").where(
            col("src_cost") + col("cost") == col("dst_cost")
        )
        return tight_edges.select(*edges.columns).withColumn(
            "cost", (col("src") != col("dst")).cast("long")
        )

    edges = _build_trip_edges(trips, streets)
    distances = _compute_path_costs(edges, trips, "origin", streets)
    shortest_path_edges = materialize(filter_tight_edges(edges, distances))
    min_hop_edges = filter_tight_edges(
        shortest_path_edges,
        _compute_path_costs(shortest_path_edges, trips, "origin", streets),
    )
    predecessors = min_hop_edges.groupBy("graph", col("dst").alias("node")).agg(
        F.min("src").alias("dst"), F.min("place").alias("place")
    )
    predecessors = predecessors.select(
        "graph",
        col("node").alias("src"),
        "dst",
        lit(1).cast("long").alias("cost"),
        "place",
    )
    trips = trips.join(
        distances.withColumnsRenamed({"node": "target", "cost": "road_mm"}),
        ["target", "graph"],
        "left",
    )
    path_nodes = _compute_path_costs(
        predecessors, trips.where(col("road_mm").isNotNull()), "target", streets
    ).join(trips, "graph")
    path_points = path_nodes.withColumnRenamed("node", "node_id").join(
        streets.dense, ["node_id", "route_id"]
    )
    path_points = path_points.withColumns(
        {"step": -col("cost"), "point": struct("node_id", "lat", "lng")}
    )
    legs = trips.join(
        path_points.groupBy("graph").agg(
            _collect_sorted("point", "step").alias("course")
        ),
        "graph",
        "left",
    )
    return legs.withColumn("course", coalesce("course", array()))


def _compute_detours(legs: DataFrame, streets: Streets) -> DataFrame:
    nodes = col("course.node_id")
    hops = legs.select(
        "*", posexplode(F.slice(nodes, 2, size(nodes))).alias("hop", "to_node")
    )
    trips = _as_trips(
        hops.select(
            "route_id",
            "i",
            "node_ids",
            "hop",
            F.slice(nodes, col("hop") + 1, 2).alias("closed"),
        )
    )
    is_open = sort_array(array("src", "dst")) != sort_array("closed")
    costs = _compute_path_costs(
        _build_trip_edges(trips, streets, "closed").where(is_open).drop("closed"),
        trips,
        "origin",
        streets,
    )
    target_costs = trips.withColumnRenamed("target", "node").join(
        costs, NODE_KEY, "left"
    )
    return target_costs.groupBy("route_id", "i").agg(
        _collect_sorted("cost", "hop").alias("detours_mm")
    )
