"""Road network operators: edge and node extraction, speed imputation, connectivity, and per-route clipping.

Each area is an independent graph, even if node ids overlap across areas.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    radians,
    sequence,
    struct,
    try_divide,
    when,
)

from routeledger.functions.geo import EARTH_RADIUS_M, is_valid_coordinate, z_order
from routeledger.functions.units import (
    checked_length_mm,
    is_finite,
    metres,
    millimetres,
)
from routeledger.operators.graphs.blocks import (
    NODE_KEY,
    MAX_EDGES_PER_TASK,
    distinct_endpoints,
    reverse_edges,
)
from routeledger.operators.graphs.components import (
    COMPONENT_KEY,
    component_sizes,
    strong_components,
    weak_components,
)
from routeledger.operators.graphs.reach import nearest_sources
from routeledger.operators.proximity import nearest
from routeledger.operators.routing.stops import STOP_KEY
from routeledger.operators.rows import join_aggregate, once
from routeledger.sources.scratch import materialize

EDGE_KEY = ["area_id", "src", "dst", "edge_key"]

# Values of `highway` that a truck cannot use.
UNDRIVABLE_CLASSES = (
    "footway",
    "path",
    "cycleway",
    "pedestrian",
    "steps",
    "track",
    "service",
    "construction",
)

# Half the side length, in metres, of the bounding box around a route's centre.
CLIP_M = 1500.0

_TO_GRAPH_COLUMNS = {"area_id": "graph", "node_id": "node", "component_id": "component"}
_FROM_GRAPH_COLUMNS = {
    graph_name: name for name, graph_name in _TO_GRAPH_COLUMNS.items()
}


def edge_rejection_reason() -> Column:
    """Return the reason a raw edge fails validation, or null if it is valid."""
    has_valid_length = ((col("length_m") >= 0) & is_finite("length_m")).eqNullSafe(True)
    has_valid_coords = is_valid_coordinate("src_lat", "src_lng") & is_valid_coordinate(
        "dst_lat", "dst_lng"
    )
    return when(~has_valid_length, "bad_length").when(~has_valid_coords, "bad_position")


def is_drivable() -> Column:
    return (
        col("highway").isNotNull()
        & ~col("highway").isin(*UNDRIVABLE_CLASSES)
        & edge_rejection_reason().isNull()
    )


def posted_kph() -> Column:
    """Return the edge's speed limit if it is positive and finite, otherwise null."""
    return when(
        (col("maxspeed_kph") > 0) & is_finite("maxspeed_kph"), col("maxspeed_kph")
    )


def drivable_edges(raw_edges: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated drivable edges with their key and the given columns."""
    return once(raw_edges.filter(is_drivable()), *EDGE_KEY, *columns)


def invalid_edges(raw_edges: DataFrame) -> DataFrame:
    return (
        raw_edges.withColumn("reason", edge_rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def junctions(raw_edges: DataFrame) -> DataFrame:
    """Return each drivable node with its coordinates and `exits`, an adjacency list of (`dst`, `length_mm`).

    If rows have conflicting coordinates for a node, the minimum (lat, lng) is used.
    """

    def endpoint_struct(name: str, out_edge: Column) -> Column:
        position = struct(
            col(f"{name}_lat").alias("lat"), col(f"{name}_lng").alias("lng")
        )
        return struct(
            col(name).alias("node_id"),
            position.alias("position"),
            out_edge.alias("exit"),
        )

    out_edge = struct("dst", millimetres("length_m").alias("length_mm"))
    endpoint_rows = inline(
        array(endpoint_struct("src", out_edge), endpoint_struct("dst", lit(None)))
    )
    endpoints = raw_edges.filter(is_drivable()).select("area_id", endpoint_rows)
    nodes = endpoints.groupBy("node_id", "area_id").agg(
        F.min("position").alias("at"), collect_set("exit").alias("exits")
    )
    return nodes.select("area_id", "node_id", "at.lat", "at.lng", "exits")


def network_nodes(raw_edges: DataFrame) -> DataFrame:
    return junctions(raw_edges).drop("exits")


def with_node_coordinates(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each edge's endpoint coordinates as `src_lat`, `src_lng`, `dst_lat` and `dst_lng`."""
    for endpoint in ("src", "dst"):
        renamed = nodes.withColumnsRenamed(
            {"node_id": endpoint, "lat": f"{endpoint}_lat", "lng": f"{endpoint}_lng"}
        )
        edges = join_aggregate(edges, renamed, [endpoint, "area_id"])
    return edges


def network_size(raw_edges: DataFrame) -> DataFrame:
    """Return each area's drivable node count, edge count and total length, plus its dropped edge count."""
    drivable = col("drivable")
    edge_stats = (
        once(raw_edges, *EDGE_KEY, "length_m", is_drivable().alias("drivable"))
        .groupBy("area_id")
        .agg(
            count_if(drivable).alias("edge_count"),
            count_if(~drivable).alias("dropped_count"),
            F.sum(when(drivable, col("length_m")).otherwise(0.0)).alias("length_m"),
        )
    )
    node_stats = (
        distinct_endpoints(_as_graph(raw_edges))
        .groupBy(col("graph").alias("area_id"))
        .count()
    )
    node_count = coalesce("count", lit(0)).alias("node_count")
    return edge_stats.join(node_stats, "area_id", "left").select(
        "area_id", node_count, "edge_count", "dropped_count", "length_m"
    )


def impute_edge_speeds(raw_edges: DataFrame) -> DataFrame:
    """Return drivable edges with `speed_kph` and `speed_source`, imputing missing speeds.

    Uses the posted limit, falling back to the road class mean in the area, then to the mean of the area's class means.
    """
    edges = drivable_edges(
        raw_edges, "length_m", "highway", posted_kph().alias("posted")
    )
    mean_speeds = edges.groupBy("area_id", "highway").agg(avg("posted").alias("class"))
    mean_speeds = mean_speeds.withColumn(
        "area", avg("class").over(Window.partitionBy("area_id"))
    )
    sources = ("posted", "class", "area")
    source = coalesce(
        *(when(col(name).isNotNull(), name) for name in sources), lit("none")
    )
    return edges.join(mean_speeds, ["area_id", "highway"]).select(
        *EDGE_KEY,
        "highway",
        "length_m",
        coalesce(*sources).alias("speed_kph"),
        source.alias("speed_source"),
    )


def edge_travel_times(edges: DataFrame) -> DataFrame:
    """Add `travel_s` to edges that have `length_m` and `speed_kph`."""
    return edges.withColumn("travel_s", try_divide(col("length_m") * 3.6, "speed_kph"))


def within_box(lat: Column, lng: Column, clip_m: float) -> Column:
    """Check whether a point is in the bounding box around (`center_lat`, `center_lng`). No antimeridian wrapping."""
    half_height = math.degrees(clip_m / EARTH_RADIUS_M)
    half_width = half_height / cos(radians("center_lat"))
    return (F.abs(lat - col("center_lat")) <= half_height) & (
        F.abs(lng - col("center_lng")) <= half_width
    )


def box_tiles(centres: DataFrame, clip_m: float) -> DataFrame:
    """Explode each centre into one row per map tile (`tile_row`, `tile_column`) that its bounding box intersects.

    Tiles and boxes both widen towards the poles, so a box covers about nine tiles.
    """
    tile_height, tile_width = _tile_size(clip_m)

    def explode_tiles(
        centre: str, radius: Column, limit: float, size: Column
    ) -> Column:
        radius = radius * (1 + 1e-6)
        low = greatest(col(centre) - radius, lit(-limit))
        high = least(col(centre) + radius, lit(limit))
        return explode(sequence(floor(low / size), floor(high / size)))

    rows = centres.withColumn(
        "tile_row",
        explode_tiles("center_lat", lit(tile_height), 90.0, lit(tile_height)),
    )
    return rows.withColumn(
        "tile_column",
        explode_tiles(
            "center_lng", tile_height / cos(radians("center_lat")), 180.0, tile_width
        ),
    )


def clip_points(
    points: DataFrame,
    centres: DataFrame,
    clip_m: float,
    lat_col: str = "lat",
    lng_col: str = "lng",
) -> DataFrame:
    """Spatially join each centre to the points in the same area that fall within its bounding box.

    The join key includes the map tile, so a route is only compared with nearby points regardless of area size.
    """
    tile_height, tile_width = _tile_size(clip_m)
    tiled = points.withColumn("tile_row", floor(col(lat_col) / tile_height))
    tiled = tiled.withColumn("tile_column", floor(col(lng_col) / tile_width))
    candidates = tiled.join(
        box_tiles(centres, clip_m), ["tile_row", "tile_column", "area_id"]
    )
    return candidates.filter(within_box(col(lat_col), col(lng_col), clip_m)).drop(
        "tile_row", "tile_column"
    )


def clip_network(
    raw_edges: DataFrame, centres: DataFrame, clip_m: float = CLIP_M
) -> DataFrame:
    """For each route, return the drivable edges in its area with both endpoints inside its bounding box."""
    edges = with_node_coordinates(
        drivable_edges(raw_edges, "length_m"), network_nodes(raw_edges)
    )
    src_clipped = clip_points(edges, centres, clip_m, "src_lat", "src_lng")
    clipped = src_clipped.filter(within_box(col("dst_lat"), col("dst_lng"), clip_m))
    return clipped.select("route_id", "src", "dst", "edge_key", "area_id", "length_m")


def snap_to_network(stops: DataFrame, nodes: DataFrame) -> DataFrame:
    """Snap each valid stop to the nearest `node_id` in its route's `area_id`, keeping `role` and adding `gap_m`."""
    query_points = stops.select(
        *STOP_KEY, "role", col("route_area_id").alias("area_id"), "lat", "lng"
    )
    return nearest(query_points, nodes, "area_id", "node_id").drop("lat", "lng")


def road_components(
    raw_edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each node with its weakly connected component and flag the largest component in each area."""
    nodes = materialize(
        weak_components(
            _as_graph(raw_edges).select("graph", "src", "dst"), max_task_edges
        )
    )
    components = component_sizes(nodes)
    largest = min_by("component", struct(-col("component_size"), "component"))
    components = join_aggregate(
        components, components.groupBy("graph").agg(largest.alias("largest")), "graph"
    )
    is_largest = (col("component") == col("largest")).alias("is_largest")
    labelled = join_aggregate(nodes, components, COMPONENT_KEY)
    return labelled.select(
        "graph", "node", "component", "component_size", is_largest
    ).withColumnsRenamed(_FROM_GRAPH_COLUMNS)


def stranded_stops(
    snapped_stops: DataFrame,
    raw_edges: DataFrame,
    max_task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Flag snapped stops outside the strongly connected component of their route's start (no round trip exists)."""
    nodes = materialize(
        strong_components(_as_graph(raw_edges).drop("cost"), max_task_edges)
    )
    stops = snapped_stops.withColumnsRenamed(_TO_GRAPH_COLUMNS).join(nodes, NODE_KEY)
    depots = stops.filter(col("role") == "start").select(
        "route_id", col("component").alias("depot_component")
    )
    stops = join_aggregate(stops, component_sizes(nodes), COMPONENT_KEY).join(
        depots, "route_id"
    )
    is_stranded = (col("component") != col("depot_component")).alias("stranded")
    return stops.select(
        *STOP_KEY, "node", "component", "component_size", is_stranded
    ).withColumnsRenamed(_FROM_GRAPH_COLUMNS)


def stop_coverage(
    snapped_stops: DataFrame,
    raw_edges: DataFrame,
    max_task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each node's nearest snapped stop by driving distance, or nulls if no stop is reachable."""
    edges = _as_graph(raw_edges)
    sources = (
        snapped_stops.withColumnsRenamed(_TO_GRAPH_COLUMNS)
        .filter(col("node").isNotNull())
        .select(*NODE_KEY, *STOP_KEY)
    )
    coverage = distinct_endpoints(edges).join(
        nearest_sources(reverse_edges(edges), sources, max_task_edges), NODE_KEY, "left"
    )
    dist_m = metres(checked_length_mm("cost")).alias("dist_m")
    return coverage.select("graph", "node", *STOP_KEY, dist_m).withColumnsRenamed(
        _FROM_GRAPH_COLUMNS
    )


def _tile_size(clip_m: float) -> tuple[float, Column]:
    """Return the tile height and width in degrees. The width depends on `tile_row`."""
    if clip_m <= 0:
        raise ValueError("clip_m must be positive")
    tile_height = math.degrees(clip_m / EARTH_RADIUS_M)
    poleward_lat = least((F.abs(col("tile_row") + 0.5) + 1.5) * tile_height, lit(90.0))
    return tile_height, tile_height / cos(radians(poleward_lat))


def _as_graph(raw_edges: DataFrame) -> DataFrame:
    """Convert drivable edges to the graph operators' schema. Duplicates are kept, as those operators tolerate them."""
    return raw_edges.filter(is_drivable()).select(
        col("area_id").alias("graph"),
        "src",
        "dst",
        millimetres("length_m").alias("cost"),
        z_order("src_lat", "src_lng").alias("place"),
    )
