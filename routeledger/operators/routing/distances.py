"""Great-circle and road distances between the stops of a route.

Road distances are computed between the nodes that `streets` snapped the stops to, excluding the snap distance.
Pairs with no path fall back to the great-circle distance between the stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from routeledger.functions.geo import great_circle_m
from routeledger.functions.units import checked_length_mm, metres, millimetres
from routeledger.operators.routing.stops import STOP_KEY
from routeledger.operators.routing.streets import (
    Streets,
    compute_road_distances,
    explode_origins,
    split_into_stripes,
    trace_shortest_paths,
)
from routeledger.operators.rows import repartition_fixed

PAIR = ["route_id", "from_id", "to_id"]

ROAD = "road"
HAVERSINE = "haversine"
MIXED = "mixed"

# Maximum number of stops for which a route's great-circle matrix is stored in its row.
MATRIX_STOPS = 1000


def great_circle_matrix(routes: DataFrame) -> DataFrame:
    """Return every ordered stop pair of each packed route, with coordinates and the great-circle `dist_m`."""
    striped = repartition_fixed(
        split_into_stripes(routes.select("route_id", "stop_ids", "lats", "lngs")),
        "route_id",
        "first",
    )
    return _explode_pairs(striped).select(
        *_pair_columns(), straight_m(col("i"), col("j")).alias("dist_m")
    )


def road_matrix(streets: Streets) -> DataFrame:
    """Return every ordered stop pair of each route, range-partitioned by route, with `dist_m` and its `source`.

    Rows also include both stops' coordinates, the great-circle `straight_m`, and `road_mm` (null if no path exists).
    """
    road_mm = col("roads_mm")[(col("i") - col("first")) * size("stop_ids") + col("j")]
    return _with_fallback(_explode_pairs(compute_road_distances(streets)), road_mm)


def snapped_nodes(streets: Streets) -> DataFrame:
    """Return the node that each stop was snapped to, or null if its route has no street network."""
    stops = streets.routes.select(
        "route_id", "node_ids", posexplode("stop_ids").alias("place", "stop_id")
    )
    return stops.select(
        "route_id", "stop_id", col("node_ids")[col("place")].alias("node_id")
    )


def trace_legs(streets: Streets, with_detours: bool = False) -> DataFrame:
    """Return each leg with the `road_matrix` columns and its path. The routes' arrays must be in driving order.

    `path` holds the traversed node ids and is empty if no road path exists. `points` holds the node coordinates,
    falling back to those of the two stops. See `streets.trace_shortest_paths` for `detours_mm` and for tie-breaking
    between equally short paths.
    """
    legs = explode_origins(trace_shortest_paths(streets, with_detours)).withColumn(
        "j", col("i") + 1
    )
    leg = col("legs")[col("i") - col("first")]
    endpoints = (
        struct(col("lats")[col(idx)].alias("lat"), col("lngs")[col(idx)].alias("lng"))
        for idx in "ij"
    )
    path_points = transform(leg["course"], lambda node: node.dropFields("node_id"))
    return _with_fallback(
        legs.filter(col("j") < size("stop_ids")),
        leg["road_mm"],
        col("j").alias("leg_no"),
        coalesce(leg["course"]["node_id"], array()).alias("path"),
        when(leg["road_mm"].isNotNull(), path_points)
        .otherwise(array(*endpoints))
        .alias("points"),
        leg["detours_mm"].alias("detours_mm"),
    )


def straight_m(i: Column, j: Column) -> Column:
    """Return the great-circle distance between the stops at indices `i` and `j` of a packed route."""
    lats, lngs = col("lats"), col("lngs")
    return great_circle_m(lats[i], lngs[i], lats[j], lngs[j])


def leg_mm(routes: DataFrame, i: Column, j: Column) -> Column:
    """Return the distance between two stop indices of a packed route, from its matrix or else by great circle."""
    if "leg_mm" in routes.columns:
        return col("leg_mm")[i * size("stop_ids") + j]
    return millimetres(straight_m(i, j))


def leg_lengths(routes: DataFrame, places: Column) -> Column:
    """Return the `leg_mm` for each pair of consecutive stop indices in `places`."""
    leg_count = size("stop_ids") - 1
    return zip_with(
        F.slice(places, 1, leg_count),
        F.slice(places, 2, leg_count),
        lambda i, j: leg_mm(routes, i, j),
    )


def with_matrix(routes: DataFrame, distances: DataFrame) -> DataFrame:
    """Attach any distance table (`PAIR`, `dist_m`, `source`) to packed routes for use in the search.

    `leg_mm` holds the route's matrix in row-major order. `source` is the source shared by all its pairs, or "mixed".
    The job fails if a pair is missing or duplicated.
    """
    from_id, to_id = (
        col(name).cast("int").alias(name) for name in ("from_id", "to_id")
    )
    cell = struct(to_id, millimetres("dist_m").alias("mm"))
    row = struct(
        "from_id", xxhash64("cells.to_id").alias("targets"), col("cells.mm").alias("mm")
    )
    matrices = (
        distances.filter(col("dist_m").isNotNull())
        .groupBy("route_id", from_id)
        .agg(sort_array(collect_list(cell)).alias("cells"), _common_source())
        .groupBy("route_id")
        .agg(sort_array(collect_list(row)).alias("rows"), _common_source())
    )
    has_all_targets = array_distinct("rows.targets") == array(xxhash64("stop_ids"))
    is_complete = (col("rows.from_id") == col("stop_ids")) & has_all_targets
    error_message = format_string(
        "the distances of route %s do not cover each pair of its stops once", "route_id"
    )
    lengths = when(is_complete, flatten("rows.mm")).otherwise(
        raise_error(error_message)
    )
    return (
        routes.join(matrices, "route_id", "left")
        .withColumn("leg_mm", lengths)
        .drop("rows")
    )


def ensure_matrix(routes: DataFrame) -> DataFrame:
    """Add the great-circle matrix to packed routes as `leg_mm`, unless the column already exists.

    Routes with more than `MATRIX_STOPS` stops get null, and their leg distances are computed on demand.
    """
    if "leg_mm" in routes.columns:
        return routes
    matrix = transform(
        "stop_ids",
        lambda _, i: transform("stop_ids", lambda _, j: leg_mm(routes, i, j)),
    )
    return routes.withColumn(
        "leg_mm", when(size("stop_ids") <= MATRIX_STOPS, flatten(matrix))
    )


def find_changed_pairs(old_stops: DataFrame, new_stops: DataFrame) -> DataFrame:
    """Return the great-circle rows "inserted", "updated" or "deleted" between two snapshots of valid stops.

    Only changed stops are joined to the other stops of their route, so the cost scales with the size of the change.
    """
    coords = struct("lat", "lng")
    old = old_stops.select(*STOP_KEY, coords.alias("old"))
    new = new_stops.select(*STOP_KEY, coords.alias("new"))
    stop = struct(
        "stop_id", "old", "new", (~col("old").eqNullSafe(col("new"))).alias("changed")
    )
    stops = old.join(new, STOP_KEY, "full").select("route_id", stop.alias("stop"))
    changed = repartition_fixed(
        stops.filter("stop.changed").withColumnRenamed("stop", "moved")
    )
    outbound = struct(col("moved").alias("a"), col("stop").alias("b"))
    inbound = struct(col("stop").alias("a"), col("moved").alias("b"))
    directions = when(col("stop.changed"), array(outbound)).otherwise(
        array(outbound, inbound)
    )
    pairs = changed.join(stops, "route_id").select("route_id", inline(directions))
    in_old, in_new = (
        col(f"a.{state}").isNotNull() & col(f"b.{state}").isNotNull()
        for state in ("old", "new")
    )
    return pairs.filter(in_old | in_new).select(
        "route_id",
        col("a.stop_id").alias("from_id"),
        col("b.stop_id").alias("to_id"),
        col("a.new.lat").alias("from_lat"),
        col("a.new.lng").alias("from_lng"),
        great_circle_m("a.new.lat", "a.new.lng", "b.new.lat", "b.new.lng").alias(
            "dist_m"
        ),
        when(~in_old, "inserted")
        .when(in_new, "updated")
        .otherwise("deleted")
        .alias("action"),
    )


def detour_audit(matrix: DataFrame) -> DataFrame:
    """Summarize each route's `road_matrix`: pair counts by source, asymmetric pairs and road-to-great-circle ratio."""
    has_road = col("road_mm").isNotNull()
    off_diagonal = matrix.filter(col("from_id") != col("to_id"))
    unordered_pairs = off_diagonal.groupBy(
        "route_id", least("from_id", "to_id"), greatest("from_id", "to_id")
    ).agg(
        count("road_mm").alias("roads"),
        F.sum("road_mm").alias("road_mm"),
        F.sum(when(has_road, col("straight_m"))).alias("straight_m"),
        (F.min("road_mm") != F.max("road_mm")).alias("lengths_differ"),
    )
    return unordered_pairs.groupBy("route_id").agg(
        F.sum("roads").alias("road_pairs"),
        F.sum(2 - col("roads")).alias("fallback_pairs"),
        count_if((col("roads") == 1) | col("lengths_differ")).alias("asymmetric_pairs"),
        try_divide(metres(F.sum("road_mm")), F.sum("straight_m")).alias(
            "detour_factor"
        ),
    )


def _common_source() -> Column:
    return (
        when(size(collect_set("source")) == 1, collect_set("source")[0])
        .otherwise(MIXED)
        .alias("source")
    )


def _explode_pairs(striped: DataFrame) -> DataFrame:
    return explode_origins(striped).withColumn(
        "j", explode(sequence(lit(0), size("stop_ids") - 1))
    )


def _pair_columns() -> list[Column]:
    """Return `route_id` and the id and coordinate columns of the stops at indices `i` and `j`."""
    arrays = {"id": "stop_ids", "lat": "lats", "lng": "lngs"}
    indices = {"from": "i", "to": "j"}
    cols = [
        col(arrays[field])[col(indices[side])].alias(f"{side}_{field}")
        for field in arrays
        for side in indices
    ]
    return [col("route_id"), *cols]


def _with_fallback(pairs: DataFrame, road_mm: Column, *extra_cols: Column) -> DataFrame:
    direct_m = straight_m(col("i"), col("j")).alias("straight_m")
    distances = pairs.select(
        *_pair_columns(),
        "area_id",
        checked_length_mm(road_mm).alias("road_mm"),
        direct_m,
        *extra_cols,
    )
    source = when(col("road_mm").isNull(), HAVERSINE).otherwise(ROAD)
    return distances.withColumns(
        {"dist_m": coalesce(metres("road_mm"), "straight_m"), "source": source}
    )
