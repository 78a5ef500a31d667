"""Simplify a street network to its junctions and the segments between them.

A pass-through node has no self-loop, exactly two neighbours, and either one incoming and one outgoing edge, or one
edge in each direction per neighbour. Every other node is a junction, as is the lowest-id node of a cycle that has no
other junction. A segment is a path from one junction to the next without U-turns.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from routeledger.operators.rows import join_aggregate, union_all
from routeledger.sources.scratch import materialize

SEGMENT_KEY = ["area_id", "src", "next_node", "edge_key"]


def build_segments(edges: DataFrame) -> DataFrame:
    """Merge stored edges into one row per segment, with its end node `dst`, `nodes` in driving order and `length_m`."""
    head_cols = (
        col(f"head.{field}").alias(name)
        for field, name in zip(("src", "dst", "edge_key"), SEGMENT_KEY[1:], strict=True)
    )
    sorted_edges = sort_array(collect_list(struct("place", "dst", "length_m")))
    return (
        _assign_edges_to_segments(edges)
        .groupBy("area_id", *head_cols)
        .agg(sorted_edges.alias("edges"))
        .select(
            *SEGMENT_KEY,
            element_at("edges.dst", -1).alias("dst"),
            array_prepend("edges.dst", col("src")).alias("nodes"),
            aggregate(
                "edges.length_m", lit(0.0), lambda total, length: total + length
            ).alias("length_m"),
        )
    )


def get_segment_endpoints(segments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes where a segment starts or ends."""
    endpoints = segments.select(
        "area_id", explode(array("src", "dst")).alias("node_id")
    ).distinct()
    return nodes.join(endpoints, ["area_id", "node_id"], "left_semi")


def _find_pass_through_nodes(edges: DataFrame) -> DataFrame:
    """Return each pass-through node as `src`, with its two neighbour ids as `low` and `high`."""
    endpoints = array(
        struct(
            col("src").alias("node"),
            col("dst").alias("other"),
            lit(True).alias("leaves"),
        ),
        struct(
            col("dst").alias("node"),
            col("src").alias("other"),
            lit(False).alias("leaves"),
        ),
    )
    neighbour_by_direction = {
        "out": when(col("leaves"), col("other")),
        "in": when(~col("leaves"), col("other")),
    }
    agg_exprs = (
        agg_fn(neighbour).alias(f"{agg_fn.__name__}_{direction}")
        for direction, neighbour in neighbour_by_direction.items()
        for agg_fn in (F.count, F.min, F.max)
    )
    nodes = (
        edges.select("area_id", inline(endpoints))
        .groupBy(col("node").alias("src"), "area_id")
        .agg(*agg_exprs)
    )
    one_way = "count_in = 1 AND count_out = 1"
    two_way = "count_in = 2 AND count_out = 2 AND min_in = min_out AND max_in = max_out"
    neighbours = least("min_in", "min_out").alias("low"), greatest(
        "max_in", "max_out"
    ).alias("high")
    candidates = nodes.filter(f"{one_way} OR {two_way}").select(
        "src", "area_id", *neighbours
    )
    return candidates.filter("low < high AND src NOT IN (low, high)")


def _assign_edges_to_segments(edges: DataFrame) -> DataFrame:
    """Label each edge with its segment's first edge (`head`) and its offset from that edge (`place`).

    Uses pointer jumping: each edge doubles its lookback on every iteration, so the iteration count is logarithmic
    in the longest chain. The head is the minimum edge seen so far, with edges that leave a junction sorting first.
    If doubling the lookback finds the same head again, the edge is on a cycle that has been fully traversed.
    """
    predecessor = when(col("dst") == col("low"), col("high")).otherwise(col("low"))
    state = join_aggregate(
        edges, _find_pass_through_nodes(edges), ["src", "area_id"], "left"
    ).select(
        "area_id",
        "src",
        "dst",
        "length_m",
        struct(
            predecessor.isNotNull().alias("is_passed"), "src", "dst", "edge_key"
        ).alias("head"),
        lit(0).cast("long").alias("place"),
        struct("area_id", predecessor.alias("src"), col("src").alias("dst")).alias(
            "back"
        ),
        predecessor.isNotNull().alias("is_open"),
    )
    resolved = []
    head = col("head")
    ancestor = col("earlier")
    for iteration in count():
        state = materialize(state)
        resolved.append(state.filter(~col("is_open")))
        if (pending := state.filter("is_open")).isEmpty():
            return union_all(resolved)
        lookup = union_all([*resolved, pending]).select(
            struct("area_id", "src", "dst").alias("back"),
            struct("head", "place", "back").alias("earlier"),
        )
        updates = {
            "head": least(head, ancestor["head"]),
            "place": when(head <= ancestor["head"], col("place")).otherwise(
                ancestor["place"] + 2**iteration
            ),
            "back": ancestor["back"],
            "is_open": ancestor["head"]["is_passed"] & (head != ancestor["head"]),
        }
        state = pending.join(lookup, "back").withColumns(updates).drop("earlier")
