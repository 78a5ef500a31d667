"""Connected components. Each node's `component` is the minimum node id in its component.

A graph that is too large for one task is contracted, by merging nodes known to share a component, until it fits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from routeledger.kernels import connectivity
from routeledger.operators.graphs.blocks import (
    BLOCK_KEY,
    NODE_KEY,
    MAX_EDGES_PER_TASK,
    partition_edges,
    distinct_endpoints,
    join_endpoint_labels,
    reverse_edges,
)
from routeledger.operators.graphs.reach import nearest_sources
from routeledger.operators.rows import find_oversized_groups, join_aggregate
from routeledger.sources.scratch import materialize

COMPONENT_KEY = ["component", "graph"]


def weak_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK, _depth: int = 0
) -> DataFrame:
    """Compute the weakly connected components of the edges (`graph`, `src`, `dst`).

    Large graphs are contracted by assigning each node to the node with the lowest hash in its neighbourhood. Each
    iteration removes a constant fraction of the nodes regardless of topology, so the number of iterations is
    logarithmic (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    oversized = find_oversized_groups(edges, "graph", max_task_edges)
    if not oversized:
        return _label_groups(edges, ["graph"], connectivity.weak_components)
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    links = materialize(oversized.inside(edges).select("graph", *endpoints).distinct())
    priorities = [
        struct(xxhash64(end, lit(_depth)).alias("hash"), col(end).alias("id"))
        for end in ("src", "dst")
    ]
    candidates = links.select(
        "graph",
        explode(array("src", "dst")).alias("node"),
        least(*priorities).alias("ticket"),
    )
    node_leaders = materialize(
        candidates.groupBy(*NODE_KEY).agg(
            min_by("ticket.id", "ticket.hash").alias("leader")
        )
    )
    min_nodes = node_leaders.groupBy("leader", "graph").agg(
        F.min("node").alias("component")
    )
    clusters = materialize(
        join_aggregate(node_leaders, min_nodes, ["leader", "graph"]).drop("leader")
    )
    cluster_components = weak_components(
        materialize(_inter_cluster_edges(links, clusters).distinct()),
        max_task_edges,
        _depth + 1,
    )
    small_graph_labels = _label_groups(
        oversized.outside(edges), ["graph"], connectivity.weak_components
    )
    return small_graph_labels.unionByName(_relabel(clusters, cluster_components))


def strong_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute the strongly connected components of the edges (`graph`, `src`, `dst`, `place`).

    For large graphs, the cycles within each block are contracted first, which eliminates most of a street network.
    If that does not halve the edge count, fall back to reachability searches across all blocks.
    """
    oversized = find_oversized_groups(edges, "graph", max_task_edges)
    if not oversized:
        return _label_groups(edges, ["graph"], connectivity.strong_components)
    blocks = partition_edges(
        oversized.inside(edges), oversized.row_count, max_task_edges
    )
    block_components = _label_groups(blocks, BLOCK_KEY, connectivity.strong_components)
    clusters = materialize(
        block_components.groupBy(*NODE_KEY).agg(F.min("component").alias("component"))
    )
    remaining_edges = _contract_graph(blocks, clusters)
    if remaining_edges.count() > oversized.row_count / 2:
        cluster_components, remaining_edges = _split_by_reachability(
            remaining_edges, max_task_edges
        )
        clusters = _relabel(clusters, cluster_components)
    small_graph_labels = _label_groups(
        oversized.outside(edges), ["graph"], connectivity.strong_components
    )
    return small_graph_labels.unionByName(
        _relabel(clusters, strong_components(remaining_edges, max_task_edges))
    )


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy(*COMPONENT_KEY).agg(count("*").alias("component_size"))


def _split_by_reachability(
    edges: DataFrame, max_task_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Return labels that fully resolve some strong components, and the edges that may lie within unresolved ones.

    Nodes in the same component share their minimum ancestor and minimum descendant, so edges whose endpoints differ
    in either can be dropped. A node whose two labels are equal belongs to that label's component.
    """
    zero_cost_edges = edges.withColumn("cost", lit(0).cast("long"))

    def propagate_min_label(directed_edges: DataFrame, label_col: str) -> DataFrame:
        return nearest_sources(
            directed_edges,
            distinct_endpoints(edges).withColumn(label_col, col("node")),
            max_task_edges,
        ).drop("cost")

    labels = propagate_min_label(zero_cost_edges, "ancestor").join(
        propagate_min_label(reverse_edges(zero_cost_edges), "descendant"), NODE_KEY
    )
    component = when(col("ancestor") == col("descendant"), col("ancestor")).otherwise(
        col("node")
    )
    reachability_key = struct("ancestor", "descendant")
    labels = materialize(
        labels.select(
            *NODE_KEY, component.alias("component"), reachability_key.alias("kin")
        )
    )
    candidate_edges = join_endpoint_labels(edges, labels, "kin").filter(
        col("src_kin") == col("dst_kin")
    )
    return labels.drop("kin"), _contract_graph(candidate_edges, labels)


def _label_groups(
    edges: DataFrame, group_cols: Sequence[str], label_fn: Callable[..., np.ndarray]
) -> DataFrame:
    def label_components(edges: pa.Table) -> pa.Table:
        node_ids, endpoint_indices = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        component_indices = label_fn(len(node_ids), *np.split(endpoint_indices, 2))
        return pa.table(
            {
                "graph": pa.repeat(edges["graph"][0], len(node_ids)),
                "node": node_ids,
                "component": node_ids[component_indices],
            }
        )

    grouped = edges.select(*group_cols, "src", "dst").groupBy(*group_cols)
    return grouped.applyInArrow(
        label_components, "graph bigint, node bigint, component bigint"
    )


def _inter_cluster_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the edges between different clusters, with their endpoints replaced by cluster ids."""
    labelled = join_endpoint_labels(edges, clusters, "component").filter(
        col("src_component") != col("dst_component")
    )
    return labelled.withColumns(
        {"src": col("src_component"), "dst": col("dst_component")}
    ).select(*edges.columns)


def _contract_graph(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    grouped = _inter_cluster_edges(edges, clusters).groupBy("graph", "src", "dst")
    return materialize(grouped.agg(F.min("place").alias("place")))


def _relabel(clusters: DataFrame, cluster_components: DataFrame) -> DataFrame:
    """Relabel each node with the component that its cluster was merged into, if any."""
    mapping = cluster_components.select(
        "graph", col("node").alias("component"), col("component").alias("merged")
    )
    joined = join_aggregate(clusters, mapping, COMPONENT_KEY, "left")
    return materialize(
        joined.select(*NODE_KEY, coalesce("merged", "component").alias("component"))
    )
