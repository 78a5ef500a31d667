"""Multi-source shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from routeledger.kernels.connectivity import multi_source_dijkstra
from routeledger.operators.graphs.blocks import (
    BLOCK_KEY,
    NODE_KEY,
    MAX_EDGES_PER_TASK,
    partition_edges,
    distinct_endpoints,
)
from routeledger.operators.numbering import SPAN
from routeledger.operators.rows import find_oversized_groups, union_all
from routeledger.sources.scratch import materialize


def nearest_sources(
    edges: DataFrame, sources: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest source and the shortest-path `cost` for each reachable node.

    `edges` has `graph`, `src`, `dst`, `place` and a non-negative integer `cost`. `sources` has `graph`, a `node` of
    that graph, and columns that identify the source. These columns are returned, and break ties in ascending order.
    """
    source_cols = [name for name in sources.columns if name not in NODE_KEY]
    seeds = _min_cost_labels(
        sources.select(*NODE_KEY, lit(0).cast("long").alias("cost"), *source_cols)
    )
    oversized = find_oversized_groups(edges, "graph", max_task_edges)
    if not oversized:
        return _search(edges, seeds, ["graph"])
    blocks = partition_edges(
        oversized.inside(edges), oversized.row_count, max_task_edges
    )
    small_graph_labels = _search(
        oversized.outside(edges), oversized.outside(seeds), ["graph"]
    )
    return small_graph_labels.unionByName(_search_across_blocks(blocks, seeds))


def _search_across_blocks(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Search each block fully, propagate boundary node labels, and repeat for the blocks where one improved."""
    block_nodes = materialize(distinct_endpoints(blocks, SPAN))
    shared_nodes = block_nodes.groupBy(*NODE_KEY).count().filter(col("count") > 1)
    boundary_nodes = materialize(block_nodes.join(shared_nodes, NODE_KEY, "left_semi"))
    frontier = block_seeds = materialize(seeds.join(block_nodes, NODE_KEY))
    boundary_labels, results = seeds.limit(0), []
    while not (
        active_blocks := materialize(frontier.select(*BLOCK_KEY).distinct())
    ).isEmpty():
        active_seeds = block_seeds.unionByName(
            boundary_labels.join(boundary_nodes, NODE_KEY)
        ).join(active_blocks, BLOCK_KEY, "left_semi")
        results.append(
            materialize(
                _search(
                    blocks.join(active_blocks, BLOCK_KEY, "left_semi"),
                    active_seeds,
                    BLOCK_KEY,
                )
            )
        )
        updated_labels = materialize(
            _min_cost_labels(
                boundary_labels.unionByName(
                    results[-1].join(boundary_nodes, NODE_KEY, "left_semi")
                )
            )
        )
        frontier = updated_labels.join(
            boundary_labels, boundary_labels.columns, "left_anti"
        ).join(boundary_nodes, NODE_KEY)
        boundary_labels = updated_labels
    return _min_cost_labels(union_all([boundary_labels, *results]))


def _search(edges: DataFrame, seeds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run multi-source Dijkstra within each group to label every node reachable from its seeds."""
    source_cols = [
        name for name in seeds.columns if name not in (*NODE_KEY, *group_cols, "cost")
    ]
    output_cols = [*NODE_KEY, "cost", *source_cols]

    def run_dijkstra(edges: pa.Table, seeds: pa.Table) -> pa.Table:
        seeds = seeds.select(output_cols).sort_by(
            [(name, "ascending") for name in source_cols]
        )
        node_ids, node_indices = np.unique(
            np.concatenate([edges["src"], edges["dst"], seeds["node"]]),
            return_inverse=True,
        )
        src, dst, seed_nodes = np.split(node_indices, [len(edges), 2 * len(edges)])
        initial_labels = list(
            zip(
                seeds["cost"].to_pylist(),
                range(len(seeds)),
                seed_nodes.tolist(),
                strict=True,
            )
        )
        cost, seed, node = multi_source_dijkstra(
            len(node_ids), src, dst, edges["cost"].to_numpy(), initial_labels
        ).T
        labels = seeds.take(seed)
        return pa.table(
            {name: labels[name] for name in output_cols}
            | {"node": node_ids[node], "cost": cost}
        )

    # Alias the keys: seeds may be derived from the edges, and Spark rejects a cogroup whose sides share a column.
    edge_keys = {f"edge_{name}": col(name) for name in group_cols}
    keyed_edges = edges.withColumns(edge_keys).select(*edge_keys, "src", "dst", "cost")
    grouped = keyed_edges.groupBy(*edge_keys).cogroup(seeds.groupBy(*group_cols))
    return grouped.applyInArrow(run_dijkstra, seeds.select(*output_cols).schema)


def _min_cost_labels(labels: DataFrame) -> DataFrame:
    label = struct(
        "cost", *(name for name in labels.columns if name not in (*NODE_KEY, "cost"))
    )
    return (
        labels.groupBy(*NODE_KEY)
        .agg(F.min(label).alias("label"))
        .select(*NODE_KEY, "label.*")
    )
