"""Partition graphs into size-limited blocks for per-task processing.

An edge table has the columns `graph`, `src` and `dst`. A graph within the edge limit is processed in a single task.
Larger graphs are range-partitioned into blocks by `place`, a locality key with similar values for nearby edges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from routeledger.operators.numbering import SPAN, assign_range_partitions

# Maximum number of edges a task holds in memory: about 150 MB and one to two seconds of work.
MAX_EDGES_PER_TASK = 500_000

# Spark sorts fastest on a key's first column, so lead with the one that has high cardinality within a large graph.
NODE_KEY = ["node", "graph"]
BLOCK_KEY = [SPAN, "graph"]


def partition_edges(
    edges: DataFrame, edge_count: int, max_edges_per_task: int
) -> DataFrame:
    """Assign each edge a `BLOCK_KEY`. Blocks target half the limit because their boundaries are sampled."""
    sort_cols = [
        "graph",
        "place",
        *(name for name in edges.columns if name not in ("graph", "place")),
    ]
    return assign_range_partitions(
        edges.distinct(), sort_cols, math.ceil(2 * edge_count / max_edges_per_task)
    )


def distinct_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct source and destination nodes, along with the edges' `extra_cols`."""
    return edges.select(
        "graph", explode(array("src", "dst")).alias("node"), *extra_cols
    ).distinct()


def join_endpoint_labels(
    edges: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Join the nodes' `label_col` onto the edges as `src_<label_col>` and `dst_<label_col>`."""
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.select(
            "graph",
            col("node").alias(endpoint),
            col(label_col).alias(f"{endpoint}_{label_col}"),
        )
        edges = edges.join(endpoint_labels, [endpoint, "graph"])
    return edges


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})
