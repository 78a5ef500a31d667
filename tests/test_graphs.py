"""Compare graph operators with brute force, both in a single task and with edge limits that force partitioning."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routeledger.kernels import connectivity
from routeledger.operators.graphs.blocks import MAX_EDGES_PER_TASK
from routeledger.operators.graphs.components import strong_components, weak_components
from routeledger.operators.graphs.reach import nearest_sources
from routeledger.sources.scratch import materialize
from tests.brute_force import shortest_path_costs
from tests.support import assert_rows_equal

NODE_COUNT = 9
small_graphs = st.lists(
    st.tuples(
        st.integers(0, NODE_COUNT - 1),
        st.integers(0, NODE_COUNT - 1),
        st.integers(0, 3),
    ),
    min_size=1,
)


def town(seed, grid_size):
    """Return (src, dst, cost, place) edges of a random grid with gaps, self-loops, and one-way and zero-cost edges."""
    rng = Random(seed)
    node_ids = rng.sample(range(-500, 500), grid_size * grid_size)
    return [
        (node_ids[a], node_ids[b], rng.choice([0, 1, 1, 2]), a)
        for a in range(grid_size * grid_size)
        for b in range(grid_size * grid_size)
        if abs(a // grid_size - b // grid_size) + abs(a % grid_size - b % grid_size)
        <= 1
        and rng.random() < 0.55
    ]


def build_cycle_with_dead_end(size):
    """Build a directed cycle with a dead-end branch, for testing cycles that span multiple blocks."""
    return [(node, (node + 1) % size, 1, node) for node in range(size)] + [
        (3, -1, 1, 3),
        (-1, -2, 1, 3),
    ]


def create_edges_df(spark, graphs):
    rows = [(graph_id, *edge) for graph_id, edges in graphs.items() for edge in edges]
    return materialize(
        spark.createDataFrame(
            rows, "graph bigint, src bigint, dst bigint, cost bigint, place bigint"
        ).coalesce(1)
    )


def compute_strong_components(edges):
    nodes = {node for edge in edges for node in edge[:2]}
    reachable = {
        node: shortest_path_costs((edge[:3] for edge in edges), node) for node in nodes
    }
    return {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in nodes
    }


def add_reverse_edges(edges):
    return [*edges, *((dst, src, *rest) for src, dst, *rest in edges)]


@given(small_graphs)
def test_component_kernels_match_brute_force(edges):
    src, dst, _ = np.array(edges).T
    assert (
        compute_strong_components(edges).items()
        <= dict(enumerate(connectivity.strong_components(NODE_COUNT, src, dst))).items()
    )
    assert (
        compute_strong_components(add_reverse_edges(edges)).items()
        <= dict(enumerate(connectivity.weak_components(NODE_COUNT, src, dst))).items()
    )


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 25])
def test_weak_components(spark, task_edges):
    star_edges = [(1000, leaf, 1, 0) for leaf in range(60)]
    graphs = {
        1: town(1, 9) + [(2000, 2000, 0, 0), (2002, 2001, 0, 0)],
        2: town(2, 2),
        3: star_edges,
        4: build_cycle_with_dead_end(70),
    }
    expected = [
        (graph_id, *label)
        for graph_id, edges in graphs.items()
        for label in compute_strong_components(add_reverse_edges(edges)).items()
    ]
    actual_df = weak_components(
        create_edges_df(spark, graphs).select("graph", "src", "dst"), task_edges
    )
    assert_rows_equal(actual_df.select("graph", "node", "component"), expected)


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 60])
@pytest.mark.parametrize(
    "large", [town(3, 8), build_cycle_with_dead_end(62)], ids=["town", "ring"]
)
def test_strong_components(spark, large, task_edges):
    graphs = {1: large, 2: town(2, 3)}
    expected = [
        (graph_id, *label)
        for graph_id, edges in graphs.items()
        for label in compute_strong_components(edges).items()
    ]
    actual_df = strong_components(
        create_edges_df(spark, graphs).drop("cost"), task_edges
    )
    assert_rows_equal(actual_df.select("graph", "node", "component"), expected)


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 100])
def test_nearest_sources(spark, task_edges):
    graphs = {1: town(4, 9), 2: town(5, 3), 3: town(6, 7)}
    rng = Random(0)
    sources = [
        (graph_id, rng.choice(graphs[graph_id])[0], name)
        for graph_id in (1, 2)
        for name in (7, 3, 5, 4)
    ]
    expected = {}
    for graph_id, source_node, name in sources:
        for node, cost in shortest_path_costs(
            (edge[:3] for edge in graphs[graph_id]), source_node
        ).items():
            expected[graph_id, node] = min(
                expected.get((graph_id, node), (cost, name)), (cost, name)
            )
    actual_df = nearest_sources(
        create_edges_df(spark, graphs),
        spark.createDataFrame(sources, "graph bigint, node bigint, name int"),
        task_edges,
    )
    assert_rows_equal(
        actual_df.select("graph", "node", "cost", "name"),
        [(*key, *label) for key, label in expected.items()],
    )
