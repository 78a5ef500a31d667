from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from routeledger.plans import roads, roads_sql
from routeledger.sources.tables import Output
from tests.support import assert_rows_equal, to_sorted_rows, run_sql, write_feeds


def trace_simplified_edges(edges):
    """Merge (src, dst, key, length) edges between junctions, then split each remaining cycle at its lowest node ID."""
    out_edges = defaultdict(list)
    predecessors = defaultdict(list)
    for edge in edges:
        out_edges[edge[0]].append(edge)
        predecessors[edge[1]].append(edge[0])

    def is_pass_through(node):
        in_nodes = sorted(predecessors[node])
        out_nodes = sorted(edge[1] for edge in out_edges[node])
        is_chain_node = len(in_nodes) == len(out_nodes) == 1 or (
            len(in_nodes) == 2 and in_nodes == out_nodes
        )
        return (
            is_chain_node and len({*in_nodes, *out_nodes}) == 2 and node not in in_nodes
        )

    junctions, unvisited = {
        node for edge in edges for node in edge[:2] if not is_pass_through(node)
    }, set(edges)
    while unvisited:
        for first_edge in [edge for edge in unvisited if edge[0] in junctions]:
            chain = [first_edge]
            while chain[-1][1] not in junctions:
                chain += [
                    edge for edge in out_edges[chain[-1][1]] if edge[1] != chain[-1][0]
                ]
            unvisited -= set(chain)
            yield *first_edge[:3], chain[-1][1], [
                first_edge[0],
                *(edge[1] for edge in chain),
            ], sum(edge[3] for edge in chain)
        junctions |= set(min(unvisited, default=())[:1])


@pytest.fixture(scope="module")
def chains_and_rings(spark, tmp_path_factory):
    rng, areas = Random(1), []
    for node_count in (1, 2, 3, 4, 5, 8, 9, 70):
        nodes = rng.sample(range(-99, 99), node_count)
        for one_way in (list(pairwise(nodes)), list(pairwise(nodes + nodes[:1]))):
            two_way = one_way + [edge[::-1] for edge in one_way]
            areas += [
                one_way,
                two_way,
                two_way[1:],
                one_way + one_way[:1],
                [*one_way, (100, nodes[-1])],
            ]
    edges = [
        (area_id, *endpoints, edge_key, 0, 0, 0, 0, edge_key + 1.0, "primary")
        for area_id, area_edges in enumerate(areas)
        for edge_key, endpoints in enumerate(area_edges)
    ]
    return write_feeds(tmp_path_factory.mktemp("rings"), road_edges=edges + edges[::7])


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "chains_and_rings"])
def test_simplified_edges_match_reference_traversal(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    edges_by_area = defaultdict(list)
    sql = f"SELECT area_id, src, dst, edge_key, length_m FROM ({roads_sql.LOAD_ROAD_NETWORK})"
    for area_id, *edge in to_sorted_rows(run_sql(sql, data_dir)):
        edges_by_area[area_id].append(tuple(edge))
    expected = [
        (area_id, *segment)
        for area_id, edges in edges_by_area.items()
        for segment in trace_simplified_edges(edges)
    ]
    assert_rows_equal(roads.simplify_road_network(spark, data_dir, tmp_path), expected)
    junctions_df = (
        Output(spark, tmp_path)
        .table("road_junctions")
        .read()
        .select("area_id", "node_id")
    )
    assert_rows_equal(
        junctions_df,
        {
            (row[0], row[endpoint_index])
            for row in expected
            for endpoint_index in (1, 4)
        },
    )
