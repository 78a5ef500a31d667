import shutil
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from routeledger.kernels import paths
from routeledger.operators.routing.distances import (
    PAIR,
    road_matrix,
    trace_legs,
    with_matrix,
)
from routeledger.operators.routing.streets import clip_streets
from routeledger.plans import (
    distances,
    roads,
    roads_sql,
    route_reports,
    route_reports_sql,
    stops,
)
from routeledger.plans.search_logs import read_routes
from routeledger.sources.tables import Output
from tests.brute_force import shortest_path_costs, great_circle_m
from tests.support import assert_rows_equal, to_sorted_rows, run_sql, write_feeds

NODES = {
    1: (10.0, 20.0),
    2: (10.0, 20.001),
    3: (10.001, 20.001),
    4: (9.999, 20.0),
    5: (10.1, 20.0),
}
# The last two edges form a shortcut from node 3 to node 1 that leaves the route's bounding box.
STREETS = [
    (1, 2, 0, 100),
    (1, 2, 1, 150),
    (2, 3, 0, 100),
    (1, 3, 0, 250),
    (3, 1, 0, 400),
    (4, 1, 0, 50),
    (3, 5, 0, 1),
    (5, 1, 0, 1),
]
STOPS = [NODES[1], (10.00101, 20.001), NODES[3], NODES[4]]


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    edges = [
        (1, src, dst, key, *NODES[src], *NODES[dst], length, "residential")
        for src, dst, key, length in STREETS
    ]
    edges += [
        (1, 1, 4, 0, *NODES[1], *NODES[4], 10, "footway"),
        (1, 1, 4, 1, *NODES[1], *NODES[4], -1, "primary"),
        (1, 1, 4, 2, 95, 0, 0, 0, 10, "primary"),
    ]
    route_stops = [
        (7, stop_id, 1, f"Stop {stop_id}", *position)
        for stop_id, position in enumerate(STOPS)
    ]
    route_stops += [
        (8, 0, 1, "Alone", 1.0, 1.0),
        (9, 0, 1, "Sound", 1.0, 1.0),
        (9, 1, 1, "Nowhere"),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("village"),
        road_edges=edges,
        route_stops=route_stops,
        route_candidates=[(7, 1, 0, [1, 2])],
    )


def test_road_distances_follow_one_way_streets_within_bounding_box(
    spark, village, tmp_path
):
    matrix = {
        row[1:3]: row[3:]
        for row in to_sorted_rows(
            distances.build_distance_matrix(spark, village, tmp_path)
        )
    }
    assert len(matrix) == 16
    assert [matrix[pair] for pair in [(0, 2), (2, 0), (3, 2), (1, 2)]] == [
        (200, "road"),
        (400, "road"),
        (250, "road"),
        (0, "road"),
    ]
    assert matrix[1, 3] == (
        pytest.approx(great_circle_m(STOPS[1], STOPS[3])),
        "haversine",
    )
    assert_rows_equal(
        Output(spark, tmp_path).table("snaps").read(),
        [(7, 0, 1), (7, 1, 3), (7, 2, 3), (7, 3, 4)],
    )


def test_leg_geometry_follows_streets_or_falls_back_to_straight_line(spark, village):
    polylines = [
        [tuple(point.values()) for point in leg[-1]]
        for leg in to_sorted_rows(route_reports.leg_geometry(spark, village))
    ]
    assert polylines == [
        [NODES[1], NODES[2], NODES[3]],
        [NODES[3]],
        [STOPS[2], STOPS[3]],
    ]


def test_invalid_rows_are_rejected_with_reason(spark, village, tmp_path):
    stops.load_stops(spark, village, tmp_path)
    roads.load_road_network(spark, village, tmp_path)
    output = Output(spark, tmp_path)
    reasons = [
        ("Alone", "too_few_stops"),
        ("Sound", "bad_position"),
        ("Nowhere", "bad_position"),
    ]
    assert_rows_equal(
        output.table("rejected_stops").read().select("name", "reason"), reasons
    )
    assert_rows_equal(
        output.table("rejected_edges").read().select("edge_key", "reason"),
        [(1, "bad_length"), (2, "bad_position")],
    )
    assert_rows_equal(
        output.table("road_nodes").read(),
        [(1, node, *position) for node, position in NODES.items()],
    )


def test_incomplete_matrix_raises(spark, village):
    partial_df = distances.read_road_matrix(spark, village).filter(
        "from_id + to_id < 6"
    )
    with pytest.raises(PySparkException, match="route 7 do not cover"):
        with_matrix(read_routes(spark, village), partial_df).collect()


def test_clip_distance_can_be_large_but_must_be_positive(spark, village):
    assert (7, 2, 0, 2.0) in to_sorted_rows(
        distances.network_distances(spark, village, clip_m=20_000)
    )
    with pytest.raises(ValueError, match="clip_m"):
        distances.network_distances(spark, village, clip_m=0)


def test_edge_length_overflow_raises_only_when_on_shortest_path(spark, tmp_path):
    def compute_matrix(name, *streets):
        edges = [
            (1, src, dst, key, *NODES[src], *NODES[dst], length, "primary")
            for src, dst, key, length in streets
        ]
        route_stops = [(1, stop_id, 1, None, *NODES[stop_id]) for stop_id in (1, 2)]
        return to_sorted_rows(
            distances.network_distances(
                spark,
                write_feeds(tmp_path / name, road_edges=edges, route_stops=route_stops),
            )
        )

    rows = compute_matrix(
        "beside", (1, 2, 0, 100.0), (1, 2, 1, 1e15), (1, 2, 2, 1e300), (2, 1, 0, 1e15)
    )
    assert [row[3] for row in rows] == [0, 100, 1e15, 0]
    with pytest.raises(PySparkException, match="too long"):
        compute_matrix("over", (1, 2, 0, 1e300))


def test_blockwise_search_of_dense_network_matches_single_task_search(spark, tmp_path):
    rng = Random(5)
    positions = {node: (node // 4 / 1000, node % 4 / 1000) for node in range(16)}
    adjacent_pairs = [
        (a, b)
        for a in positions
        for b in positions
        if 0 < great_circle_m(positions[a], positions[b]) < 120
    ]
    streets = [
        (a, b, rng.choice([0, 100, 100]))
        for a, b in adjacent_pairs
        if rng.random() < 0.7
    ]
    edges = [
        (1, a, b, 0, *positions[a], *positions[b], length, "primary")
        for a, b, length in streets
    ]
    nodes = [0, 15, 15, 6, 12]
    route_stops = [
        (1, stop_id, 1, None, *positions[node]) for stop_id, node in enumerate(nodes)
    ] + [(2, 0, 1, None, 5, 5), (2, 1, 1, None, 5, 5)]
    data_dir = write_feeds(tmp_path, road_edges=edges, route_stops=route_stops)
    routes = read_routes(spark, data_dir)
    junctions = distances.read_junctions(spark, data_dir)
    single_task = clip_streets(routes, junctions)
    blockwise = clip_streets(routes, junctions, task_edges=len(streets) - 1)
    assert (
        single_task.dense is None
        and blockwise.routes.filter("box IS NOT NULL").isEmpty()
    )

    expected = [
        (i, j, shortest_path_costs(streets, a).get(b))
        for i, a in enumerate(nodes)
        for j, b in enumerate(nodes)
    ]
    assert_rows_equal(
        road_matrix(blockwise)
        .filter("route_id = 1")
        .selectExpr("from_id", "to_id", "road_mm div 1000"),
        expected,
    )
    assert_rows_equal(
        trace_legs(blockwise, with_detours=True),
        to_sorted_rows(trace_legs(single_task, with_detours=True)),
    )


def test_stored_matrix_is_range_partitioned_by_route_for_file_skipping(
    spark, sample_data, tmp_path
):
    distances.build_distance_matrix(spark, sample_data, tmp_path)
    file_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics
        for path in tmp_path.glob("distances/*/*.parquet")
    ]
    ranges = sorted((stats.min, stats.max) for stats in file_stats)
    assert len(ranges) > 1 and all(
        previous[1] <= current[0] for previous, current in pairwise(ranges)
    )


def test_missing_road_feed_falls_back_to_straight_legs(spark, village, tmp_path):
    for feed in ("route_stops", "route_candidates"):
        shutil.copy(f"{village}/{feed}.parquet", tmp_path)
    assert {
        row.source for row in distances.build_distance_matrix(spark, tmp_path).collect()
    } == {"haversine"}
    assert [
        len(leg.points) for leg in route_reports.leg_geometry(spark, tmp_path).collect()
    ] == [2, 2, 2]
    assert route_reports.export_route_map(spark, tmp_path).count() == 3 + 4


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_road_closure_impact_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    graphs = defaultdict(list)
    impacts = defaultdict(list)
    for route_id, src, dst, _, _, length_m in to_sorted_rows(
        run_sql(roads_sql.CLIP_NETWORK, data_dir)
    ):
        graphs[route_id].append((src, dst, int(length_m * 1000 + 0.5)))
    paths_sql = f"""WITH RECURSIVE {route_reports_sql.TRACED_LEGS}
                SELECT route_id, any_value(r.area_id), list(node_id ORDER BY steps_left DESC)
                FROM walk JOIN (SELECT DISTINCT route_id, area_id FROM ({roads_sql.CLIP_NETWORK})) r USING (route_id)
                GROUP BY route_id, leg_no"""
    for route_id, area_id, path in to_sorted_rows(run_sql(paths_sql, data_dir)):
        baseline_mm = shortest_path_costs(graphs[route_id], path[0])[path[-1]]
        for street in map(sorted, pairwise(path)):
            open_edges = (
                edge for edge in graphs[route_id] if sorted(edge[:2]) != street
            )
            detour_mm = shortest_path_costs(open_edges, path[0]).get(path[-1])
            impacts[area_id, *street].append(
                (
                    route_id,
                    detour_mm is None,
                    0 if detour_mm is None else detour_mm - baseline_mm,
                )
            )
    impact_columns = {
        street: list(zip(*legs, strict=True)) for street, legs in impacts.items()
    }
    expected = [
        (
            *street,
            len(route_ids),
            len(set(route_ids)),
            sum(unreachable),
            sum(extra_mm) / 1000,
        )
        for street, (route_ids, unreachable, extra_mm) in impact_columns.items()
    ]
    assert any(row[-1] for row in expected) and any(row[-2] for row in expected)
    assert_rows_equal(route_reports.road_closure_impact(spark, data_dir), expected)


def test_incremental_matrix_refresh_matches_full_rebuild(spark, tmp_path):
    def refresh_and_verify(name, route_stops):
        data_dir = write_feeds(
            tmp_path / name,
            route_stops=[
                (route_id, stop_id, 1, None, lat, 5.0)
                for route_id, stop_id, lat in route_stops
            ],
        )
        action_counts_df = (
            distances.refresh_distance_matrix(spark, data_dir, tmp_path / "out")
            .groupBy("route_id", "action")
            .count()
        )
        stored_df = (
            Output(spark, tmp_path / "out").table("great_circle_distances", PAIR).read()
        )
        assert_rows_equal(
            stored_df.select(*PAIR, "dist_m"),
            to_sorted_rows(distances.haversine_matrix(spark, data_dir)),
        )
        return action_counts_df

    initial_stops = [
        (1, 0, 1.0),
        (1, 1, 1.1),
        (1, 2, 1.2),
        (2, 0, 2.0),
        (2, 1, 2.1),
        (3, 0, 3.0),
        (3, 1, 3.1),
    ]
    updated_stops = [
        (1, 0, 1.0),
        (1, 1, 1.15),
        (1, 3, 1.3),
        (2, 0, 2.0),
        (2, 1, 2.1),
        (3, 0, 3.0),
        (3, 1, None),
    ]
    assert_rows_equal(
        refresh_and_verify("before", initial_stops),
        [(1, "inserted", 9), (2, "inserted", 4), (3, "inserted", 4)],
    )
    expected_counts = [
        (1, "kept", 1),
        (1, "updated", 3),
        (1, "inserted", 5),
        (1, "deleted", 5),
        (2, "kept", 4),
        (3, "deleted", 4),
    ]
    assert_rows_equal(refresh_and_verify("after", updated_stops), expected_counts)
    output_paths = sorted((tmp_path / "out").rglob("*"))
    assert_rows_equal(
        refresh_and_verify("again", updated_stops), [(1, "kept", 9), (2, "kept", 4)]
    )
    assert sorted((tmp_path / "out").rglob("*")) == output_paths


def build_street_graph(node_count, edges):
    adjacency = [
        [{"dst": dst, "length_mm": length} for src, dst, length in edges if src == node]
        for node in range(node_count)
    ]
    adjacency_type = pa.list_(
        pa.struct([("dst", pa.int64()), ("length_mm", pa.int64())])
    )
    columns = [
        pa.array(range(node_count)),
        np.zeros(node_count),
        np.zeros(node_count),
        pa.array(adjacency, adjacency_type),
    ]
    return paths.StreetGraph(
        pa.StructArray.from_arrays(columns, ["node_id", "lat", "lng", "exits"])
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 5), st.integers(0, 2)), max_size=14
    )
)
def test_shortest_paths_break_ties_by_edge_count_then_node_id(edges):
    graph = build_street_graph(5, edges)
    internal_edges = [edge for edge in edges if edge[1] < 5]
    for origin in range(5):
        lengths = graph.lengths_mm(np.array([origin]), np.arange(5)).to_pylist()
        assert lengths == list(
            map(shortest_path_costs(internal_edges, origin).get, range(5))
        )
        simple_paths = [(0, 1, [origin])]
        for length, node_count, reversed_path in simple_paths:
            simple_paths += [
                (length + edge_length, node_count + 1, [dst, *reversed_path])
                for src, dst, edge_length in internal_edges
                if src == reversed_path[0] and dst not in reversed_path
            ]
        for target in range(5):
            best_path = min(
                (path for path in simple_paths if path[2][0] == target),
                default=(0, 0, []),
            )
            assert graph.drive(origin, target) == (lengths[target], best_path[2][::-1])


def test_batching_origins_does_not_change_distances(monkeypatch):
    graph = build_street_graph(5, [(node, (node + 1) % 5, node) for node in range(5)])
    origins = np.arange(5)
    unbatched_lengths = graph.lengths_mm(origins, origins)
    monkeypatch.setattr(paths, "_LABELS_AT_ONCE", 3)
    assert graph.lengths_mm(origins, origins) == unbatched_lengths
