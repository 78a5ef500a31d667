import math
from collections import defaultdict
from itertools import batched
from random import Random
from unittest.mock import Mock
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from routeledger.kernels.tours import relocate_and_swap_vias, path_length
from routeledger.operators.routing import rebalancing
from routeledger.operators.routing import zones as zoning
from routeledger.plans import stops, stops_sql
from routeledger.plans.search import rebalance_stops_between_routes
from tests.brute_force import great_circle_m, read_routes, vias
from tests.support import to_sorted_rows, run_sql, write_feeds


def centre(positions):
    return tuple(map(fmean, zip(*positions, strict=True)))


def within_zone_sum_of_squares(zones):
    return sum(great_circle_m(pos, centre(zone)) ** 2 for zone in zones for pos in zone)


def assert_compact_zones(rows, points):
    """Assert that `rows` partition `points` into compact zones.

    `points` maps (route_id, stop_id) to (area_id, (lat, lng)).
    """
    assert {row[:2]: row.area_id for row in rows} == {
        key: area_id for key, (area_id, _) in points.items()
    }
    assert len(rows) == len(points)
    zones_by_area = defaultdict(lambda: defaultdict(list))
    nearest_centroid_count = 0
    compactness_checks = []
    for row in rows:
        zones_by_area[row.area_id][row.zone_no].append(points[row[:2]][1])
    for row in rows:
        assert (row.center_lat, row.center_lng) == pytest.approx(
            centre(zones_by_area[row.area_id][row.zone_no])
        )
    for zones in zones_by_area.values():
        positions, centroids = [pos for zone in zones.values() for pos in zone], list(
            map(centre, zones.values())
        )
        assert set(zones) <= set(range(math.ceil(len(positions) / 19)))
        for centroid, zone in zip(centroids, zones.values(), strict=True):
            nearest_centroid_count += sum(
                great_circle_m(pos, centroid)
                <= min(great_circle_m(pos, other) for other in centroids) + 1
                for pos in zone
            )
        if len(positions) > 4 * 19:
            compactness_checks.append(
                within_zone_sum_of_squares(zones.values())
                <= within_zone_sum_of_squares(batched(sorted(positions), 19))
            )
    assert nearest_centroid_count >= 0.95 * len(points) and all(compactness_checks)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_zones_are_compact(spark, request, data):
    data_dir = request.getfixturevalue(data)
    stop_rows = to_sorted_rows(run_sql(stops_sql.LOAD_STOPS, data_dir))
    points = {
        row[:2]: (row[2], row[4:6])
        for row in stop_rows
        if row[6] == "via" and row[2] is not None
    }
    assert_compact_zones(stops.cluster_stop_zones(spark, data_dir).collect(), points)


def test_clusters_area_too_large_for_single_task(spark):
    rng = Random(1)
    points = {
        (stop // 50, stop): (1 + stop // 800, (rng.random() / 20, rng.random() / 20))
        for stop in range(830)
    }
    schema = "route_id bigint, stop_id int, area_id bigint, lat double, lng double"
    stops_df = spark.createDataFrame(
        [(*key, area_id, *pos) for key, (area_id, pos) in points.items()], schema
    )
    assert_compact_zones(
        zoning.cluster_zones(stops_df, block_zones=12).collect(), points
    )


def test_raises_when_zone_clustering_does_not_converge(spark, small_data, monkeypatch):
    monkeypatch.setattr(zoning, "_MAX_PASSES", 1)
    monkeypatch.setattr(zoning, "_SLACK_M", -1.0)
    with pytest.raises(RuntimeError, match="did not settle"):
        stops.cluster_stop_zones(spark, small_data)


@pytest.mark.parametrize(
    ("shift", "idle_trucks", "squad_stops"),
    [(0, 0, 500), (0.017, 0, 1), (0, 7, 500), (0.017, 7, 9)],
)
def test_two_routes_swap_stops_near_each_others_depot(
    spark, tmp_path, shift, idle_trucks, squad_stops
):
    def get_coords(node):
        return 0.01, 0.001 + shift + node / 1000

    edges = [
        (1, a, b, 0, *get_coords(a), *get_coords(b), 100.0, "residential")
        for a in range(20)
        for b in range(20)
        if abs(a - b) == 1
    ]
    nodes = {1: [0, 1, 17, 2, 0], 2: [19, 18, 3, 16, 19]} | dict.fromkeys(
        range(3, 3 + idle_trucks), (10, 10)
    )
    route_stops = [
        (route, stop, 1, None, *get_coords(node))
        for route in nodes
        for stop, node in enumerate(nodes[route])
    ]
    data_dir = write_feeds(tmp_path, route_stops=route_stops, road_edges=edges)
    west, east, *idle_routes = sorted(
        rebalance_stops_between_routes(spark, data_dir, squad_stops).collect()
    )
    assert sorted(west.visits) == [(1, 1), (1, 3), (2, 2)] and sorted(east.visits) == [
        (1, 2),
        (2, 1),
        (2, 3),
    ]
    assert west[3:] == (3, 3, 1, 3400, 3400, 600) and east[3:] == (
        3,
        3,
        1,
        3200,
        3200,
        600,
    )
    assert [row.rebalanced_m for row in idle_routes] == [0] * idle_trucks


@pytest.mark.parametrize(
    ("crew_squads", "turns"), [(rebalancing.CREW_SQUADS, 1), (2, 6)]
)
def test_adjacent_route_groups_rebalance_in_fewest_rounds_for_batch_size(
    spark, tmp_path, monkeypatch, crew_squads, turns
):
    def get_coords(node):
        return 0.01, 0.001 + node / 2000

    edges = [
        (1, a, b, 0, *get_coords(a), *get_coords(b), 50.0, "residential")
        for a in range(21)
        for b in (a - 1, a + 1)
    ]
    nodes = {1: [0, 11, 0], 2: [10, 19, 10], 3: [20, 1, 20]}
    route_stops = [
        (route, stop, 1, None, *get_coords(node))
        for route in nodes
        for stop, node in enumerate(nodes[route])
    ]
    work_spy = Mock(wraps=rebalancing._work)
    monkeypatch.setattr(rebalancing, "_work", work_spy)
    monkeypatch.setattr(rebalancing, "CREW_SQUADS", crew_squads)
    data_dir = write_feeds(tmp_path, route_stops=route_stops, road_edges=edges)
    rows = sorted(
        rebalance_stops_between_routes(
            spark, data_dir, squad_stops=1, tolerance=0
        ).collect()
    )
    assert [(row.visits, row.rebalanced_m) for row in rows] == [
        ([(3, 1)], 100),
        ([(1, 1)], 100),
        ([(2, 1)], 100),
    ]
    assert work_spy.call_count - 1 == turns


def test_rebalancing_visits_each_stop_once_and_never_increases_total_distance(
    spark, odd_data
):
    routes = read_routes(odd_data)
    rows = rebalance_stops_between_routes(spark, odd_data).collect()
    assert sorted(row.route_id for row in rows) == sorted(routes)
    assert sorted(visit for row in rows for visit in row.visits) == sorted(
        (route, via) for route in routes for via in vias(routes[route])
    )
    assert any(row.vias_taken_over for row in rows)
    for area_id in {row.area_id for row in rows}:
        original_m, reordered_m, rebalanced_m = np.array(
            [row[-3:] for row in rows if row.area_id == area_id]
        ).T
        assert (
            (reordered_m <= original_m).all()
            and rebalanced_m.max() <= reordered_m.max()
            and rebalanced_m.sum() <= reordered_m.sum()
        )


@given(arrays(np.int64, (14, 14), elements=st.integers(0, 99)), arrays(bool, (14, 14)))
def test_relocate_and_swap_preserves_endpoints_and_stop_count_limits(
    distances, forbidden
):
    before = np.split(np.arange(14), [2, 9])
    after = relocate_and_swap_vias(distances, forbidden, before, fewest=2, most=4)
    assert sorted(np.concatenate(after)) == list(range(14))
    for old, new in zip(before, after, strict=True):
        assert (new[0], new[-1]) == (old[0], old[-1]) and min(len(old) - 2, 2) <= len(
            new
        ) - 2 <= max(len(old) - 2, 4)
    old_lengths, new_lengths = (
        [path_length(distances, path) for path in paths] for paths in (before, after)
    )
    assert sum(new_lengths) <= sum(old_lengths) and max(new_lengths) <= max(old_lengths)
