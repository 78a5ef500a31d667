import json
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise
from statistics import mean

import pytest

from routeledger.operators.routing import history
from routeledger.plans import (
    distances_sql,
    route_reports,
    route_reports_sql,
    search,
    search_logs_sql,
    stops_sql,
)
from routeledger.plans.collection import plan_collection_routes
from routeledger.search_params import SearchParams
from routeledger.sources.tables import Output
from tests.brute_force import read_routes, vias
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_modified_times,
    to_sorted_rows,
    run_sql,
    stop_before_writing,
)


def test_stall_count_resets_only_on_strict_improvement(spark):
    lengths = [
        (1, generation, best_mm)
        for generation, best_mm in enumerate([10, 8, 8, 7, 7, 7], start=1)
    ]
    generations_df = spark.createDataFrame(
        lengths, "route_id bigint, generation int, best_mm bigint"
    )
    rows = (
        history.convergence(generations_df, patience=2).orderBy("generation").collect()
    )
    assert [row.stall for row in rows] == [0, 0, 1, 0, 1, 2]
    assert [row.generation for row in rows if row.should_stop] == [6]
    assert_rows_equal(history.best_generation(generations_df), [(1, 4, 0.007)])


def test_republishing_overwrites_all_reports(spark, small_data, odd_data, tmp_path):
    route_reports.publish_route_reports(spark, small_data, tmp_path)
    route_reports.publish_route_reports(spark, odd_data, tmp_path)
    sql_by_table = {
        "summary": route_reports_sql.PUBLISH_ROUTE_REPORTS,
        "comparison": route_reports_sql.COMPARE_ROUTES,
        "legs": route_reports_sql.ROUTE_LEGS,
        "itinerary": route_reports_sql.ITINERARY,
        "last_generations": search_logs_sql.LAST_GENERATIONS,
    }
    for table_name, sql in sql_by_table.items():
        assert_matches_sql(
            Output(spark, tmp_path).table(table_name).read(), sql, odd_data
        )


def test_map_has_labelled_feature_for_every_leg_and_stop(spark, odd_data, tmp_path):
    expected, stop_names = {}, {}
    for route_id, step, stop_id, role, name, lat, lng in to_sorted_rows(
        run_sql(route_reports_sql.ITINERARY, odd_data)
    ):
        stop_names[route_id, stop_id] = name = name or ""
        styles = {
            "start": (f"INICIO | {name}", "green"),
            "via": (f"Paso {step}: {name}", "blue"),
            "end": (f"FIN | {name}", "red"),
        }
        expected[route_id, "stop", step] = (*styles[role], "Point", [lng, lat])
    for route_id, leg_no, from_id, to_id, _, dist_m, points in to_sorted_rows(
        run_sql(route_reports_sql.LEG_GEOMETRY, odd_data)
    ):
        label = f"Tramo {leg_no}: {stop_names[route_id, from_id]} → {stop_names[route_id, to_id]} | {int(dist_m + 0.5)} m"
        line = [[point["lng"], point["lat"]] for point in points]
        expected[route_id, "leg", leg_no] = (
            label,
            "#1a73e8",
            "LineString",
            line * 2 if len(line) == 1 else line,
        )

    rows = route_reports.export_route_map(spark, odd_data, tmp_path).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        label, color, geometry_type, coordinates = expected[row[:3]]
        assert (row.label, row.color) == (label, color)
        assert json.loads(row.feature) == {
            "type": "Feature",
            "geometry": {"type": geometry_type, "coordinates": coordinates},
            "properties": {
                "route_id": row.route_id,
                "seq": row.seq,
                "label": label,
                "color": color,
            },
        }
    lines = [
        line
        for part_file in (tmp_path / "map_features").rglob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row.feature for row in rows)
    centroids = [
        (route_id, lat, lng)
        for route_id, _, lat, lng in to_sorted_rows(
            run_sql(stops_sql.ROUTE_CENTROIDS, odd_data)
        )
    ]
    assert_rows_equal(
        Output(spark, tmp_path).table("map_centres").read(),
        [row for row in centroids if (row[0], "stop", 0) in expected],
    )


def test_interrupted_plan_resumes_and_writes_consistent_tables(
    spark, odd_data, tmp_path
):
    with stop_before_writing("outcomes"):
        plan_collection_routes(spark, odd_data, tmp_path)
    mtimes_before = get_modified_times(tmp_path)
    rows = plan_collection_routes(spark, odd_data, tmp_path).collect()
    output = Output(spark, tmp_path)
    assert mtimes_before.items() <= get_modified_times(tmp_path).items()
    assert [
        len(list((tmp_path / name).iterdir()))
        for name in ("distances", "search_state/pass_1")
    ] == [1, 1]

    leg_lengths_mm = {}
    sources = defaultdict(set)
    route_totals_m = defaultdict(Decimal)
    best_history = defaultdict(list)
    for route_id, from_id, to_id, dist_m, source in to_sorted_rows(
        run_sql(distances_sql.BUILD_DISTANCE_MATRIX, odd_data)
    ):
        leg_lengths_mm[route_id, from_id, to_id] = int(dist_m * 1000 + 0.5)
        sources[route_id].add(source)
    for leg in output.table("legs").read().collect():
        route_totals_m[leg.route_id] += leg.dist_m
    for generation in sorted(output.table("history").read().collect()):
        best_history[generation.route_id].append(generation.best_m)

    routes = read_routes(odd_data)
    assert sorted(row.route_id for row in rows) == sorted(routes)
    for row in rows:
        route = routes[row.route_id]
        for visits, length_m in [
            (row.visits, row.best_m),
            (row.random_visits, row.random_m),
        ]:
            assert sorted(visits) == vias(route)
            assert (
                length_m
                == sum(
                    leg_lengths_mm[row.route_id, *leg]
                    for leg in pairwise([min(route), *visits, max(route)])
                )
                / 1000
            )
        assert {row.source} == (
            sources[row.route_id] if len(sources[row.route_id]) == 1 else {"mixed"}
        )
        assert row.saved_pct == (
            pytest.approx(100 - 100 * row.best_m / row.random_m)
            if row.random_m
            else None
        )
        assert (
            float(route_totals_m[row.route_id])
            == row.best_m
            == best_history[row.route_id][-1]
        )
        assert best_history[row.route_id] == sorted(
            best_history[row.route_id], reverse=True
        )
    assert_rows_equal(
        output.table("summary")
        .read()
        .select("seed", "population", "patience")
        .distinct(),
        [(42, 100, 60)],
    )
    feature_count = sum(
        len(part_file.read_bytes().splitlines())
        for part_file in (tmp_path / "map_features").rglob("part-*")
    )
    assert feature_count == sum(2 * len(route) - 1 for route in routes.values())


def test_planned_routes_match_or_beat_nearest_neighbour_on_road_distances(
    spark, sample_data, tmp_path
):
    routes = read_routes(sample_data)
    rows = plan_collection_routes(spark, sample_data, tmp_path).collect()
    distances_m = {
        row[:3]: row[3]
        for row in to_sorted_rows(Output(spark, tmp_path).table("distances").read())
    }
    ratios = []
    for row in rows:
        route = routes[row.route_id]
        path, unvisited = [min(route)], vias(route)
        while unvisited:
            path.append(
                min(
                    (distances_m[row.route_id, path[-1], via], via) for via in unvisited
                )[1]
            )
            unvisited.remove(path[-1])
        greedy_m = sum(
            distances_m[row.route_id, *leg] for leg in pairwise([*path, max(route)])
        )
        if len(route) <= 21 and greedy_m:
            ratios.append(row.best_m / greedy_m)
    assert mean(ratios) <= 1.0


def test_plan_without_roads_matches_haversine_search(spark, small_data):
    params = SearchParams(generations=20)
    plan_df = plan_collection_routes(spark, small_data, params=params, use_roads=False)
    search_df = search.optimize_routes(spark, small_data, params=params)
    assert_rows_equal(
        plan_df.filter("source = 'haversine'").select(*search_df.columns),
        to_sorted_rows(search_df),
    )
