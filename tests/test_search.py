from dataclasses import replace
from itertools import combinations, pairwise, permutations
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from routeledger.kernels import tours
from routeledger.operators.routing import distances
from routeledger.operators.routing.breeding import sample_routes
from routeledger.operators.routing.scoring import score_routes
from routeledger.operators.routing.search import optimize_routes, resume_searches
from routeledger.operators.routing.stops import pack_routes
from routeledger.plans import search, search_logs
from routeledger.search_params import DEFAULT_SEARCH, SearchParams
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output
from tests.brute_force import (
    length_mm,
    nearest_neighbour_order,
    read_populations,
    read_routes,
    vias,
)
from tests.support import (
    assert_rows_equal,
    get_modified_times,
    to_sorted_rows,
    stop_before_writing,
    write_feeds,
)

matrices = st.integers(2, 7).flatmap(
    lambda size: arrays(np.int64, (size, size), elements=st.integers(0, 50))
)


def assert_near_optimal(rows, routes, limit):
    assert sorted(row.route_id for row in rows) == sorted(routes)
    ratios = []
    for row in rows:
        route = routes[row.route_id]
        assert (
            sorted(row.visits) == vias(route)
            and row.best_m == length_mm(route, row.visits) / 1000
        )
        assert row.generations_run == (
            min(300, row.best_generation + 60) if len(row.visits) >= 2 else 1
        )
        if len(route) <= 21 and (
            greedy_mm := length_mm(route, nearest_neighbour_order(route))
        ):
            ratios.append(row.best_m * 1000 / greedy_mm)
    assert mean(ratios) <= limit


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_search_matches_or_beats_nearest_neighbour(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    rows = search.optimize_routes(spark, data_dir, tmp_path).collect()
    assert_near_optimal(rows, read_routes(data_dir), limit=1.0)
    history = sorted(Output(spark, tmp_path).table("history").read().collect())
    for row in rows:
        route_history = [entry for entry in history if entry.route_id == row.route_id]
        assert [entry.generation for entry in route_history] == list(
            range(1, row.generations_run + 1)
        )
        assert all(
            current.best_m <= previous.best_m <= previous.mean_m
            for previous, current in pairwise(route_history)
        )
        assert [entry.best_m for entry in route_history].index(
            row.best_m
        ) + 1 == row.best_generation


def test_search_accepts_custom_distance_table(spark):
    stops_df = spark.createDataFrame(
        [(1, stop_id, None, None, 0.0, 0.0, None) for stop_id in range(6)],
        FEED_SCHEMAS["route_stops"],
    )
    optimal_legs = set(pairwise([0, 3, 1, 4, 2, 5]))
    legs = [
        (1, src, dst, 1.0 if (src, dst) in optimal_legs else 50.0, "tolls")
        for src in range(6)
        for dst in range(6)
    ]
    distances_df = spark.createDataFrame(
        legs, ["route_id", "from_id", "to_id", "dist_m", "source"]
    )
    solutions_df, _ = optimize_routes(
        distances.with_matrix(pack_routes(stops_df), distances_df), [DEFAULT_SEARCH]
    )
    assert_rows_equal(solutions_df.select("visits", "dist_mm"), [([3, 1, 4, 2], 5000)])


def test_results_do_not_depend_on_row_order_or_partitioning(
    spark, odd_data, tmp_path, set_conf
):
    expected = to_sorted_rows(search.optimize_routes(spark, odd_data))
    set_conf(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
    reversed_dir = write_feeds(
        tmp_path,
        route_stops=pq.read_table(f"{odd_data}/route_stops.parquet").to_pylist()[::-1],
    )
    assert to_sorted_rows(search.optimize_routes(spark, reversed_dir)) == expected


@pytest.mark.parametrize(
    "params",
    [
        SearchParams(population=12, generations=4, patience=2),
        SearchParams(
            seed=-5,
            population=5,
            generations=3,
            elite=0,
            tournament=7,
            swap=0.9,
            reversal=0.9,
            crossover=0.5,
        ),
    ],
)
def test_in_row_and_distributed_searches_match(spark, odd_data, params):
    routes_df = materialize(search_logs.read_routes(spark, odd_data))
    in_row_result = optimize_routes(routes_df, [params], save_every=3)
    distributed_result = optimize_routes(routes_df, [params], row_values=1)
    assert to_sorted_rows(distributed_result.solutions) == to_sorted_rows(
        in_row_result.solutions
    )
    assert_rows_equal(distributed_result.history, to_sorted_rows(in_row_result.history))


def test_resume_from_first_generation_matches_full_search_in_both_execution_modes(
    spark, odd_data
):
    routes_df = materialize(search_logs.read_routes(spark, odd_data))
    params = SearchParams(population=8, generations=3)
    first_generation_df = materialize(
        score_routes(sample_routes(routes_df, params), routes_df)
    )
    assert routes_df.selectExpr(
        "min(size(stop_ids)) <= 7 AND max(size(stop_ids)) > 7"
    ).first()[0]
    full_run = optimize_routes(routes_df, [params])
    resumed_run = resume_searches(
        first_generation_df, routes_df, params, row_values=8 * 7
    )
    assert to_sorted_rows(
        resumed_run.solutions.select(*full_run.solutions.columns)
    ) == to_sorted_rows(full_run.solutions)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_resumed_searches_run_to_completion(spark, request, data):
    data_dir = request.getfixturevalue(data)
    routes, logs = read_routes(data_dir), {}
    for (route_id, generation), population in read_populations(data_dir).items():
        shortest_mm = min(
            length_mm(routes[route_id], visits) for visits in population.values()
        )
        logs.setdefault(route_id, []).append((shortest_mm, generation, len(population)))
    rows = search.resume_route_search(spark, data_dir).collect()
    improved = []
    assert sorted(row.route_id for row in rows) == sorted(logs)
    for row in rows:
        route, (saved_best_mm, saved_best_generation, _) = routes[row.route_id], min(
            logs[row.route_id]
        )
        resume_generation, population_size = max(
            entry[1:] for entry in logs[row.route_id]
        )
        assert (row.resumed_from, row.saved_best_m) == (
            resume_generation,
            saved_best_mm / 1000,
        )
        assert (
            sorted(row.visits) == vias(route)
            and row.best_m == length_mm(route, row.visits) / 1000 <= row.saved_best_m
        )
        assert (
            row.best_generation > resume_generation
            if row.best_m < row.saved_best_m
            else row.best_generation == saved_best_generation
        )
        already_finished = (
            resume_generation >= min(300, saved_best_generation + 60)
            or len(row.visits) < 2
        )
        assert row.last_generation == (
            resume_generation
            if already_finished
            else min(300, row.best_generation + 60)
        )
        if not already_finished and len(row.visits) >= 10 and population_size >= 4:
            improved.append(row.best_m < row.saved_best_m)
    assert 2 * sum(improved) >= len(improved)


def test_interrupted_search_resumes_from_last_checkpoint(spark, odd_data, tmp_path):
    with stop_before_writing("pass_2"):
        search.resume_route_search(spark, odd_data, tmp_path, save_every=50)
    mtimes_before = get_modified_times(tmp_path)
    restarted_df = search.resume_route_search(spark, odd_data, tmp_path, save_every=50)
    assert to_sorted_rows(restarted_df) == to_sorted_rows(
        search.resume_route_search(spark, odd_data, save_every=300)
    )
    assert mtimes_before.items() <= get_modified_times(tmp_path).items()
    assert len(list((tmp_path / "search_state" / "pass_1").iterdir())) == 1


@pytest.mark.parametrize(
    "job",
    [search.optimize_routes, search.optimality_gap, search.improve_routes_by_reversal],
)
def test_results_do_not_depend_on_matrix_size_limit(spark, odd_data, monkeypatch, job):
    expected = to_sorted_rows(job(spark, odd_data))
    monkeypatch.setattr(distances, "MATRIX_STOPS", 5)
    assert to_sorted_rows(job(spark, odd_data)) == expected


def test_tuning_ranks_four_settings_and_includes_default(spark, odd_data):
    rows = search.tune_search_parameters(spark, odd_data).collect()
    for setting in [(50, 5), (50, 20), (100, 5), (100, 20)]:
        assert_near_optimal(
            [row for row in rows if row[1:3] == setting],
            read_routes(odd_data),
            limit=1.25,
        )
    ranked = sorted(
        rows, key=lambda row: (row.route_id, row.best_m, row.population, row.swap_pct)
    )
    assert [row.place for row in ranked] == [1, 2, 3, 4] * (len(rows) // 4)
    default_rows = [(row.route_id, *row[3:7]) for row in rows if row[1:3] == (100, 20)]
    assert_rows_equal(
        search.optimize_routes(spark, odd_data).drop("via_count"), default_rows
    )


@pytest.mark.parametrize(
    "change", [{"population": 0}, {"swap": 1.5}, {"elite": -1}, {"patience": 0}]
)
def test_rejects_invalid_search_parameters(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(DEFAULT_SEARCH, **change)


@given(matrices)
def test_bounds_match_brute_force(matrix):
    end_index = len(matrix) - 1
    lengths = [
        tours.path_length(matrix, np.array([0, *order, end_index]))
        for order in permutations(range(1, end_index))
    ]
    assert tours.optimal_tour_length(matrix) == min(lengths)
    assert tours.mean_tour_length(matrix) == pytest.approx(mean(lengths))
    components, mst_length = list(range(len(matrix))), 0
    for length, u, v in sorted(
        (matrix[u, v], u, v) for u, v in permutations(range(len(matrix)), 2)
    ):
        if components[u] != components[v]:
            components, mst_length = [
                components[u] if label == components[v] else label
                for label in components
            ], mst_length + length
    assert tours.minimum_spanning_tree_length(matrix) == mst_length


@given(matrices)
def test_two_opt_returns_local_optimum(matrix):
    path = tours.two_opt(matrix, np.arange(len(matrix)))
    assert [path[0], *sorted(path[1:-1]), path[-1]] == list(range(len(matrix)))
    for i, j in combinations(range(1, len(matrix)), 2):
        candidate_path = np.concatenate([path[:i], path[i:j][::-1], path[j:]])
        assert tours.path_length(matrix, candidate_path) >= tours.path_length(
            matrix, path
        )


def get_shortest_logged_lengths(data_dir):
    routes, shortest_mm = read_routes(data_dir), {}
    for (route_id, _), population in read_populations(data_dir).items():
        shortest_mm[route_id] = min(
            shortest_mm.get(route_id, np.inf),
            *(length_mm(routes[route_id], visits) for visits in population.values()),
        )
    return {route_id: length / 1000 for route_id, length in shortest_mm.items()}


def test_optimality_gap(spark, odd_data):
    routes = read_routes(odd_data)
    shortest_lengths = get_shortest_logged_lengths(odd_data)
    rows = search.optimality_gap(spark, odd_data).collect()
    assert sorted(row.route_id for row in rows) == sorted(routes)
    for row in rows:
        route = routes[row.route_id]
        assert (row.via_count, row.best_m) == (
            len(route) - 2,
            shortest_lengths.get(row.route_id),
        )
        assert (row.optimum_m is None) == (row.via_count > 10)
        bound = row.lower_bound_m if row.optimum_m is None else row.optimum_m
        assert row.lower_bound_m <= bound <= (row.best_m or row.mean_random_m)
        assert row.gap_pct == (
            pytest.approx((row.best_m - bound) / bound * 100)
            if row.best_m and bound
            else None
        )
        if row.via_count <= 6:
            lengths = [
                length_mm(route, order) / 1000 for order in permutations(vias(route))
            ]
            assert (row.optimum_m, row.mean_random_m) == (
                min(lengths),
                pytest.approx(mean(lengths)),
            )


def test_routes_improved_by_reversal_are_local_optima(spark, odd_data):
    routes = read_routes(odd_data)
    rows = search.improve_routes_by_reversal(spark, odd_data).collect()
    assert {row.route_id: row.start_m for row in rows} == get_shortest_logged_lengths(
        odd_data
    )
    for route_id, start_m, visits, dist_m in rows:
        route = routes[route_id]
        assert (
            sorted(visits) == vias(route)
            and dist_m == length_mm(route, visits) / 1000 <= start_m
        )
        for i, j in combinations(range(len(visits) + 1), 2):
            assert (
                length_mm(route, visits[:i] + visits[i:j][::-1] + visits[j:]) / 1000
                >= dist_m
            )
