"""Test each genetic algorithm step row by row against its definition, and in aggregate against its probabilities."""

from collections import Counter
from itertools import permutations

import pytest

from routeledger.operators.routing import breeding
from routeledger.plans import search
from routeledger.search_params import SearchParams
from tests.brute_force import (
    assert_expected_frequency,
    reference_order_crossover,
    length_mm,
    read_populations,
    read_routes,
    vias,
)


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def apply_mutations(visits, swap_i=None, swap_j=None, reverse_i=None, reverse_j=None):
    visits = [
        visits[{swap_i: swap_j, swap_j: swap_i}.get(index, index)]
        for index in range(len(visits))
    ]
    if reverse_i is None:
        return visits
    return (
        visits[:reverse_i]
        + visits[reverse_i : reverse_j + 1][::-1]
        + visits[reverse_j + 1 :]
    )


def test_initial_populations_are_uniform_random_permutations(spark, data_dir):
    routes = read_routes(data_dir)
    rows = search.sample_routes(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (route_id, cand_id) for route_id in sorted(routes) for cand_id in range(100)
    ]
    assert all(
        sorted(row.visits) == vias(routes[row.route_id])
        and row.via_count == len(row.visits)
        for row in rows
    )
    orderings = [row.visits for row in rows if row.via_count >= 2]
    assert_expected_frequency(
        (ordering[0] == min(ordering), 1 / len(ordering)) for ordering in orderings
    )
    assert_expected_frequency(
        (ordering[0] < ordering[-1], 0.5) for ordering in orderings
    )
    assert (
        max(
            Counter(
                tuple(ordering) for ordering in orderings if len(ordering) > 15
            ).values()
        )
        == 1
    )


def test_tournament_selects_shortest_entrant(spark, data_dir):
    routes = read_routes(data_dir)
    populations = read_populations(data_dir)
    rows = search.select_parents(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, slot) for key in populations for slot in range(len(populations[key]))
    )
    for row in rows:
        members = populations[row[:2]]
        assert (
            row.entrant_count
            == len(row.entrants)
            == len(set(row.entrants))
            == min(4, len(members))
        )
        lengths = [
            length_mm(routes[row.route_id], members[entrant])
            for entrant in row.entrants
        ]
        assert (row.winner_id, row.dist_m) == (
            row.entrants[lengths.index(min(lengths))],
            min(lengths) / 1000,
        )
    samples = [(row.entrants, populations[row[:2]]) for row in rows]
    assert_expected_frequency(
        (min(members) in entrants, len(entrants) / len(members))
        for entrants, members in samples
    )
    assert_expected_frequency(
        (min(members) == entrants[0], 1 / len(members)) for entrants, members in samples
    )


def test_entrant_permutations_are_equally_likely(spark):
    scored_df = spark.range(15_000).selectExpr(
        "id div 5 AS route_id",
        "1 AS generation",
        "int(id % 5) AS cand_id",
        "0 AS dist_mm",
    )
    samples = [
        tuple(row.entrants)
        for row in breeding.select_parents(
            scored_df, SearchParams(tournament=3)
        ).collect()
    ]
    assert set(samples) == set(permutations(range(5), 3))
    for permutation in set(samples):
        assert_expected_frequency((sample == permutation, 1 / 60) for sample in samples)


def test_adjacent_candidates_are_crossed_over_or_copied(spark, data_dir):
    populations = read_populations(data_dir)
    rows = search.crossover_routes(spark, data_dir).collect()
    cand_ids = {key: sorted(members) for key, members in populations.items()}
    pairs = [
        (*key, *pair)
        for key in cand_ids
        for pair in zip(cand_ids[key][::2], cand_ids[key][1::2], strict=False)
    ]
    assert sorted(row[:4] for row in rows) == sorted(pairs)
    for row in rows:
        a, b = (
            populations[row[:2]][parent_id]
            for parent_id in (row.parent_a, row.parent_b)
        )
        if row.cut_i is None:
            assert (row.cut_j, row.child_a, row.child_b) == (None, a, b)
        else:
            assert 0 <= row.cut_i < row.cut_j < len(a)
            assert (row.child_a, row.child_b) == (
                reference_order_crossover(a, b, row.cut_i, row.cut_j),
                reference_order_crossover(b, a, row.cut_i, row.cut_j),
            )
    assert_expected_frequency(
        (row.cut_i is not None, 0.9) for row in rows if len(row.child_a) >= 2
    )


def test_mutations_are_independent_and_match_reported_indices(spark, data_dir):
    populations = read_populations(data_dir)
    rows = search.mutate_routes(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, cand_id) for key in populations for cand_id in populations[key]
    )
    for row in rows:
        assert row.visits == apply_mutations(
            populations[row[:2]][row.cand_id], *row[4:8]
        )
        assert all(
            span == (None, None) or 0 <= span[0] < span[1] < row.via_count
            for span in (row[4:6], row[6:8])
        )
    mutation_flags = [
        (row.swap_i is not None, row.reverse_i is not None)
        for row in rows
        if row.via_count >= 2
    ]
    assert_expected_frequency((is_swapped, 0.2) for is_swapped, _ in mutation_flags)
    assert_expected_frequency((is_reversed, 0.1) for _, is_reversed in mutation_flags)
    assert_expected_frequency((all(flags), 0.02) for flags in mutation_flags)


@pytest.mark.parametrize(
    ("job", "name"), [(search.swap_stops, "swap"), (search.reverse_segments, "reverse")]
)
def test_single_mutation_matches_reported_indices(spark, odd_data, job, name):
    populations = read_populations(odd_data)
    rows = job(spark, odd_data).collect()
    assert len(rows) == sum(map(len, populations.values())) and any(
        row[f"{name}_i"] is not None for row in rows
    )
    for row in rows:
        assert row.visits == apply_mutations(
            populations[row[:2]][row.cand_id],
            **{column: row[column] for column in (f"{name}_i", f"{name}_j")},
        )


def test_next_generation_preserves_elites_and_population_size(spark, data_dir):
    routes = read_routes(data_dir)
    populations = read_populations(data_dir)
    next_candidates = {
        (row.route_id, row.generation - 1, row.cand_id): row
        for row in search.next_generation(spark, data_dir).collect()
    }
    assert sorted(next_candidates) == sorted(
        (*key, cand_id)
        for key in populations
        for cand_id in range(len(populations[key]))
    )
    mutation_outcomes = []
    for (route_id, generation, cand_id), row in next_candidates.items():
        route, members = routes[route_id], populations[route_id, generation]
        assert (
            sorted(row.visits) == vias(route)
            and row.dist_m == length_mm(route, row.visits) / 1000
        )
        if cand_id < 2:
            parent_id = sorted(
                (length_mm(route, visits), member_id)
                for member_id, visits in members.items()
            )[cand_id][1]
            assert (row.origin, row.parent_a, row.parent_b, row.visits) == (
                "elite",
                parent_id,
                None,
                members[parent_id],
            )
            continue
        assert row.origin == "child" and {row.parent_a, row.parent_b} <= set(members)
        if sibling := next_candidates.get((route_id, generation, cand_id ^ 1)):
            assert (sibling.parent_a, sibling.parent_b) == (row.parent_b, row.parent_a)
        if len(row.visits) >= 10 and row.parent_a == row.parent_b:
            mutation_outcomes.append((row.visits != members[row.parent_a], 0.28))
    assert_expected_frequency(mutation_outcomes)
