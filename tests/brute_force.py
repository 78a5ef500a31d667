"""Brute-force reference implementations of the routing computations, used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

import pyarrow.parquet as pq

Position = tuple[float, float]
Route = dict[int, Position]


def great_circle_m(a: Position, b: Position) -> float:
    hav_lat, hav_lng = (
        math.sin(math.radians(q - p) / 2) ** 2 for p, q in zip(a, b, strict=True)
    )
    return (
        2
        * 6371000
        * math.asin(
            min(
                1,
                math.sqrt(
                    hav_lat
                    + math.prod(math.cos(math.radians(p[0])) for p in (a, b)) * hav_lng
                ),
            )
        )
    )


def leg_mm(route: Route, a: int, b: int) -> int:
    return math.floor(great_circle_m(route[a], route[b]) * 1000 + 0.5)


def vias(route: Route) -> list[int]:
    return sorted(route)[1:-1]


def length_mm(route: Route, visits: Sequence[int]) -> int:
    return sum(
        leg_mm(route, a, b) for a, b in pairwise([min(route), *visits, max(route)])
    )


def nearest_neighbour_order(route: Route) -> list[int]:
    """Return the visit order produced by greedily choosing the nearest unvisited via."""
    order, unvisited = [min(route)], vias(route)
    while unvisited:
        order.append(min(unvisited, key=lambda via: leg_mm(route, order[-1], via)))
        unvisited.remove(order[-1])
    return order[1:]


def read_routes(data_dir: str) -> dict[int, Route]:
    """Read the routes that have at least two stops and valid coordinates for every stop."""
    routes = defaultdict(dict)
    for stop in pq.read_table(f"{data_dir}/route_stops.parquet").to_pylist():
        routes[stop["route_id"]][stop["stop_id"]] = stop["lat"], stop["lng"]
    return {
        route_id: route
        for route_id, route in routes.items()
        if len(route) >= 2
        and all(
            None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180
            for p in route.values()
        )
    }


def read_populations(data_dir: str) -> dict[tuple[int, int], dict[int, list[int]]]:
    """Read the valid candidates' visits, keyed by (route_id, generation) and then by cand_id."""
    routes = read_routes(data_dir)
    populations = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/route_candidates.parquet").to_pylist():
        route = routes.get(row["route_id"])
        visits = row["visits"]
        if (
            route
            and visits is not None
            and None not in visits
            and sorted(visits) == vias(route)
        ):
            populations[row["route_id"], row["generation"]][row["cand_id"]] = visits
    return dict(populations)


def reference_order_crossover(
    parent_a: list[int], parent_b: list[int], i: int, j: int
) -> list[int]:
    """Apply order crossover (OX), working on lists rotated to start after index `j`."""
    segment = parent_a[i : j + 1]
    rotated = [
        parent_b[(j + 1 + offset) % len(parent_b)] for offset in range(len(parent_b))
    ]
    child = [via for via in rotated if via not in segment] + segment
    return [child[index - j - 1] for index in range(len(child))]


def shortest_path_costs(
    edges: Iterable[tuple[int, int, int]], origin: int
) -> dict[int, int]:
    """Return the minimum cost from `origin` to each reachable node, using Bellman-Ford on (src, dst, cost) edges."""
    edges = list(edges)
    costs = {origin: 0}
    changed = True
    while changed:
        changed = False
        for src, dst, cost in edges:
            if src in costs and costs[src] + cost < costs.get(dst, math.inf):
                costs[dst], changed = costs[src] + cost, True
    return costs


def assert_expected_frequency(trials: Iterable[tuple[bool, float]]) -> None:
    """Assert that the success count of independent (outcome, probability) trials is within five sigma of its mean."""
    outcomes, probs = zip(*trials, strict=True)
    std_dev = math.sqrt(sum(p * (1 - p) for p in probs))
    assert (
        abs(sum(outcomes) - sum(probs)) <= 5 * std_dev
    ), f"{sum(outcomes)} times, expected {sum(probs):.1f}"
