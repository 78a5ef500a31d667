"""Test the routing jobs against hand-computed results on small inputs covering ties, nulls and boundary values.

Distances are measured along the equator, where 0.001 degrees is 111.195 m.
"""

import math
from decimal import Decimal

import pytest

from routeledger.jobs import JOBS
from tests.support import assert_rows_equal, write_feeds

STEP = 111.195
EXACT_STEP = math.radians(0.001) * 6_371_000

# Route 1 has stops 10, 20, 30 and 45 one STEP apart. Route 2 has only two co-located endpoints. Route 3 is invalid.
STOPS = [
    (1, stop_id, 1, name, 0.0, index / 1000)
    for index, (stop_id, name) in enumerate(
        [(10, "A"), (20, None), (30, " C"), (45, "D")]
    )
]
STOPS += [
    STOPS[3],
    (2, 0, None, "E", 90.0, -180.0),
    (2, 1, 1, "F", 90.0, -180.0),
    (3, 0, 1, "G", 0.0, 0.0),
    (3, 1, 1, "H", 90.1, 0.0),
]

# Route 1 has length 3 * STEP for visit order [20, 30] and 5 * STEP for [30, 20].
CANDIDATES = [
    (1, 1, 0, [20, 20, None, 10]),
    (1, 1, 1, [30, 20]),
    (1, 1, 2, None),
    (1, 3, 4, [20, 30]),
    (1, 3, 2, [20, 30]),
    (1, 3, 2, [20, 30]),
    (1, 3, 0, [30, 20]),
    (1, 4, 0, [20, 30]),
    (2, 1, 0, []),
    (3, 1, 0, []),
]

# Nodes 0 to 3 are at route 1's stops. Its centroid is at 1.5 * STEP, so its bounding box includes node 14 but not 15.
STREETS = [
    (0, 1, 0, 100.0, "residential", 36.0),
    (0, 1, 1, 100.0004, "residential", 18.0),
    (1, 2, 0, 150.0, "residential", None),
    (2, 1, 0, 200.0, "primary", 45.0),
    (3, 14, 0, 0.0, "tertiary", 0.0),
    (14, 15, 0, 100.0, "tertiary", None),
    (2, 3, 0, 50.0, "footway", 5.0),
    (2, 3, 1, -1.0, "primary", 90.0),
]
EDGES = [
    (1, src, dst, key, 0.0, src / 1000, 0.0, dst / 1000, *rest)
    for src, dst, key, *rest in STREETS + STREETS[:1]
]
EDGES += [
    (2, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 7.0, "primary", None),
    (3, 0, 1, 0, 0.0, 0.0, 0.0, 0.0, 7.0, None, 50.0),
]

SHORT, LONG = 3 * STEP, 5 * STEP
HISTORY = [
    (1, 1, LONG, LONG),
    (1, 3, SHORT, 11 / 3 * STEP),
    (1, 4, SHORT, SHORT),
    (2, 1, 0.0, 0.0),
]
ZERO = Decimal(0)

EXPECTED = {
    "route_centroids": [(1, 4, 0.0, 0.0015), (2, 2, 90.0, -180.0)],
    "network_size": [(1, 6, 6, 2, 650.0004), (2, 1, 1, 0, 7.0), (3, 0, 0, 1, 0.0)],
    "clip_network": [
        (1, src, dst, key, 1, length) for src, dst, key, length, *_ in STREETS[:5]
    ],
    "impute_edge_speeds": [
        (1, 0, 1, 0, "residential", 36.0, "posted"),
        (1, 0, 1, 1, "residential", 18.0, "posted"),
        (1, 1, 2, 0, "residential", 27.0, "class"),
        (1, 2, 1, 0, "primary", 45.0, "posted"),
        (1, 3, 14, 0, "tertiary", 36.0, "area"),
        (1, 14, 15, 0, "tertiary", 36.0, "area"),
        (2, 0, 0, 0, "primary", None, "none"),
    ],
    "edge_travel_times": [
        (1, 0, 1, 0, 36.0, "posted", 10.0),
        (1, 0, 1, 1, 18.0, "posted", 20.00008),
        (1, 1, 2, 0, 27.0, "class", 20.0),
        (1, 2, 1, 0, 45.0, "posted", 16.0),
        (1, 3, 14, 0, 36.0, "area", 0.0),
        (1, 14, 15, 0, 36.0, "area", 10.0),
        (2, 0, 0, 0, None, "none", None),
    ],
    "validate_routes": [
        (1, 1, 0, "invalid", 1, 3),
        (1, 1, 2, "no_visits", None, None),
        (3, 1, 0, "no_route", None, None),
        *(
            (*key, "valid", 0, 0)
            for key in [
                (1, 1, 1),
                (1, 3, 0),
                (1, 3, 2),
                (1, 3, 4),
                (1, 4, 0),
                (2, 1, 0),
            ]
        ),
    ],
    "best_routes": [(1, 3, 2, [20, 30], SHORT), (2, 1, 0, [], 0.0)],
    "stream_best_routes": [(1, 3, [20, 30], SHORT, 5, 4), (2, 1, [], 0.0, 1, 1)],
    "population_stats": [
        (1, 1, 1, 1, LONG, LONG, LONG, 1 / LONG),
        (1, 3, 3, 2, SHORT, LONG, 11 / 3 * STEP, 1 / SHORT),
        (1, 4, 1, 1, SHORT, SHORT, SHORT, 1 / SHORT),
        (2, 1, 1, 1, 0.0, 0.0, 0.0, 1e9),
    ],
    "convergence_series": [
        (route_id, generation, metric, value)
        for route_id, generation, best, mean in HISTORY
        for metric, value in dict(
            best_m=best,
            mean_m=mean,
            overall_best_m=SHORT * (route_id == 1),
            best_fitness=1 / (best + 1e-9),
        ).items()
    ],
    "itinerary": [
        (1, 0, 10, "start", "A", 0.0, 0.0),
        (1, 1, 20, "via", None, 0.0, 0.001),
        (1, 2, 30, "via", " C", 0.0, 0.002),
        (1, 3, 45, "end", "D", 0.0, 0.003),
        (2, 0, 0, "start", "E", 90.0, -180.0),
        (2, 1, 1, "end", "F", 90.0, -180.0),
    ],
    "compare_routes": [
        (1, "random", "[30, 20]", Decimal("555.98"), Decimal("0.556"), 0.0),
        (1, "optimized", "[20, 30]", Decimal("333.59"), Decimal("0.334"), 40.0),
        (2, "random", "[]", ZERO, ZERO, None),
        (2, "optimized", "[]", ZERO, ZERO, None),
    ],
    "score_routes_by_road": [
        *(
            (1, *key, 250 + STEP, 1 / (250 + STEP), 1)
            for key in [(3, 2), (3, 4), (4, 0)]
        ),
        *(
            (1, *key, 450 + 2 * STEP, 1 / (450 + 2 * STEP), 1)
            for key in [(1, 1), (3, 0)]
        ),
        (2, 1, 0, 0.0, 1e9, 1),
    ],
    "detour_audit": [
        (1, 4, 8, 3, (100 + 250 + 150 + 200) / (5 * EXACT_STEP)),
        (2, 0, 2, 0, None),
    ],
    "route_drive_times": [(1, 250.0, EXACT_STEP, 2, 30.0), (2, 0.0, 0.0, 0, 0.0)],
    "street_usage": [(1, 0, 1, 1, 1), (1, 1, 2, 1, 1)],
    "road_closure_impact": [(1, 0, 1, 1, 1, 1, 0.0), (1, 1, 2, 1, 1, 1, 0.0)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("worked"),
        route_stops=STOPS,
        route_candidates=CANDIDATES,
        road_edges=EDGES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    assert_rows_equal(JOBS[name](spark, data_dir), EXPECTED[name])


def test_last_generations_returns_highest_logged_generations(spark, data_dir):
    assert_rows_equal(
        JOBS["last_generations"](spark, data_dir, count=2).drop("best_fitness"),
        HISTORY[1:],
    )


def test_run_summary_reports_only_known_parameters(spark, data_dir):
    distance_metrics = map(Decimal, ["555.98", "333.59", "0.556", "0.334", "40.00"])
    expected = [
        (1, 2, "haversine", 3, 3, *distance_metrics, None, 3, *[None] * 6, 25),
        (2, 0, "haversine", 1, 1, *[ZERO] * 4, None, None, 1, *[None] * 6, 25),
    ]
    assert_rows_equal(JOBS["run_summary"](spark, data_dir, patience=25), expected)
