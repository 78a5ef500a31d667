import math
from collections import Counter
from datetime import date
from itertools import combinations, permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from routeledger.functions.draws import KeyedRandom
from routeledger.functions.geo import great_circle_m, parse_dms, z_order
from routeledger.functions.permutations import (
    order_crossover,
    reverse_segment,
    swap_entries,
)
from routeledger.functions.text import iso_date, lot_key, name_key
from routeledger.functions.units import millimetres, rounded_kilometres, rounded_metres
from tests import brute_force

A = [1, 2, 3, 4, 5, 6, 7, 8]
B = [2, 4, 6, 8, 7, 5, 3, 1]


@pytest.fixture
def evaluate(spark):
    return (
        lambda function, *values: spark.range(1)
        .select(function(*map(lit, values)))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("positions", "metres"),
    [
        ((10.0, 20.0, 10.0, 20.0), 0),
        ((0.0, 0.0, 0.0, 1.0), 6371000 * math.pi / 180),
        ((0.0, 179.5, 0.0, -179.5), 6371000 * math.pi / 180),
        ((90.0, 0.0, 0.0, 77.0), 6371000 * math.pi / 2),
    ],
)
def test_great_circle_distance(evaluate, positions, metres):
    assert evaluate(great_circle_m, *positions) == pytest.approx(metres, rel=1e-12)


def test_antipodal_distance_is_half_circumference(spark):
    lat = col("id") / 1000
    distances_df = spark.range(90_000).select(
        great_circle_m(lat, lit(0.0), -lat, lit(180.0)).alias("m")
    )
    assert list(distances_df.agg(F.min("m"), F.max("m")).first()) == pytest.approx(
        [6371000 * math.pi] * 2, abs=1
    )


def test_lengths_are_rounded_half_up(evaluate):
    assert evaluate(millimetres, 0.0625) == 63
    assert str(evaluate(lambda mm: rounded_metres(mm, 2), 1005)) == "1.01"
    assert str(evaluate(rounded_kilometres, 2500)) == "0.003"


def test_parse_dms(evaluate):
    assert tuple(evaluate(parse_dms, " 12° 30′ 36″s 100°0'18.0\"E")) == pytest.approx(
        (-12.51, 100.005)
    )
    assert evaluate(parse_dms, "12°60'00\"S 100°0'18\"E") is None


def test_z_order_is_contiguous_within_quadrant(evaluate):
    z_values = {
        (row, column): evaluate(
            z_order, (row + 0.5) / 1e4 - 90, (column + 0.5) / 1e4 - 180
        )
        for row, column in [(0, 0), (0, 1), (1, 0), (1, 1), (0, 2)]
    }
    assert list(z_values.values()) == [0, 1, 2, 3, 4]


def test_text_key_normalization(evaluate):
    assert evaluate(name_key, "Química Ñu, S.A. 2") == "quimicanusa2"
    assert evaluate(lot_key, " añ-1 ") == "Añ-1"


@pytest.mark.parametrize(
    ("text", "day"),
    [
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-2-9", None),
        ("0000-01-01", None),
        ("2024-02-29\n", None),
    ],
)
def test_iso_date_is_strict(evaluate, text, day):
    assert evaluate(iso_date, text) == day


@pytest.mark.parametrize(
    ("i", "j", "children"),
    [
        (2, 4, ([8, 7, 3, 4, 5, 1, 2, 6], [4, 5, 6, 8, 7, 1, 2, 3])),
        (0, 1, ([1, 2, 6, 8, 7, 5, 3, 4], [2, 4, 3, 5, 6, 7, 8, 1])),
        (5, 7, ([2, 4, 5, 3, 1, 6, 7, 8], [2, 4, 6, 7, 8, 5, 3, 1])),
        (0, 7, (A, B)),
    ],
)
def test_order_crossover(evaluate, i, j, children):
    assert (
        evaluate(order_crossover, A, B, i, j),
        evaluate(order_crossover, B, A, i, j),
    ) == children


def test_crossover_and_mutations_for_all_index_pairs(spark):
    a = lit(A)
    b = lit(B)
    i = col("i")
    j = col("j")
    index_pairs_df = spark.createDataFrame(
        [*combinations(range(8), 2), (None, None)], "i int, j int"
    )
    for low, high, *actual in index_pairs_df.select(
        i,
        j,
        order_crossover(a, b, i, j),
        swap_entries(a, i, j),
        reverse_segment(a, i, j),
    ).collect():
        if low is None:
            assert actual == [A, A, A]
            continue
        expected_swapped = [
            A[{low: high, high: low}.get(index, index)] for index in range(8)
        ]
        expected_reversed = [
            A[low + high - index if low <= index <= high else index]
            for index in range(8)
        ]
        assert actual == [
            brute_force.reference_order_crossover(A, B, low, high),
            expected_swapped,
            expected_reversed,
        ]


@pytest.mark.parametrize(
    ("draw", "outcomes"),
    [
        (lambda rng: rng.shuffle(lit([0, 1, 2, 3])), permutations(range(4))),
        (
            lambda rng: array(*(rng.below(index, lit(3)) for index in range(3))),
            product(range(3), repeat=3),
        ),
        (lambda rng: rng.span(lit(5), 1.0), combinations(range(5), 2)),
    ],
)
def test_keyed_random_is_uniform(spark, draw, outcomes):
    counts = Counter(
        tuple(row[0])
        for row in spark.range(12_000).select(draw(KeyedRandom(7, "id"))).collect()
    )
    assert set(counts) == set(outcomes)
    expected = 12_000 / len(counts)
    assert all(
        abs(count - expected) < 5 * math.sqrt(expected) for count in counts.values()
    )
