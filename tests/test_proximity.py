from itertools import combinations
from random import Random

from pyspark.sql.functions import col

from routeledger.operators.proximity import nearest, pairs_within
from tests.brute_force import great_circle_m
from tests.support import assert_rows_equal

CENTRES = [(0.0, 0.0), (45.0, 180.0), (-89.9999, 10.0), (-12.0, -77.0)]


def random_point_near(rng, centre, max_offset_deg):
    lat, lng = (
        value + rng.uniform(-max_offset_deg, max_offset_deg) for value in centre
    )
    return max(lat, -180 - lat) if lat < 0 else min(lat, 180 - lat), (
        lng + 180
    ) % 360 - 180


def test_nearest_matches_brute_force_across_distance_scales(spark):
    rng = Random(3)
    targets = [
        (group, *random_point_near(rng, centre, rng.choice([0.002, 0.05, 2])))
        for group, centre in enumerate(CENTRES)
        for _ in range(150)
    ]
    targets = [
        (*target, target_id) for target_id, target in enumerate(targets + targets[::3])
    ]
    query_points = [
        (group, *random_point_near(rng, centre, max_offset_deg))
        for group in range(len(CENTRES))
        for centre in [*CENTRES, (12.0, 103.0)]
        for max_offset_deg in [0.0005, 0.002, 0.01, 0.05, 0.3, 2, 40] * 3
    ]
    expected = [(9, 1.0, 1.0, None, None), (None, 1.0, 1.0, None, None)]
    for point in query_points:
        dist_m, target_id = min(
            (great_circle_m(point[1:], target[1:3]), target[3])
            for target in targets
            if target[0] == point[0]
        )
        expected.append((*point, target_id, dist_m))
    actual_df = nearest(
        spark.createDataFrame(
            [row[:3] for row in expected], "area int, lat double, lng double"
        ),
        spark.createDataFrame(targets, "area int, lat double, lng double, id int"),
        "area",
        "id",
    )
    assert_rows_equal(actual_df, expected)


def test_pairs_within_radius_with_dense_cluster(spark):
    rng = Random(4)
    positions = [
        random_point_near(rng, centre, 0.0006) for centre in CENTRES for _ in range(60)
    ] + [(0.0, 0.0)] * 300
    points_df = spark.createDataFrame(
        [(point_id, *position) for point_id, position in enumerate(positions)],
        "id int, lat double, lng double",
    )
    pair_distances = (
        (a, b, great_circle_m(positions[a], positions[b]))
        for a, b in combinations(range(len(positions)), 2)
    )
    actual_df = pairs_within(points_df, 25.0, col("a.id") < col("b.id"))
    assert_rows_equal(
        actual_df.select(col("a.id").alias("a"), col("b.id").alias("b"), "dist_m"),
        [pair for pair in pair_distances if pair[2] <= 25],
    )
