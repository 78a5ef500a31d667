"""Test that each model outperforms a baseline on held-out data, and that this data does not leak into training."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from routeledger.plans import predictions
from routeledger.plans.distances_sql import BUILD_DISTANCE_MATRIX, HAVERSINE_MATRIX
from routeledger.plans.purchasing_reports_sql import DISTINCT_FEEDS
from routeledger.plans.roads_sql import LOAD_ROAD_NETWORK
from routeledger.sources.schemas import FEED_SCHEMAS
from tests.support import assert_rows_equal, to_sorted_rows, run_sql, write_feeds

LATE_ORDERS_SQL = f"""
WITH {DISTINCT_FEEDS},
due AS (
    SELECT *, NOT EXISTS (FROM arrivals r WHERE r.order_id = o.order_id AND received_on <= expected_on) AS was_late
    FROM live o WHERE expected_on BETWEEN issued_on AND DATE '2026-06-30'
),
past AS (FROM due WHERE expected_on < DATE '2026-01-01')
SELECT order_id, was_late, coalesce((SELECT avg(was_late::INTEGER) FROM past WHERE past.vendor_id = due.vendor_id),
                                    (SELECT avg(was_late::INTEGER) FROM past)) AS vendor_share
FROM due WHERE issued_on >= DATE '2026-01-01'
"""

DEMAND_SQL = f"""
WITH {DISTINCT_FEEDS},
demand AS (
    SELECT sku_id, date_trunc('month', issued_on)::DATE AS first_day, sum(qty_ordered)::BIGINT AS units
    FROM lines JOIN live USING (order_id) WHERE qty_ordered > 0 AND sku_id IS NOT NULL GROUP BY ALL
)
SELECT sku_id, month_start, max(if(first_day = month_start, units, 0)) AS true_units,
       max(if(first_day = DATE '2026-03-01', units, 0)) AS march_units
FROM demand, (VALUES (DATE '2026-04-01'), (DATE '2026-05-01'), (DATE '2026-06-01')) months(month_start)
GROUP BY ALL HAVING min(first_day) < DATE '2026-04-01'
"""


def join_with_expected(result, expected, *join_keys):
    """Join the result to the expected rows in pandas, asserting that their keys match one-to-one."""
    result = result.toPandas()
    expected = expected.to_pandas()
    joined = result.merge(expected, on=list(join_keys), validate="1:1")
    assert len(joined) == len(result) == len(expected) > 0
    return joined


def write_modified_feeds(data_dir, out_dir, feed, get_overrides):
    feeds = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in FEED_SCHEMAS
    }
    return write_feeds(
        out_dir, **feeds | {feed: [row | get_overrides(row) for row in feeds[feed]]}
    )


def compute_roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_speed_model_outperforms_class_mean_baseline(spark, sample_data, tmp_path):
    predictions_df = predictions.learn_road_speeds(spark, sample_data, tmp_path)
    edges = join_with_expected(
        predictions_df,
        run_sql(LOAD_ROAD_NETWORK, sample_data),
        "area_id",
        "src",
        "dst",
        "edge_key",
    )
    expected_folds = np.where(
        edges.maxspeed_kph > 0,
        np.where(np.minimum(edges.src, edges.dst) % 5 == 0, "test", "train"),
        "unposted",
    )
    assert (edges.fold == expected_folds).all() and (edges.predicted_kph > 0).all()
    train = edges[edges.fold == "train"]
    test = edges[edges.fold == "test"]
    class_means = test.highway.map(train.groupby("highway").maxspeed_kph.mean())
    assert (test.predicted_kph - test.maxspeed_kph).abs().mean() <= 0.5 * (
        class_means - test.maxspeed_kph
    ).abs().mean()
    assert any(Path(tmp_path, "road_speed_model").rglob("*.parquet"))


def test_held_out_speeds_do_not_leak_into_speed_model(spark, odd_data, tmp_path):
    def override_held_out_speed(edge):
        return (
            {"maxspeed_kph": 999.0}
            if min(edge["src"], edge["dst"]) % 5 == 0 and edge["maxspeed_kph"] == 30
            else {}
        )

    expected = to_sorted_rows(predictions.learn_road_speeds(spark, odd_data))
    assert all(0 < row[-1] < np.inf for row in expected)
    assert_rows_equal(
        predictions.learn_road_speeds(
            spark,
            write_modified_feeds(
                odd_data, tmp_path, "road_edges", override_held_out_speed
            ),
        ),
        expected,
    )


def test_distance_model_outperforms_haversine_baseline(spark, sample_data):
    sql = f"""SELECT m.*, h.dist_m AS straight_m FROM ({BUILD_DISTANCE_MATRIX}) m
              JOIN ({HAVERSINE_MATRIX}) h USING (route_id, from_id, to_id) WHERE from_id <> to_id"""
    pairs = join_with_expected(
        predictions.learn_road_distance(spark, sample_data),
        run_sql(sql, sample_data),
        "route_id",
        "from_id",
        "to_id",
    )
    assert (
        pairs.fold
        == np.where(
            pairs.source == "road",
            np.where(pairs.route_id % 5 == 0, "test", "train"),
            "fallback",
        )
    ).all()
    assert (
        pairs.road_m.equals(pairs.dist_m.where(pairs.source == "road"))
        and np.isfinite(pairs.predicted_m).all()
    )
    test = pairs[(pairs.fold == "test") & (pairs.road_m > 0)]
    assert (test.predicted_m / test.road_m - 1).abs().median() <= 0.5 * (
        test.straight_m / test.road_m - 1
    ).abs().median()


def test_held_out_routes_do_not_leak_into_distance_model(spark, odd_data, tmp_path):
    def clear_held_out_latitude(stop):
        return {"lat": None} if stop["route_id"] % 5 == 0 else {}

    before_df = predictions.learn_road_distance(spark, odd_data)
    after_df = predictions.learn_road_distance(
        spark,
        write_modified_feeds(
            odd_data, tmp_path, "route_stops", clear_held_out_latitude
        ),
    )
    assert not before_df.where("fold = 'test'").isEmpty()
    assert_rows_equal(after_df, to_sorted_rows(before_df.where("route_id % 5 != 0")))


def test_late_order_model_outperforms_vendor_late_rate_baseline(spark, sample_data):
    orders = join_with_expected(
        predictions.predict_late_orders(spark, sample_data),
        run_sql(LATE_ORDERS_SQL, sample_data),
        "order_id",
    )
    assert (
        orders.is_late == orders.was_late
    ).all() and orders.late_probability.between(0, 1).all()
    assert compute_roc_auc(orders.is_late, orders.late_probability) > compute_roc_auc(
        orders.is_late, orders.vendor_share
    )


def test_held_out_receipts_do_not_leak_into_late_order_model(spark, odd_data, tmp_path):
    def clear_held_out_timestamp(receipt):
        return (
            {"received_at": None}
            if (receipt["received_at"] or datetime.min) >= datetime(2026, 1, 1)
            else {}
        )

    before_pdf = join_with_expected(
        predictions.predict_late_orders(spark, odd_data),
        run_sql(LATE_ORDERS_SQL, odd_data),
        "order_id",
    )
    assert (before_pdf.is_late == before_pdf.was_late).all()
    after_df = predictions.predict_late_orders(
        spark,
        write_modified_feeds(odd_data, tmp_path, "receipts", clear_held_out_timestamp),
    )
    assert_rows_equal(
        after_df.drop("is_late"),
        zip(before_pdf.order_id, before_pdf.late_probability, strict=True),
    )


def test_forecast_outperforms_last_month_baseline(spark, sample_data):
    demand = join_with_expected(
        predictions.forecast_sku_demand(spark, sample_data),
        run_sql(DEMAND_SQL, sample_data),
        "sku_id",
        "month_start",
    )
    assert (demand.actual_units == demand.true_units).all() and (
        demand.forecast_units >= 0
    ).all()
    mae = (demand.forecast_units - demand.true_units).abs().mean()
    assert (
        mae <= 0.85 * (demand.march_units - demand.true_units).abs().mean()
        and mae < demand.true_units.mean()
    )


def test_forecast_uses_full_history_for_new_and_established_skus(spark, tmp_path):
    orders = [
        {"order_id": lag, "issued_on": date(2026, 4, 15) - timedelta(30.4 * lag)}
        for lag in range(1, 22)
    ]
    monthly_units = {1: [100] * 3, 2: [100] * 21, 3: [100] * 12 + [200] * 9}
    lines = [
        (100 * sku + lag, lag, sku, units)
        for sku in (1, 2, 3)
        for lag, units in enumerate(monthly_units[sku], 1)
    ]
    data_dir = write_feeds(tmp_path, purchase_orders=orders, order_lines=lines)
    forecasts = [
        row.forecast_units
        for row in sorted(predictions.forecast_sku_demand(spark, data_dir).collect())
    ]
    assert all(90 <= units <= 100 for units in forecasts[:6]) and all(
        units > 100 for units in forecasts[6:]
    )


def test_held_out_orders_do_not_leak_into_forecast(spark, odd_data, tmp_path):
    def cancel_held_out_order(order):
        return (
            {"status": "Anulada"}
            if (order["issued_on"] or date.min) >= date(2026, 4, 1)
            else {}
        )

    before_df = predictions.forecast_sku_demand(spark, odd_data)
    demand = join_with_expected(
        before_df, run_sql(DEMAND_SQL, odd_data), "sku_id", "month_start"
    )
    assert (demand.actual_units == demand.true_units).all() and np.isfinite(
        demand.forecast_units
    ).all()
    after_df = predictions.forecast_sku_demand(
        spark,
        write_modified_feeds(
            odd_data, tmp_path, "purchase_orders", cancel_held_out_order
        ),
    )
    assert_rows_equal(
        after_df.drop("actual_units"), to_sorted_rows(before_df.drop("actual_units"))
    )


@pytest.mark.parametrize("name", predictions.__all__)
def test_empty_input_returns_no_predictions(spark, tmp_path, name):
    assert_rows_equal(getattr(predictions, name)(spark, write_feeds(tmp_path)), [])
