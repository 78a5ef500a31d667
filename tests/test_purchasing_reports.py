"""Compare approximate aggregates with exact values, and stress-test similarity and co-occurrence searches."""

import math
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from routeledger.operators.purchasing import affinity, views
from routeledger.plans import purchasing_reports, purchasing_reports_sql, search_logs
from routeledger.plans.purchasing_reports_sql import DISTINCT_FEEDS
from routeledger.sources.feeds import read_feeds
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
    write_feeds,
)


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_lead_time_quantiles_are_within_one_percent_rank_error(
    spark, data_dir, set_conf
):
    set_conf({"spark.sql.session.timeZone": "America/New_York"})
    sql = f"""
        WITH {DISTINCT_FEEDS}
        SELECT vendor_id, list_sort(list((epoch_us(received_at) - epoch_us(issued_on)) / 3600e6))
        FROM arrivals JOIN placed USING (order_id)
        WHERE vendor_id IS NOT NULL AND received_at >= issued_on GROUP BY 1"""
    exact = dict(to_sorted_rows(run_sql(sql, data_dir)))
    rows = to_sorted_rows(
        purchasing_reports.approx_lead_time_quantiles(spark, data_dir)
    )
    assert {row[0]: row[1] for row in rows} == {
        vendor_id: len(hours) for vendor_id, hours in exact.items()
    }
    for vendor_id, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                pytest.approx(estimate, rel=1e-12)
                in exact[vendor_id][min_rank - 1 : max_rank]
            )


def test_assortment_estimates(spark, data_dir):
    sql = f"""
        WITH {DISTINCT_FEEDS},
        bought AS (SELECT date_trunc('month', issued_on)::DATE AS first_day, sku_id, count(*) AS n
                   FROM lines JOIN live USING (order_id)
                   WHERE sku_id IS NOT NULL AND issued_on IS NOT NULL GROUP BY ALL)
        SELECT m.first_day, sum(n) FILTER (b.first_day = m.first_day)::BIGINT,
               count(*) FILTER (b.first_day = m.first_day), count(DISTINCT sku_id)
        FROM (SELECT DISTINCT first_day FROM bought) m
        JOIN bought b ON date_diff('month', b.first_day, m.first_day) BETWEEN 0 AND 11 GROUP BY 1"""
    estimates = to_sorted_rows(
        purchasing_reports.approx_active_assortment(spark, data_dir)
    )
    for row, exact in zip(
        estimates, to_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert row[:2] == exact[:2] and all(map(is_close, row[2:], exact[2:]))


def test_search_diversity_estimates(spark, data_dir):
    sql = """SELECT route_id, count(*), count(DISTINCT visits)
             FROM (SELECT DISTINCT * FROM route_candidates) WHERE visits IS NOT NULL GROUP BY 1"""
    estimates = to_sorted_rows(search_logs.approx_search_diversity(spark, data_dir))
    for row, exact in zip(
        estimates, to_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert row[:2] == exact[:2] and is_close(row[2], exact[2])


def test_visit_sequences_differing_only_in_nulls_are_distinct(spark, tmp_path):
    visit_sequences = [[], [None], [1], [1, None], [None, 1], [None, None], [1, None]]
    data_dir = write_feeds(
        tmp_path,
        route_candidates=[
            (1, 1, cand_id, visits) for cand_id, visits in enumerate(visit_sequences)
        ],
    )
    assert to_sorted_rows(search_logs.approx_search_diversity(spark, data_dir)) == [
        (1, 7, 6)
    ]


def write_basket_feeds(out_dir, baskets):
    """Write feeds with one order per basket of SKUs, each with a distinct vendor."""
    items = [
        (order_id, sku_id)
        for order_id, basket in enumerate(baskets)
        for sku_id in basket
    ]
    orders = [
        {"order_id": order_id, "vendor_id": order_id}
        for order_id in range(len(baskets))
    ]
    return write_feeds(
        out_dir,
        purchase_orders=orders,
        order_lines=[(line_id, *item) for line_id, item in enumerate(items)],
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.1", "0.8"])
def test_similar_vendors_has_no_false_negatives(spark, tmp_path, threshold):
    rng = Random(2)
    sku_sets = [
        {0, *rng.sample(range(low, low + 14), rng.randint(3, 14))}
        for low in rng.choices(range(1, 40), k=150)
    ]
    data_dir = write_basket_feeds(tmp_path, sku_sets)
    actual_df = purchasing_reports.approx_similar_vendors(
        spark, data_dir, Decimal(threshold)
    )
    assert_matches_sql(
        actual_df,
        purchasing_reports_sql.APPROX_SIMILAR_VENDORS.replace("0.5", threshold),
        data_dir,
    )


def test_large_baskets_are_fully_counted_without_pair_expansion(spark, tmp_path):
    rng = Random(3)
    baskets = [
        {0, *rng.sample(range(1, 60), rng.choice([1, 2, 3, 12]))} for _ in range(120)
    ] + [range(3000)] * 2
    data_dir = write_basket_feeds(tmp_path, baskets + [range(100, 110)] * 3)
    rules_df = affinity.skus_ordered_together(
        *read_feeds(spark, data_dir, "order_lines", "purchase_orders"), large_basket=5
    )
    assert_matches_sql(rules_df, purchasing_reports_sql.SKUS_ORDERED_TOGETHER, data_dir)


def test_sku_catalog_joins_master_tables(spark):
    catalog_df = views.sku_catalog(
        spark.createDataFrame(
            [(1, 2, 3, 4), (5, 2, 3, 9)],
            "sku_id int, product_id int, brand_id int, pack_id int",
        ),
        spark.createDataFrame([(2, "Salve")], "product_id int, product_name string"),
        spark.createDataFrame([(3, "Brand")], "brand_id int, brand_name string"),
        spark.createDataFrame(
            [(4, "Box", 12, None)],
            "pack_id int, pack_type string, pack_qty int, pack_unit string",
        ),
    )
    assert to_sorted_rows(catalog_df) == [(1, 2, "Salve", 3, "Brand", "Box", 12, None)]


def test_similar_vendors_handles_skewed_skus_and_identical_sku_sets_at_scale(
    spark, tmp_path
):
    dissimilar = [{1, 2, 3, 10 + 2 * i, 11 + 2 * i} for i in range(20_000)]
    identical = [{1, 2, 3, 4, 5}] * 300
    similar = [{6, 7, 8, 9, -i} for i in range(600)]
    actual_df = purchasing_reports.approx_similar_vendors(
        spark, write_basket_feeds(tmp_path, identical + similar + dissimilar)
    )
    expected = [(*pair, 5, 1.0) for pair in combinations(range(300), 2)]
    assert_rows_equal(
        actual_df,
        expected + [(*pair, 4, 4 / 6) for pair in combinations(range(300, 900), 2)],
    )


def test_duplicate_vendors_handles_skewed_tax_id_and_transitive_name_matches(
    spark, tmp_path
):
    # Names and tax IDs are synthetic. Consecutive names in the chain have an edit distance of 1.
    same_tax_id = [(vendor_id, "00000000001", None) for vendor_id in range(1000)]
    name_chain = [(1000 + i, None, "a" * i + "b" * (140 - i)) for i in range(140)]
    singletons = [(vendor_id, str(vendor_id), None) for vendor_id in range(2000, 3860)]
    groups_df = purchasing_reports.duplicate_vendors(
        spark,
        write_feeds(tmp_path, vendor_master=same_tax_id + name_chain + singletons),
    )
    expected = [
        (row[0], group[0][0], len(group))
        for group in (same_tax_id, name_chain)
        for row in group
    ]
    assert_rows_equal(groups_df, expected + [(row[0], row[0], 1) for row in singletons])
