"""Test the purchasing jobs against hand-computed results on small inputs covering ties, nulls and boundary values.

All names, tax ids and invoice numbers are synthetic. Dates are given as day offsets from AS_OF_DATE.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from routeledger.jobs import JOBS
from tests.support import AS_OF_DATE, assert_rows_equal, write_feeds


def day(offset):
    return None if offset is None else AS_OF_DATE + timedelta(offset)


def end_of_day(offset):
    return None if offset is None else datetime.combine(day(offset), time(23, 59))


def order(
    order_id,
    vendor=1,
    issued=-10,
    expected=None,
    status="Aprobada",
    amounts=(0, 0, 0),
    user=1,
):
    return (
        order_id,
        f"PO-{order_id}",
        day(issued),
        day(expected),
        status,
        None,
        *map(Decimal, amounts),
        vendor,
        user,
    )


def line(line_id, order_id, sku=1, qty=10, price=1, received=0):
    return line_id, order_id, sku, qty, received, Decimal(price)


def make_receipt(
    receipt_id, order_id, arrival_offset=-5, invoice=None, status="Completa"
):
    return (
        receipt_id,
        order_id,
        f"R-{receipt_id}",
        end_of_day(arrival_offset),
        invoice,
        None,
        status,
        1,
    )


def make_receipt_line(
    receipt_line_id,
    receipt_id,
    line_id,
    qty=1,
    paid=1,
    lot_no="A",
    expires=99,
    lot_id=None,
):
    return (
        receipt_line_id,
        receipt_id,
        line_id,
        qty,
        Decimal(paid),
        lot_no,
        day(expires),
        None,
        lot_id,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given feeds, duplicating the first row of each feed with at-least-once delivery."""

    def run_job(name, orders=(), lines=(), receipts=(), received=(), **master_data):
        feeds = dict(
            purchase_orders=orders,
            order_lines=lines,
            receipts=receipts,
            receipt_lines=received,
        )
        feeds_with_duplicates = {
            feed: [*rows, *rows[:1]] for feed, rows in feeds.items()
        }
        return JOBS[name](
            spark, write_feeds(tmp_path, **feeds_with_duplicates, **master_data)
        )

    return run_job


def test_overdue_backlog(run):
    orders = [
        order(n, expected=due)
        for n, due in enumerate([0, -1, -30, -31, -90, -91, None])
    ]
    orders += [order(7, status="Recibida"), order(8, vendor=None)]
    lines = [
        line(n, n, price=2, received=qty)
        for n, qty in enumerate([None, -3, 4, 9, 9, 0, 0, 0, 0])
    ]
    lines += [
        line(9, 5, qty=1, price="0.01"),
        line(10, 5, received=10),
        line(11, 5, price=0),
    ]
    buckets = [
        ("not_due", 1, 1, 10, 20),
        ("1_30", 2, 2, 16, 32),
        ("31_90", 2, 2, 2, 4),
        ("undated", 1, 1, 10, 20),
    ]
    expected = [
        (1, *bucket) for bucket in [*buckets, ("over_90", 1, 2, 11, Decimal("20.01"))]
    ]
    assert_rows_equal(run("overdue_backlog", orders, lines), expected)


def test_audit_receipts(run):
    orders = [order(1), order(2, status="Anulada")]
    lines = [line(1, 1), line(2, 2)]
    receipts = [
        make_receipt(1, 1, None),
        make_receipt(2, 1, -10),
        make_receipt(3, 1, -11),
        make_receipt(4, None),
    ]
    received = [
        make_receipt_line(1, 1, 1),
        make_receipt_line(2, 2, 1, 6, expires=-9),
        make_receipt_line(3, 2, 1, 4, expires=-10),
        make_receipt_line(4, 1, 1, 0),
    ]
    received += [
        make_receipt_line(5, 3, 2),
        make_receipt_line(6, 4, 2),
        make_receipt_line(7, 9, 2),
    ]
    findings = [
        (1, "over_delivery", 1),
        (3, "expired", 1),
        (5, "wrong_order", 2),
        (5, "before_issue", 2),
    ]
    assert_rows_equal(
        run("audit_receipts", orders, lines, receipts, received),
        [*findings, (5, "cancelled", 2), (6, "cancelled", 2)],
    )


def test_duplicate_invoices(run):
    orders = [order(1), order(2), order(3, vendor=2)]
    receipts = [
        make_receipt(3, 1, -3, "f-001"),
        make_receipt(2, 1, None, " F 001"),
        make_receipt(1, 2, -1, "Fñ001"),
        make_receipt(4, 3, -1, "F001"),
    ]
    receipts += [
        make_receipt(5, 1, invoice="--"),
        make_receipt(6, 1, invoice=""),
        make_receipt(7, 1, invoice="F01"),
    ]
    assert_rows_equal(
        run("duplicate_invoices", orders, receipts=receipts),
        [(1, "F001", [1, 2, 3], 2, end_of_day(-3), end_of_day(-1))],
    )


def test_price_variance(run):
    receipts = [make_receipt(1, 1, -1), make_receipt(2, 1, 0), make_receipt(3, 1, None)]
    received = [
        make_receipt_line(1, 1, 1, 2, "2.01"),
        make_receipt_line(2, 1, 1, 1, 2),
        make_receipt_line(3, 1, 1, 1, 1),
        make_receipt_line(4, 2, 1, 3, 3),
    ]
    received += [
        make_receipt_line(5, 3, 1),
        make_receipt_line(6, 1, 1, 0),
        make_receipt_line(7, 1, 1, 1, 0),
    ]
    expected = [
        (1, date(2026, 6, 1), 3, 1, 1, 8, Decimal("7.02"), Decimal("-0.98")),
        (1, AS_OF_DATE, 1, 1, 0, 6, 9, 3),
    ]
    assert_rows_equal(
        run(
            "price_variance",
            [order(1, status="Anulada")],
            [line(1, 1, price=2)],
            receipts,
            received,
        ),
        expected,
    )


def test_payables_schedule(run):
    terms = ["Credito 15 dias", "Contado", "Credito 90 dias", None]
    vendors = [dict(vendor_id=n, payment_terms=text) for n, text in enumerate(terms)]
    receipts = [
        *(make_receipt(n, n) for n in range(4)),
        make_receipt(4, 0),
        make_receipt(5, 0, -20),
        make_receipt(6, 0, None),
        make_receipt(7, 0),
    ]
    received = [make_receipt_line(n, n, 1, qty=2, paid=n + 1) for n in range(7)] + [
        make_receipt_line(7, 7, 1, qty=0)
    ]
    result = run(
        "payables_schedule",
        [order(n, vendor=n) for n in range(4)],
        [],
        receipts,
        received,
        vendor_master=vendors,
    )
    expected = [
        (0, day(-5), False, 1, 12, 12),
        (0, day(10), False, 2, 12, 24),
        (1, day(-5), False, 1, 4, 4),
    ]
    assert_rows_equal(
        result, [*expected, (2, day(-5), True, 1, 6, 6), (3, day(-5), True, 1, 8, 8)]
    )


def test_expiring_stock(run):
    lots = [
        (n, 1, "A", day(days_to_expiry), None, qty)
        for n, (days_to_expiry, qty) in enumerate(
            [(0, 2), (1, 3), (180, 1), (181, 1), (None, 1), (5, 0)]
        )
    ]
    prices = [(1, 5, 0), (1, 4, 0), (2, 9, 0), (1, 0, 0), (9, 7, 1)]
    received = [
        make_receipt_line(n, receipt_id, 1, paid=paid, lot_id=lot)
        for n, (receipt_id, paid, lot) in enumerate(prices)
    ]
    result = run(
        "expiring_stock",
        [],
        [],
        [make_receipt(1, 1), make_receipt(2, 1, None)],
        received,
        stock_lots=lots,
    )
    expected = [
        (0, 1, "A", 2, 0, True, 4, 8),
        (1, 1, "A", 3, 1, False, 7, 21),
        (2, 1, "A", 1, 180, False, None, None),
    ]
    assert_rows_equal(result, expected)


def test_lot_trace(run):
    orders = [order(1, vendor=8), order(2, vendor=3), order(3, vendor=None)]
    lines = [line(n, n) for n in (1, 2, 3)]
    receipts = [
        make_receipt(1, 1, -2),
        make_receipt(2, 2, -7),
        make_receipt(3, 3, None),
    ]
    received = [
        make_receipt_line(1, 1, 1, 2, lot_no=" a"),
        make_receipt_line(2, 1, 1, 2),
        make_receipt_line(3, 2, 2, 4, expires=98),
        make_receipt_line(4, 3, 3, 9),
    ]
    received += [
        make_receipt_line(5, 3, 3, lot_no="ñ"),
        make_receipt_line(6, 3, 3, lot_no="ñ", expires=None),
        make_receipt_line(7, 1, 1, lot_no=" "),
    ]
    expected = [
        (1, "A", 17, 3, 2, 3, end_of_day(-7), end_of_day(-2), True),
        (1, "ñ", 2, 1, 0, None, None, None, False),
    ]
    assert_rows_equal(run("lot_trace", orders, lines, receipts, received), expected)


def test_units_on_order(run):
    orders = [
        order(1, status=None),
        order(2, issued=-5),
        order(3, status="Anulada"),
        order(4, issued=None),
    ]
    receipts = [
        make_receipt(1, 1, -12),
        make_receipt(2, 1, -5),
        make_receipt(3, 1, None),
    ]
    received = [
        make_receipt_line(1, 1, 1, 3),
        make_receipt_line(2, 2, 1, 11),
        make_receipt_line(3, 3, 1),
        make_receipt_line(4, 2, 3),
    ]
    result = run(
        "units_on_order", orders, [line(n, n) for n in (1, 2, 3, 4)], receipts, received
    )
    assert_rows_equal(
        result,
        [(1, day(-12), 0, 3, -3), (1, day(-10), 10, 0, 7), (1, day(-5), 10, 11, 6)],
    )


def test_spend_rollup(run):
    orders = [
        order(1, issued=-1),
        order(2, issued=0, status=None),
        order(3, status="Anulada"),
    ]
    june = date(2026, 6, 1)
    lines = [
        line(1, 1, 1, 2, 3),
        line(2, 1, 2, 1, 5),
        line(3, 2, 1, 4, 1),
        line(4, 3),
        line(5, 1, 9),
        line(6, 1, price=0),
    ]
    result = run(
        "spend_rollup", orders, lines, sku_catalog=[(1, 10, None, 7), (2, 20, None, 7)]
    )
    june_rows = [
        (3, june, 7, 10, 1, 2, 6),
        (3, june, 7, 20, 1, 1, 5),
        (2, june, 7, None, 1, 3, 11),
        (1, june, None, None, 1, 3, 11),
    ]
    july_rows = [
        (3, AS_OF_DATE, 7, 10, 1, 4, 4),
        (2, AS_OF_DATE, 7, None, 1, 4, 4),
        (1, AS_OF_DATE, None, None, 1, 4, 4),
    ]
    assert_rows_equal(result, [*june_rows, *july_rows, (0, None, None, None, 2, 7, 15)])


def test_sku_abc_classes(run):
    lines = [
        line(sku, 1, sku, 1, spend)
        for sku, spend in {5: 40, 4: 40, 3: 15, 2: 4, 1: 1}.items()
    ]
    expected = [
        (4, 40, 1, 0.4, "A"),
        (5, 40, 2, 0.8, "A"),
        (3, 15, 3, 0.95, "B"),
        (2, 4, 4, 0.99, "C"),
        (1, 1, 5, 1.0, "C"),
    ]
    assert_rows_equal(run("sku_abc_classes", [order(1)], lines), expected)


def test_agreed_price_history(run):
    orders = [
        order(n, issued=issued) for n, issued in enumerate([-400, -9, -9, -8, -7])
    ]
    lines = [line(n, n, price=price) for n, price in enumerate([4, 9, 4, 5, 4])]
    expected = [
        (day(-400), day(-8), 4, None),
        (day(-8), day(-7), 5, 25.0),
        (day(-7), None, 4, -20.0),
    ]
    assert_rows_equal(
        run("agreed_price_history", orders, lines),
        [(1, 1, *period) for period in expected],
    )


def test_missed_savings(run):
    purchases = [
        (-91, 9, 1),
        (-90, 8, 2),
        (-89, 7, 2),
        (0, 1, 5),
        (0, 1, 2),
        (0, 1, 1),
        (2, 1, 1),
    ]
    orders = [
        order(n, vendor, issued) for n, (issued, vendor, _) in enumerate(purchases)
    ]
    lines = [line(n, n, price=price) for n, (_, _, price) in enumerate(purchases)] + [
        line(7, 1, sku=2),
        line(8, 3, sku=2, price=3),
    ]
    expected = [
        (1, 1, 2, 1, 9, 10),
        (2, 1, 2, 1, 9, 10),
        (3, 1, 5, 2, 7, 30),
        (8, 2, 3, 1, 8, 20),
    ]
    assert_rows_equal(run("missed_savings", orders, lines), expected)


def test_vendor_scorecard(run):
    orders = [
        order(1, expected=-6),
        order(2, expected=-11),
        order(3, status=None),
        order(4, expected=0),
        order(5, status="Anulada"),
    ]
    receipts = [
        make_receipt(1, 1, -6),
        make_receipt(2, 1, 0),
        make_receipt(3, 2, -10),
        make_receipt(4, 3, -11),
        make_receipt(5, 4, None),
        make_receipt(6, 5),
    ]
    lines = [line(1, 1), line(2, 2), line(3, 5)]
    received = [
        make_receipt_line(1, 1, 1, 8),
        make_receipt_line(2, 2, 1, 8),
        make_receipt_line(3, 3, 2, 5),
        make_receipt_line(4, 3, 2, -1),
    ]
    result = run(
        "vendor_scorecard",
        orders,
        lines,
        receipts,
        received,
        vendor_master=[(1,), (2,)],
    )
    assert_rows_equal(result, [(1, 4, 3, 2.0, 0.5, 0.75), (2, 0, 0, None, None, None)])


def test_merge_order_totals(run):
    orders = [
        order(1, amounts=("0.25", "0.05", "0.30")),
        order(2),
        order(3, amounts=(1, 0, 0)),
        order(4),
    ]
    lines = [
        line(1, 1, qty=1, price="0.25"),
        line(2, 2, price=10),
        line(3, 2, qty=-1),
        line(4, 9),
    ]
    expected = [
        (1, *map(Decimal, ("0.25", "0.05", "0.30")), "kept"),
        (2, 100, 18, 118, "filled"),
    ]
    assert_rows_equal(
        run("merge_order_totals", orders, lines),
        [*expected, (3, 0, 0, 0, "corrected"), (4, 0, 0, 0, "kept")],
    )


def test_post_receipts_to_orders(run):
    orders = [order(1), order(2), order(3, status="Anulada"), order(4, status=None)]
    lines = [
        line(1, 1, received=10),
        line(2, 2, received=None),
        line(3, 2),
        line(4, 3),
        line(5, 4, qty=0),
    ]
    result = run(
        "post_receipts_to_orders",
        orders,
        lines,
        [],
        [
            make_receipt_line(1, 1, 3, 4),
            make_receipt_line(2, 1, 1, 12),
            make_receipt_line(3, 1, 4, 10),
        ],
    )
    expected = [
        (1, "Aprobada", "Recibida", 10, 10, 0),
        (2, "Aprobada", "Recibida parcial", 20, 4, 2),
    ]
    assert_rows_equal(
        result,
        [*expected, (3, "Anulada", "Anulada", 10, 10, 1), (4, None, None, 0, 0, 0)],
    )


def test_upsert_vendors(run):
    tax_id_a, tax_id_b = "00000000009", "00000000001"
    vendors = [
        dict(
            vendor_id=1,
            tax_id=tax_id_a,
            legal_name="Old",
            trade_name="Shop",
            is_active=False,
        ),
        dict(vendor_id=2, tax_id=tax_id_b, legal_name="Other"),
        dict(
            vendor_id=3,
            tax_id=f"{tax_id_a}  ",
            legal_name="New",
            payment_terms="Contado",
        ),
        dict(
            vendor_id=4, tax_id=tax_id_a, legal_name="Refused", payment_terms="contado"
        ),
    ]
    expected = [
        (tax_id_a, 1, "New", "Shop", "Contado", False, AS_OF_DATE, 2),
        (tax_id_b, 2, "Other", None, None, True, AS_OF_DATE, 1),
    ]
    assert_rows_equal(run("upsert_vendors", vendor_master=vendors), expected)


def test_batch_upsert_and_stream_produce_consistent_stock_balances(run):
    received = [
        make_receipt_line(1, 1, 1, 2, lot_no="a", expires=9),
        make_receipt_line(2, 1, 1, 3, lot_no="a", expires=8),
        make_receipt_line(3, 1, 1, 4),
    ]
    received += [
        make_receipt_line(4, 1, 1, lot_id=7),
        make_receipt_line(5, 1, 9),
        make_receipt_line(6, 1, 1, lot_no=None),
    ]
    feeds = dict(
        lines=[line(1, 1)],
        received=received,
        stock_lots=[(7, 1, "A", None, None, 6), (5, 1, "A", None, None, None)],
    )
    expected_lots = [
        (5, 1, "A", None, None, 4, "updated"),
        (7, 1, "A", None, None, 6, "kept"),
        (8, 1, "a", day(8), None, 5, "inserted"),
    ]
    assert_rows_equal(run("upsert_stock_lots", **feeds), expected_lots)
    assert_rows_equal(
        run("stream_lot_balances", **feeds),
        [(1, "A", 6, 4, 10, False), (1, "a", 0, 5, 5, True)],
    )


def test_stream_order_intake(run):
    orders = [
        order(1, expected=-10),
        order(2, 9, expected=-11, status="anulada", user=None),
        order(3, None, user=9),
    ]
    expected = [
        (1, True, []),
        (2, False, ["missing", "status", "dates", "vendor"]),
        (3, False, ["missing", "user"]),
    ]
    assert_rows_equal(
        run("stream_order_intake", orders, vendor_master=[(1,)], staff_users=[(1,)]),
        expected,
    )


def test_stream_daily_receipts(run):
    receipts = [
        make_receipt(n, 1, status=status)
        for n, status in enumerate(
            ["Completa", "Parcial", "Con observacion", "completa", None]
        )
    ]
    result = run(
        "stream_daily_receipts",
        receipts=[*receipts, make_receipt(5, 1, -700), make_receipt(6, 1, None)],
    )
    assert_rows_equal(result, [(day(-5), 5, 1, 1, 1, 2), (day(-700), 1, 1, 0, 0, 0)])


def test_stream_line_fulfilment(run):
    received = [
        make_receipt_line(n, 1, *delivery)
        for n, delivery in enumerate([(1, 9), (2, 4), (3, 11), (1, 0), (4, 1), (2, 6)])
    ]
    result = run(
        "stream_line_fulfilment",
        lines=[line(1, 1), line(2, 1), line(3, 1), line(4, 1, qty=0)],
        received=received,
    )
    assert_rows_equal(
        result,
        [(1, 1, 9, 1, "partial"), (2, 2, 10, 0, "complete"), (3, 1, 11, -1, "over")],
    )


def test_stream_order_deliveries_with_skewed_join_key(run):
    receipts = [
        make_receipt(n, 1, arrival_offset)
        for n, arrival_offset in enumerate([-11, -10, -9, 80, 81, None])
    ]
    result = run(
        "stream_order_deliveries",
        [order(1, expected=-10), order(2)],
        [],
        receipts + [make_receipt(n, 2) for n in range(10, 900)],
    )
    expected = [(1, 1, 1, 0, False), (2, 1, 1, 1, True), (3, 1, 1, 90, True)]
    assert_rows_equal(result, expected + [(n, 2, 1, 5, None) for n in range(10, 900)])
