"""Test receipt booking against a sequential reference implementation. The vendor and its tax id are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from routeledger.plans.data_quality_sql import (
    CHECK_NOT_NULL,
    CHECK_TYPES,
    CHECK_VALUE_RULES,
)
from routeledger.plans.purchasing_database import book_deliveries
from routeledger.plans.purchasing_database_sql import LOADED_TABLES
from routeledger.sources import versions
from routeledger.sources.tables import Output
from tests.support import (
    assert_rows_equal,
    get_modified_times,
    to_sorted_rows,
    run_sql,
    stop_before_writing,
    write_feeds,
)


class ReferenceLedger:
    def __init__(self, data_dir):
        def fetch_rows(sql):
            return run_sql(sql, data_dir).to_pylist()

        self.statuses = {
            row["order_id"]: row["status"]
            for row in fetch_rows(f"WITH {LOADED_TABLES} FROM loaded_purchase_orders")
        }
        self.ordered = {
            row["order_line_id"]: row
            for row in fetch_rows(f"WITH {LOADED_TABLES} FROM loaded_order_lines")
        }
        self.users = {row["user_id"] for row in fetch_rows("FROM staff_users")}
        lots = fetch_rows("FROM stock_lots ORDER BY lot_id DESC")
        self.lot_ids = {(lot["sku_id"], lot["lot_no"]): lot["lot_id"] for lot in lots}
        self.stock = {lot["lot_id"]: lot["qty"] for lot in lots}
        self.given_lots = {None, *self.stock}
        violations = fetch_rows(
            " UNION ALL ".join([CHECK_NOT_NULL, CHECK_TYPES, CHECK_VALUE_RULES])
        )
        self.invalid = {
            (violation["table_name"], violation["row_id"]) for violation in violations
        }
        self.numbers = set()
        self.received = Counter()
        self.line_lots = {}
        lines_by_receipt = defaultdict(list)
        for line in fetch_rows(
            "SELECT DISTINCT * FROM receipt_lines ORDER BY receipt_line_id"
        ):
            lines_by_receipt[line["receipt_id"]].append(line)
        self.line_count = sum(map(len, lines_by_receipt.values()))
        self.bookings = []
        for receipt in fetch_rows(
            "SELECT DISTINCT * FROM receipts ORDER BY received_at, receipt_id"
        ):
            lines = lines_by_receipt[receipt["receipt_id"]]
            result = (
                (reason, *[None] * 4)
                if (reason := self.fault(receipt, lines))
                else self.book(receipt, lines)
            )
            self.bookings.append((receipt["receipt_id"], receipt["order_id"], *result))

    def fault(self, receipt, lines):
        keys = {
            ("receipts", receipt["receipt_id"]),
            *(("receipt_lines", line["receipt_line_id"]) for line in lines),
        }
        if keys & self.invalid:
            return "invalid"
        receipt_date = receipt["received_at"].date()
        cumulative_qty = self.received.copy()
        if not all(
            (line["made_on"] or receipt_date) <= receipt_date < line["expires_on"]
            for line in lines
        ):
            return "invalid"
        line_order_ids = {
            self.ordered.get(line["order_line_id"], {}).get("order_id")
            for line in lines
        }
        has_parents = (
            receipt["order_id"] in self.statuses and receipt["user_id"] in self.users
        )
        if not (
            has_parents
            and line_order_ids <= {receipt["order_id"]}
            and {line["lot_id"] for line in lines} <= self.given_lots
        ):
            return "orphan"
        if receipt["receipt_no"] in self.numbers:
            return "duplicate"
        for line in lines:
            cumulative_qty[line["order_line_id"]] += line["qty_received"]
            if (
                cumulative_qty[line["order_line_id"]]
                > self.ordered[line["order_line_id"]]["qty_ordered"]
            ):
                return "excess"
        return None

    def book(self, receipt, lines):
        self.numbers.add(receipt["receipt_no"])
        order_id = receipt["order_id"]
        initial_lot_count = len(self.stock)
        for line in lines:
            self.received[line["order_line_id"]] += line["qty_received"]
            if (lot_id := line["lot_id"]) is None:
                lot_key = self.ordered[line["order_line_id"]]["sku_id"], line["lot_no"]
                lot_id = self.lot_ids.setdefault(
                    lot_key, max(self.stock, default=0) + 1
                )
                self.stock[lot_id] = (self.stock.get(lot_id) or 0) + line[
                    "qty_received"
                ]
            self.line_lots[line["receipt_line_id"]] = lot_id
        order_lines = [
            line for line in self.ordered.values() if line["order_id"] == order_id
        ]
        qty_received = sum(self.received[line["order_line_id"]] for line in order_lines)
        qty_pending = sum(line["qty_ordered"] for line in order_lines) - qty_received
        if qty_received and self.statuses[order_id] != "Anulada":
            self.statuses[order_id] = "Recibida parcial" if qty_pending else "Recibida"
        qty_booked = sum(line["qty_received"] for line in lines)
        return (
            "booked",
            qty_booked,
            qty_pending,
            self.statuses[order_id],
            len(self.stock) - initial_lot_count,
        )


@pytest.fixture(scope="module")
def contested_data(spark, tmp_path_factory):
    """Write feeds with colliding receipt numbers and small order quantities, so booking outcomes cascade."""
    rng = Random(1)
    start = datetime(2025, 1, 1)
    amount = Decimal(1)
    receipts = [
        (
            n,
            n % 6,
            str(rng.randrange(45)),
            start + timedelta(rng.randrange(30)),
            None,
            None,
            "Parcial",
            1,
        )
        for n in range(90)
    ]
    lines = [
        (receipt[0], receipt[1] + rng.choice([0, 6]))
        for receipt in rng.choices(receipts, k=150)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("contested"),
        vendor_master=[
            dict(
                vendor_id=1,
                tax_id="0" * 11,
                legal_name="Acme",
                is_active=True,
                registered_on="2024-01-01",
            )
        ],
        staff_users=[(1,)],
        sku_catalog=[(0,), (1,)],
        stock_lots=[(9, 0, "A", None, None, None), (4, 0, "A", None, None, 7)],
        purchase_orders=[
            (
                n,
                str(n),
                start.date(),
                None,
                "Aprobada" if n else "Anulada",
                None,
                amount,
                amount,
                amount,
                1,
                1,
            )
            for n in range(6)
        ],
        order_lines=[(n, n % 6, n // 6, 9, 5, amount) for n in range(12)],
        receipts=receipts,
        receipt_lines=[
            (n, *line, rng.randint(1, 4), amount, rng.choice("ABCa"), date(2025, 1, 29))
            for n, line in enumerate(lines)
        ],
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data", "contested_data"])
def test_all_tables_match_sequential_booking(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    ledger = ReferenceLedger(data_dir)
    assert_rows_equal(book_deliveries(spark, data_dir, tmp_path), ledger.bookings)

    def read_table(table_name):
        return (
            Output(spark, versions.latest_committed(spark, tmp_path / "deliveries"))
            .table(table_name)
            .read()
        )

    outcomes_df = (
        read_table("receipts")
        .selectExpr("receipt_id", "'booked'")
        .union(read_table("rejected_receipts").select("receipt_id", "reason"))
    )
    assert_rows_equal(outcomes_df, [(row[0], row[2]) for row in ledger.bookings])
    assert_rows_equal(
        read_table("receipt_lines").select("receipt_line_id", "lot_id"),
        ledger.line_lots.items(),
    )
    assert read_table("rejected_lines").count() == ledger.line_count - len(
        ledger.line_lots
    )
    assert_rows_equal(
        read_table("order_lines").select("order_line_id", "qty_received"),
        [(n, ledger.received[n]) for n in ledger.ordered],
    )
    assert_rows_equal(
        read_table("purchase_orders").select("order_id", "status"),
        ledger.statuses.items(),
    )
    assert_rows_equal(
        read_table("stock_lots").select("lot_id", "qty"), ledger.stock.items()
    )


def test_booking_is_atomic_and_idempotent(spark, odd_data, tmp_path):
    with stop_before_writing("stock_lots"):
        book_deliveries(spark, odd_data, tmp_path)
    assert versions.latest_committed(spark, tmp_path / "deliveries") is None
    first_result = to_sorted_rows(book_deliveries(spark, odd_data, tmp_path))
    mtimes = get_modified_times(tmp_path)
    assert (
        to_sorted_rows(book_deliveries(spark, odd_data, tmp_path)) == first_result
        and get_modified_times(tmp_path) == mtimes
    )
