"""Test that purchasing jobs shuffle keys rather than full rows, using synthetic feeds with random lot numbers."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from routeledger.jobs import JOBS
from routeledger.operators.id_sets import split_by_parent, without_repeats
from routeledger.operators.purchasing.loading import validate_feed
from routeledger.operators.purchasing.schema import ORDER_LINES, RECEIPT_LINES
from routeledger.session import SMALL_TASKS
from routeledger.sources.feeds import read_feed
from routeledger.sources.tables import Table
from tests.support import AS_OF_DATE, assert_rows_equal, write_feeds

ORDERS, LINES = 200, 20_000

# Each lot number has 50 four-byte characters, chosen at random so that they do not compress.
LOT_NUMBER_BYTES = LINES * 50 * 4


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory):
    rng = Random(1)
    day = date(2026, 1, 1)
    price = Decimal(1)
    order_ids = range(ORDERS)
    lot_numbers = (
        "".join(map(chr, rng.choices(range(0x10000, 0x10FFFF), k=50)))
        for _ in range(LINES)
    )
    return write_feeds(
        tmp_path_factory.mktemp("wide"),
        vendor_master=[(1, "1" * 11, "Vendor", *[None] * 6, True, "2026-01-01")],
        staff_users=[(1, "A", "B")],
        sku_catalog=[(1, 1, "Product", 1)],
        stock_lots=[(1, 1, "L")],
        purchase_orders=[
            (n, f"O{n}", day, day, "Aprobada", None, price, price, price, 1, 1)
            for n in order_ids
        ],
        order_lines=[(n, n, 1, LINES // ORDERS, 0, price) for n in order_ids],
        receipts=[
            (n, n, f"R{n}", datetime(2026, 1, 2), None, None, "Completa", 1)
            for n in order_ids
        ],
        receipt_lines=[
            (n, n % ORDERS, n % ORDERS, 1, price, lot_no, date(2030, 1, 1), day, 1)
            for n, lot_no in enumerate(lot_numbers)
        ],
    )


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the total size in bytes of the shuffle files created so far by the test."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    return lambda: sum(
        path.stat().st_size
        for path in list_shuffle_files() - files_before
        if path.exists()
    )


def test_id_sets_support_full_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1, None]
    rows = [(value, text) for value in ids for text in "aab"] + [(5, "a")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    assert_rows_equal(without_repeats(df, "id"), set(rows))
    parent_ids = ids[:-1:2]
    parent_df = spark.createDataFrame(
        [(value,) for value in [*parent_ids, *parent_ids, None]], "id bigint"
    )
    orphans_df, matched_df = split_by_parent(df, parent_df, "id")
    assert_rows_equal(orphans_df, [row for row in rows if row[0] not in parent_ids])
    assert_rows_equal(matched_df, [row for row in rows if row[0] in parent_ids])


def test_booking_does_not_shuffle_full_rows(spark, wide_data, shuffled_bytes):
    assert [
        row.outcome for row in JOBS["book_deliveries"](spark, wide_data).collect()
    ] == ["booked"] * ORDERS
    assert shuffled_bytes() < LOT_NUMBER_BYTES / 2


def test_append_does_not_shuffle_rows_of_accepted_batches(
    spark, wide_data, shuffled_bytes
):
    batches = JOBS["append_rows"](spark, wide_data, "wide_appended").collect()
    assert (
        sum(row.row_count for row in batches if row.accepted) == 1 + 3 * ORDERS + LINES
    )
    assert shuffled_bytes() < LOT_NUMBER_BYTES / 2


def test_foreign_key_check_does_not_shuffle_every_parent_key(
    spark, tmp_path, shuffled_bytes
):
    receipt_lines = [(n, None, n) for n in range(LINES + 1)]
    data_dir = write_feeds(
        tmp_path, order_lines=[(n,) for n in range(LINES)], receipt_lines=receipt_lines
    )
    assert_rows_equal(
        JOBS["check_foreign_keys"](spark, data_dir),
        [("receipt_lines", "order_line_id", LINES)],
    )
    assert shuffled_bytes() < LINES


def test_storing_and_reopening_does_not_shuffle_full_rows(
    spark, wide_data, shuffled_bytes
):
    rows = JOBS["reopen_purchasing_database"](
        spark, wide_data, "wide_reopened"
    ).collect()
    assert [row.units_pending for row in rows] == [LINES // ORDERS] * ORDERS
    assert shuffled_bytes() < LOT_NUMBER_BYTES / 2


def test_order_line_append_uses_small_tasks_and_restores_session_conf(
    spark, wide_data, monkeypatch
):
    def get_task_conf():
        return {key: spark.conf.get(key, None) for key in SMALL_TASKS}

    def capture_conf_and_append(table, df):
        captured_confs.append(get_task_conf())
        return original_append(table, df)

    original_conf = get_task_conf()
    captured_confs = []
    original_append = Table.append
    monkeypatch.setattr(Table, "append", capture_conf_and_append)
    batches_df = JOBS["append_order_line_batches"](spark, wide_data)
    assert_rows_equal(
        batches_df, [(n, 1, 0, True, LINES // ORDERS) for n in range(ORDERS)]
    )
    assert captured_confs == [SMALL_TASKS] and get_task_conf() == original_conf


def test_rebuild_does_not_shuffle_full_rows(spark, wide_data, shuffled_bytes):
    counts = JOBS["rebuild_purchasing_database"](
        spark, wide_data, "wide_rebuilt"
    ).collect()
    assert ("receipt_lines", LINES, 0, 0, 0) in counts
    assert shuffled_bytes() < LOT_NUMBER_BYTES / 2


def test_rebuild_writes_rows_only_once(spark, wide_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "routeledger.sources.scratch.shared_folder", lambda spark: str(tmp_path)
    )
    counts = JOBS["rebuild_purchasing_database"](
        spark, wide_data, "wide_written"
    ).collect()
    assert ("receipt_lines", LINES, 0, 0, 0) in counts
    bytes_written = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0.9 * LOT_NUMBER_BYTES < bytes_written < 1.5 * LOT_NUMBER_BYTES


def test_deduplication_does_not_shuffle_every_id(spark, tmp_path, shuffled_bytes):
    data_dir = write_feeds(tmp_path, order_lines=[(n,) for n in [*range(LINES), 7, 8]])
    deduplicated_df = without_repeats(
        read_feed(spark, data_dir, "order_lines"), "order_line_id"
    )
    assert_rows_equal(
        deduplicated_df.select("order_line_id"), [(n,) for n in range(LINES)]
    )
    assert shuffled_bytes() < LINES


def test_validation_without_broadcast_does_not_shuffle_full_rows_per_parent(
    spark, wide_data, set_conf, shuffled_bytes
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = read_feed(spark, wide_data, "receipt_lines")
    lines_df = lines_df.withColumn("lot_id", lines_df.receipt_id)
    parent_dfs = {
        key.parent: spark.range(1, ORDERS).toDF(key.name)
        for key in RECEIPT_LINES.foreign_keys
    }
    validated_df = validate_feed(lines_df, RECEIPT_LINES, parent_dfs, AS_OF_DATE)
    verdicts = sorted(
        (row.receipt_line_id, row.verdict) for row in validated_df.collect()
    )
    assert verdicts == [(n, None if n % ORDERS else "orphan") for n in range(LINES)]
    assert shuffled_bytes() < 3 * LOT_NUMBER_BYTES


def test_validation_flags_violations_without_affecting_adjacent_ids(spark, tmp_path):
    # Each case: (line ID, order ID, SKU ID, quantity), number of copies, expected verdict, violated rules.
    cases = [
        ((1, 1, 1, 5), 2, None, []),
        ((2, 1, 1, 5), 1, "duplicate", ["unique:order_sku"]),
        ((3, 1, 2, 0), 1, "invalid", ["range:qty_ordered"]),
        ((4, 1, 3, 5), 1, None, []),
        ((4, 99, 3, 5), 1, "orphan", ["foreign_key:order_id"]),
        ((5, 1, 99, 0), 1, "invalid", ["range:qty_ordered", "foreign_key:sku_id"]),
        ((6, 1, 4, 0), 1, "invalid", ["range:qty_ordered"]),
        ((63, 1, 5, 5), 2, None, []),
        ((64, 2, 1, 5), 3, None, []),
        ((65, 2, 2, 5), 1, None, []),
        ((-1, 2, 3, 5), 4, None, []),
        ((2**40, 1, 2, 5), 1, None, []),
        ((None, 3, 1, 5), 2, "invalid", ["not_null:order_line_id"]),
    ]
    input_rows = [
        (*line, 0, Decimal(1)) for line, copies, _, _ in cases for _ in range(copies)
    ]
    feed_df = read_feed(
        spark, write_feeds(tmp_path, order_lines=input_rows), "order_lines"
    )
    parent_dfs = {
        key.parent: spark.range(10).toDF(key.name) for key in ORDER_LINES.foreign_keys
    }
    expected = [
        (*line, 0, Decimal(1), violations, verdict)
        for line, _, verdict, violations in cases
    ]
    assert_rows_equal(
        validate_feed(feed_df, ORDER_LINES, parent_dfs, AS_OF_DATE), expected
    )
