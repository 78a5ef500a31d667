"""Test constraint enforcement on insert and idempotency of the update jobs.

All names, tax IDs and addresses are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from routeledger import clock
from routeledger.operators.purchasing import checks, loading, schema
from routeledger.operators.purchasing.database import Database
from routeledger.operators.purchasing.schema import (
    CONTACTS,
    ORDER_LINES,
    ORDERS,
    RECEIPT_LINES,
    RECEIPTS,
    VENDORS,
)
from routeledger.operators.rows import union_all
from routeledger.plans import purchasing_updates as updates
from routeledger.plans import purchasing_updates_sql as updates_sql
from routeledger.plans.purchasing_database import (
    append_rows,
    rebuild_purchasing_database,
    register_views,
    reopen_purchasing_database,
)
from routeledger.plans.purchasing_database_sql import (
    INSERTED_BATCHES,
    REBUILD_PURCHASING_DATABASE,
    REOPEN_PURCHASING_DATABASE,
)
from routeledger.plans.purchasing_reports_sql import DISTINCT_FEEDS
from routeledger.sources import versions
from routeledger.sources.feeds import read_feed
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.tables import Output
from tests.support import (
    AS_OF_DATE,
    assert_matches_sql,
    assert_rows_equal,
    get_modified_times,
    to_sorted_rows,
    run_sql,
    stop_before_writing,
    write_feeds,
)

DAY = timedelta(days=1)
CENT = Decimal("0.01")
ZERO = Decimal(0)

VALID_ROWS = {
    VENDORS: dict(
        tax_id="00000000001",
        legal_name="Acme",
        is_active=True,
        registered_on="2026-01-31",
    ),
    CONTACTS: dict(
        vendor_id=1, full_name="Ana", email="ana@@example.org", is_primary=False
    ),
    ORDERS: dict(
        order_no="1",
        issued_on=AS_OF_DATE,
        status="Anulada",
        subtotal=ZERO,
        tax=ZERO,
        total=ZERO,
        vendor_id=1,
        user_id=1,
    ),
    ORDER_LINES: dict(
        order_id=1, sku_id=1, qty_ordered=10, qty_received=0, unit_price=CENT
    ),
    RECEIPTS: dict(
        order_id=1,
        receipt_no="1",
        received_at=datetime(2026, 1, 1),
        status="Parcial",
        user_id=1,
    ),
    RECEIPT_LINES: dict(
        receipt_id=1,
        order_line_id=1,
        qty_received=1,
        paid_price=CENT,
        lot_no="",
        expires_on=AS_OF_DATE + DAY,
    ),
}

# Each case pairs overrides to a valid row with the expected constraint violations.
BOUNDARY_CASES = {
    VENDORS: [
        ({"tax_id": "ABCDEFGHIJK  "}, []),
        ({"tax_id": "0000000001 "}, ["length:tax_id_length"]),
        ({"tax_id": "000000000012"}, ["length:tax_id_length", "type:tax_id"]),
        ({"tax_id": None}, ["not_null:tax_id"]),
        ({"payment_terms": "Credito 45 dias"}, []),
        ({"payment_terms": "Credito 90 dias"}, ["domain:payment_terms"]),
        ({"registered_on": "2026-02-30"}, ["type:registered_on"]),
    ],
    CONTACTS: [
        ({"job_title": "📦" * 80}, []),
        ({"job_title": "x" * 81}, ["type:job_title"]),
    ],
    ORDERS: [
        ({"expected_on": AS_OF_DATE, "total": 10**10 - CENT}, []),
        ({"expected_on": AS_OF_DATE - DAY}, ["date_order:date_order"]),
        ({"total": Decimal(10**10)}, ["type:total"]),
        ({"status": "Cerrada"}, ["domain:status"]),
        ({"status": None}, ["not_null:status"]),
    ],
    ORDER_LINES: [
        ({"qty_received": 10}, []),
        ({"qty_received": 11}, ["range:qty_received"]),
        (
            {"qty_received": -1, "qty_ordered": None},
            ["not_null:qty_ordered", "range:qty_received"],
        ),
        (
            {"qty_ordered": 0, "unit_price": ZERO},
            ["range:qty_ordered", "range:unit_price"],
        ),
    ],
    RECEIPTS: [({"status": "Pendiente"}, ["domain:status"])],
    RECEIPT_LINES: [
        ({"made_on": AS_OF_DATE}, []),
        (
            {"made_on": AS_OF_DATE + DAY, "expires_on": AS_OF_DATE},
            ["shelf_life:expires_on", "shelf_life:made_on"],
        ),
        (
            {"qty_received": 0, "paid_price": ZERO},
            ["range:paid_price", "range:qty_received"],
        ),
    ],
}


@pytest.mark.parametrize("spec", schema.TABLES, ids=lambda spec: spec.name)
def test_constraint_boundary_values(spark, spec):
    cases = [({}, []), *BOUNDARY_CASES[spec]]
    rows = [
        {spec.id: row_id, **VALID_ROWS[spec], **overrides}
        for row_id, (overrides, _) in enumerate(cases)
    ]
    violations_df = checks.check_rows(
        spark.createDataFrame(rows, FEED_SCHEMAS[spec.name]), spec
    )
    assert_rows_equal(
        violations_df,
        [
            (spec.name, *rule.split(":"), row_id)
            for row_id, (_, rules) in enumerate(cases)
            for rule in rules
        ],
    )


def test_applies_all_column_defaults(spark):
    now, defaults = datetime(2026, 7, 1, 9, 30), {}
    for spec in schema.TABLES:
        row = (
            loading.apply_defaults(spark.range(1).toDF(spec.id), spec, now)
            .drop(spec.id)
            .first()
        )
        defaults[spec.name] = {
            name: value for name, value in row.asDict().items() if value is not None
        }
    assert defaults == {
        "vendor_master": {"is_active": True, "registered_on": now.date()},
        "vendor_contacts": {"is_primary": False},
        "purchase_orders": {
            "issued_on": now.date(),
            "status": "Pendiente",
            "subtotal": 0,
            "tax": 0,
            "total": 0,
        },
        "order_lines": {"qty_received": 0},
        "receipts": {"received_at": now, "status": "Completa"},
        "receipt_lines": {},
    }


def test_uses_system_clock_when_date_is_not_pinned(spark, monkeypatch):
    monkeypatch.setattr(clock, "_pinned", None)
    start_time = datetime.now()
    received_at = (
        loading.apply_defaults(spark.range(1).toDF("receipt_id"), RECEIPTS)
        .first()
        .received_at
    )
    assert start_time <= received_at <= datetime.now()
    lines = [
        {
            "receipt_line_id": n,
            **VALID_ROWS[RECEIPT_LINES],
            "expires_on": start_time.date() + n * DAY,
        }
        for n in (0, 2)
    ]
    violations_df = checks.check_rows(
        spark.createDataFrame(lines, FEED_SCHEMAS["receipt_lines"]), RECEIPT_LINES
    )
    assert_rows_equal(violations_df, [("receipt_lines", "shelf_life", "expires_on", 0)])


def test_apply_defaults_preserves_explicit_nulls_and_rejects_unknown_columns(spark):
    assert (
        loading.apply_defaults(
            spark.createDataFrame([(None,)], "status string"), ORDERS
        )
        .first()
        .status
        is None
    )
    with pytest.raises(ValueError, match="no column colour"):
        loading.apply_defaults(spark.range(1).toDF("colour"), ORDERS)


def test_inserts_are_atomic_and_visible_in_views(spark, tmp_path):
    database = Database.create(spark, tmp_path / "a folder's name", "shop")
    master_rows = {
        "staff_users": [(5, "Ana", "Paz")],
        "sku_catalog": [(7, 1, "Salve", 1, "Brand", "Box", 12, "units")],
    }
    master_data = {
        name: spark.createDataFrame(master_rows.get(name, []), FEED_SCHEMAS[name])
        for name in schema.MASTER_DATA
    }

    def insert(spec, row_schema, *rows):
        return to_sorted_rows(
            database.append_rows(
                spec, spark.createDataFrame(list(rows), row_schema), master_data
            )
        )

    vendor_schema = "tax_id string, legal_name string"
    assert (
        insert(
            VENDORS, vendor_schema, ("00000000001", "Alpha"), ("00000000002", "Beta")
        )
        == []
    )
    assert insert(
        VENDORS, vendor_schema, ("00000000001", "Again"), ("00000000009", "Sound")
    ) == [("vendor_master", "unique", "tax_id", 3)]
    assert insert(
        VENDORS, f"vendor_id int, {vendor_schema}", (2, "00000000008", "Taken")
    ) == [("vendor_master", "primary_key", "primary_key", 2)]
    assert insert(VENDORS, vendor_schema, ("00000000003", "Gamma")) == []
    assert (
        insert(
            CONTACTS,
            "vendor_id int, full_name string, is_primary boolean",
            (1, "A", True),
            (1, "B", True),
            (2, "C", False),
        )
        == []
    )
    order_schema = "order_no string, issued_on string, vendor_id int, user_id int"
    assert insert(ORDERS, order_schema, ("PO-1", "2026-05-01", 4, 5)) == [
        ("purchase_orders", "foreign_key", "vendor_id", 1)
    ]
    assert insert(
        ORDERS, f"{order_schema}, expected_on date", ("PO-1", "soon", 3, 5, AS_OF_DATE)
    ) == [("purchase_orders", "type", "issued_on", 1)]
    assert insert(ORDERS, order_schema, ("PO-1", "2026-05-01", 3, 5)) == []
    assert (
        insert(
            ORDER_LINES,
            "order_id int, sku_id int, qty_ordered int, unit_price string",
            (1, 7, 3, "2.50"),
        )
        == []
    )
    assert (
        insert(RECEIPTS, "order_id int, receipt_no string, user_id int", (1, "R-1", 5))
        == []
    )
    line_schema = "receipt_id int, order_line_id int, qty_received int, paid_price string, lot_no string, expires_on date"
    assert insert(
        RECEIPT_LINES,
        line_schema,
        (1, 1, 2, "2.50", "A", AS_OF_DATE + DAY),
        (1, 1, 1, "2.50", "B", AS_OF_DATE),
    ) == [("receipt_lines", "shelf_life", "expires_on", 1)]
    assert (
        insert(RECEIPT_LINES, line_schema, (1, 1, 2, "2.50", "A", AS_OF_DATE + DAY))
        == []
    )

    assert_rows_equal(
        database.read("receipts"),
        [(1, 1, "R-1", datetime(2026, 7, 1), None, None, "Completa", 5)],
    )
    assert_rows_equal(
        database.read("receipt_lines"),
        [(1, 1, 1, 2, 2.5, "A", AS_OF_DATE + DAY, None, None)],
    )
    assert_rows_equal(
        spark.table("shop.order_overview"),
        [
            (
                1,
                "PO-1",
                date(2026, 5, 1),
                None,
                "Pendiente",
                "Gamma",
                None,
                "Ana Paz",
                0,
                None,
            )
        ],
    )
    assert_rows_equal(
        spark.table("shop.order_line_details"),
        [
            (
                1,
                "PO-1",
                "Pendiente",
                "Salve",
                "Brand",
                "Box x 12 units",
                3,
                0,
                3,
                2.5,
                7.5,
            )
        ],
    )
    assert_rows_equal(
        spark.sql("SELECT vendor_id, contact_name FROM shop.active_vendors"),
        [(1, "A"), (1, "B"), (2, None), (3, None)],
    )


def test_uncommitted_batch_is_not_visible(spark, tmp_path, monkeypatch):
    def fail_commit(spark, batch_path):
        assert len(spark.read.parquet(batch_path).inputFiles()) > 0
        raise InterruptedError

    database = Database.create(spark, tmp_path, "interrupted")
    database.finish()
    vendors_df = spark.range(50).selectExpr(
        "id AS vendor_id", "lpad(id, 11, '0') AS tax_id", "'Acme' AS legal_name"
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions, "finish", fail_commit)
        database.append_rows(VENDORS, vendors_df, {})
    assert database.read("vendor_master").isEmpty()
    assert Database.open(spark, tmp_path, "later").read("vendor_master").isEmpty()
    assert database.append_rows(VENDORS, vendors_df, {}).isEmpty()
    assert Database.open(spark, tmp_path, "later").read("vendor_master").count() == 50


def test_batch_insert_loads_or_rejects_every_row(spark, odd_data, tmp_path):
    batches_df = append_rows(spark, odd_data, "batched", out_dir=tmp_path)
    assert_matches_sql(batches_df.drop("violations"), INSERTED_BATCHES, odd_data)
    assert batches_df.filter("accepted != (size(violations) = 0)").isEmpty()
    for spec in schema.TABLES:
        rejected_df = (
            Output(spark, tmp_path).table(f"rejected_batches/{spec.name}").read()
        )
        ids_df = (
            spark.table(f"batched.{spec.name}")
            .select(spec.id)
            .union(rejected_df.select(spec.id))
        )
        assert_matches_sql(
            ids_df, f"SELECT DISTINCT {spec.id} FROM {spec.name}", odd_data
        )
    assert (
        append_rows(spark, odd_data, "batched", out_dir=tmp_path)
        .filter("accepted")
        .isEmpty()
    )


def test_reopens_latest_committed_load_without_source_feeds(
    spark, small_data, odd_data, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no finished load"):
        Database.open(spark, tmp_path)
    rebuild_purchasing_database(spark, odd_data, "first_session", out_dir=tmp_path)
    with stop_before_writing("quarantine/receipts"):
        rebuild_purchasing_database(
            spark, small_data, "first_session", out_dir=tmp_path
        )
    new_session = spark.newSession()
    mtimes = get_modified_times(tmp_path)
    actual_df = reopen_purchasing_database(
        new_session, tmp_path / "no feeds here", "later_session", out_dir=tmp_path
    )
    assert_matches_sql(actual_df, REOPEN_PURCHASING_DATABASE, odd_data)
    assert get_modified_times(tmp_path) == mtimes

    raw_order_count = dict(register_views(new_session, odd_data).collect())[
        "order_overview"
    ]
    new_session.sql("USE later_session")
    assert (
        new_session.table("order_overview").count()
        == actual_df.count()
        < raw_order_count
    )
    assert not any(
        "subtotal" in pq.read_schema(path).names
        for path in tmp_path.glob("loads/*/order_lines/*/*.parquet")
    )


def test_rebuild_after_interrupted_load_satisfies_all_constraints(
    spark, small_data, odd_data, tmp_path
):
    with stop_before_writing("quarantine/receipts"):
        rebuild_purchasing_database(spark, small_data, "pharmacy", out_dir=tmp_path)
    counts_df = rebuild_purchasing_database(
        spark, odd_data, "pharmacy", out_dir=tmp_path
    )
    assert_matches_sql(counts_df, REBUILD_PURCHASING_DATABASE, odd_data)

    tables = {name: read_feed(spark, odd_data, name) for name in schema.MASTER_DATA}
    tables |= {
        spec.name: spark.table(f"pharmacy.{spec.name}") for spec in schema.TABLES
    }
    for spec in schema.TABLES:
        table_df = tables[spec.name]
        violation_dfs = [
            checks.check_rows_and_parents(table_df, spec, tables, AS_OF_DATE),
            checks.check_primary_key(table_df, spec),
        ]
        violation_dfs += (
            [checks.check_unique_key(table_df, spec)] if spec.unique else []
        )
        assert (
            not table_df.isEmpty()
            and union_all(df.select("row_id") for df in violation_dfs).isEmpty()
        )
    assert spark.sql(
        "SELECT every(subtotal = qty_ordered * unit_price) FROM pharmacy.order_lines"
    ).first()[0]
    ddl = spark.sql("SHOW CREATE TABLE pharmacy.purchase_orders").first()[0]
    assert (
        "status VARCHAR(20) DEFAULT 'Pendiente'" in ddl
        and "total DECIMAL(12,2) DEFAULT 0" in ddl
    )
    quarantined = (
        Output(spark, tmp_path).table("quarantine/order_lines").read().collect()
    )
    assert {
        tuple(row.broken_rules) for row in quarantined if row.verdict == "duplicate"
    } == {("unique:order_sku",)}
    assert all(
        "range:unit_price" in row.broken_rules
        for row in quarantined
        if row.unit_price == 0
    )


def write_filtered_feeds(data_dir, out_dir, feed, predicate):
    """Copy all feeds to `out_dir`, filtering the rows of `feed` by `predicate`."""
    feeds = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in FEED_SCHEMAS
    }
    return write_feeds(out_dir, **feeds | {feed: filter(predicate, feeds[feed])})


@pytest.mark.parametrize(
    ("name", "feed", "keep"),
    [
        (
            "append_order_line_batches",
            "order_lines",
            lambda line: (line["order_id"] or 0) < 70,
        ),
        ("upsert_vendors", "vendor_master", lambda vendor: vendor["vendor_id"] < 25),
        (
            "upsert_stock_lots",
            "receipt_lines",
            lambda line: line["receipt_line_id"] < 200,
        ),
    ],
)
def test_incremental_load_and_replay_match_full_load(
    spark, odd_data, tmp_path, name, feed, keep
):
    job = getattr(updates, name)
    sql = getattr(updates_sql, name.upper())
    job(
        spark,
        write_filtered_feeds(odd_data, tmp_path / "earlier", feed, keep),
        tmp_path / "out",
    )
    assert_matches_sql(job(spark, odd_data, tmp_path / "out"), sql, odd_data)
    assert_matches_sql(job(spark, odd_data, tmp_path / "out"), sql, odd_data)


def test_failure_between_journal_write_and_lot_merge_does_not_duplicate_postings(
    spark, odd_data, tmp_path
):
    with stop_before_writing("stock_lots", "merge"):
        updates.upsert_stock_lots(spark, odd_data, tmp_path)
    lots_df = updates.upsert_stock_lots(spark, odd_data, tmp_path)
    assert_matches_sql(lots_df, updates_sql.UPSERT_STOCK_LOTS, odd_data)
    posted_df = Output(spark, tmp_path).table("posted_lines").read()
    assert (
        posted_df.join(lots_df, ["lot_id", "sku_id", "lot_no"]).count()
        == posted_df.select("receipt_line_id").distinct().count()
        > 0
    )


def test_assign_line_ids_is_idempotent(spark, odd_data, tmp_path):
    updates.assign_line_ids(spark, odd_data, tmp_path)
    assert_matches_sql(
        updates.assign_line_ids(spark, odd_data, tmp_path),
        updates_sql.ASSIGN_LINE_IDS,
        odd_data,
    )


@pytest.mark.parametrize(
    "job", [updates.post_receipts_to_orders, updates.merge_order_totals]
)
def test_rerunning_update_writes_no_files(spark, odd_data, tmp_path, job):
    first_result = to_sorted_rows(job(spark, odd_data, tmp_path))
    mtimes = get_modified_times(tmp_path)
    assert (
        to_sorted_rows(job(spark, odd_data, tmp_path)) == first_result
        and get_modified_times(tmp_path) == mtimes
    )


def test_posting_receipts_updates_stored_lines_and_orders(spark, odd_data, tmp_path):
    result_df = updates.post_receipts_to_orders(spark, odd_data, tmp_path)
    output = Output(spark, tmp_path)
    statuses_df = (
        output.table("purchase_orders", ["order_id"])
        .read()
        .select("order_id", "status")
    )
    assert_rows_equal(
        statuses_df, to_sorted_rows(result_df.select("order_id", "new_status"))
    )
    sql = f"""WITH {DISTINCT_FEEDS}
              SELECT order_line_id, coalesce(delivered, lines.qty_received)
              FROM lines LEFT JOIN filled USING (order_line_id)"""
    quantities_df = (
        output.table("order_lines", ["order_line_id"])
        .read()
        .select("order_line_id", "qty_received")
    )
    assert dict(to_sorted_rows(quantities_df)) == dict(
        to_sorted_rows(run_sql(sql, odd_data))
    )
