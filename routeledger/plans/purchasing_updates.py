"""Jobs that insert into or update persisted purchasing tables.

Each job is idempotent: rerunning it with the same feeds and `out_dir` leaves its tables unchanged.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    lit,
    percentile_approx,
    size,
    when,
)

from routeledger import clock
from routeledger.functions.units import MONEY_TYPE, money_sum
from routeledger.operators.id_sets import without_repeats
from routeledger.operators.numbering import assign_ids, get_max_id
from routeledger.operators.purchasing import loading, orders, stock, vendors
from routeledger.operators.purchasing.schema import ORDER_LINES, ORDERS, TableSpec
from routeledger.operators.purchasing.views import line_subtotal
from routeledger.operators.rows import join_aggregate, once
from routeledger.session import in_small_tasks
from routeledger.sources.feeds import fingerprint_feeds, read_feed, read_feeds
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output, Table, run_concurrently

__all__ = [
    "append_order_line_batches",
    "assign_line_ids",
    "upsert_vendors",
    "upsert_stock_lots",
    "post_receipts_to_orders",
    "merge_order_totals",
]

# Lines of orders issued before this cutoff date are loaded first, as the historical batch.
HISTORY_BEFORE = date(2026, 1, 1)


@in_small_tasks
def append_order_line_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each order's new lines to `order_lines` as an atomic batch: one invalid line rejects the whole batch.

    New lines have no receipts yet, so `qty_received` takes its default. Constraint violations of rejected orders are
    written to `violations`. Returns one row per order, with the subtotal of its stored lines.
    """
    out = Output(spark, out_dir)
    table = out.table("order_lines", schema=FEED_SCHEMAS["order_lines"])
    incoming = (
        read_feed(spark, data_dir, "order_lines")
        .dropna(subset="order_id")
        .drop("qty_received")
    )
    lines = materialize(
        loading.apply_defaults(without_repeats(incoming, ORDER_LINES.id), ORDER_LINES)
    )
    existing = table.read() if table.exists() else None
    new_lines = (
        lines
        if existing is None
        else lines.join(existing, "order_line_id", "left_anti")
    )

    parents = {
        key.parent: read_feed(spark, data_dir, key.parent)
        for key in ORDER_LINES.foreign_keys
    }
    line_violations = loading.check_insert(
        new_lines, ORDER_LINES, existing, parents, clock.today()
    )
    line_orders = lines.select(col("order_line_id").alias("row_id"), "order_id")
    violations = out.publish("violations", line_violations.join(line_orders, "row_id"))
    rejected = violations.groupBy("order_id").agg(
        count_distinct("row_id").alias("bad_lines")
    )
    accepted = join_aggregate(new_lines, rejected, "order_id", "left_anti")
    if existing is None or not accepted.isEmpty():
        table.append(accepted.select(*ORDER_LINES.columns))

    subtotals = (
        line_subtotal(table.read())
        .groupBy("order_id")
        .agg(money_sum("subtotal").alias("value"))
    )
    batches = (
        lines.groupBy("order_id")
        .count()
        .join(rejected, "order_id", "left")
        .join(subtotals, "order_id", "left")
    )
    report = batches.select(
        "order_id",
        col("count").alias("line_count"),
        coalesce("bad_lines", lit(0)).alias("bad_lines"),
        col("bad_lines").isNull().alias("accepted"),
        coalesce("value", lit(0)).alias("stored_subtotal"),
    )
    return materialize(report)


def assign_line_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_before: date = HISTORY_BEFORE,
) -> DataFrame:
    """Assign order lines sequential ids starting at 1 in `line_ids`: historical lines first, then the rest."""
    lines, purchase_orders = read_feeds(
        spark, data_dir, "order_lines", "purchase_orders"
    )
    history = once(
        purchase_orders.filter(col("issued_on") < history_before),
        "order_id",
        "issued_on",
    )
    batch_no = when(col("issued_on").isNotNull(), 1).otherwise(2).alias("batch_no")
    keys = ["order_id", "sku_id", "order_line_id"]
    batches = materialize(
        once(lines, *keys).join(history, "order_id", "left").select(*keys, batch_no)
    )

    table = Output(spark, out_dir).table(
        "line_ids", schema="order_line_id bigint, batch_no int, new_id bigint"
    )
    if table.exists():
        batches = batches.join(table.read(), "order_line_id", "left_anti")
    for batch_id in (1, 2):
        batch = batches.filter(col("batch_no") == batch_id)
        max_id = get_max_id(table.read(), "new_id")
        table.append(
            assign_ids(
                batch, "new_id", [asc_nulls_last(key) for key in keys], max_id
            ).select(*table.schema.names)
        )
    return table.read()


def upsert_vendors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert vendor registrations into `vendors`, keyed by tax id, assigning sequential ids to new vendors.

    Registrations are split into `batches` ascending vendor id ranges, each merged in a separate write. Invalid
    registrations are written to `rejected_vendors`.
    """
    out = Output(spark, out_dir)
    feed = read_feed(spark, data_dir, "vendor_master")
    table = out.table("vendors", ["tax_id"], vendors.MERGED_SCHEMA)
    validated = vendors.validate_registrations(feed)
    is_valid = size("broken_rules") == 0
    vendor_id = col("vendor_id")
    out.publish("rejected_vendors", validated.filter(~is_valid))

    as_of = as_of or clock.today()
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        (feed.agg(percentile_approx(vendor_id, quantiles)).first()[0] or [])
        if quantiles
        else []
    )
    for low, high in pairwise([None, *boundaries, None]):
        is_out_of_range = (
            (vendor_id <= lit(low)) | (vendor_id > lit(high))
        ).eqNullSafe(True)
        table.merge(
            vendors.build_vendor_upserts(
                table.read(), validated.filter(is_valid & ~is_out_of_range), as_of
            )
        )
    return table.read().drop("last_vendor_id")


def upsert_stock_lots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert received goods into a stored copy of the lots: increment the matching lot or insert a new one.

    Receipt lines are first appended to the `posted_lines` journal with their lot ids, and `stock_lots` is then
    reconciled with it. This prevents double posting and lets the next run recover from a failure between the writes.
    """
    out = Output(spark, out_dir)
    receipt_lines, lines, opening_lots = read_feeds(
        spark, data_dir, "receipt_lines", "order_lines", "stock_lots"
    )
    opening_lots = opening_lots.withColumns(
        {"action": lit("kept"), "posted_qty": lit(0).cast("long")}
    )
    lots = out.table("stock_lots", ["lot_id"]).replace(opening_lots, "opening")
    journal = out.table("posted_lines")

    known_lots = lots.read().select("lot_id", *stock.LOT_KEY)
    if journal.exists():
        receipt_lines = receipt_lines.join(
            journal.read(), "receipt_line_id", "left_anti"
        )
        known_lots = known_lots.unionByName(journal.read().select(*known_lots.columns))
    journal.append(stock.assign_lots(receipt_lines, lines, known_lots))
    return (
        lots.merge(stock.build_lot_upserts(lots.read(), journal.read()))
        .read()
        .drop("posted_qty")
    )


def post_receipts_to_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate receipts to update the stored copies of `order_lines` (quantities) and `purchase_orders` (statuses).

    Updates are first staged in `line_progress` and `order_progress`, and only changed rows are merged.
    """
    out = Output(spark, out_dir)
    tag = fingerprint_feeds(
        spark, data_dir, "purchase_orders", "order_lines", "receipt_lines"
    )

    def copy_feed(spec: TableSpec) -> Table:
        return out.table(spec.name, [spec.id]).replace(
            read_feed(spark, data_dir, spec.name).distinct(), tag
        )

    def merge_changes(
        table: Table, df: DataFrame, target_col: str, source_col: str
    ) -> None:
        changed = df.filter(~col(target_col).eqNullSafe(col(source_col))).withColumn(
            target_col, col(source_col)
        )
        table.merge(changed.select(*table.schema.names), "receipts-posted")

    lines_table, orders_table = run_concurrently(
        spark, [partial(copy_feed, ORDER_LINES), partial(copy_feed, ORDERS)]
    )
    delivered = orders.with_delivered_qty(
        lines_table.read(), read_feed(spark, data_dir, "receipt_lines")
    )
    delivered = out.publish("line_progress", delivered, tag)
    progress = out.publish(
        "order_progress", orders.order_progress(orders_table.read(), delivered), tag
    )
    update_quantities = partial(
        merge_changes, lines_table, delivered, "qty_received", "qty_delivered"
    )
    run_concurrently(
        spark,
        [
            update_quantities,
            partial(merge_changes, orders_table, progress, "status", "new_status"),
        ],
    )
    old_status = col("status").alias("old_status")
    return progress.select(
        "order_id",
        old_status,
        "new_status",
        "qty_ordered",
        "qty_received",
        "lines_changed",
    )


def merge_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tax_rate: Decimal = orders.TAX_RATE,
) -> DataFrame:
    """Recompute each order's subtotal, tax and total from its lines, and merge the changes into `order_totals`."""
    feed, lines = read_feeds(spark, data_dir, "purchase_orders", "order_lines")
    snapshot = feed.distinct().withColumns(
        {name: col(name).cast(MONEY_TYPE) for name in orders.AMOUNT_COLUMNS}
    )
    tag = fingerprint_feeds(
        spark, data_dir, "purchase_orders", "order_lines", settings=tax_rate
    )
    table = (
        Output(spark, out_dir)
        .table("order_totals", ["order_id"])
        .replace(snapshot.withColumn("action", lit("kept")), tag)
    )
    derived = orders.derive_totals(table.read(), lines, tax_rate)
    table.merge(derived.filter(col("action") != "kept"), "totals-derived")
    return table.read().select("order_id", *orders.AMOUNT_COLUMNS, "action")
