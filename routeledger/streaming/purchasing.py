"""Streaming jobs for the purchasing feeds. Each processes the available data and returns a snapshot of its table."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    datediff,
    lit,
    size,
    when,
)

from routeledger.operators.purchasing.checks import row_rules
from routeledger.operators.purchasing.receiving import received_on
from routeledger.operators.purchasing.schema import (
    COMPLETE,
    FLAGGED,
    ORDERS,
    PARTIAL,
    RECEIPT_STATUSES,
)
from routeledger.operators.purchasing.stock import (
    LOT_KEY,
    get_line_skus,
    filter_unregistered_lines,
)
from routeledger.sources.tables import Output, run_concurrently
from routeledger.streaming.runner import process_available_batches, upsert

# A receipt is matched with its order up to this many days after the order was issued.
MAX_LEAD_DAYS = 90


def order_intake(
    orders: DataFrame, vendors: DataFrame, users: DataFrame, out: Output
) -> DataFrame:
    """Validate each new order and append it to `accepted_orders`, or to `rejected_orders` with its `faults`."""

    def violates_rule(kind: str) -> Column:
        return reduce(
            or_, (rule.is_broken for rule in row_rules(orders, ORDERS, [kind]))
        )

    checks = {
        "missing": violates_rule("not_null"),
        "status": violates_rule("domain"),
        "dates": violates_rule("date_order"),
        "vendor": F.col("vendor_id").isNotNull() & F.col("has_vendor").isNull(),
        "user": F.col("user_id").isNotNull() & F.col("has_user").isNull(),
    }
    faults = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    ).alias("faults")
    no_faults = array().cast("array<string>")
    accepted = out.table("accepted_orders", schema=orders.schema).as_only_writer()
    rejected = out.table(
        "rejected_orders", schema=orders.withColumn("faults", no_faults).schema
    ).as_only_writer()

    def write_batch(batch: DataFrame, tag: str) -> None:
        checked_df = (
            batch.join(
                vendors.select("vendor_id", lit(True).alias("has_vendor")),
                "vendor_id",
                "left",
            )
            .join(
                users.select("user_id", lit(True).alias("has_user")), "user_id", "left"
            )
            .select(*orders.columns, faults)
        )
        is_valid = size("faults") == 0
        valid = checked_df.filter(is_valid).drop("faults")
        invalid = checked_df.filter(~is_valid)
        run_concurrently(
            out.spark,
            [
                partial(accepted.append, valid, tag),
                partial(rejected.append, invalid, tag),
            ],
        )

    process_available_batches(
        orders.dropDuplicates(["order_id"]), out, "order_intake", write_batch
    )
    all_orders = (
        accepted.read().withColumn("faults", no_faults).unionByName(rejected.read())
    )
    return all_orders.select(
        "order_id", (size("faults") == 0).alias("accepted"), "faults"
    )


def daily_receipts(receipts: DataFrame, out: Output) -> DataFrame:
    """Maintain `daily_receipts`: daily receipt counts by status. Late-arriving rows update their receipt date."""
    status = F.col("status")
    dated_df = receipts.select(
        "receipt_id", received_on().alias("received_on"), status
    ).dropna(subset="received_on")
    daily_counts = (
        dated_df.dropDuplicates(["receipt_id"])
        .groupBy("received_on")
        .agg(
            count("*").alias("receipt_count"),
            count_if(status == COMPLETE).alias("complete_count"),
            count_if(status == PARTIAL).alias("partial_count"),
            count_if(status == FLAGGED).alias("flagged_count"),
            count_if(status.isNull() | ~status.isin(*RECEIPT_STATUSES)).alias(
                "other_count"
            ),
        )
    )
    table = out.table(
        "daily_receipts", ["received_on"], daily_counts.schema
    ).as_only_writer()
    process_available_batches(
        daily_counts, out, "daily_receipts", partial(upsert, table), "update"
    )
    return table.read()


def line_fulfilment(
    receipt_lines: DataFrame, order_lines: DataFrame, out: Output
) -> DataFrame:
    """Maintain `line_fulfilment`: each order line's delivered quantity and progress (partial, complete or over)."""
    schema = "order_line_id bigint, delivery_count bigint, qty_delivered bigint, qty_pending bigint, progress string"
    table = out.table("line_fulfilment", ["order_line_id"], schema).as_only_writer()
    totals = (
        receipt_lines.filter(
            (F.col("qty_received") > 0) & F.col("order_line_id").isNotNull()
        )
        .select("receipt_line_id", "order_line_id", "qty_received")
        .dropDuplicates(["receipt_line_id"])
        .groupBy("order_line_id")
        .agg(
            count("*").alias("delivery_count"),
            F.sum("qty_received").alias("qty_delivered"),
        )
    )
    ordered_quantities = order_lines.filter(F.col("qty_ordered") > 0).select(
        "order_line_id", "qty_ordered"
    )
    qty_pending = F.col("qty_ordered") - F.col("qty_delivered")
    progress = (
        when(qty_pending > 0, "partial")
        .when(qty_pending == 0, "complete")
        .otherwise("over")
    )

    def write_batch(updated_totals: DataFrame, tag: str) -> None:
        # Deduplicate redelivered order lines after the join so that a small batch never shuffles the whole table.
        matched_df = updated_totals.join(ordered_quantities, "order_line_id").distinct()
        upsert(
            table,
            matched_df.withColumns({"qty_pending": qty_pending, "progress": progress}),
            tag,
        )

    process_available_batches(totals, out, "line_fulfilment", write_batch, "update")
    return table.read()


def order_deliveries(
    orders: DataFrame,
    receipts: DataFrame,
    out: Output,
    max_lead_days: int = MAX_LEAD_DAYS,
) -> DataFrame:
    """Append each receipt to `order_deliveries` as soon as both it and its order have arrived, in either order.

    Either side may arrive arbitrarily late, so state can never be evicted. It is kept in the `seen_orders` and
    `seen_receipts` tables, which each batch joins in bulk. A state store would read and write it key by key.
    """
    orders_df = orders.select(
        "order_id", "vendor_id", "issued_on", "expected_on"
    ).dropna(subset=["order_id", "issued_on"])
    receipts_df = receipts.select(
        "receipt_id", "order_id", received_on().alias("received_on")
    ).dropna()
    lead_days = datediff("received_on", "issued_on")
    is_late = F.col("received_on") > F.col("expected_on")

    def match(receipts_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        return (
            receipts_df.join(orders_df, "order_id")
            .filter(lead_days.between(0, max_lead_days))
            .select(
                "receipt_id",
                "order_id",
                "vendor_id",
                lead_days.alias("lead_days"),
                is_late.alias("is_late"),
            )
        )

    seen_orders = out.table("seen_orders", schema=orders_df.schema).as_only_writer()
    seen_receipts = out.table(
        "seen_receipts", schema=receipts_df.schema
    ).as_only_writer()
    table = out.table(
        "order_deliveries", schema=match(receipts_df, orders_df).schema
    ).as_only_writer()

    def append_new(state_table: Table, df: DataFrame, key: str, tag: str) -> DataFrame:
        new_df = (
            df.select(*state_table.schema.names)
            .dropDuplicates([key])
            .join(state_table.read(), key, "left_anti")
        )
        return state_table.append(new_df, tag).read_tagged(tag)

    def write_batch(batch: DataFrame, tag: str) -> None:
        is_order = F.col("receipt_id").isNull()
        feeds = (seen_orders, batch.filter(is_order), "order_id"), (
            seen_receipts,
            batch.filter(~is_order),
            "receipt_id",
        )
        new_orders, new_receipts = run_concurrently(
            out.spark, [partial(append_new, *feed, tag) for feed in feeds]
        )
        matches = match(new_receipts, seen_orders.read()).unionByName(
            match(seen_receipts.read(), new_orders)
        )
        new_matches = matches.dropDuplicates(["receipt_id"]).join(
            table.read(), "receipt_id", "left_anti"
        )
        table.append(new_matches, f"matches-of-{tag}")

    process_available_batches(
        orders_df.unionByName(receipts_df, allowMissingColumns=True),
        out,
        "orders_and_receipts",
        write_batch,
    )
    return table.read()


def lot_balances(
    receipt_lines: DataFrame, order_lines: DataFrame, lots: DataFrame, out: Output
) -> DataFrame:
    """Maintain `lot_balances`: registered stock plus unregistered deliveries for each SKU and lot number."""
    in_stock = (
        lots.dropna(subset=LOT_KEY)
        .groupBy(*LOT_KEY)
        .agg(coalesce(F.sum("qty"), lit(0)).alias("opening_qty"))
    )
    opening_balances = in_stock.withColumns(
        {
            "added_qty": lit(0).cast("long"),
            "qty": F.col("opening_qty"),
            "is_new": lit(False),
        }
    )
    table = (
        out.table("lot_balances", LOT_KEY)
        .replace(opening_balances, "opening")
        .as_only_writer()
    )
    unregistered_lines = (
        filter_unregistered_lines(receipt_lines)
        .select("receipt_line_id", "order_line_id", "lot_no", "qty_received")
        .dropDuplicates(["receipt_line_id"])
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        skus = get_line_skus(
            order_lines.join(
                batch.select("order_line_id").distinct(), "order_line_id", "left_semi"
            )
        )
        batch_totals = (
            batch.join(skus, "order_line_id")
            .groupBy(*LOT_KEY)
            .agg(F.sum("qty_received").alias("arrived"))
        )
        balances = batch_totals.join(table.read(), LOT_KEY, "left").fillna(
            {"opening_qty": 0, "added_qty": 0, "qty": 0, "is_new": True}
        )
        upsert(
            table,
            balances.withColumns(
                {col: F.col(col) + F.col("arrived") for col in ("added_qty", "qty")}
            ),
            tag,
        )

    process_available_batches(unregistered_lines, out, "lot_balances", write_batch)
    return table.read()
