"""Stock lots: posting receipts, valuation, lot traceability and units on order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    max_by,
    struct,
    when,
)

from routeledger.functions.text import lot_key
from routeledger.operators.numbering import assign_ids, get_max_id
from routeledger.operators.purchasing.orders import deliveries, get_active_orders
from routeledger.operators.purchasing.receiving import received_on
from routeledger.operators.rows import once
from routeledger.sources.scratch import materialize

# A manufacturer's lot number is only unique within a SKU.
LOT_KEY = ["sku_id", "lot_no"]

# Lots that expire within this many days count as expiring.
EXPIRY_HORIZON_DAYS = 180


def filter_unregistered_lines(receipt_lines: DataFrame) -> DataFrame:
    """Return the receipt lines that have a lot number and a positive quantity but no `lot_id` yet."""
    return receipt_lines.filter(
        col("lot_id").isNull() & (col("qty_received") > 0) & col("lot_no").isNotNull()
    )


def get_line_skus(lines: DataFrame) -> DataFrame:
    return once(lines, "order_line_id", "sku_id").dropna()


def assign_lots(
    receipt_lines: DataFrame,
    lines: DataFrame,
    existing_lots: DataFrame,
    order: Sequence[str] = ("receipt_line_id",),
) -> DataFrame:
    """Return the unregistered receipt lines with their `sku_id` and the `lot_id` to post them to.

    Lines that match an existing lot get its lowest id. New lots get sequential ids after the current maximum,
    ordered by their first line according to the `order` columns.
    """
    unregistered = materialize(
        filter_unregistered_lines(receipt_lines)
        .drop("lot_id")
        .distinct()
        .join(get_line_skus(lines), "order_line_id")
    )
    matched = materialize(
        unregistered.groupBy(*LOT_KEY)
        .agg(F.min(struct(*order)).alias("first_line"))
        .join(
            existing_lots.groupBy(*LOT_KEY).agg(F.min("lot_id").alias("lot_id")),
            LOT_KEY,
            "left",
        )
    )
    is_new = col("lot_id").isNull()
    new_lots = assign_ids(
        matched.filter(is_new).drop("lot_id"),
        "lot_id",
        ["first_line"],
        get_max_id(existing_lots, "lot_id"),
    )
    return unregistered.join(
        matched.filter(~is_new).unionByName(new_lots), LOT_KEY
    ).select(*receipt_lines.columns, "sku_id")


def build_lot_upserts(lots: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the lot rows to upsert so that they include all `postings`.

    Each lot tracks the `posted_qty` already applied, which makes the upsert idempotent. Lots created from
    postings take the earliest posted dates; other lots keep their existing dates.
    """
    posted = postings.groupBy("lot_id", *LOT_KEY).agg(
        F.sum("qty_received").alias("posted_qty"),
        F.min("expires_on").alias("expires_on"),
        F.min("made_on").alias("made_on"),
    )
    joined = posted.join(
        lots.select("lot_id", struct(*lots.columns).alias("old")), "lot_id", "left"
    )
    is_new = col("old").isNull() | (col("old.action") == "inserted")
    qty_delta = col("posted_qty") - coalesce("old.posted_qty", lit(0))
    dates = {
        name: when(is_new, col(name)).otherwise(col(f"old.{name}"))
        for name in ("expires_on", "made_on")
    }
    action = when(is_new, "inserted").otherwise("updated")
    changed = joined.filter(qty_delta != 0).withColumns(
        {**dates, "qty": coalesce("old.qty", lit(0)) + qty_delta, "action": action}
    )
    return changed.select(*lots.columns)


def expiring_stock(
    lots: DataFrame,
    receipt_lines: DataFrame,
    receipts: DataFrame,
    as_of: date,
    horizon_days: int = EXPIRY_HORIZON_DAYS,
) -> DataFrame:
    """Return in-stock lots that have expired or expire within the horizon, valued at the latest price paid."""
    at_risk = lots.filter(
        (col("qty") > 0) & (col("expires_on") <= as_of + timedelta(days=horizon_days))
    )
    prices = (
        receipt_lines.filter(col("paid_price") > 0)
        .join(at_risk, "lot_id", "left_semi")
        .join(once(receipts, "receipt_id", "received_at"), "receipt_id", "left")
        .groupBy("lot_id")
        .agg(
            max_by("paid_price", struct("received_at", "receipt_line_id")).alias(
                "last_price"
            )
        )
    )
    days_left = datediff("expires_on", lit(as_of))
    return at_risk.join(prices, "lot_id", "left").select(
        "lot_id",
        *LOT_KEY,
        "qty",
        days_left.alias("days_left"),
        (days_left <= 0).alias("is_expired"),
        "last_price",
        (col("qty") * col("last_price")).alias("value_at_risk"),
    )


def lot_trace(
    receipt_lines: DataFrame, receipts: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize units received, receipt times, vendors and expiry date conflicts per SKU and manufacturer lot."""
    lot_cols = ["sku_id", "lot_key"]
    keyed = receipt_lines.withColumn("lot_key", lot_key("lot_no")).filter(
        col("lot_key") != ""
    )
    # Grouping sets aggregate each lot by vendor and by receipt in one pass, so the joins run only once.
    subtotals = (
        deliveries(keyed, "receipt_id", "order_line_id", "lot_key", "expires_on")
        .join(once(receipts, "receipt_id", "received_at"), "receipt_id")
        .join(
            once(lines, "order_line_id", "order_id", "sku_id").dropna(), "order_line_id"
        )
        .join(once(orders, "order_id", "vendor_id"), "order_id")
        .groupingSets(
            [[*lot_cols, "vendor_id"], [*lot_cols, "receipt_id"]],
            *lot_cols,
            "vendor_id",
            "receipt_id",
        )
        .agg(
            F.sum("qty_received").alias("part_units"),
            F.min("received_at").alias("received_at"),
            F.min("expires_on").alias("first_expiry"),
            F.max("expires_on").alias("last_expiry"),
        )
    )
    vendor_rank = when(
        col("vendor_id").isNotNull(), struct(-col("part_units"), "vendor_id")
    )
    return subtotals.groupBy(*lot_cols).agg(
        F.sum(when(col("receipt_id").isNotNull(), col("part_units"))).alias("units"),
        count("receipt_id").alias("receipt_count"),
        count("vendor_id").alias("vendor_count"),
        F.min(vendor_rank)["vendor_id"].alias("main_vendor_id"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        (~F.min("first_expiry").eqNullSafe(F.max("last_expiry"))).alias(
            "expiry_conflict"
        ),
    )


def units_on_order(
    lines: DataFrame, orders: DataFrame, receipt_lines: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the units ordered and delivered per SKU and movement date, with the running outstanding `balance`."""
    ordered = once(
        lines.filter(col("qty_ordered") > 0),
        "order_line_id",
        "order_id",
        "sku_id",
        "qty_ordered",
    ).dropna()
    ordered = ordered.join(get_active_orders(orders, "issued_on").dropna(), "order_id")
    delivered = (
        deliveries(receipt_lines, "receipt_id", "order_line_id")
        .join(
            once(receipts, "receipt_id", received_on().alias("moved_on")).dropna(),
            "receipt_id",
        )
        .join(ordered.select("order_line_id", "sku_id"), "order_line_id")
    )
    movements = ordered.withColumnRenamed("issued_on", "moved_on").unionByName(
        delivered, allowMissingColumns=True
    )
    daily = movements.groupBy("sku_id", "moved_on").agg(
        coalesce(F.sum("qty_ordered"), lit(0)).alias("units_ordered"),
        coalesce(F.sum("qty_received"), lit(0)).alias("units_delivered"),
    )
    running_window = Window.partitionBy("sku_id").orderBy("moved_on")
    return daily.withColumn(
        "balance",
        F.sum(col("units_ordered") - col("units_delivered")).over(running_window),
    )
