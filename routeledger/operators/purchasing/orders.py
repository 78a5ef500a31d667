"""Purchase order totals, fulfillment status and backlog."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from routeledger.functions.units import MONEY_TYPE, money_sum
from routeledger.operators.purchasing.schema import (
    APPROVED,
    CANCELLED,
    PARTLY_RECEIVED,
    PENDING,
    RECEIVED,
)
from routeledger.operators.purchasing.views import line_subtotal
from routeledger.operators.rows import once

AMOUNT_COLUMNS = ("subtotal", "tax", "total")

# General sales tax rate.
TAX_RATE = Decimal("0.18")


def get_active_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return the id and given columns of non-cancelled orders, deduplicated. A null status counts as active."""
    return once(
        orders.filter(~col("status").eqNullSafe(CANCELLED)), "order_id", *columns
    )


def get_priced_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated order lines with a positive quantity and price, plus `subtotal` and the given columns."""
    valid_lines = lines.filter((col("qty_ordered") > 0) & (col("unit_price") > 0))
    return line_subtotal(
        once(
            valid_lines,
            "order_line_id",
            "order_id",
            "qty_ordered",
            "unit_price",
            *columns,
        )
    )


def deliveries(receipt_lines: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated receipt lines with a positive quantity, including the given columns."""
    return once(
        receipt_lines.filter(col("qty_received") > 0),
        "receipt_line_id",
        "qty_received",
        *columns,
    )


def with_delivered_qty(lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Keep order lines with a positive quantity and add `qty_delivered`: total received, capped at `qty_ordered`."""
    received_totals = (
        deliveries(receipt_lines, "order_line_id")
        .groupBy("order_line_id")
        .agg(F.sum("qty_received").alias("arrived"))
    )
    joined = lines.filter(col("qty_ordered") > 0).join(
        received_totals, "order_line_id", "left"
    )
    capped_qty = least(coalesce("arrived", lit(0)), "qty_ordered").cast("int")
    return joined.withColumn("qty_delivered", capped_qty).drop("arrived")


def order_progress(orders: DataFrame, delivered_lines: DataFrame) -> DataFrame:
    """Add each order's `new_status`, total quantities and count of lines where `qty_received` != `qty_delivered`."""
    aggregations = {
        "qty_ordered": F.sum("qty_ordered"),
        "qty_received": F.sum("qty_delivered"),
        "lines_changed": count_if(
            ~col("qty_received").eqNullSafe(col("qty_delivered"))
        ),
    }
    totals = delivered_lines.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    progress = orders.join(totals, "order_id", "left").fillna(0, list(aggregations))
    return progress.withColumn("new_status", status_after_receipts())


def status_after_receipts() -> Column:
    """Derive an order's new status from its `status`, `qty_received` and `qty_ordered` columns."""
    status = col("status")
    qty_received = col("qty_received")
    return (
        when(status.eqNullSafe(CANCELLED) | (qty_received == 0), status)
        .when(qty_received == col("qty_ordered"), RECEIVED)
        .otherwise(PARTLY_RECEIVED)
    )


def derive_totals(
    orders: DataFrame, lines: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Recompute each order's `AMOUNT_COLUMNS` from its lines. `action` marks them as kept, filled or corrected."""
    net_totals = (
        get_priced_lines(lines)
        .groupBy("order_id")
        .agg(money_sum("subtotal").alias("net"))
    )
    net = coalesce("net", lit(0)).cast(MONEY_TYPE)
    tax = F.round(net * lit(Decimal(str(tax_rate))), 2).cast(MONEY_TYPE)
    derived = dict(
        zip(AMOUNT_COLUMNS, (net, tax, (net + tax).cast(MONEY_TYPE)), strict=True)
    )
    stored = array(*(col(name).cast(MONEY_TYPE) for name in AMOUNT_COLUMNS))
    action = (
        when(stored == array(*derived.values()), "kept")
        .when(
            stored == array_repeat(lit(0).cast(MONEY_TYPE), len(AMOUNT_COLUMNS)),
            "filled",
        )
        .otherwise("corrected")
    )
    return (
        orders.join(net_totals, "order_id", "left")
        .withColumn("action", action)
        .withColumns(derived)
        .drop("net")
    )


def overdue_backlog(orders: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate outstanding units and value on open orders by vendor and aging bucket."""
    days_late = datediff(lit(as_of), "expected_on")
    age_band = (
        when(days_late.isNull(), "undated")
        .when(days_late <= 0, "not_due")
        .when(days_late <= 30, "1_30")
        .when(days_late <= 90, "31_90")
        .otherwise("over_90")
    )
    is_open = (
        col("status").isin(PENDING, APPROVED, PARTLY_RECEIVED)
        & col("vendor_id").isNotNull()
    )
    open_orders = once(
        orders.filter(is_open), "order_id", "vendor_id", age_band.alias("age_band")
    )
    pending_qty = col("qty_ordered").cast("long") - greatest("qty_received", lit(0))
    pending_lines = lines.filter((pending_qty > 0) & (col("unit_price") > 0))
    pending_lines = once(
        pending_lines,
        "order_line_id",
        "order_id",
        "unit_price",
        pending_qty.cast("int").alias("pending"),
    )
    return (
        pending_lines.join(open_orders, "order_id")
        .groupBy("vendor_id", "age_band")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("line_count"),
            F.sum("pending").alias("pending_units"),
            money_sum(col("pending") * col("unit_price")).alias("pending_value"),
        )
    )
