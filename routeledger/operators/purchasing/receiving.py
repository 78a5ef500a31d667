"""Goods receipt audits, price variance, lead times and payment schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    lit,
    percentile_approx,
    size,
    sort_array,
    trunc,
    when,
)

from routeledger.functions.text import invoice_key
from routeledger.functions.units import MONEY_TYPE, money_sum
from routeledger.operators.numbering import assign_range_partitions, running_sums
from routeledger.operators.purchasing.orders import deliveries
from routeledger.operators.purchasing.schema import CANCELLED, CREDIT_DAYS
from routeledger.operators.rows import join_aggregate, once
from routeledger.sources.scratch import materialize

LEAD_TIME_PERCENTILES = (50, 90, 99)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def received_on() -> Column:
    return col("received_at").cast("date")


def audit_receipts(
    receipt_lines: DataFrame, receipts: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Check each receipt line against its receipt, order line and order. Return one row per line and `finding`."""
    conditions = {
        "wrong_order": col("receipt_order_id") != col("order_id"),
        "cancelled": col("is_cancelled"),
        "before_issue": received_on() < col("issued_on"),
        "expired": col("expires_on") <= received_on(),
    }
    joined = materialize(
        once(
            receipt_lines,
            "receipt_line_id",
            "receipt_id",
            "order_line_id",
            "qty_received",
            "expires_on",
        )
        .join(
            once(
                receipts,
                "receipt_id",
                col("order_id").alias("receipt_order_id"),
                "received_at",
            ),
            "receipt_id",
        )
        .join(once(lines, "order_line_id", "order_id", "qty_ordered"), "order_line_id")
        .join(
            once(
                orders,
                "order_id",
                "issued_on",
                (col("status") == CANCELLED).alias("is_cancelled"),
            ),
            "order_id",
        )
        .withColumns(conditions)
        .select(
            "receipt_line_id",
            "order_line_id",
            "order_id",
            "received_at",
            "qty_received",
            "qty_ordered",
            *conditions,
        )
    )
    finding = explode(array(*(when(col(name), name) for name in conditions))).alias(
        "finding"
    )
    row_findings = joined.select("receipt_line_id", finding, "order_id").filter(
        col("finding").isNotNull()
    )
    over_deliveries = _find_over_deliveries(joined.filter(col("qty_received") > 0))
    return row_findings.unionByName(
        over_deliveries.select(
            "receipt_line_id", lit("over_delivery").alias("finding"), "order_id"
        )
    )


def duplicate_invoices(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Find each vendor's invoice numbers that appear on multiple receipts, ignoring case, spaces and punctuation."""
    invoiced = receipts.withColumn("invoice_key", invoice_key("invoice_no")).filter(
        col("invoice_key") != ""
    )
    by_invoice = invoiced.join(
        once(orders, "order_id", "vendor_id").dropna(), "order_id"
    ).groupBy("vendor_id", "invoice_key")
    return by_invoice.agg(
        sort_array(collect_set("receipt_id")).alias("receipt_ids"),
        size(collect_set("order_id")).cast("long").alias("order_count"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    ).filter(size("receipt_ids") > 1)


def price_variance(
    receipt_lines: DataFrame, receipts: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare prices paid on delivery with agreed prices, by vendor and receipt month."""
    paid_price = col("paid_price")
    agreed_price = col("unit_price")
    quantity = col("qty_received")
    by_vendor_month = (
        deliveries(
            receipt_lines.filter(paid_price > 0),
            "receipt_id",
            "order_line_id",
            "paid_price",
        )
        .join(
            once(
                receipts,
                "receipt_id",
                trunc(received_on(), "month").alias("month_start"),
            ).dropna(),
            "receipt_id",
        )
        .join(
            once(
                lines.filter(agreed_price > 0),
                "order_line_id",
                "order_id",
                "unit_price",
            ),
            "order_line_id",
        )
        .join(once(orders, "order_id", "vendor_id").dropna(), "order_id")
        .groupBy("vendor_id", "month_start")
    )
    return by_vendor_month.agg(
        count("*").alias("line_count"),
        count_if(paid_price > agreed_price).alias("dearer_lines"),
        count_if(paid_price < agreed_price).alias("cheaper_lines"),
        money_sum(quantity * agreed_price).alias("agreed_value"),
        money_sum(quantity * paid_price).alias("paid_value"),
    ).withColumn("variance", (col("paid_value") - col("agreed_value")).cast(MONEY_TYPE))


def payables_schedule(
    receipt_lines: DataFrame, receipts: DataFrame, orders: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compute pre-tax payables by vendor and due date. Unknown payment terms default to cash and are flagged."""
    credit_days = coalesce(
        *(
            when(col("payment_terms") == terms, days)
            for terms, days in CREDIT_DAYS.items()
        )
    )
    due_on = date_add("received_on", coalesce("credit_days", lit(0)))
    daily_payables = (
        deliveries(
            receipt_lines.filter(col("paid_price") > 0), "receipt_id", "paid_price"
        )
        .groupBy("receipt_id")
        .agg(money_sum(col("qty_received") * col("paid_price")).alias("value"))
        .join(
            once(
                receipts, "receipt_id", "order_id", received_on().alias("received_on")
            ).dropna(),
            "receipt_id",
        )
        .join(once(orders, "order_id", "vendor_id"), "order_id")
        .join(
            vendors.select("vendor_id", credit_days.alias("credit_days")), "vendor_id"
        )
        .groupBy(
            "vendor_id",
            due_on.alias("due_on"),
            col("credit_days").isNull().alias("terms_assumed"),
        )
        .agg(count("*").alias("receipt_count"), money_sum("value").alias("amount"))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("due_on")
    return daily_payables.withColumn(
        "running_amount", F.sum("amount").over(vendor_window).cast(MONEY_TYPE)
    )


def lead_time_quantiles(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute approximate lead time percentiles per vendor, in hours from the start of the issue date to receipt."""
    lead_time = col("received_at") - col("issued_on").cast("timestamp_ntz")
    probabilities = [percentile / 100 for percentile in LEAD_TIME_PERCENTILES]
    vendor_stats = (
        once(receipts, "receipt_id", "order_id", "received_at")
        .join(once(orders, "order_id", "vendor_id", "issued_on").dropna(), "order_id")
        .withColumn("hours", lead_time.cast("decimal(18,6)").cast("double") / 3600)
        .filter(col("hours") >= 0)
        .groupBy("vendor_id")
        .agg(
            count("*").alias("receipt_count"),
            percentile_approx("hours", probabilities, _PERCENTILE_ACCURACY).alias(
                "hours"
            ),
        )
    )
    percentile_cols = (
        col("hours")[index].alias(f"p{percentile}_hours")
        for index, percentile in enumerate(LEAD_TIME_PERCENTILES)
    )
    return vendor_stats.select("vendor_id", "receipt_count", *percentile_cols)


def _find_over_deliveries(receipt_lines: DataFrame) -> DataFrame:
    """Return receipt lines whose running total exceeds `qty_ordered`. Only over-delivered order lines are sorted."""
    totals = receipt_lines.groupBy("order_line_id").agg(
        (F.sum("qty_received") > F.max("qty_ordered")).alias("is_over")
    )
    candidates = join_aggregate(
        receipt_lines, totals.filter("is_over"), "order_line_id", "left_semi"
    )
    order_by = [asc_nulls_last("received_at"), "receipt_line_id"]
    partitioned = assign_range_partitions(candidates, ["order_line_id", *order_by])
    running_totals = running_sums(
        partitioned, ["order_line_id"], order_by, arrived=col("qty_received")
    )
    return running_totals.filter(col("arrived") > col("qty_ordered"))
