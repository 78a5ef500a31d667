"""Reports on orders, deliveries, stock, spend and vendors, built directly from the purchasing feeds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from routeledger import clock
from routeledger.operators.purchasing import (
    affinity,
    orders,
    receiving,
    spend,
    stock,
    vendors,
    views,
)
from routeledger.sources.feeds import read_feed, read_feeds

__all__ = [
    "order_overview",
    "order_line_details",
    "line_subtotal",
    "active_vendors",
    "overdue_backlog",
    "audit_receipts",
    "duplicate_invoices",
    "price_variance",
    "payables_schedule",
    "approx_lead_time_quantiles",
    "expiring_stock",
    "lot_trace",
    "units_on_order",
    "spend_rollup",
    "sku_abc_classes",
    "agreed_price_history",
    "missed_savings",
    "approx_active_assortment",
    "vendor_scorecard",
    "duplicate_vendors",
    "approx_similar_vendors",
    "skus_ordered_together",
]

_ORDER_FEEDS = ("order_lines", "purchase_orders")
_DELIVERY_FEEDS = ("receipt_lines", "receipts")


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchase orders with their vendor, payment terms and creator."""
    return views.order_overview(
        *read_feeds(spark, data_dir, "purchase_orders", "vendor_master", "staff_users")
    )


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines with product, brand, pack, outstanding quantity and subtotal."""
    return views.order_line_details(
        *read_feeds(spark, data_dir, *_ORDER_FEEDS, "sku_catalog")
    )


def line_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order line with its subtotal, including lines with no matching order or SKU."""
    return views.line_subtotal(read_feed(spark, data_dir, "order_lines").distinct())


def active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active vendors with their primary contacts, including vendors that have none."""
    return views.active_vendors(
        *read_feeds(spark, data_dir, "vendor_master", "vendor_contacts")
    )


def overdue_backlog(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build an aging report of undelivered goods on open orders, by vendor."""
    feeds = read_feeds(spark, data_dir, "purchase_orders", "order_lines")
    return orders.overdue_backlog(*feeds, as_of or clock.today())


def audit_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goods received against a wrong or cancelled order, too early, expired, or above the ordered quantity."""
    return receiving.audit_receipts(
        *read_feeds(spark, data_dir, *_DELIVERY_FEEDS, *_ORDER_FEEDS)
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor invoices that are recorded on more than one receipt and so might be paid twice."""
    return receiving.duplicate_invoices(
        *read_feeds(spark, data_dir, "receipts", "purchase_orders")
    )


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid on delivery with agreed prices, by vendor and month."""
    return receiving.price_variance(
        *read_feeds(spark, data_dir, *_DELIVERY_FEEDS, *_ORDER_FEEDS)
    )


def payables_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts payable by vendor and due date from deliveries and payment terms."""
    return receiving.payables_schedule(
        *read_feeds(
            spark, data_dir, *_DELIVERY_FEEDS, "purchase_orders", "vendor_master"
        )
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each vendor's delivery lead time."""
    return receiving.lead_time_quantiles(
        *read_feeds(spark, data_dir, "receipts", "purchase_orders")
    )


def expiring_stock(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    horizon_days: int = stock.EXPIRY_HORIZON_DAYS,
) -> DataFrame:
    """List in-stock lots that have expired or expire within `horizon_days`, valued at the last price paid."""
    feeds = read_feeds(spark, data_dir, "stock_lots", *_DELIVERY_FEEDS)
    return stock.expiring_stock(*feeds, as_of or clock.today(), horizon_days)


def lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a recall index of vendors, delivery dates and quantities for each SKU and manufacturer lot."""
    return stock.lot_trace(
        *read_feeds(spark, data_dir, *_DELIVERY_FEEDS, *_ORDER_FEEDS)
    )


def units_on_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each SKU's ordered but undelivered units over time."""
    return stock.units_on_order(
        *read_feeds(spark, data_dir, *_ORDER_FEEDS, *_DELIVERY_FEEDS)
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order spend by month, brand and product, with subtotals at each level."""
    return spend.spend_rollup(
        *read_feeds(spark, data_dir, *_ORDER_FEEDS, "sku_catalog")
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by spend and classify them as A, B or C by cumulative share."""
    return spend.sku_abc_classes(*read_feeds(spark, data_dir, *_ORDER_FEEDS))


def agreed_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each vendor's price history from the agreed prices on its orders."""
    return spend.agreed_price_history(*read_feeds(spark, data_dir, *_ORDER_FEEDS))


def missed_savings(
    spark: SparkSession, data_dir: str, lookback_days: int = spend.LOOKBACK_DAYS
) -> DataFrame:
    """Find order lines priced above an agreed price for the same SKU within the lookback window."""
    return spend.missed_savings(
        *read_feeds(spark, data_dir, *_ORDER_FEEDS), lookback_days
    )


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct SKUs ordered per month and over a trailing 12-month window."""
    return spend.active_assortment(*read_feeds(spark, data_dir, *_ORDER_FEEDS))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor on lead time, on-time delivery and fill rate."""
    feeds = read_feeds(
        spark,
        data_dir,
        "vendor_master",
        "purchase_orders",
        "order_lines",
        "receipts",
        "receipt_lines",
    )
    return vendors.vendor_scorecard(*feeds)


def duplicate_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate vendor records by tax ID or a fuzzy match on legal name."""
    return vendors.duplicate_vendors(read_feed(spark, data_dir, "vendor_master"))


def approx_similar_vendors(
    spark: SparkSession,
    data_dir: str,
    min_similarity: Decimal = affinity.MIN_SIMILARITY,
) -> DataFrame:
    """Find vendors that supply similar sets of SKUs and could substitute for each other."""
    return affinity.similar_vendors(
        *read_feeds(spark, data_dir, *_ORDER_FEEDS), min_similarity
    )


def skus_ordered_together(
    spark: SparkSession,
    data_dir: str,
    min_together: int = affinity.MIN_PAIR_SUPPORT,
    min_confidence: Decimal = affinity.MIN_CONFIDENCE,
) -> DataFrame:
    """Find SKUs that are frequently ordered together, to suggest missing lines on a new order."""
    return affinity.skus_ordered_together(
        *read_feeds(spark, data_dir, *_ORDER_FEEDS), min_together, min_confidence
    )
