"""Structured Streaming jobs over the input feeds.

Each job processes the available files and then stops. A rerun with the same `out_dir` processes only new
files. Results do not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeledger.functions.units import metres
from routeledger.plans.search_logs import read_routes
from routeledger.sources.feeds import read_feed, read_feeds
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output
from routeledger.streaming import purchasing, routing
from routeledger.streaming.runner import BATCHES, read_feed_stream

__all__ = [
    "stream_order_intake",
    "stream_daily_receipts",
    "stream_line_fulfilment",
    "stream_order_deliveries",
    "stream_lot_balances",
    "stream_best_routes",
]


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest the purchase order stream: deduplicate rows, write valid orders and quarantine invalid ones."""
    out = Output(spark, out_dir)
    dimensions = read_feeds(spark, data_dir, "vendor_master", "staff_users")
    return purchasing.order_intake(
        read_feed_stream(data_dir, "purchase_orders", out, batches), *dimensions, out
    )


def stream_daily_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily delivery counts by status, handling late and out-of-order receipts."""
    out = Output(spark, out_dir)
    return purchasing.daily_receipts(
        read_feed_stream(data_dir, "receipts", out, batches), out
    )


def stream_line_fulfilment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track whether each order line is partially delivered, complete or over-delivered as receipt lines arrive."""
    out = Output(spark, out_dir)
    order_lines = read_feed(spark, data_dir, "order_lines")
    return purchasing.line_fulfilment(
        read_feed_stream(data_dir, "receipt_lines", out, batches), order_lines, out
    )


def stream_order_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join the order and receipt streams to report lead times and late deliveries."""
    out = Output(spark, out_dir)
    orders, receipts = (
        read_feed_stream(data_dir, name, out, batches)
        for name in ("purchase_orders", "receipts")
    )
    return purchasing.order_deliveries(orders, receipts, out)


def stream_lot_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert lot balances as unregistered deliveries arrive, incrementing existing lots and inserting new ones."""
    out = Output(spark, out_dir)
    static_dfs = read_feeds(spark, data_dir, "order_lines", "stock_lots")
    return purchasing.lot_balances(
        read_feed_stream(data_dir, "receipt_lines", out, batches), *static_dfs, out
    )


def stream_best_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track the best visit order for each route as running searches log their candidates."""
    out = Output(spark, out_dir)
    routes = materialize(read_routes(spark, data_dir))
    best = routing.best_routes(
        read_feed_stream(data_dir, "route_candidates", out, batches), routes, out
    )
    best_m = metres("dist_mm").alias("best_m")
    return best.select(
        "route_id",
        "best_generation",
        "visits",
        best_m,
        "valid_count",
        "last_generation",
    )
