"""Book deliveries in arrival order. Each receipt is booked atomically: all of its lines or none.

A receipt depends on earlier ones only through its receipt number and order lines, so receipts are processed in batches.
Each iteration resolves all those whose outcome no earlier pending receipt can change, leaving few for the next.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
)

from routeledger.operators.id_sets import split_by_parent, unknown_ids, without_repeats
from routeledger.operators.numbering import assign_range_partitions, running_sums
from routeledger.operators.purchasing import checks, orders, stock
from routeledger.operators.purchasing.loading import DUPLICATE, INVALID, ORPHAN
from routeledger.operators.purchasing.receiving import received_on
from routeledger.operators.purchasing.schema import (
    ORDER_LINES,
    ORDERS,
    RECEIPT_LINES,
    RECEIPTS,
)
from routeledger.operators.rows import join_aggregate, union_all
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import run_concurrently

BOOKED, EXCESS = "booked", "excess"

# Receipts are booked in this order.
_BOOKING_ORDER = ["received_at", "receipt_id"]


def book(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Book the `receipts` and `receipt_lines` feeds and return the updated tables.

    The orders must already be loaded and have no prior receipts. `bookings` holds each receipt's `outcome`.
    `rejected_receipts` and `rejected_lines` hold the rejected rows with their rejection reasons.
    """
    order_headers = tables[ORDERS.name]
    order_lines = tables[ORDER_LINES.name]
    lots = tables["stock_lots"]
    dedup_jobs = [
        partial(without_repeats, tables[spec.name], spec.id)
        for spec in (RECEIPTS, RECEIPT_LINES)
    ]
    receipts, lines = run_concurrently(order_headers.sparkSession, dedup_jobs)
    validated_lines = materialize(_validate_lines(lines, receipts, order_lines, lots))
    validated_receipts = materialize(
        _validate_receipts(
            receipts, validated_lines, order_headers, tables["staff_users"]
        )
    )
    outcomes = materialize(_resolve_outcomes(validated_receipts, validated_lines))
    booked_receipts = outcomes.filter(col("outcome") == BOOKED)

    rejected_lines, booked_lines = split_by_parent(
        lines.select(*RECEIPT_LINES.columns), booked_receipts, "receipt_id"
    )
    lines_to_post = stock.filter_unregistered_lines(booked_lines).join(
        booked_receipts.select(*_BOOKING_ORDER), "receipt_id"
    )
    posted_lines = materialize(
        stock.assign_lots(
            lines_to_post, order_lines, lots, order=[*_BOOKING_ORDER, "receipt_line_id"]
        )
    )
    opening_stock = lots.withColumns(
        {"action": lit("kept"), "posted_qty": lit(0).cast("long")}
    )
    lot_upserts = stock.build_lot_upserts(opening_stock, posted_lines).select(
        *lots.columns
    )
    updated_order_lines = materialize(
        orders.with_delivered_qty(order_lines, booked_lines)
    )
    rejected_receipts = outcomes.filter(col("outcome") != BOOKED).withColumnRenamed(
        "outcome", "reason"
    )
    rejected_lines = rejected_lines.join(
        rejected_receipts.select(*_BOOKING_ORDER, "reason"), "receipt_id", "left"
    )
    rejected_lines = checks.with_broken_rules(
        rejected_lines, RECEIPT_LINES, received_on()
    )
    registered_lines = booked_lines.filter(col("lot_id").isNotNull()).unionByName(
        posted_lines.select(*RECEIPT_LINES.columns)
    )
    return {
        RECEIPTS.name: booked_receipts.select(*RECEIPTS.columns),
        RECEIPT_LINES.name: registered_lines.select(*RECEIPT_LINES.columns),
        ORDER_LINES.name: updated_order_lines.withColumn(
            "qty_received", col("qty_delivered")
        ).select(*ORDER_LINES.columns),
        ORDERS.name: orders.order_progress(order_headers, updated_order_lines)
        .withColumn("status", col("new_status"))
        .select(*ORDERS.columns),
        "stock_lots": lot_upserts.unionByName(
            lots.join(posted_lines.select("lot_id").distinct(), "lot_id", "left_anti")
        ),
        "rejected_receipts": rejected_receipts.select(
            *RECEIPTS.columns, "reason", "broken_rules"
        ),
        "rejected_lines": rejected_lines.fillna({"reason": "no_receipt"}).select(
            *RECEIPT_LINES.columns, "reason", "broken_rules"
        ),
        "bookings": outcomes.select("receipt_id", "order_id", "outcome").join(
            _compute_booking_effects(
                booked_receipts,
                order_headers,
                order_lines,
                posted_lines.join(lots, "lot_id", "left_anti"),
            ),
            "receipt_id",
            "left",
        ),
    }


def _validate_lines(
    lines: DataFrame, receipts: DataFrame, order_lines: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return each line's received and ordered quantities, `is_invalid` as of the receipt date, and `is_orphan`.

    Date-independent rules are evaluated first, so text and price columns can be pruned before the joins.
    """

    def violates_rules(*kinds: str) -> Column:
        return reduce(
            or_,
            (rule.is_broken for rule in checks.row_rules(lines, RECEIPT_LINES, kinds)),
        ).eqNullSafe(True)

    flagged = unknown_ids(lines, {"lot_id": lots})["lot_id"].flag(lines, "lacks_lot")
    is_orphan = (col("qty_ordered").isNull() | col("lacks_lot")).alias("is_orphan")
    return (
        flagged.withColumn(
            "is_invalid", violates_rules(*checks.SCHEMA_KINDS, *checks.VALUE_KINDS)
        )
        .join(
            receipts.select("receipt_id", "order_id", received_on().alias("as_of")),
            "receipt_id",
            "left",
        )
        .withColumn("is_invalid", col("is_invalid") | violates_rules("shelf_life"))
        .join(
            order_lines.select("order_line_id", "order_id", "qty_ordered"),
            ["order_line_id", "order_id"],
            "left",
        )
        .select(
            "receipt_id",
            "order_line_id",
            "qty_received",
            "qty_ordered",
            "is_invalid",
            is_orphan,
        )
    )


def _validate_receipts(
    receipts: DataFrame, lines: DataFrame, order_headers: DataFrame, users: DataFrame
) -> DataFrame:
    """Add each receipt's total `units` and its `fault`, any rejection reason independent of earlier receipts."""
    line_summary = lines.groupBy("receipt_id").agg(
        bool_or("is_invalid").alias("has_invalid_line"),
        bool_or("is_orphan").alias("has_orphan_line"),
        F.sum("qty_received").alias("units"),
    )
    joined = checks.with_broken_rules(
        receipts.join(line_summary, "receipt_id", "left"), RECEIPTS, received_on()
    )
    for name, ids in unknown_ids(
        receipts, {"order_id": order_headers, "user_id": users}
    ).items():
        joined = ids.flag(joined, f"unknown_{name}")
    is_invalid = (size("broken_rules") > 0) | col("has_invalid_line")
    is_orphan = (
        col("unknown_order_id") | col("unknown_user_id") | col("has_orphan_line")
    )
    rejection_reason = when(is_invalid, INVALID).when(is_orphan, ORPHAN).alias("fault")
    return joined.fillna({"units": 0}).select(
        *RECEIPTS.columns, "broken_rules", "units", rejection_reason
    )


def _resolve_outcomes(validated_receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each receipt's `outcome`.

    A pending receipt is rejected if its number is already booked or its quantity for an order line (`claim`) exceeds
    the remaining quantity (`room`). It is booked if it is the earliest with its number and would fit even if all
    earlier pending receipts were booked. Only over-delivered order lines can cause a rejection, so claims are
    tracked only for those.
    """
    pending = validated_receipts.filter(col("fault").isNull()).select(
        "receipt_no", *_BOOKING_ORDER
    )
    valid_lines = lines.filter(~col("is_invalid") & ~col("is_orphan"))
    surplus = valid_lines.groupBy("order_line_id").agg(
        (F.sum("qty_received") - F.min("qty_ordered")).alias("surplus")
    )
    overdelivered_lines = valid_lines.join(
        materialize(surplus.filter(col("surplus") > 0)), "order_line_id", "left_semi"
    )
    claims = materialize(
        overdelivered_lines.join(pending.select(*_BOOKING_ORDER), "receipt_id")
    ).groupBy("order_line_id", *_BOOKING_ORDER)
    claims = claims.agg(
        F.sum("qty_received").alias("claim"),
        F.max("qty_ordered").cast("long").alias("room"),
    )
    claims = assign_range_partitions(claims, ["order_line_id", *_BOOKING_ORDER])
    booked_batches = [pending.limit(0)]
    while not pending.isEmpty():
        qty_checks = (
            running_sums(
                claims, ["order_line_id"], _BOOKING_ORDER, claimed=col("claim")
            )
            .groupBy("receipt_id")
            .agg(
                bool_and(col("claim") <= col("room")).alias("may_fit"),
                bool_and(col("claimed") <= col("room")).alias("fits"),
            )
        )
        candidates = (
            pending.join(qty_checks, "receipt_id", "left")
            .fillna(True)
            .filter("may_fit")
        )
        earliest_receipts = candidates.groupBy("receipt_no").agg(
            F.min(struct(*_BOOKING_ORDER)).alias("first")
        )
        is_booked = col("fits") & (col("first.receipt_id") == col("receipt_id"))
        candidates = materialize(
            join_aggregate(candidates, earliest_receipts, "receipt_no").select(
                *pending.columns, is_booked.alias("is_booked")
            )
        )
        booked_batches.append(candidates.filter("is_booked").drop("is_booked"))
        pending = candidates.drop("is_booked").join(
            booked_batches[-1], "receipt_no", "left_anti"
        )
        booked_qty = (
            claims.join(booked_batches[-1], "receipt_id", "left_semi")
            .groupBy("order_line_id")
            .agg(F.sum("claim").alias("used"))
        )
        claims = join_aggregate(
            claims.join(pending, "receipt_id", "left_semi"),
            booked_qty,
            "order_line_id",
            "left",
        )
        claims = materialize(
            claims.withColumn("room", col("room") - coalesce("used", lit(0))).drop(
                "used"
            )
        )

    booked_keys = union_all(booked_batches).select(
        "receipt_no", struct(*_BOOKING_ORDER).alias("holder")
    )
    sort_key = struct(*_BOOKING_ORDER)
    booked_key = col("holder")
    outcome = coalesce(
        "fault",
        when(booked_key == sort_key, BOOKED)
        .when(booked_key < sort_key, DUPLICATE)
        .otherwise(EXCESS),
    )
    return (
        validated_receipts.join(booked_keys, "receipt_no", "left")
        .withColumn("outcome", outcome)
        .drop("holder", "fault")
    )


def _compute_booking_effects(
    booked_receipts: DataFrame,
    order_headers: DataFrame,
    order_lines: DataFrame,
    new_lot_lines: DataFrame,
) -> DataFrame:
    """Return each booked receipt's `units`, the resulting `units_pending` and `order_status`, and `new_lots` count."""
    partitioned = assign_range_partitions(
        booked_receipts.select("order_id", *_BOOKING_ORDER, "units"),
        ["order_id", *_BOOKING_ORDER],
    )
    first_receipt_per_lot = new_lot_lines.groupBy("lot_id").agg(
        F.min(struct(*_BOOKING_ORDER))["receipt_id"].alias("receipt_id")
    )
    progress = (
        running_sums(
            partitioned, ["order_id"], _BOOKING_ORDER, qty_received=col("units")
        )
        .join(order_headers.select("order_id", "status"), "order_id")
        .join(
            order_lines.groupBy("order_id").agg(
                F.sum("qty_ordered").alias("qty_ordered")
            ),
            "order_id",
            "left",
        )
        .join(
            first_receipt_per_lot.groupBy("receipt_id").agg(
                count("*").alias("new_lots")
            ),
            "receipt_id",
            "left",
        )
        .fillna(0, ["qty_ordered", "new_lots"])
    )
    units_pending = (col("qty_ordered") - col("qty_received")).alias("units_pending")
    return progress.select(
        "receipt_id",
        "units",
        units_pending,
        orders.status_after_receipts().alias("order_status"),
        "new_lots",
    )
