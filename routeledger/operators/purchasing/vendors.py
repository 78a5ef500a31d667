"""Vendors: registration merging, duplicate detection and scorecards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    length,
    lit,
    max_by,
    overlay,
    rtrim,
    sequence,
    sha2,
    struct,
    trim,
    when,
)

from routeledger.functions.text import name_key
from routeledger.operators.graphs.linking import find_connected_components
from routeledger.operators.numbering import assign_ids, get_max_id
from routeledger.operators.purchasing.checks import VALUE_KINDS, row_rules
from routeledger.operators.purchasing.orders import (
    get_active_orders,
    with_delivered_qty,
)
from routeledger.operators.purchasing.receiving import received_on
from routeledger.operators.purchasing.schema import VENDORS
from routeledger.operators.rows import join_aggregate, once, repartition_fixed
from routeledger.sources.scratch import materialize

# Schema of the merged vendor table. `last_vendor_id` is the latest registration merged into each vendor.
MERGED_SCHEMA = (
    "tax_id string, new_id bigint, legal_name string, trade_name string, payment_terms string, is_active boolean, "
    "registered_on date, source_rows bigint, last_vendor_id bigint"
)

# Shorter names must match exactly, since a single edit changes too much of the name.
FUZZY_NAME_LENGTH = 10

_UPDATE_COLUMNS = ("legal_name", "trade_name", "payment_terms", "is_active")


def validate_registrations(registrations: DataFrame) -> DataFrame:
    """Add `broken_rules`, the failed validation rules that prevent a registration from being merged."""
    rules = [
        rule
        for rule in row_rules(registrations, VENDORS, ["not_null"])
        if rule.name in ("tax_id", "legal_name")
    ]
    rules += row_rules(registrations, VENDORS, VALUE_KINDS)
    violations = array(*(when(rule.is_broken, rule.label) for rule in rules))
    return registrations.withColumn("broken_rules", array_compact(violations))


def build_vendor_upserts(
    target: DataFrame, registrations: DataFrame, as_of: date
) -> DataFrame:
    """Return the vendor rows to upsert from valid registrations, applied in ascending `vendor_id` order.

    Each updatable column takes its latest non-null value. Registrations that were already merged are
    skipped, so replaying a batch is idempotent.
    """
    incoming = registrations.withColumn("tax_id", rtrim("tax_id"))
    is_merged = (col("vendor_id") <= col("last_vendor_id")).eqNullSafe(True)
    unmerged = incoming.join(
        target.select("tax_id", "last_vendor_id"), "tax_id", "left"
    ).filter(~is_merged)
    batch = unmerged.groupBy("tax_id").agg(
        *(
            max_by(name, when(col(name).isNotNull(), col("vendor_id"))).alias(name)
            for name in _UPDATE_COLUMNS
        ),
        count("*").alias("source_rows"),
        F.min("vendor_id").alias("first_vendor_id"),
        F.max("vendor_id").alias("last_vendor_id"),
    )
    merged = batch.join(
        target.select("tax_id", struct(*target.columns).alias("old")), "tax_id", "left"
    ).withColumns(
        {
            **{name: coalesce(name, f"old.{name}") for name in _UPDATE_COLUMNS},
            "registered_on": coalesce("old.registered_on", lit(as_of)),
            "source_rows": col("source_rows") + coalesce("old.source_rows", lit(0)),
            "new_id": col("old.new_id"),
        }
    )
    # Null ids sort first, so new vendors get the next sequential ids; existing vendors keep theirs.
    numbered = assign_ids(
        merged.drop("old"),
        "next_id",
        ["new_id", "first_vendor_id"],
        get_max_id(target, "new_id"),
    )
    return (
        numbered.withColumn("new_id", coalesce("new_id", "next_id"))
        .fillna({"is_active": True})
        .select(*target.columns)
    )


def duplicate_vendors(vendors: DataFrame) -> DataFrame:
    """Group vendors that are transitively linked by equal tax ids or fuzzy name matches.

    To avoid pairwise comparison, each vendor is linked to the lowest `vendor_id` that shares one of its match keys.
    """
    match_keys = _build_match_keys(vendors)
    id_ranges = match_keys.groupBy("mark").agg(
        F.min("vendor_id").alias("dst"), F.max("vendor_id").alias("highest")
    )
    # Force a sort-merge join: Spark sizes the match keys from the much smaller vendor table and would broadcast them.
    edges = join_aggregate(
        match_keys.hint("merge"), id_ranges.filter(col("dst") < col("highest")), "mark"
    )
    components = materialize(
        find_connected_components(edges.select(col("vendor_id").alias("src"), "dst"))
    )
    groups = components.groupBy("group").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    grouped = join_aggregate(components, groups, "group").withColumnRenamed(
        "node", "vendor_id"
    )
    return vendors.join(grouped, "vendor_id", "left").select(
        "vendor_id",
        coalesce("lowest", "vendor_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def vendor_scorecard(
    vendors: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    receipts: DataFrame,
    receipt_lines: DataFrame,
) -> DataFrame:
    """Compute each vendor's mean lead time to first delivery in days, on-time rate and fill rate."""
    first_receipts = receipts.groupBy("order_id").agg(
        F.min(received_on()).alias("arrived_on")
    )
    quantities = (
        with_delivered_qty(
            once(lines, "order_line_id", "order_id", "qty_ordered"), receipt_lines
        )
        .groupBy("order_id")
        .agg(
            F.sum("qty_ordered").alias("qty_ordered"),
            F.sum("qty_delivered").alias("qty_delivered"),
        )
    )
    active = get_active_orders(orders, "vendor_id", "issued_on", "expected_on")
    lead_days = datediff("arrived_on", "issued_on")
    metrics = (
        active.join(first_receipts, "order_id", "left")
        .join(quantities, "order_id", "left")
        .groupBy("vendor_id")
        .agg(
            count("*").alias("order_count"),
            count("arrived_on").alias("delivered_count"),
            avg(when(lead_days >= 0, lead_days)).alias("mean_lead_days"),
            avg((col("arrived_on") <= col("expected_on")).cast("int")).alias(
                "on_time_rate"
            ),
            (F.sum("qty_delivered") / F.sum("qty_ordered")).alias("fill_rate"),
        )
    )
    return (
        vendors.select("vendor_id")
        .join(metrics, "vendor_id", "left")
        .fillna(0, ["order_count", "delivered_count"])
    )


def _build_match_keys(vendors: DataFrame) -> DataFrame:
    """Build match keys such that two vendors share a key if and only if they match directly.

    The keys are the tax id, the normalized name and, for long names, variants with a "?" wildcard substituted or
    inserted at each position. Names that differ by one insertion, deletion or substitution share a variant.
    """
    keys = vendors.select(
        "vendor_id", trim("tax_id").alias("tax"), name_key("legal_name").alias("name")
    )
    keys = repartition_fixed(keys, "vendor_id")
    name, position = col("name"), col("place")
    exact = array(
        *(when(col(key) != "", concat(lit(f"{key}:"), key)) for key in ("tax", "name"))
    )
    fuzzy = array(
        *(overlay(name, lit("?"), position, replace_len) for replace_len in (0, 1))
    )
    positions = keys.filter(length(name) >= FUZZY_NAME_LENGTH).withColumn(
        "place", explode(sequence(lit(1), length(name) + 1))
    )

    def explode_keys(df: DataFrame, match_keys: Column) -> DataFrame:
        return df.select("vendor_id", explode(match_keys).alias("mark")).dropna()

    compact_key = when(length("mark") > 64, sha2("mark", 256)).otherwise(col("mark"))
    return (
        explode_keys(keys, exact)
        .unionByName(explode_keys(positions, fuzzy))
        .withColumn("mark", compact_key)
    )
