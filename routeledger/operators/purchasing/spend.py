"""Purchasing spend and price analysis. Cancelled orders are always excluded.

Time-based windows run on daily aggregates, so their size does not depend on how often a SKU is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from routeledger.functions.units import money_sum, percent
from routeledger.operators.numbering import assign_range_partitions, running_sums
from routeledger.operators.purchasing.orders import get_active_orders, get_priced_lines
from routeledger.operators.rows import join_aggregate, once

# A SKU gets the first class whose threshold exceeds the cumulative spend percentage of all higher-ranked SKUs.
ABC_LIMITS = {"A": 80, "B": 95}

# Number of preceding days in which a lower price counts as a missed saving.
LOOKBACK_DAYS = 90

_HLL_LG_CONFIG_K = 14


def spend_rollup(lines: DataFrame, orders: DataFrame, skus: DataFrame) -> DataFrame:
    """Roll up order count, units and spend by month, brand and product. `depth` is the number of grouping columns."""
    levels = ["month_start", "brand_id", "product_id"]
    purchases = (
        get_priced_lines(lines, "sku_id")
        .join(get_active_orders(orders, "issued_on").dropna(), "order_id")
        .join(skus, "sku_id")
        .withColumn("month_start", trunc("issued_on", "month"))
    )
    return (
        purchases.rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count_distinct("order_id").alias("order_count"),
            F.sum("qty_ordered").alias("units"),
            money_sum("subtotal").alias("spend"),
        )
        .select("depth", *levels, "order_count", "units", "spend")
    )


def sku_abc_classes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each SKU's spend, spend rank (`place`), inclusive cumulative share and ABC class."""
    purchases = join_aggregate(
        get_priced_lines(lines, "sku_id").dropna(subset="sku_id"),
        get_active_orders(orders),
        "order_id",
        "left_semi",
    )
    order_by = [desc("spend"), "sku_id"]
    partitioned = assign_range_partitions(
        purchases.groupBy("sku_id").agg(money_sum("subtotal").alias("spend")), order_by
    )
    ranked = running_sums(partitioned, [], order_by, place=lit(1), spent=col("spend"))
    running_spend = col("spent")
    total = col("spent_total")
    classes = (
        when((running_spend - col("spend")) * 100 < total * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    share = (running_spend.cast("double") / total.cast("double")).alias(
        "cumulative_share"
    )
    return ranked.select(
        "sku_id",
        "spend",
        "place",
        share,
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def agreed_price_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per vendor and SKU. Each day uses the price of its highest `order_line_id`."""
    by_day = _get_dated_prices(lines, orders).groupBy(
        "vendor_id", "sku_id", col("issued_on").alias("valid_from")
    )
    window = Window.partitionBy("vendor_id", "sku_id").orderBy("valid_from")
    price = col("unit_price")
    prev_price = col("previous")
    daily_prices = by_day.agg(max_by("unit_price", "order_line_id").alias("unit_price"))
    return (
        daily_prices.withColumn("previous", lag(price).over(window))
        .filter(~price.eqNullSafe(prev_price))
        .select(
            "vendor_id",
            "sku_id",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            price,
            percent(price - prev_price, prev_price).alias("change_pct"),
        )
    )


def missed_savings(
    lines: DataFrame, orders: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find lines priced above their SKU's lowest agreed price from any vendor in the preceding `lookback_days`."""
    purchases = _get_dated_prices(lines, orders)
    key_cols = ["sku_id", "issued_on"]
    offer = struct(
        col("unit_price").alias("best_price"), col("vendor_id").alias("best_vendor_id")
    )
    lookback_window = (
        Window.partitionBy("sku_id")
        .orderBy(unix_date("issued_on"))
        .rangeBetween(-lookback_days, -1)
    )
    best_offers = (
        purchases.groupBy(*key_cols)
        .agg(F.min(offer).alias("offer"))
        .withColumn("offer", F.min("offer").over(lookback_window))
    )
    price_diff = col("unit_price") - col("best_price")
    return (
        purchases.join(best_offers.select(*key_cols, "offer.*"), key_cols)
        .filter(price_diff > 0)
        .select(
            "order_line_id",
            "sku_id",
            "unit_price",
            "best_price",
            "best_vendor_id",
            (price_diff * col("qty_ordered")).alias("excess"),
        )
    )


def active_assortment(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return monthly line counts with approximate (~1% error) monthly and trailing 12-month distinct SKU counts."""
    monthly_sketches = (
        once(lines, "order_line_id", "order_id", "sku_id")
        .dropna()
        .join(get_active_orders(orders, "issued_on").dropna(), "order_id")
        .groupBy(trunc("issued_on", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("sku_id", _HLL_LG_CONFIG_K).alias("skus"),
        )
    )
    # Replicate each HLL sketch across its own month and the next 11 to build the trailing 12-month union.
    exploded = monthly_sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
    is_same_month = col("age") == 0
    return (
        exploded.groupBy(add_months("month", "age").alias("month_start"))
        .agg(
            F.max(when(is_same_month, col("lines"))).alias("line_count"),
            F.max(when(is_same_month, hll_sketch_estimate("skus"))).alias("sku_count"),
            hll_sketch_estimate(hll_union_agg("skus")).alias("sku_count_12m"),
        )
        .filter(col("line_count").isNotNull())
    )


def _get_dated_prices(lines: DataFrame, orders: DataFrame) -> DataFrame:
    dated_orders = get_active_orders(orders, "vendor_id", "issued_on").dropna()
    return (
        get_priced_lines(lines, "sku_id")
        .dropna(subset="sku_id")
        .join(dated_orders, "order_id")
    )
