"""Forecast each SKU's monthly order quantity.

The baseline is the SKU's exponentially weighted monthly mean since its first order. It is blended with the seasonal
mean from earlier years, which gets more weight when the SKU is ordered often enough to show seasonality. Most SKUs have
lumpy demand, so their median month is below their mean. To keep absolute error low, the forecast subtracts that gap,
scaled by the observed variance in monthly demand.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    months_between,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from routeledger.operators.purchasing.orders import get_active_orders
from routeledger.operators.rows import once

# Recency-weighted order line count at which a SKU's seasonal mean and baseline get equal weight.
_SEASON_LINES = 60

# Half-life of the exponential decay applied to monthly weights.
_HALF_LIFE_MONTHS = 12

# Down-weight a SKU's first month, which has an order by definition and so has little predictive value. The same weight
# applies to the empty month before it.
_FIRST_MONTH_WEIGHT = 0.05


def monthly_demand(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate `units`, `line_count` and the sums of squared and cubed line quantities by SKU and month."""
    quantity = col("qty_ordered")
    qty_double = quantity.cast("double")
    return (
        once(
            lines.filter(quantity > 0), "order_line_id", "order_id", "sku_id", quantity
        )
        .dropna()
        .join(get_active_orders(orders, "issued_on").dropna(), "order_id")
        .groupBy("sku_id", trunc("issued_on", "month").alias("month_start"))
        .agg(
            F.sum(quantity).alias("units"),
            count("*").alias("line_count"),
            F.sum(qty_double * qty_double).alias("squares"),
            F.sum(qty_double * qty_double * qty_double).alias("cubes"),
        )
    )


def forecast(demand: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """Return `forecast_units` and `actual_units` for `horizon` months from `first_month`, fitted on earlier demand only."""
    if first_month.day != 1:
        raise ValueError("first_month must be the first day of a month")
    offset = col("offset")
    first_offset = col("first")
    demand = demand.withColumn(
        "offset", months_between("month_start", lit(first_month)).cast("int")
    )
    demand = demand.withColumn(
        "first", F.min(offset).over(Window.partitionBy("sku_id"))
    ).filter(first_offset < 0)

    def month_weight(month_offset: Column, months_ahead: int | None) -> Column:
        is_included = (
            (month_offset < 0)
            if months_ahead is None
            else (month_offset < 0)
            & (pmod(month_offset - months_ahead + 1, lit(12)) <= 2)
        )
        decay = F.pow(2.0, (month_offset + 1) / _HALF_LIFE_MONTHS)
        return (
            when(~is_included, 0.0)
            .when(month_offset <= first_offset, decay * _FIRST_MONTH_WEIGHT)
            .otherwise(decay)
        )

    def weighted_sum(values: Column, months_ahead: int | None = None) -> Column:
        return F.sum(values * month_weight(offset, months_ahead))

    def weighted_mean(values: Column, months_ahead: int | None = None) -> Column:
        """Average over the SKU's months, including zero-demand ones. With `months_ahead`, use only that month's season."""
        total_weight = aggregate(
            sequence(first_offset - 1, lit(-1)),
            lit(0.0),
            lambda acc, x: acc + month_weight(x, months_ahead),
        )
        return try_divide(weighted_sum(values, months_ahead), total_weight)

    units = col("units").cast("double")
    squares = col("squares")
    baseline = weighted_mean(units)
    line_count = weighted_sum(col("line_count"))
    # With Poisson line arrivals, monthly variance would be the mean of `squares` and the full mean-median gap would apply.
    dispersion_factor = least(
        try_divide(
            weighted_mean(units * units) - baseline * baseline, weighted_mean(squares)
        )
        * 2,
        lit(1.0),
    )
    skew_correction = coalesce(
        try_divide(weighted_sum(col("cubes")), 6 * weighted_sum(squares))
        * dispersion_factor,
        lit(0.0),
    )

    def forecast_month(months_ahead: int) -> Column:
        seasonal_mean = coalesce(weighted_mean(units, months_ahead), baseline)
        expected_units = baseline + (seasonal_mean - baseline) * line_count / (
            line_count + _SEASON_LINES
        )
        return struct(
            add_months(lit(first_month), months_ahead).alias("month_start"),
            F.sum(when(offset == months_ahead, col("units")).otherwise(0)).alias(
                "actual_units"
            ),
            greatest(expected_units - skew_correction, lit(0.0)).alias(
                "forecast_units"
            ),
        )

    forecasts = demand.groupBy("sku_id", first_offset).agg(
        array(*map(forecast_month, range(horizon))).alias("months")
    )
    return forecasts.select("sku_id", inline("months"))
