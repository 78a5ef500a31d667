"""Predict at issue time whether an order will miss its expected date.

The logistic regression uses three features: the vendor's historical late rate, the order's planned lead time
relative to the vendor's average, and its line count.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    tanh,
)

from routeledger.operators.purchasing.orders import get_active_orders
from routeledger.operators.purchasing.receiving import received_on

# Smoothing strength: the order count at which a vendor's late rate and the global rate get equal weight.
_PRIOR_ORDERS = 5


def due_orders(
    orders: DataFrame, lines: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Return orders expected before `as_of`, with an `is_late` label and the attributes known at issue time."""
    due_df = orders.filter(
        (col("expected_on") >= col("issued_on")) & (col("expected_on") < as_of)
    )
    arrivals = receipts.groupBy("order_id").agg(
        F.min(received_on()).alias("arrived_on")
    )
    line_counts = lines.groupBy("order_id").agg(
        count_distinct("order_line_id").alias("line_count")
    )
    return (
        get_active_orders(due_df, "vendor_id", "issued_on", "expected_on")
        .join(arrivals, "order_id", "left")
        .join(line_counts, "order_id", "left")
        .fillna(0, ["line_count"])
        .withColumn(
            "is_late", ~(col("arrived_on") <= col("expected_on")).eqNullSafe(True)
        )
        .withColumn("log_days", log1p(datediff("expected_on", "issued_on")))
        .drop("arrived_on")
    )


def vendor_records(past_orders: DataFrame) -> DataFrame:
    """Aggregate each vendor's order count, late order count and mean log planned lead time."""
    return past_orders.groupBy("vendor_id").agg(
        count("*").alias("order_count"),
        count_if("is_late").alias("late_count"),
        avg("log_days").alias("usual_log_days"),
    )


def fit(past_orders: DataFrame, vendor_stats: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the orders that `vendor_stats` was aggregated from.

    Vendor late rates use leave-one-out encoding to prevent target leakage.
    """
    label = col("is_late").cast("double")
    train_df = _with_features(
        past_orders, vendor_stats, own_order=1, own_late=label
    ).select("features", label.alias("label"))
    # One all-zero example per class keeps the fit well-defined when the training data is empty or has a single class.
    prior_df = past_orders.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(lit([0.0] * 3)), col("id").cast("double")
    )
    return LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df.union(prior_df))


def predict(
    orders: DataFrame, vendor_stats: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add each order's `late_probability`."""
    scored_df = model.transform(
        _with_features(orders, vendor_stats, own_order=0, own_late=lit(0))
    )
    return scored_df.select(
        *orders.columns,
        vector_to_array(col("probability"))[1].alias("late_probability"),
    )


def _with_features(
    orders: DataFrame, vendor_stats: DataFrame, own_order: int, own_late: Column
) -> DataFrame:
    global_rate = (
        vendor_stats.agg(
            (F.sum("late_count") + 1) / (F.sum("order_count") + 2)
        ).first()[0]
        or 0.5
    )
    other_order_count = col("order_count") - own_order
    other_late_count = col("late_count") - own_late
    vendor_rate = (other_late_count + _PRIOR_ORDERS * global_rate) / (
        other_order_count + _PRIOR_ORDERS
    )
    features = array(
        coalesce(
            log(vendor_rate / (1 - vendor_rate) * (1 - global_rate) / global_rate),
            lit(0.0),
        ),
        coalesce(tanh(col("log_days") - col("usual_log_days")), lit(0.0)),
        log1p("line_count"),
    )
    return orders.join(vendor_stats, "vendor_id", "left").withColumn(
        "features", array_to_vector(features)
    )
