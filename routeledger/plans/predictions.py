"""Jobs that fit a model on a training split and return its predictions, with actual values where known."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from routeledger import clock
from routeledger.functions.units import metres
from routeledger.models import demand, late_orders, road_distance, road_speeds
from routeledger.operators.routing.distances import PAIR
from routeledger.operators.routing.network import EDGE_KEY
from routeledger.plans.distances import read_road_matrix
from routeledger.sources.feeds import read_feed, read_feeds
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output

__all__ = [
    "learn_road_speeds",
    "learn_road_distance",
    "predict_late_orders",
    "forecast_sku_demand",
]


def learn_road_speeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on streets with a posted speed limit and predict limits for all streets.

    A fifth of the labelled streets are held out as the "test" fold. The model is saved under `road_speed_model`.
    """
    edges = materialize(
        road_speeds.edges_with_folds(read_feed(spark, data_dir, "road_edges"))
    )
    fitted = road_speeds.fit(edges.filter(col("fold") == "train"))
    model = Output(spark, out_dir).subfolder("road_speed_model").publish_all(fitted)
    return road_speeds.predict(edges, model).select(*EDGE_KEY, "fold", "predicted_kph")


def learn_road_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to estimate road distance from coordinates, as a less biased fallback than great-circle distance.

    A fifth of the routes are held out as the "test" fold. The model is saved under `road_distance_model`.
    """
    fold = (
        when(col("road_mm").isNull(), "fallback")
        .when(col("route_id") % 5 == 0, "test")
        .otherwise("train")
    )
    pairs = read_road_matrix(spark, data_dir).filter(col("from_id") != col("to_id"))
    location_cols = "area_id", "from_lat", "from_lng", "to_lat", "to_lng"
    trips = materialize(
        pairs.select(
            *PAIR, fold.alias("fold"), metres("road_mm").alias("road_m"), *location_cols
        )
    )
    fitted = road_distance.fit(trips.filter(col("fold") == "train"))
    model = Output(spark, out_dir).subfolder("road_distance_model").publish_all(fitted)
    return road_distance.predict(trips, model).drop(*location_cols)


def predict_late_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2026, 1, 1),
    as_of: date | None = None,
) -> DataFrame:
    """Train on orders expected before `cutoff` and predict late-delivery probability for those issued on or after it.

    Each run saves its model (vendor statistics and logistic regression) in a new directory under `late_order_model`.
    """
    out = Output(spark, out_dir)
    feeds = read_feeds(spark, data_dir, "purchase_orders", "order_lines", "receipts")
    due_orders = materialize(late_orders.due_orders(*feeds, as_of or clock.today()))
    train = due_orders.filter(col("expected_on") < cutoff)
    test = due_orders.filter(col("issued_on") >= cutoff)

    model_dir = f"late_order_model/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    vendor_stats = out.publish(
        f"{model_dir}/vendor_records", late_orders.vendor_records(train)
    )
    late_orders.fit(train, vendor_stats).save(out.path(model_dir, "regression"))
    model = LogisticRegressionModel.load(out.path(model_dir, "regression"))
    return late_orders.predict(test, vendor_stats, model).select(
        "order_id", "is_late", "late_probability"
    )


def forecast_sku_demand(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 4, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast every SKU's monthly order quantity from the orders issued before `first_month`."""
    monthly_demand = demand.monthly_demand(
        *read_feeds(spark, data_dir, "order_lines", "purchase_orders")
    )
    return demand.forecast(monthly_demand, first_month, months)
