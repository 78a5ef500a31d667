"""Data quality jobs that find constraint violations in the purchasing feeds."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from routeledger.operators.purchasing import checks
from routeledger.operators.purchasing.schema import TABLES
from routeledger.operators.rows import union_all
from routeledger.session import in_small_tasks
from routeledger.sources.feeds import read_feed
from routeledger.sources.tables import run_concurrently

__all__ = [
    "check_not_null",
    "check_types",
    "check_value_rules",
    "check_domain",
    "check_length",
    "check_range",
    "check_date_order",
    "check_shelf_life",
    "check_unique",
    "check_foreign_keys",
]

_VIOLATION = ["table_name", "rule", "row_id"]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns, including columns that have a default."""
    return _check_rows(spark, data_dir, ["not_null"])


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that do not fit their declared string length, decimal precision or date type."""
    return _check_rows(spark, data_dir, ["type"])


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a length, domain, range or date order constraint."""
    return _check_rows(spark, data_dir, checks.VALUE_KINDS)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment terms and statuses that are not among the allowed values."""
    return _check_rows(spark, data_dir, ["domain"])


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs that are not 11 characters long."""
    return _check_rows(spark, data_dir, ["length"])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range quantities and prices."""
    return _check_rows(spark, data_dir, ["range"])


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose expected date is before their issue date."""
    return _check_rows(spark, data_dir, ["date_order"])


def check_shelf_life(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find received lots that have expired by the load date or have a manufacture date after it."""
    return _check_rows(spark, data_dir, ["shelf_life"], as_of)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and distinct rows that share a unique key."""
    feeds = {spec: read_feed(spark, data_dir, spec.name) for spec in TABLES}
    return checks.check_feed_keys(feeds).select(*_VIOLATION, "copies")


@in_small_tasks
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key references a missing parent row."""
    get_feed = cache(partial(read_feed, spark, data_dir))
    fk_checks = [
        partial(
            checks.check_foreign_key, get_feed(spec.name), spec, fk, get_feed(fk.parent)
        )
        for spec in TABLES
        for fk in spec.foreign_keys
    ]
    return union_all(run_concurrently(spark, fk_checks)).select(*_VIOLATION).distinct()


def _check_rows(
    spark: SparkSession,
    data_dir: str,
    kinds: Collection[str],
    as_of: date | None = None,
) -> DataFrame:
    violations = (
        checks.check_rows(read_feed(spark, data_dir, spec.name), spec, kinds, as_of)
        for spec in TABLES
    )
    return union_all(violations).select(*_VIOLATION).distinct()
