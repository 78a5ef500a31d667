"""Jobs that load the purchasing database from the raw feeds, append to it and reopen it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from routeledger import clock
from routeledger.operators.id_sets import split_by_parent
from routeledger.operators.purchasing import booking, loading, views
from routeledger.operators.purchasing.database import VIEWED_MASTER_DATA, Database
from routeledger.operators.purchasing.schema import (
    MASTER_DATA,
    ORDER_LINES,
    ORDERS,
    TABLES,
    LOAD_TIERS,
    VENDORS,
    TableSpec,
)
from routeledger.operators.rows import prepare_skew_lookup, join_aggregate, union_all
from routeledger.session import in_small_tasks
from routeledger.sources import versions
from routeledger.sources.feeds import fingerprint_feeds, read_feed
from routeledger.sources.schemas import RESENT_FEEDS
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import Output, run_concurrently

__all__ = [
    "rebuild_purchasing_database",
    "reopen_purchasing_database",
    "append_rows",
    "book_deliveries",
    "register_views",
]

_FEEDS = (*(spec.name for spec in TABLES), *MASTER_DATA)


@in_small_tasks
def rebuild_purchasing_database(
    spark: SparkSession,
    data_dir: str,
    database: str = "purchasing",
    as_of: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Recreate the six purchasing tables, load the feeds with all constraints enforced, and publish the three views.

    Parent tables load first, so rejections cascade to child rows. Rejected rows go to `quarantine/TABLE` with their
    verdict and violated rules. Every run is a full reload that becomes the current version only once it is complete.
    Returns the loaded and rejected row counts for each table and view, read back from storage.
    """
    out, as_of = Output(spark, out_dir), as_of or clock.today()
    tables = _read_all(spark, data_dir)
    validated = {}
    quarantine = {}

    def validate(spec: TableSpec) -> None:
        validated[spec] = loading.validate_feed(tables[spec.name], spec, tables, as_of)

    def write_accepted(spec: TableSpec) -> None:
        db.store(spec, loading.accepted(validated[spec], spec))
        tables[spec.name] = db.read(spec.name)

    def write_rejected(spec: TableSpec) -> None:
        quarantine[spec.name] = out.publish(
            f"quarantine/{spec.name}", validated[spec].dropna(subset="verdict")
        )

    def build_write_tasks(tier: Sequence[TableSpec]) -> list[partial]:
        return [
            partial(write, spec)
            for spec in tier
            for write in (write_accepted, write_rejected)
        ]

    db, _ = run_concurrently(
        spark,
        [
            partial(Database.create, spark, out.folder, database),
            partial(validate, VENDORS),
        ],
    )
    copy_tasks = [
        partial(db.copy_master_data, name, tables[name]) for name in VIEWED_MASTER_DATA
    ]
    run_concurrently(spark, copy_tasks + build_write_tasks(LOAD_TIERS[0]))
    for tier in LOAD_TIERS[1:]:
        run_concurrently(spark, [partial(validate, spec) for spec in tier])
        run_concurrently(spark, build_write_tasks(tier))
    db.finish()
    return _count_rows(spark, database, quarantine)


def reopen_purchasing_database(
    spark: SparkSession,
    data_dir: str,
    database: str = "reopened_purchasing",
    as_of: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Open the database stored in `out_dir` and summarize each order using the three views.

    The feeds are read only if `out_dir` has no committed load, in which case the database is built from them first.
    """
    location = Output(spark, out_dir).folder
    try:
        db = Database.open(spark, location, database)
    except FileNotFoundError:
        rebuild_purchasing_database(spark, data_dir, database, as_of, location)
        db = Database.open(spark, location, database)
    return views.summarize_orders(*map(db.read, (*views.VIEWS, ORDERS.name)))


@in_small_tasks
def append_rows(
    spark: SparkSession,
    data_dir: str,
    database: str = "appended_purchasing",
    as_of: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert the six feeds in atomic batches into the database in `out_dir`, creating it if needed.

    Contacts are batched by vendor, order lines by order and receipt lines by receipt; any other row is its own batch.
    Parent tables load first. An existing ID violates the primary key, so reruns do not insert duplicates. Rows from
    rejected batches go to `rejected_batches/TABLE`. Returns each batch, keyed by its lowest ID, with its violations.
    """
    out, as_of, tables = (
        Output(spark, out_dir),
        as_of or clock.today(),
        _read_all(spark, data_dir),
    )
    try:
        db = Database.open(spark, out.folder, database)
    except FileNotFoundError:
        db = Database.create(spark, out.folder, database)
        db.finish()

    def insert(spec: TableSpec) -> DataFrame:
        validated = materialize(
            loading.validate_feed(
                tables[spec.name], spec, tables, as_of, db.read(spec.name)
            )
        )
        validated = validated.withColumn("batch", col(spec.batch_key or spec.id))
        batches = materialize(loading.validate_batches(validated, spec))
        rejected, accepted = split_by_parent(
            validated, batches.filter("accepted"), "batch"
        )
        # Rows with a null key also form a batch, so wrap the join key in a struct for a null-safe join.
        rejected_ids = batches.filter(~col("accepted")).select("batch", "batch_id")
        rejected, rejected_ids = (
            df.withColumn("batch", struct("batch")) for df in (rejected, rejected_ids)
        )
        out.table(f"rejected_batches/{spec.name}").replace(
            join_aggregate(rejected, rejected_ids, "batch").drop("batch")
        )
        db.store(spec, accepted)
        tables[spec.name] = db.read(spec.name)
        return batches.drop("batch")

    run_concurrently(
        spark,
        [
            partial(db.copy_master_data, name, tables[name])
            for name in VIEWED_MASTER_DATA
        ],
    )
    return union_all(
        df
        for tier in LOAD_TIERS
        for df in run_concurrently(spark, [partial(insert, spec) for spec in tier])
    )


@in_small_tasks
def book_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each delivery as of its arrival date and book it to receipts, order lines, orders and stock lots.

    Booking starts from the valid orders and lines, with zero received quantities. A receipt is "invalid" if it or one
    of its lines violates a rule, "orphan" if it references a missing record or another order's line, "duplicate" if
    its number is already booked, "excess" if it would exceed the ordered quantity, and otherwise "booked". For booked
    receipts, the result includes the units received, the resulting order status and the number of lots created.

    All tables are written to one new version under `deliveries`, which is committed only after every write succeeds.
    """
    feed_names = [name for name in _FEEDS if name != "vendor_contacts"]
    deliveries_dir = Output(spark, out_dir).path("deliveries")
    tag = fingerprint_feeds(spark, data_dir, *feed_names)
    version = versions.latest_committed(spark, deliveries_dir)
    if not (version and version.endswith(tag)):
        tables = _read_all(spark, data_dir, feed_names)
        for spec in (VENDORS, ORDERS, ORDER_LINES):
            validated = loading.validate_feed(
                tables[spec.name], spec, tables, clock.today()
            )
            tables[spec.name] = loading.accepted(materialize(validated), spec)
        version = versions.begin_version(spark, deliveries_dir, tag)
        Output(spark, version).publish_all(booking.book(tables))
        versions.finish(spark, version)
    return Output(spark, version).table("bookings").read()


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three views as temp views over the raw feeds, without loading them, and return their row counts.

    View names are prefixed with `raw_` to avoid shadowing the views of a loaded database.
    """
    relations = {
        name: f"raw_{name}"
        for name in (*(spec.name for spec in TABLES), *VIEWED_MASTER_DATA)
    }
    for name, relation in relations.items():
        feed = read_feed(spark, data_dir, name)
        if name in RESENT_FEEDS:
            feed = prepare_skew_lookup(
                feed.dropDuplicates(feed.columns[:1]), feed.columns[0]
            )
        feed.createOrReplaceTempView(relation)
    views.register_views(spark, relations)
    return union_all(
        spark.sql(
            f"SELECT '{name}' AS view_name, count(*) AS row_count FROM raw_{name}"
        )
        for name in views.VIEWS
    )


def _read_all(
    spark: SparkSession, data_dir: str, names: Sequence[str] = _FEEDS
) -> dict[str, DataFrame]:
    return {name: read_feed(spark, data_dir, name) for name in names}


def _count_rows(
    spark: SparkSession, database: str, quarantine: Mapping[str, DataFrame]
) -> DataFrame:
    # Add a placeholder row with n = 0 so empty tables and views still appear in the result.
    loaded_sql = "SELECT '{1}' AS object_name, 'loaded' AS verdict, n FROM (SELECT 0 AS n UNION ALL SELECT 1 FROM {0}.{1})"
    counts = [
        spark.sql(loaded_sql.format(database, name))
        for name in (*quarantine, *views.VIEWS)
    ]
    counts += [
        df.selectExpr(f"'{name}' AS object_name", "verdict", "1 AS n")
        for name, df in quarantine.items()
    ]
    count_cols = {"loaded": "row_count"} | {
        verdict: f"{verdict}_rows" for verdict in loading.VERDICTS
    }
    by_verdict = (
        union_all(counts)
        .groupBy("object_name")
        .pivot("verdict", list(count_cols))
        .sum("n")
    )
    return by_verdict.fillna(0).withColumnsRenamed(count_cols)
