"""The purchasing database: a directory of Parquet files registered as tables and views in the Spark catalog.

The directory contains versioned loads, and the latest committed load is current. Within a load, each table is a series
of numbered batches. A batch is written to its own directory, committed and then registered as a partition, so readers
never see a partial batch. All persistent state is in the directory; the catalog entries are external and safe to drop.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from routeledger import clock
from routeledger.operators.numbering import assign_ids, get_max_id
from routeledger.operators.purchasing import loading, views
from routeledger.operators.purchasing.schema import (
    MASTER_DATA,
    NOW,
    ORDER_LINES,
    TABLES,
    Field,
    TableSpec,
)
from routeledger.sources import files, versions
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.scratch import materialize

# Master data tables joined by the views. Each load keeps its own copy so it can be read without the feeds.
VIEWED_MASTER_DATA = ("staff_users", "sku_catalog")

# `order_lines` itself is a view, which derives the subtotal on read.
_PHYSICAL_TABLE_NAMES = {ORDER_LINES.name: "order_line_rows"}


class Database:
    """A load registered as a catalog database. Supports one writer at a time. Construct with `create` or `open`."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        """Drop the database's existing tables, children first, and recreate them over the batches in `folder`."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a plain database name: {name!r}")
        self.spark = spark
        self.name = name
        self.folder = folder
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(folder)}"
        )
        schemas = {table: FEED_SCHEMAS[table] for table in VIEWED_MASTER_DATA}
        schemas |= {
            spec.name: ", ".join(map(_column_ddl, spec.fields)) for spec in TABLES
        }
        for table in reversed(schemas):
            spark.sql(f"DROP TABLE IF EXISTS {self._stored(table)}")
        for table, schema_ddl in schemas.items():
            location = files.join(folder, table)
            spark.sql(
                f"CREATE TABLE {self._stored(table)} ({schema_ddl}) USING parquet "
                f"PARTITIONED BY (batch_no int) LOCATION {_quote_sql_string(location)}"
            )
            self._show(table, versions.list_committed(spark, location))
        line_columns = f"{', '.join(ORDER_LINES.columns)}, {views.LINE_SUBTOTAL} AS subtotal, batch_no"
        spark.sql(
            f"CREATE OR REPLACE VIEW {name}.order_lines AS SELECT {line_columns} FROM {self._stored('order_lines')}"
        )
        views.register_views(
            spark, {table: self._stored(table) for table in schemas}, name
        )

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, name: str = "purchasing"
    ) -> Database:
        """Start a new load with empty tables. Call `finish` to commit it and make it current."""
        return cls(
            spark, name, versions.begin_version(spark, files.join(location, "loads"))
        )

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, name: str = "purchasing"
    ) -> Database:
        """Register the current load's tables and views in this session without modifying stored data."""
        if not (
            folder := versions.latest_committed(spark, files.join(location, "loads"))
        ):
            raise FileNotFoundError(
                f"{location} holds no finished load of a purchasing database"
            )
        return cls(spark, name, folder)

    def finish(self) -> None:
        versions.finish(self.spark, self.folder)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}").drop("batch_no")

    def append_rows(
        self,
        spec: TableSpec,
        batch: DataFrame,
        master_data: Mapping[str, DataFrame],
        as_of: date | None = None,
        order_by: Sequence[Column | str] | None = None,
    ) -> DataFrame:
        """Insert a batch atomically and return its constraint violations. Any violation rejects the whole batch.

        The batch may omit columns. If it omits the id, sequential ids are assigned after the highest existing id,
        sorted by `order_by` (all batch columns by default). `master_data` provides externally managed parent tables.
        The batch is materialized once, so the rows written are exactly the rows validated.
        """
        as_of = as_of or clock.now()
        existing = self.read(spec.name)
        rows = loading.apply_defaults(batch, spec, as_of)
        if spec.id in rows.columns:
            rows = materialize(rows)
        else:
            rows = assign_ids(
                rows, spec.id, order_by or batch.columns, get_max_id(existing, spec.id)
            )
        parent_names = [key.parent for key in spec.foreign_keys]
        parents = {
            name: master_data[name] if name in MASTER_DATA else self.read(name)
            for name in parent_names
        }
        violations = materialize(
            loading.check_insert(rows, spec, existing, parents, as_of)
        )
        if violations.isEmpty():
            for name in set(parent_names) & set(VIEWED_MASTER_DATA):
                self.copy_master_data(name, master_data[name])
            self.store(spec, rows)
        return violations

    def store(self, spec: TableSpec, valid_rows: DataFrame) -> None:
        """Append rows that have already passed validation.

        Files are written directly because INSERT would trim trailing spaces, which could create duplicate keys.
        """
        self._add_batch(spec.name, loading.conform_to_schema(valid_rows, spec))

    def copy_master_data(self, table: str, rows: DataFrame) -> None:
        """Append rows to a `VIEWED_MASTER_DATA` table, skipping ids that already exist in this load."""
        if versions.latest_committed(self.spark, files.join(self.folder, table)):
            rows = rows.join(self.read(table), rows.columns[0], "left_anti")
            if rows.isEmpty():
                return
        self._add_batch(table, rows)

    def _add_batch(self, table: str, rows: DataFrame) -> None:
        batch_path = versions.begin_version(self.spark, files.join(self.folder, table))
        rows.write.mode("append").parquet(batch_path)
        versions.finish(self.spark, batch_path)
        self._show(table, [batch_path])

    def _show(self, table: str, batch_paths: list[str]) -> None:
        if partitions := " ".join(
            f"PARTITION (batch_no = {int(path[-8:])}) LOCATION {_quote_sql_string(path)}"
            for path in batch_paths
        ):
            self.spark.sql(f"ALTER TABLE {self._stored(table)} ADD {partitions}")
            self.spark.catalog.refreshTable(self._stored(table))

    def _stored(self, table: str) -> str:
        return f"{self.name}.{_PHYSICAL_TABLE_NAMES.get(table, table)}"


def _column_ddl(field: Field) -> str:
    parts = [field.name, field.type] + (["NOT NULL"] if field.required else [])
    if field.default is NOW:
        parts.append(f"DEFAULT CAST(current_timestamp() AS {field.type})")
    elif field.default is not None:
        parts.append(
            f"DEFAULT {_quote_sql_string(field.default) if isinstance(field.default, str) else field.default}"
        )
    return " ".join(parts)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
