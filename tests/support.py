"""Test helpers for writing small feeds and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.tables import Table

# The day after the sample feeds end. Tests use it as a fixed current date.
AS_OF_DATE = date(2026, 7, 1)


def write_rows(path: Path, feed: str, rows: Iterable[Mapping | tuple]) -> None:
    """Write rows of a feed to one Parquet file. Missing columns are filled with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_feeds(data_dir: Path, **feeds: Iterable[Mapping | tuple]) -> str:
    """Write all feeds to a data directory and return its path. Unspecified feeds are written empty."""
    for feed in FEED_SCHEMAS:
        write_rows(data_dir / f"{feed}.parquet", feed, feeds.get(feed, []))
    return str(data_dir)


@contextmanager
def stop_before_writing(table_name: str, method: str = "replace") -> Iterator[None]:
    """Inject an InterruptedError just before a write to the named table, and assert that it is raised."""
    original_write = getattr(Table, method)

    def failing_write(table: Table, *args: object) -> Table:
        if table.path.endswith(table_name):
            raise InterruptedError(table_name)
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(Table, method, failing_write)
        yield


def get_modified_times(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each feed registered as a view."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {feed} AS FROM '{data_dir}/{feed}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert len(expected), "the SQL returns no rows, so a match would prove nothing"
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows_equal(actual, to_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return _values_match(list(a.items()), list(b.items()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return a == b
