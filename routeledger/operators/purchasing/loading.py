"""Default values and constraint validation for inserts into the purchasing tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from routeledger import clock
from routeledger.operators.id_sets import IdSet, find_suspect_ids, unknown_ids
from routeledger.operators.purchasing import checks
from routeledger.operators.purchasing.schema import NOW, TableSpec
from routeledger.sources.schemas import RESENT_FEEDS
from routeledger.sources.scratch import materialize
from routeledger.sources.tables import run_concurrently

VERDICTS = INVALID, ORPHAN, DUPLICATE = "invalid", "orphan", "duplicate"


def apply_defaults(
    batch: DataFrame, spec: TableSpec, as_of: date | None = None
) -> DataFrame:
    """Add missing columns with their default value, or null if they have none. Explicit nulls are preserved.

    `as_of` is the date or datetime used for `NOW` defaults. A missing id column is not added.
    """
    if unknown_columns := sorted(set(batch.columns) - set(spec.columns)):
        raise ValueError(f"{spec.name} has no column {', '.join(unknown_columns)}")
    as_of = as_of or clock.now()
    columns = [col(spec.id)] if spec.id in batch.columns else []
    for field in spec.fields[1:]:
        default = lit(as_of.isoformat() if field.default is NOW else field.default)
        value = (
            col(field.name)
            if field.name in batch.columns
            else default.cast(field.value_type)
        )
        columns.append(value.alias(field.name))
    return batch.select(*columns)


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the table's declared types and column order to validated rows."""
    return checks.cast_to_declared_types(rows, spec).select(*spec.columns)


def check_insert(
    rows: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None,
    parents: Mapping[str, DataFrame],
    as_of: date,
) -> DataFrame:
    """Return the violations that appending `rows` to any `existing` rows would cause. All columns must be present."""
    new_keys = conform_to_schema(rows, spec).select(spec.id, *spec.unique)
    all_keys = (
        new_keys
        if existing is None
        else new_keys.unionByName(existing.select(*new_keys.columns))
    )
    conflicts = checks.check_primary_key(all_keys, spec).drop("copies")
    if spec.unique:
        conflicts = conflicts.unionByName(checks.check_unique_key(all_keys, spec))
    if existing is not None:
        conflicts = conflicts.join(
            new_keys.withColumnRenamed(spec.id, "row_id"), "row_id", "left_semi"
        )
    return (
        checks.check_rows_and_parents(rows, spec, parents, as_of)
        .unionByName(conflicts)
        .distinct()
    )


def validate_feed(
    feed: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    as_of: date,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate a feed and validate its rows as if they were inserted one at a time in ascending id order.

    Accepted rows have a null `verdict`. Rejected rows list their `broken_rules` and get the first verdict that
    applies: invalid (fails a row-level rule), orphan, or duplicate (of an `existing` or accepted row).

    Suspect rows are identified from the key columns: those with a duplicate id, an unknown parent or a key conflict.
    Only these are materialized and joined. The rest are validated during the scan, so the result can be read
    repeatedly without materializing the whole feed.
    """

    def find_repeated_keys() -> DataFrame | None:
        return (
            materialize(
                feed.groupBy(*spec.unique).count().filter("count > 1").drop("count")
            )
            if spec.unique
            else None
        )

    def apply_row_rules(rows: DataFrame) -> DataFrame:
        rows = checks.with_broken_rules(rows, spec, checks.date_literal(as_of))
        return rows.withColumn("verdict", when(size("broken_rules") > 0, INVALID))

    parents_by_key = {key.name: parents[key.parent] for key in spec.foreign_keys}
    repeated_keys, missing_parent_ids = run_concurrently(
        feed.sparkSession,
        [find_repeated_keys, partial(unknown_ids, feed, parents_by_key)],
    )
    existing = None if existing is None or existing.isEmpty() else existing
    suspect_rows, other_rows = _find_suspect_ids(
        feed, spec, missing_parent_ids, repeated_keys, existing
    ).split(feed)
    rows = apply_row_rules(
        suspect_rows.distinct() if spec.name in RESENT_FEEDS else suspect_rows
    )
    rows = materialize(_check_key_constraints(rows, spec, missing_parent_ids, existing))
    if spec.unique:
        is_valid = col("verdict").isNull()
        rule = f"unique:{spec.unique_rule}"
        rows = rows.join(
            materialize(checks.find_duplicate_keys(rows.filter(is_valid), spec)),
            list(spec.unique),
            "left",
        )
        rows = _mark_rejected(
            rows, is_valid & (col(spec.id) > col("first_id")), DUPLICATE, rule
        ).drop("first_id")
    return apply_row_rules(other_rows).unionByName(rows)


def accepted(validation_results: DataFrame, spec: TableSpec) -> DataFrame:
    return conform_to_schema(validation_results.filter(col("verdict").isNull()), spec)


def validate_batches(validation_results: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize validation results per `batch`. A batch is `accepted` only if all of its rows pass.

    No unique key spans two multi-row batches, so rejecting one batch never resolves a key conflict in another.
    """
    exploded = validation_results.select(
        "batch",
        spec.id,
        "verdict",
        posexplode_outer("broken_rules").alias("number", "rule"),
    )
    is_first = coalesce("number", lit(0)) == 0
    return exploded.groupBy("batch", lit(spec.name).alias("table_name")).agg(
        F.min(spec.id).alias("batch_id"),
        count_if(is_first).alias("row_count"),
        count_if(is_first & col("verdict").isNotNull()).alias("bad_rows"),
        (count("verdict") == 0).alias("accepted"),
        sort_array(collect_set("rule")).alias("violations"),
    )


def _find_suspect_ids(
    feed: DataFrame,
    spec: TableSpec,
    missing_parent_ids: Mapping[str, IdSet],
    repeated_keys: DataFrame | None,
    existing: DataFrame | None,
) -> IdSet:
    """Return the ids of rows that may violate a key constraint. Reads only the key columns."""
    rows = feed.withColumns(
        {
            "broken_rules": array().cast("array<string>"),
            "verdict": lit(None).cast("string"),
        }
    )
    rows = _check_key_constraints(rows, spec, missing_parent_ids, existing)
    is_suspect = col("verdict").isNotNull()
    if repeated_keys is not None:
        rows = _flag_key_matches(rows, repeated_keys, *spec.unique)
        is_suspect = is_suspect | col("is_found")
    return find_suspect_ids(rows, spec.id, is_suspect)


def _check_key_constraints(
    rows: DataFrame,
    spec: TableSpec,
    missing_parent_ids: Mapping[str, IdSet],
    existing: DataFrame | None,
) -> DataFrame:
    """Mark rows as rejected if they reference a missing parent or their id or unique key is already in `existing`."""
    for name, ids in missing_parent_ids.items():
        rows = _mark_rejected(
            ids.flag(rows, "is_orphan"), col("is_orphan"), ORPHAN, f"foreign_key:{name}"
        ).drop("is_orphan")
    for rule, key_cols in {
        "primary_key:primary_key": (spec.id,),
        f"unique:{spec.unique_rule}": spec.unique,
    }.items():
        if key_cols and existing is not None:
            rows = _mark_rejected(
                _flag_key_matches(rows, existing, *key_cols),
                col("is_found"),
                DUPLICATE,
                rule,
            ).drop("is_found")
    return rows


def _mark_rejected(
    rows: DataFrame, condition: Column, verdict: str, rule: str
) -> DataFrame:
    rules = when(condition, array_append("broken_rules", rule)).otherwise(
        col("broken_rules")
    )
    return rows.withColumns(
        {
            "broken_rules": rules,
            "verdict": coalesce("verdict", when(condition, verdict)),
        }
    )


def _flag_key_matches(rows: DataFrame, lookup: DataFrame, *key_cols: str) -> DataFrame:
    return rows.join(
        lookup.select(*key_cols, lit(True).alias("is_found")), list(key_cols), "left"
    )
