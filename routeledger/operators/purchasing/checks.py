"""Bulk validation of the declared table constraints.

Every check returns a DataFrame of violations with `table_name`, `kind`, `rule` and `row_id` columns. Row-level rules
are evaluated during the scan, so only failing rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    rtrim,
    split,
    substring_index,
    when,
    xxhash64,
)

from routeledger import clock
from routeledger.functions.text import iso_date
from routeledger.operators.id_sets import ID_TYPES, unknown_ids
from routeledger.operators.purchasing.schema import Field, TableSpec
from routeledger.operators.rows import join_aggregate, once, union_all
from routeledger.sources.scratch import materialize

SCHEMA_KINDS = ("not_null", "type")
VALUE_KINDS = ("length", "domain", "range", "date_order")
ROW_KINDS = (*SCHEMA_KINDS, *VALUE_KINDS, "shelf_life")


class Rule(NamedTuple):
    kind: str
    name: str
    is_broken: Column

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.name}"


def row_rules(
    rows: DataFrame, spec: TableSpec, kinds: Collection[str] = ROW_KINDS
) -> list[Rule]:
    """Build the table's row-level rules of the given kinds, based on the column types of `rows`."""
    rules = []
    if "not_null" in kinds:
        rules += [
            Rule("not_null", field.name, col(field.name).isNull())
            for field in spec.fields
            if field.required
        ]
    if "type" in kinds:
        rules += _type_rules(rows, spec)
    rules += [
        Rule(check.kind, check.name, ~expr(check.condition))
        for check in spec.checks
        if check.kind in kinds
    ]
    return rules


def check_rows(
    rows: DataFrame,
    spec: TableSpec,
    kinds: Collection[str] = ROW_KINDS,
    as_of: date | None = None,
) -> DataFrame:
    """Return violations of row-level rules. Resent rows are not deduplicated.

    Null and type checks run on the raw values. All other rules run after casting to the declared types.
    """
    violations = []
    if rules := row_rules(rows, spec, set(kinds) & set(SCHEMA_KINDS)):
        violations.append(_find_rule_violations(rows, spec, rules))
    if rules := row_rules(rows, spec, set(kinds) - set(SCHEMA_KINDS)):
        typed_rows = rows.withColumns(
            {**_build_casts(rows, spec), "as_of": date_literal(as_of or clock.today())}
        )
        violations.append(_find_rule_violations(typed_rows, spec, rules))
    return (
        union_all(violations)
        if violations
        else _format_violations(rows.limit(0), spec, lit(""), lit(""))
    )


def with_broken_rules(feed: DataFrame, spec: TableSpec, as_of: Column) -> DataFrame:
    """Add a `broken_rules` array of the row-level rules each row violates. Expects the feed's column types."""
    labels = concat_ws(
        " ", *(when(rule.is_broken, rule.label) for rule in row_rules(feed, spec))
    )
    label_array = array_remove(split(labels, " "), "")
    return (
        feed.withColumn("as_of", as_of)
        .withColumn("broken_rules", label_array)
        .drop("as_of")
    )


def date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def cast_to_declared_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the table's columns to their declared types. Failed casts become null, and strings are not truncated."""
    return rows.withColumns(_build_casts(rows, spec))


def check_foreign_key(
    rows: DataFrame, spec: TableSpec, key: Field, parent: DataFrame
) -> DataFrame:
    """Report rows whose non-null `key` is missing from the same column in `parent`. Resent rows are not deduplicated.

    Unknown ids are computed first, so neither table has to be sorted or buffered in a task.
    """
    if all(dict(table.dtypes)[key.name] in ID_TYPES for table in (rows, parent)):
        orphans = unknown_ids(rows, {key.name: parent})[key.name].inside(rows)
    else:
        orphans = join_aggregate(
            rows.filter(col(key.name).isNotNull()),
            once(parent, key.name),
            key.name,
            "left_anti",
        )
    return _format_violations(orphans, spec, lit("foreign_key"), lit(key.name))


def check_rows_and_parents(
    rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return row-level and foreign key violations. Resent rows are not deduplicated."""
    fk_violations = [
        check_foreign_key(rows, spec, key, parents[key.parent])
        for key in spec.foreign_keys
    ]
    return union_all([check_rows(rows, spec, as_of=as_of), *fk_violations])


def check_primary_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Report duplicate ids, including those of resent rows, with their row count in `copies`."""
    duplicate_ids = (
        rows.groupBy(spec.id).agg(count("*").alias("copies")).filter(col("copies") > 1)
    )
    return _format_violations(
        duplicate_ids, spec, lit("primary_key"), lit("primary_key"), "copies"
    )


def check_unique_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Report every row whose unique key is also used by a different id. Keys containing a null are ignored."""
    keys = rows.select(spec.id, *spec.unique).dropna()
    conflicts = join_aggregate(
        keys, find_duplicate_keys(keys, spec), spec.unique, "left_semi"
    )
    return _format_violations(conflicts, spec, lit("unique"), lit(spec.unique_rule))


def find_duplicate_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the unique key values used by more than one id, with the lowest id as `first_id`."""
    id_ranges = rows.groupBy(*spec.unique).agg(
        F.min(spec.id).alias("first_id"), F.max(spec.id).alias("last_id")
    )
    return id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")


def check_feed_keys(feeds: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Report duplicate ids and distinct rows that share a unique key, with their counts in `copies`.

    The first pass counts ids and key hashes across all feeds. The second fetches the few rows with a duplicate hash
    and counts them by the actual key to rule out hash collisions.
    """
    specs = list(feeds)
    key_cols = ["key", "feed"]
    row_count = count("*").alias("copies")

    def select_keys(spec: TableSpec) -> DataFrame:
        key_expr = " || ' ' || ".join(
            f"string({name})" for name in spec.unique or ["NULL"]
        )
        return feeds[spec].selectExpr(
            f"{specs.index(spec)} AS feed", f"{spec.id} AS row_id", f"{key_expr} AS key"
        )

    rows = union_all(map(select_keys, specs)).withColumn(
        "hash", when(col("key").isNotNull(), xxhash64("key"))
    )
    unpivoted = (
        rows.withColumn("id", col("row_id"))
        .unpivot(["feed", "row_id"], ["id", "hash"], "kind", "mark")
        .dropna()
    )
    counts = unpivoted.groupBy("mark", "feed", (col("kind") == "id").alias("is_id"))
    counts = counts.agg(
        row_count, (F.min("row_id") < F.max("row_id")).alias("is_shared")
    )
    duplicates = materialize(counts.filter("if(is_id, copies > 1, is_shared)"))
    duplicate_ids = duplicates.filter("is_id").selectExpr(
        "feed", "mark AS row_id", "copies", "'primary_key' AS rule"
    )

    hashes = duplicates.filter("NOT is_id").selectExpr("mark AS hash", "feed")
    candidates = materialize(
        rows.join(hashes, hashes.columns, "left_semi")
        .select(*key_cols, "row_id")
        .distinct()
    )
    conflicts = join_aggregate(
        candidates,
        candidates.groupBy(*key_cols).agg(row_count).filter("copies > 1"),
        key_cols,
    ).drop("key")
    names, rules = (
        lit([getattr(spec, attr) for spec in specs])[col("feed")]
        for attr in ("name", "unique_rule")
    )
    return (
        duplicate_ids.unionByName(conflicts.withColumn("rule", rules))
        .withColumn("table_name", names)
        .drop("feed")
    )


def _find_rule_violations(
    rows: DataFrame, spec: TableSpec, rules: list[Rule]
) -> DataFrame:
    invalid_rows = rows.filter(reduce(or_, (rule.is_broken for rule in rules)))
    label = explode(array(*(when(rule.is_broken, rule.label) for rule in rules))).alias(
        "label"
    )
    violations = invalid_rows.select(spec.id, label).dropna(subset="label")
    return _format_violations(
        violations,
        spec,
        substring_index("label", ":", 1),
        substring_index("label", ":", -1),
    )


def _type_rules(rows: DataFrame, spec: TableSpec) -> Iterator[Rule]:
    for field in spec.fields:
        if field.width:
            yield Rule("type", field.name, length(rtrim(field.name)) > field.width)
    for name, cast_expr in _build_casts(rows, spec).items():
        yield Rule("type", name, col(name).isNotNull() & cast_expr.isNull())


def _build_casts(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    source_types, casts = dict(rows.dtypes), {}
    for field in spec.fields:
        if (source_types[field.name], field.type) == ("string", "date"):
            casts[field.name] = iso_date(field.name)
        elif source_types[field.name] != field.value_type:
            casts[field.name] = col(field.name).try_cast(field.value_type)
    return casts


def _format_violations(
    rows: DataFrame, spec: TableSpec, kind: Column, rule: Column, *extra_cols: str
) -> DataFrame:
    labels = lit(spec.name).alias("table_name"), kind.alias("kind"), rule.alias("rule")
    return rows.select(*labels, col(spec.id).cast("long").alias("row_id"), *extra_cols)
