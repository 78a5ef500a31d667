"""Classify URLs using rules and a path template tree learned from labelled pages, with built-in Spark functions only.

Each host has a tree with one level per path segment. Numbers and IDs in a segment become wildcards. Branches that are
rare, or whose bad-page rate does not differ significantly from their siblings', are merged into the `*` branch. The
remaining branches are merged when they do not differ significantly from each other, as in `news|...`. Merging branches
also merges their subtrees. A template is blocked if its smoothed bad-page rate is high, so `/tag/*` can be blocked,
including for unseen tags, on a host whose articles are allowed.

Training uses counts per host and normalized path, so even a skewed host with a third of all pages is partially
aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    try_element_at,
    when,
)

from routeledger.llm.expressions import temp_column_name
from routeledger.operators.rows import join_aggregate
from routeledger.sources.scratch import materialize


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`. `verdict` is allow or block."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Settings for training and applying a template tree.

    A branch needs `min_labelled` pages and an absolute z-score of at least `min_z` to avoid being merged. `levels` is
    the maximum depth; the last level holds the remainder of a longer path. A template's bad-page rate is smoothed
    towards its host's rate, and the host's towards the global rate, each with a prior weight of `prior_pages`.
    Templates with a smoothed rate of at least `reject_from` are blocked.
    """

    levels: int = 6
    min_labelled: int = 5
    min_z: float = 3.0
    prior_pages: float = 5.0
    reject_from: float = 0.7


TREE_SETTINGS = TreeSettings()


class TemplateTree(NamedTuple):
    """A fitted template tree. For each level, `branches` maps the segments not merged into `*` to their branch `name`.

    `overall` is the global bad-page rate, used as the purity of unknown hosts.
    """

    branches: list[DataFrame]
    templates: DataFrame
    hosts: DataFrame
    overall: float
    settings: TreeSettings


_PARENT = ["host", "template"]
_BRANCH = [*_PARENT, "segment"]

# Matches UUIDs and hexadecimal IDs of at least eight digits.
_ID_PATTERN = (
    r"\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?=[a-f]*[0-9])[0-9a-f]{8,})\b"
)


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`) and the path (up to `?` or `#`).

    Both are empty strings if the URL is null or has no `://`.
    """
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def learn_templates(
    labelled_df: DataFrame, settings: TreeSettings = TREE_SETTINGS, url: str = "url"
) -> TemplateTree:
    """Fit per-host template trees on all URLs with a non-null `is_bad` label. Rows are not deduplicated."""
    count_aggs, (host, path) = _totals(), host_and_path(url)
    pages = labelled_df.select(
        host.alias("host"), _segments(path).alias("segments"), col("is_bad").cast("int")
    )
    pages = (
        pages.dropna()
        .groupBy("host", "segments")
        .agg(count("*").alias("pages"), F.sum("is_bad").alias("bad"))
    )
    path_counts = materialize(pages.withColumn("template", lit("")))
    max_depth, total_pages, total_bad = (
        value or 0
        for value in path_counts.agg(F.max(size("segments")), *count_aggs).first()
    )
    branches = []
    for level in range(min(max_depth, settings.levels)):
        path_counts = path_counts.withColumn("segment", _segment(level, settings))
        children = (
            path_counts.filter(col("segment").isNotNull())
            .groupBy(*_BRANCH)
            .agg(*count_aggs)
        )
        branches.append(
            materialize(
                _merge_similar_branches(
                    _filter_significant_branches(children, settings), settings
                )
            )
        )
        path_counts = materialize(_extend_templates(path_counts, branches[-1]))

    global_bad_rate = (total_bad + 1) / (total_pages + 2) if total_pages else 0.0
    templates = path_counts.groupBy("host", "template").agg(*count_aggs)
    hosts = path_counts.groupBy("host").agg(*count_aggs)
    hosts = materialize(
        hosts.select(
            "host",
            _smoothed_purity(lit(global_bad_rate), settings).alias("host_purity"),
        )
    )
    purity = _smoothed_purity(col("host_purity"), settings).alias("purity")
    templates = materialize(
        join_aggregate(templates, hosts, "host").select(
            "host", "template", "pages", "bad", purity
        )
    )
    return TemplateTree(branches, templates, hosts, global_bad_rate, settings)


def classify_urls(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[Rule] = (), url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `template`, its `purity` (smoothed bad-page rate), `rule` and `verdict`.

    The longest matching rule sets the verdict, with block winning ties. If no rule matches, `rule` is null and the
    template's purity sets the verdict. Unlabelled templates fall back to their host's purity. Unlabelled hosts are
    allowed, since there is no evidence for blocking them.
    """
    row_col, (host, path) = temp_column_name(), host_and_path(url)
    df = pages.select(
        struct("*").alias(row_col), host.alias("host"), path.alias("path")
    )
    df = df.withColumns({"segments": _segments(col("path")), "template": lit("")})
    for level, branches in enumerate(tree.branches):
        df = _extend_templates(
            df.withColumn("segment", _segment(level, tree.settings)), branches
        )
    unseen_levels = least(size("segments"), lit(tree.settings.levels)) - len(
        tree.branches
    )
    df = df.withColumn("template", concat("template", repeat(lit("/*"), unseen_levels)))
    df = df.join(tree.templates, ["host", "template"], "left").join(
        tree.hosts, "host", "left"
    )

    rule = _longest_matching_rule(rules)
    purity = coalesce("purity", "host_purity")
    output_cols = {
        **{name: col(name) for name in ("host", "path", "template")},
        "purity": coalesce(purity, lit(tree.overall)),
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"],
            when(purity >= tree.settings.reject_from, "block"),
            lit("allow"),
        ),
    }
    result_col = temp_column_name()
    df = df.select(
        f"{row_col}.*",
        struct(*(value.alias(name) for name, value in output_cols.items())).alias(
            result_col
        ),
    )
    return df.withColumns({name: col(result_col)[name] for name in output_cols}).drop(
        result_col
    )


def _segments(path: Column) -> Column:
    """Split a path into non-empty lowercase segments, replacing IDs with `{id}` and other numbers with `{n}`."""
    normalized_path = regexp_replace(
        regexp_replace(lower(path), _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(
        split(replace(normalized_path, lit("*"), lit("{star}")), "/"), ""
    )


def _segment(level: int, settings: TreeSettings) -> Column:
    if level < settings.levels - 1:
        return get("segments", level)
    return nullif(
        array_join(F.slice("segments", level + 1, size("segments")), "/"), lit("")
    )


def _filter_significant_branches(
    children: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Keep the children whose bad-page rate differs significantly from their siblings' pooled rate."""
    parents = children.groupBy(*_PARENT).agg(struct(*_totals()).alias("parent"))
    candidates = join_aggregate(
        children.filter(col("pages") >= settings.min_labelled), parents, _PARENT
    )
    sibling_counts = struct(
        *((col(f"parent.{name}") - col(name)).alias(name) for name in ("pages", "bad"))
    )
    return candidates.filter(
        _proportions_differ(struct("pages", "bad"), sibling_counts, settings)
    ).drop("parent")


def _merge_similar_branches(children: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each child the `name` of its merged branch.

    In ascending order of bad-page rate, children merge into the previous branch unless they differ significantly. They
    are first bucketed by rounded rate, which bounds each parent's collected array regardless of its number of children.
    """

    def merge_bucket(acc: Column, bucket: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        sums = (
            (last[name] + bucket[name]).alias(name)
            for name in ("members", "pages", "bad")
        )
        merged = struct(
            bucket["share"].alias("share"),
            least(last["first"], bucket["first"]).alias("first"),
            *sums,
        )
        append_if_different = when(
            last.isNull() | _proportions_differ(last, bucket, settings),
            array_append(acc, bucket),
        )
        return append_if_different.otherwise(
            array_append(F.slice(acc, 1, size(acc) - 1), merged)
        )

    children = children.withColumn("share", F.round(col("bad") / col("pages"), 2))
    member_aggs = F.min("segment").alias("first"), count("*").alias("members")
    buckets = children.groupBy(*_PARENT, "share").agg(*member_aggs, *_totals())
    acc_type = "array<struct<share: double, first: string, members: bigint, pages: bigint, bad: bigint>>"
    sorted_buckets = sort_array(
        collect_list(struct("share", "first", "members", "pages", "bad"))
    )
    parents = buckets.groupBy(*_PARENT).agg(
        aggregate(sorted_buckets, array().cast(acc_type), merge_bucket).alias("merged")
    )
    assigned_branch = get(
        F.filter("merged", lambda branch: branch["share"] >= col("share")), 0
    )
    name = concat_ws(
        "|", assigned_branch["first"], when(assigned_branch["members"] > 1, "...")
    )
    return join_aggregate(children, parents, _PARENT).select(
        *_BRANCH, name.alias("name")
    )


def _proportions_differ(left: Column, right: Column, settings: TreeSettings) -> Column:
    """Apply a two-proportion z-test to two structs of `pages` and `bad` counts."""
    total_pages = left["pages"] + right["pages"]
    pooled_rate = (left["bad"] + right["bad"]) / total_pages
    variance = (
        left["pages"] * (right["pages"] / total_pages) * pooled_rate * (1 - pooled_rate)
    )
    return (
        F.abs(try_divide(left["bad"] - left["pages"] * pooled_rate, sqrt(variance)))
        >= settings.min_z
    )


def _totals() -> tuple[Column, Column]:
    return F.sum("pages").alias("pages"), F.sum("bad").alias("bad")


def _extend_templates(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Append the branch name of each row's `segment` to its `template`."""
    branch_name = when(col("segment").isNotNull(), coalesce("name", lit("*")))
    extended_df = df.join(branches, _BRANCH, "left").withColumn(
        "template", concat_ws("/", "template", branch_name)
    )
    return extended_df.drop("segment", "name")


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    return (col("bad") + settings.prior_pages * prior) / (
        col("pages") + settings.prior_pages
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {verdict!r}")
        is_match = dotted_host.endswith(f".{host.lower()}") & col("path").startswith(
            path
        )
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
