"""Detect and redact credentials using only built-in Spark functions.

Regex patterns detect secrets with a known format. Any other long token in a key-like encoding is a candidate, and is
reported as `random` unless the tests in `randomness` reject it. With this many tests, some real keys are rejected by
chance, so the Benjamini-Hochberg procedure controls the false discovery rate: the expected fraction of real keys among
the rejected candidates. It runs over the whole corpus, stratified by encoding and length bucket, because both the
tests' power and the fraction of real keys vary with length.

A token that matches no encoding, such as a path with both `/` and `-`, is split, and its long segments become the
candidates.

Texts are read twice and never shuffled; only the distinct candidates are shuffled.
"""

from __future__ import annotations

import codecs
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    desc,
    element_at,
    encode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from routeledger.llm import randomness
from routeledger.llm.expressions import (
    let,
    prefix_scan,
    temp_column_name,
    expand_struct,
)


class SecretPattern(NamedTuple):
    """A regex for one kind of secret, matched left to right without overlap.

    The secret is capture group `group`, which must end the match and have at least `min_length` characters.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Below 20 characters, the randomness tests cannot distinguish a key from a name.
CANDIDATE_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{20,}")

# A key embedded in a token that matches no encoding may contain `+/`, `_-` or neither, so try all three splits.
_PIECE_PATTERNS = tuple(
    SecretPattern(CANDIDATE_PATTERN.kind, rf"[A-Za-z0-9{extra_chars}]{{20,}}")
    for extra_chars in ("", "+/", "_-")
)

# Exclude words and plain numbers: require a digit next to a letter, or two uppercase letters after a lowercase one.
_KEY_LIKE_PATTERN = r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]{2}"

FALSE_DISCOVERY_RATE = 0.01
MASK = "[SECRET]"

# Round p-values up to this many log-scale levels per decade, down to 10^-20, to keep their histogram small.
_LEVELS_PER_DECADE = 32
_LAST_LEVEL = 20 * _LEVELS_PER_DECADE


def scan(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    text: str = "text",
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add `output_col`, an array of possibly overlapping spans (`kind`, `start`, `end`) for the secrets in each text.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then by kind in
    `PATTERNS` order, with `random` last. A span already matched by a pattern is not reported again as `random`.

    By default a span covers only the secret. With `whole_matches`, it covers the full regex match, including any
    prefix such as `password=`.
    """
    non_null_text = coalesce(col(text).cast("string"), lit(""))
    thresholds = _compute_rejection_thresholds(
        docs.select(non_null_text.alias("text")), false_discovery_rate
    )

    def looks_random(token: Column) -> Column:
        def passes_tests(encoding: Column) -> Column:
            threshold = try_element_at(thresholds, _stratum(token, encoding))
            return threshold.isNull() | (
                _significance_level(token, encoding) < threshold
            )

        return token.rlike(_KEY_LIKE_PATTERN) & let(
            randomness.infer_encoding(token), passes_tests
        )

    def find_random_segments(match: Column) -> Column:
        token = match["secret"]
        random_segments = F.filter(
            _extract_candidates(token), lambda segment: looks_random(segment["secret"])
        )
        merged_segments = let(
            random_segments,
            lambda segments: when(
                size(segments) > 1, _merge_overlaps(token, segments)
            ).otherwise(segments),
        )
        return let(
            match["end"] - length(token),
            lambda start: transform(
                merged_segments,
                lambda segment: _match_struct(
                    segment["secret"], start + segment["end"]
                ),
            ),
        )

    def append_random_matches(pattern_matches: Column) -> Column:
        random_matches = flatten(
            transform(
                _find_matches(non_null_text, CANDIDATE_PATTERN), find_random_segments
            )
        )
        existing_matches = transform(
            flatten(pattern_matches),
            lambda match: _match_struct(match["secret"], match["end"]),
        )
        return array_append(
            pattern_matches, array_except(random_matches, existing_matches)
        )

    def get_start_offset(match: Column) -> Column:
        return match["end"] - (
            match["match_length"] if whole_matches else length(match["secret"])
        )

    def to_ranked_spans(matches: Column, rank: Column) -> Column:
        return transform(
            matches,
            lambda match: _named_struct(
                start=get_start_offset(match), rank=rank, end=match["end"]
            ),
        )

    matches_by_kind = let(
        array(*(_find_matches(non_null_text, pattern) for pattern in PATTERNS)),
        append_random_matches,
    )
    kinds = lit([pattern.kind for pattern in (*PATTERNS, CANDIDATE_PATTERN)])
    spans = transform(
        sort_array(flatten(transform(matches_by_kind, to_ranked_spans))),
        lambda span: _named_struct(
            kind=get(kinds, span["rank"]), start=span["start"], end=span["end"]
        ),
    )
    return expand_struct(docs, struct(spans.alias(output_col)))


def redact(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    mask: str = MASK,
    text: str = "text",
) -> DataFrame:
    """Replace secrets with `mask`, merging overlapping spans. Nulls and texts without secrets are left unchanged."""
    spans_col = temp_column_name()
    spans = col(spans_col)

    def build_masked_text(utf32_text: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
            segment = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_mask(span: Column, index: Column) -> Column:
            previous_end = get(running_max_ends, index)
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), lit(mask)),
            )

        return concat(
            array_join(transform(spans, render_gap_and_mask), ""),
            slice_text(element_at(running_max_ends, -1), length(text)),
        )

    # UTF-32 allows constant-time indexing. With UTF-8, every slice would rescan the text from the start.
    running_max_ends = let(spans["end"], lambda ends: prefix_scan(ends, greatest))
    masked = let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32_text, max_ends)
        ),
    )
    redacted = when(size(spans) > 0, masked).otherwise(col(text))
    return (
        scan(docs, false_discovery_rate, text, spans_col)
        .withColumn(text, redacted)
        .drop(spans_col)
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return each matched `secret` with its `end` offset, computed as a cumulative sum of gap and match lengths."""

    def parse_match(match: Column, end: Column) -> Column:
        return _match_struct(
            regexp_extract(match, pattern.regex, pattern.group), end, match
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(
            let(lengths, lambda lengths: prefix_scan(lengths, lambda a, b: a + b)),
            2,
            size(matches),
        )
        parsed_matches = zip_with(matches, ends, parse_match)
        valid_matches = F.filter(
            parsed_matches, lambda match: length(match["secret"]) >= pattern.min_length
        )
        return when(size(matches) > 0, valid_matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern.regex), 0), locate_matches)


def _extract_candidates(token: Column) -> Column:
    """Return the whole token if it matches an encoding, otherwise its distinct segments.

    Each candidate has a `secret` and an `end` offset relative to the token.
    """
    segments = array_distinct(
        concat(*(_find_matches(token, pattern) for pattern in _PIECE_PATTERNS))
    )
    whole_token = array(_match_struct(token, length(token)))
    return when(randomness.infer_encoding(token).isNull(), segments).otherwise(
        whole_token
    )


def _merge_overlaps(token: Column, segments: Column) -> Column:
    """Merge overlapping segments so that a key found by multiple splits is counted once."""

    def merge_spans(spans: Column, running_max_ends: Column) -> Column:
        starts = F.filter(
            spans["start"], lambda start, index: start >= get(running_max_ends, index)
        )
        ends = F.filter(
            F.slice(running_max_ends, 2, size(spans)),
            lambda end, index: coalesce(get(spans, index + 1)["start"], end) >= end,
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: _match_struct(
                substring(token, start + 1, end - start), end
            ),
        )

    spans = transform(
        segments,
        lambda segment: _named_struct(
            start=segment["end"] - length(segment["secret"]), end=segment["end"]
        ),
    )
    return let(
        sort_array(spans),
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: merge_spans(spans, max_ends),
        ),
    )


def _match_struct(secret: Column, end: Column, match: Column | None = None) -> Column:
    return _named_struct(
        secret=secret, end=end, match_length=length(secret if match is None else match)
    )


def _named_struct(**columns: Column) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))


def _stratum(token: Column, encoding: Column) -> Column:
    """Build a stratum key from the encoding and the token's length bucket (two buckets per doubling of length)."""
    return concat_ws(":", encoding, floor(2 * log2(length(token) + 0.5)))


def _significance_level(token: Column, encoding: Column) -> Column:
    log_p = let(randomness.run_randomness_tests(token, encoding), randomness.combine)
    return least(floor(-log_p * (_LEVELS_PER_DECADE / math.log(10))), lit(_LAST_LEVEL))


def _compute_rejection_thresholds(
    texts_df: DataFrame, false_discovery_rate: float
) -> Column:
    """Map each stratum to the minimum level at which candidates are rejected, omitting strata with no rejections.

    Tokens are deduplicated before testing. There are at most a few hundred strata to collect to the driver.
    """
    token = col("token")
    tokens_df = texts_df.select(
        explode(regexp_extract_all("text", lit(CANDIDATE_PATTERN.regex), 0)).alias(
            "token"
        )
    )
    tokens_df = tokens_df.filter(token.rlike(_KEY_LIKE_PATTERN)).select(
        explode(_extract_candidates(token)["secret"]).alias("token")
    )
    tokens_df = (
        tokens_df.filter(token.rlike(_KEY_LIKE_PATTERN))
        .distinct()
        .withColumn("encoding", randomness.infer_encoding(token))
    )
    stratum = _stratum(token, col("encoding"))
    level = _significance_level(token, col("encoding"))
    levels_df = tokens_df.select(stratum.alias("stratum"), level.alias("level"))
    histogram_df = levels_df.groupBy("stratum", "level").count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("level"))
    ) / F.sum("count").over(stratum_window)
    flagged_df = histogram_df.withColumn(
        "holds",
        F.pow(10.0, -col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction,
    )
    thresholds = (
        flagged_df.filter("holds").groupBy("stratum").agg(F.min("level")).collect()
    )
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<string, int>"
    )
