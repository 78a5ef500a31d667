"""Statistical randomness tests for tokens, implemented as column expressions.

A token's encoding is inferred as the smallest alphabet containing all of its symbols. Under the null hypothesis, the
symbols are independent and uniformly distributed over that alphabet. Names, paths, counters and placeholders violate
this assumption and get a small p-value.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    cbrt,
    coalesce,
    create_map,
    exp,
    from_json,
    get,
    least,
    lit,
    log,
    log1p,
    position,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from routeledger.llm.expressions import let, total

# Each encoding's alphabet as a tuple of character classes, ordered from smallest alphabet to largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase, "-_"),
}


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding containing all of the token's symbols, or null if none matches."""
    alphabets = {
        name: "".join(char_classes).replace("-", r"\-")
        for name, char_classes in ENCODINGS.items()
    }
    return coalesce(
        *(
            when(token.rlike(rf"\A[{symbols}]+\z"), name)
            for name, symbols in alphabets.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of four natural-log p-values: `classes` and `symbols` (chi-squared), `runs` and `serial`.

    Two tests use the symbols' character classes and two use their positions within those classes. In each pair, one
    tests frequencies and the other tests order, so the four tests are approximately independent.
    """
    alphabets = create_map(
        *(
            part
            for name, char_classes in ENCODINGS.items()
            for part in (lit(name), _describe_alphabet(char_classes))
        )
    )

    def run_tests(alphabet: Column, symbol_ids: Column) -> Column:
        class_probs = alphabet["shares"]
        alphabet_size = F.length(alphabet["symbols"])
        class_positions = transform(
            symbol_ids, lambda symbol_id: get(alphabet["places"], symbol_id)
        )

        def compute_log_p_values(class_ids: Column, class_chi2: Column) -> Column:
            within_class_chi2 = (
                _symbol_statistic(symbol_ids, alphabet_size) - class_chi2
            )
            return struct(
                _log_chi_squared_tail(class_chi2, F.size(class_probs) - 1).alias(
                    "classes"
                ),
                _log_chi_squared_tail(
                    within_class_chi2, alphabet_size - F.size(class_probs)
                ).alias("symbols"),
                _runs_test(class_ids, class_probs).alias("runs"),
                let(class_positions, _serial_correlation).alias("serial"),
            )

        return let(
            transform(
                symbol_ids, lambda symbol_id: get(alphabet["classes"], symbol_id)
            ),
            lambda class_ids: let(
                _class_statistic(class_ids, class_probs),
                lambda class_chi2: compute_log_p_values(class_ids, class_chi2),
            ),
        )

    def evaluate_token(alphabet: Column) -> Column:
        symbol_ids = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet["symbols"]) - 1
        )
        return let(symbol_ids, lambda symbol_ids: run_tests(alphabet, symbol_ids))

    return let(try_element_at(alphabets, encoding), evaluate_token)


def combine(tests: Column) -> Column:
    """Combine the four test results into a single log p-value using Fisher's method."""
    neg_log_p_sum = -(
        tests["symbols"] + tests["classes"] + tests["runs"] + tests["serial"]
    )
    return let(neg_log_p_sum, lambda t: log(1 + t + t * t / 2 + t * t * t / 6) - t)


def _describe_alphabet(char_classes: tuple[str, ...]) -> Column:
    """Build an alphabet struct with class probabilities and each symbol's class and standardized position within it."""
    sizes = [len(members) for members in char_classes]
    alphabet = {
        "symbols": "".join(char_classes),
        "shares": [size / sum(sizes) for size in sizes],
        "classes": [
            class_id for class_id, size in enumerate(sizes) for _ in range(size)
        ],
        "places": [
            (index - (size - 1) / 2) / math.sqrt((size * size - 1) / 12)
            for size in sizes
            for index in range(size)
        ],
    }
    schema = (
        "symbols string, shares array<double>, classes array<int>, places array<double>"
    )
    return from_json(lit(json.dumps(alphabet)), schema)


def _symbol_statistic(symbol_ids: Column, alphabet_size: Column) -> Column:
    sum_squared_counts = total(
        transform(
            array_distinct(symbol_ids),
            lambda symbol_id: F.pow(_count_occurrences(symbol_ids, symbol_id), 2),
        )
    )
    return sum_squared_counts * alphabet_size / F.size(symbol_ids) - F.size(symbol_ids)


def _class_statistic(class_ids: Column, class_probs: Column) -> Column:
    """Compute the chi-squared statistic of the character class frequencies.

    A short token has too few symbols to cover its alphabet, but enough to estimate the proportions of digits, uppercase
    and lowercase letters.
    """
    length = F.size(class_ids)
    terms = transform(
        class_probs,
        lambda prob, class_id: F.pow(
            _count_occurrences(class_ids, class_id) - prob * length, 2
        )
        / prob,
    )
    return total(terms) / length


def _runs_test(class_ids: Column, class_probs: Column) -> Column:
    """Return the two-tailed log p-value for the number of same-class runs, adjusted for class frequencies."""
    same_pair_prob, same_triple_prob = (
        total(transform(class_probs, lambda prob: F.pow(prob, power)))
        for power in (2, 3)
    )
    n_pairs = F.size(class_ids) - 1
    adjusted_matches = total(
        _map_adjacent_pairs(
            class_ids,
            lambda a, b: (a == b).cast("int")
            - get(class_probs, a)
            - get(class_probs, b),
        )
    )
    variance = n_pairs * (
        same_pair_prob - 2 * same_triple_prob + same_pair_prob * same_pair_prob
    )
    return _log_two_tailed_p_value(
        try_divide(adjusted_matches + n_pairs * same_pair_prob, sqrt(variance))
    )


def _serial_correlation(places: Column) -> Column:
    return _log_two_tailed_p_value(
        try_divide(
            total(_map_adjacent_pairs(places, lambda a, b: a * b)),
            sqrt(F.size(places) - 1),
        )
    )


def _count_occurrences(values: Column, value: Column) -> Column:
    return F.size(values) - F.size(array_remove(values, value))


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return zip_with(
        F.slice(values, 1, F.size(values) - 1),
        F.slice(values, 2, F.size(values) - 1),
        func,
    )


def _log_chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared log survival function.

    The cube root of a chi-squared statistic is approximately normal (Wilson and Hilferty, 1931).
    """
    variance = 2 / (9 * degrees_of_freedom)
    return _log_normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _log_two_tailed_p_value(z: Column) -> Column:
    return least(_log_normal_tail(F.abs(z)) + math.log(2), lit(0.0))


def _log_normal_tail(z: Column) -> Column:
    """Approximate the standard normal log survival function.

    The tail probability is accurate to 0.3% for any `z` (Börjesson and Sundberg, 1979).
    """

    def compute_log_tail(z: Column) -> Column:
        log_tail = -z * z / 2 - log(
            math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, log_tail).otherwise(log1p(-exp(log_tail)))

    return let(z, compute_log_tail)
