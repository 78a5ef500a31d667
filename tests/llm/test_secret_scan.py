"""Tests for secret scanning and redaction. All keys, tokens and passwords are synthetic."""

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from routeledger.llm import queries, randomness, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_texts,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "toKen",
    "=",
    " : ",
    '"',
    "AKIA",
    "EXAMPLE1",
    "0123456789abcdef",
]
TEXT_FRAGMENTS += ["short", "😀", "﻿", " ", "\n", "é", "a1b2c3d4e5f60718"]

NON_SECRET_TOKENS = [
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "getCustomerAccountBalance2ForTheQuarter",
    "org/articles/2024/how-to-bake-bread-in-3d-printers",
    "XXXXXXXXXXXXXXXXXXXXXXXX1",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "test_utf8_decoding_of_very_long_lines",
    "internationalizationandlocalization",
    "12345678901234567890123456",
]


def reference_spans(text, whole_matches=False):
    spans = (
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def random_keys(rng, count):
    alphabets = ["".join(classes) for classes in randomness.ENCODINGS.values()]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 70)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefghij",
        *random_texts,
        " é ".join(random_texts * 4),
        " 😀".join(random_keys(rng, 20)),
    ]


def test_scan_matches_reference_regexes_and_redact_masks_only_detected_spans(
    spark, texts
):
    docs = with_conflicting_columns(documents(spark, texts), "secrets", "token")
    rows = collect_sorted(secret_scan.scan(docs))
    redacted_rows = collect_sorted(secret_scan.redact(docs, mask="\x01"))
    assert max(len(row["secrets"]) for row in rows) > 600
    for text, row, redacted in zip(texts, rows, redacted_rows, strict=True):
        spans = [tuple(span.values()) for span in row["secrets"]]
        assert [span for span in spans if span[0] != "random"] == reference_spans(text)
        masked_offsets = {i for _, start, end in spans for i in range(start, end)}
        expected = text and "".join(
            "\x01" if i in masked_offsets else char for i, char in enumerate(text)
        )
        assert (redacted["text"] and re.split("\x01+", redacted["text"])) == (
            expected and re.split("\x01+", expected)
        )
        assert list(redacted) == docs.columns and redacted["secrets"] == "clutter"
    assert secret_scan.scan(docs.limit(0)).isEmpty()


def test_sample_data_digests_match_reference_without_python_udfs_or_shuffles(
    spark, sample_data, capsys
):
    result = queries.scan_secrets(spark, sample_data)
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    rows = collect_sorted(result)
    assert any(row["n_assign"] for row in rows)
    for row, text in zip(rows, read_texts(sample_data), strict=True):
        spans = reference_spans(text, whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["base_sha256"], row["spans"]) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PATTERNS}
        ) == Counter(span[0] for span in spans)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(spark, ['😀 Token = "' + "ab" * 16 + '" passwd=short'])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.scan_secrets(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:43,hex:11:43",
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert secret_scan.redact(docs).first().text == '😀 Token = "[SECRET]" passwd=short'


def test_detects_random_keys_and_ignores_non_secret_tokens(spark):
    keys = random_keys(Random(2), 1500)
    rows = collect_sorted(
        secret_scan.scan(
            documents(spark, [f"é {token} here" for token in NON_SECRET_TOKENS + keys])
        )
    )
    assert [
        row["text"] for row in rows[: len(NON_SECRET_TOKENS)] if row["secrets"]
    ] == []
    detected = [
        [(span["start"], span["end"]) for span in row["secrets"]]
        for row in rows[len(NON_SECRET_TOKENS) :]
    ]
    assert sum(
        spans == [(2, 2 + len(key))] for spans, key in zip(detected, keys, strict=True)
    ) >= 0.98 * len(keys)


def test_keys_inside_tokens_of_unknown_encoding_are_reported_once_and_redacted(spark):
    # Synthetic keys: one alphanumeric, and two that would be too short to test if split on their own punctuation.
    rng = Random(5)
    alphabet = "".join(randomness.ENCODINGS["base62"])
    base62_key, base64url_key, base64_key = (
        template.format(*("".join(rng.choices(alphabet, k=11)) for _ in range(3)))
        for template in ("{}{}{}", "{}_{}-{}", "{}+{}/{}")
    )
    cases = {
        f"é /v1/api-keys/{base62_key} é": [base62_key],
        f"/v1/api-keys/{base64url_key}/rotate": [base64url_key],
        f"backup_key-{base64_key}-old": [base64_key],
        f"/a-b/{base62_key}/c-d/e-f/{base64url_key}": [base62_key, base64url_key],
    }
    docs = documents(
        spark, [*cases, *(f"/v1/api-keys/{token}" for token in NON_SECRET_TOKENS)]
    )
    rows = collect_sorted(secret_scan.scan(docs))
    redacted_rows = collect_sorted(secret_scan.redact(docs))
    assert [len(row["secrets"]) for row in rows] == [1, 1, 1, 2] + [0] * len(
        NON_SECRET_TOKENS
    )
    for (text, keys), row, redacted in zip(
        cases.items(), rows, redacted_rows, strict=False
    ):
        for key, span in zip(keys, row["secrets"], strict=True):
            assert (
                key in text[span["start"] : span["end"]] and key not in redacted["text"]
            )
    assert redacted_rows[1]["text"] == "/v1/api-keys/[SECRET]/rotate"


def battery_of(spark, tokens):
    test_results = randomness.run_randomness_tests(col("text"), col("encoding"))
    df = documents(spark, tokens).withColumn(
        "encoding", randomness.infer_encoding(col("text"))
    )
    return collect_sorted(
        df.withColumn("tests", test_results).withColumn(
            "log_p", randomness.combine(col("tests"))
        )
    )


def test_randomness_p_values_match_formulas_and_are_roughly_uniform_on_random_keys(
    spark,
):
    def normal_sf(z):
        return math.erfc(z / math.sqrt(2)) / 2

    def pearson_statistic(counts, probs):
        return sum(
            (count - sum(counts) * p) ** 2 / (sum(counts) * p)
            for count, p in zip(counts, probs, strict=True)
        )

    def chi2_sf(statistic, dof):
        return normal_sf(
            (math.cbrt(statistic / dof) - 1 + 2 / 9 / dof) / math.sqrt(2 / 9 / dof)
        )

    rows = battery_of(spark, random_keys(Random(3), 2000))
    for row in rows:
        token, classes = row["text"], randomness.ENCODINGS[row["encoding"]]
        alphabet, n_pairs = "".join(classes), len(token) - 1
        class_probs = [len(members) / len(alphabet) for members in classes]
        class_ids = [
            next(i for i, members in enumerate(classes) if symbol in members)
            for symbol in token
        ]
        sum_p2, sum_p3 = (sum(p**power for p in class_probs) for power in (2, 3))
        runs_stat = sum(
            (a == b) - class_probs[a] - class_probs[b] + sum_p2
            for a, b in pairwise(class_ids)
        )
        sizes = [len(classes[class_id]) for class_id in class_ids]
        ranks = [
            classes[class_id].index(symbol)
            for class_id, symbol in zip(class_ids, token, strict=True)
        ]
        z_scores = [
            (rank - (size - 1) / 2) / math.sqrt((size**2 - 1) / 12)
            for rank, size in zip(ranks, sizes, strict=True)
        ]
        class_chi2 = pearson_statistic(
            [class_ids.count(i) for i in range(len(classes))], class_probs
        )
        symbol_chi2 = pearson_statistic(
            [token.count(symbol) for symbol in alphabet],
            [1 / len(alphabet)] * len(alphabet),
        )
        expected = {
            "classes": chi2_sf(class_chi2, len(classes) - 1),
            "symbols": chi2_sf(symbol_chi2 - class_chi2, len(alphabet) - len(classes)),
            "runs": 2
            * normal_sf(
                abs(runs_stat) / math.sqrt(n_pairs * (sum_p2 - 2 * sum_p3 + sum_p2**2))
            ),
            "serial": 2
            * normal_sf(
                abs(sum(a * b for a, b in pairwise(z_scores))) / math.sqrt(n_pairs)
            ),
        }
        assert {
            name: math.exp(log_p) for name, log_p in row["tests"].items()
        } == pytest.approx(expected, rel=0.005)
    for alpha in (0.05, 0.5):
        assert sum(row["log_p"] < math.log(alpha) for row in rows) / len(
            rows
        ) == pytest.approx(alpha, rel=0.3)


def test_rejections_follow_benjamini_hochberg_per_length_bucket(spark):
    rng, fdr = Random(4), 0.1
    uniform = [
        "".join(rng.choices("0123456789ABCDEF", k=length))
        for length in (24, 100)
        for _ in range(150)
    ]
    biased = [
        "".join(rng.choices("0123456789ABCDEF" + "AB" * 8, k=24)) for _ in range(300)
    ]
    tokens = [token for token in uniform + biased if not token.isalpha()]
    test_results = battery_of(spark, tokens)
    rows = collect_sorted(
        secret_scan.scan(documents(spark, tokens + tokens[-1:] * 500), fdr)
    )
    cutoff_bounds = {}
    for length in (24, 100):
        p_values = sorted(
            math.exp(row["log_p"]) for row in test_results if len(row["text"]) == length
        )
        cutoff_bounds[length] = [
            max(
                (
                    p
                    for rank, p in enumerate(p_values, 1)
                    if p * rounding <= fdr * rank / len(p_values)
                ),
                default=0,
            )
            for rounding in (10 ** (1 / 32), 1)
        ]
    assert cutoff_bounds[24][0] > 10 * cutoff_bounds[100][1]
    for result, row in zip(test_results, rows, strict=False):
        lower_bound, upper_bound = cutoff_bounds[len(row["text"])]
        assert (
            math.exp(result["log_p"]) > lower_bound
            if row["secrets"]
            else math.exp(result["log_p"]) <= upper_bound
        )
