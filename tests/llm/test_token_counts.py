import json
import unicodedata
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routeledger.llm import queries, token_counts
from routeledger.llm.lattice import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_texts,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"abes !1'\n\tİΣé😀中\x00\x1c\x85՘",
    "re",
    "'ll",
    "'ve",
    "ing",
    "  ",
    "é",
    "<|endoftext|>",
    "<|",
    "</w>",
]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@cache
def library(file=token_counts.WORD_BPE):
    return Tokenizer.from_buffer(read_tokenizer(file))


@cache
def counter(file):
    return token_counts.PrefixCounter(json.loads(read_tokenizer(file)))


def count_tokens(text, file=token_counts.WORD_BPE):
    return len(library(file).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("file", [token_counts.WORD_BPE, "byte_bpe_50k.json"])
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=40))
def test_prefix_counts_match_encoding_each_prefix(file, texts):
    normalized_texts = list(map(counter(file).compose, texts))
    for text, normalized, counts in zip(
        texts, normalized_texts, counter(file).tables(normalized_texts), strict=True
    ):
        assert counts.tolist() == [
            count_tokens(normalized[:length], file)
            for length in range(len(normalized) + 1)
        ]
        assert counts[-1] == count_tokens(text, file)


def test_sample_data_counts_match_reference_tokenizer(spark, sample_data):
    rows = collect_sorted(queries.count_tokens(spark, sample_data))
    texts = read_texts(sample_data)
    assert any(row["over_limit"] for row in rows)
    for row, text in zip(rows, texts, strict=True):
        count = count_tokens(text)
        fit_chars = row["fit_chars"]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            count,
            count > 2048,
        )
        assert (
            count_tokens(text[:fit_chars]) <= 2048 < count_tokens(text[: fit_chars + 1])
            if count > 2048
            else fit_chars == len(text)
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, *range(8)]),
        "n_tokens",
        "n_bytes",
    )
    rows = collect_sorted(token_counts.count_tokens(docs))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        expected = (
            count_tokens(row["text"]),
            len((row["text"] or "").encode()),
            [],
            "clutter",
        )
        assert (
            row["n_tokens"],
            row["n_bytes"],
            row["fit_chars"],
            row["odd.name"],
        ) == expected
    assert token_counts.count_tokens(docs.limit(0)).isEmpty()


def test_truncate_finds_longest_prefix_with_non_monotonic_counts(spark):
    texts = [None, "internationally acknowledged", "été  chaud", "😀😀😀😀"]
    docs = documents(spark, texts)
    prefix_counts = [
        row["prefix_tokens"] for row in collect_sorted(token_counts.prefix_counts(docs))
    ]
    assert prefix_counts[0] == [0] and prefix_counts[1] != sorted(prefix_counts[1])
    for row in collect_sorted(token_counts.truncate(docs, 1)):
        normalized = unicodedata.normalize("NFC", row["text"] or "")
        expected = max(
            (
                normalized[:end]
                for end in range(len(normalized) + 1)
                if count_tokens(normalized[:end]) <= 1
            ),
            key=len,
        )
        assert (row["truncated"], row["n_tokens"]) == (expected, count_tokens(expected))


def test_rejects_negative_budget_and_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="negative"):
        token_counts.count_tokens(documents(spark, []), budgets=[-1])
    spec = json.loads(read_tokenizer(token_counts.WORD_BPE)) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.PrefixCounter(spec)
