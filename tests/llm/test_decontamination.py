"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routeledger.llm import bm25, decontamination, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@given(st.integers(0, 10**6), st.integers(1, 24))
def test_block_max_wand_matches_exhaustive_scoring(seed, threshold):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 8, (12, 150)) * (
        rng.random((12, 150)) < rng.random((12, 1)) ** 3
    )
    weights[0, 0] = 1
    terms, entries = np.nonzero(weights)
    index = bm25.InvertedIndex(terms * 7, entries, weights[terms, entries] / 10)
    query_mask = rng.random((6, 12)) < 0.6
    query_ids, query_terms = np.nonzero(query_mask)
    positions, posting_lists = index.look_up(query_terms * 7)
    actual = {
        hit[:2]: hit[2]
        for hit in index.search_all(
            np.tile(query_ids[positions], 2), np.tile(posting_lists, 2), threshold / 10
        )
    }
    scores = query_mask @ weights
    assert actual == pytest.approx(
        {
            cell: scores[cell] / 10
            for cell in zip(*np.nonzero(scores >= threshold), strict=True)
        }
    )


def test_impacts_are_bm25_weights_normalised_by_self_score(spark):
    entries = [Counter(text) for text in ("aab", "bcdd", "b")]
    rows = [
        (entry_id, term, count)
        for entry_id, entry in enumerate(entries)
        for term, count in entry.items()
    ]

    def bm25_weight(entry, term):
        doc_freq = sum(term in other for other in entries)
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * entry[term]
            * 2.2
            / (entry[term] + 1.2 * (0.25 + 0.75 * entry.total() / (8 / 3)))
        )

    for entry_id, term, _, impact in bm25.impacts(
        spark.createDataFrame(rows, ["entry", "term", "frequency"])
    ).collect():
        entry = entries[entry_id]
        assert impact == pytest.approx(
            bm25_weight(entry, term) / sum(bm25_weight(entry, other) for other in entry)
        )


def test_flags_exactly_the_documents_containing_benchmark_passages(spark, sample_data):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        item["item_id"]: normalise(item["text"])
        for item in pq.read_table(f"{sample_data}/benchmark.parquet").to_pylist()
    }
    rows = collect_sorted(queries.find_benchmark_leaks(spark, sample_data))
    expected = [
        sorted(item_id for item_id, item in items.items() if item in text)
        for text in map(normalise, read_texts(sample_data))
    ]
    assert (
        any(expected)
        and [[leak["item_id"] for leak in row["leaks"]] for row in rows] == expected
    )
    assert [row["contaminated"] for row in rows] == list(map(bool, expected))


def test_finds_leaks_regardless_of_offset_and_shard_count(spark):
    rng = Random(1)
    items = [
        (
            item_id,
            generate_text(rng, rng.choice([12, 40, 200])),
            generate_text(rng, rng.choice([1, 5, 30])),
        )
        for item_id in range(70)
    ]
    contaminated = [
        f"{generate_text(rng, 3 * n)} {question} {answer} {generate_text(rng, n)}"
        for n, question, answer in items
    ]
    docs = documents(
        spark, contaminated + [generate_text(rng, 2000) for _ in range(30)]
    )
    items_df = spark.createDataFrame(items + items[:5], ITEM_SCHEMA)
    rows = collect_sorted(decontamination.find_leaks(docs, items_df))
    actual = [[tuple(leak.values()) for leak in row["leaks"]] for row in rows]
    assert actual == [[(n, 1, 1, 1)] for n in range(70)] + [[]] * 30
    assert (
        collect_sorted(decontamination.find_leaks(docs, items_df, shard_bytes=15_000))
        == rows
    )


def test_question_and_answer_are_verified_separately(spark):
    question = "Which river flows through the old town of Velmor before it reaches the northern sea in spring?"
    answer = "It is the Oskel which rises in the hills behind the salt mines"
    shuffled = " ".join(Random(2).sample(question.split(), 17))
    texts = [
        f"Quiz! “{question.upper().replace(' ', '  —\n')}” Nobody knew.",
        f"We learned that {answer}.",
        f"{question.replace('Velmor', 'Tarn')} {generate_text(Random(3), 500)} {answer}",
        shuffled,
        "Which river flows through the old town",
        "Two plus two? Four.",
        "Two plus two is hard.",
    ]
    items = spark.createDataFrame(
        [
            (1, question, answer),
            (None, "two plus two", "four"),
            (3, None, None),
            (4, "", "!"),
        ],
        ITEM_SCHEMA,
    )
    rows = collect_sorted(decontamination.find_leaks(documents(spark, texts), items))
    actual = [
        [
            (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
            for leak in row["leaks"]
        ]
        for row in rows
    ]
    assert actual == [
        [(1, 1, 0)],
        [(1, 0, 1)],
        [(1, 16 / 17, 1)],
        [],
        [],
        [(None, 1, 1)],
        [],
    ]


def test_long_verbatim_span_is_a_leak_regardless_of_overlap_ratio(spark):
    short, long, answer = (
        [f"{prefix}{n}" for n in range(count)]
        for prefix, count in (("s", 55), ("l", 200), ("a", 40))
    )
    items = spark.createDataFrame(
        [(1, " ".join(short), None), (2, " ".join(long), " ".join(answer))], ITEM_SCHEMA
    )
    all_ngrams = [(long + answer)[start : start + 13] for start in range(228)]
    spans = [
        short[10:35],
        long[50:145],
        short[:13],
        long[:12],
        long[:12] + long[20:32],
        *all_ngrams,
    ]
    texts = [
        f"{generate_text(Random(n), n)} {' '.join(span)} {generate_text(Random(n), 20)}"
        for n, span in enumerate(spans)
    ]
    rows = collect_sorted(decontamination.find_leaks(documents(spark, texts), items))
    actual = [[leak["item_id"] for leak in row["leaks"]] for row in rows]
    assert sum(map(len, actual)) == 231
    assert actual == [[1], [2], [1], [], []] + [[2]] * 228
    assert tuple(rows[2]["leaks"][0].values()) == (
        1,
        pytest.approx(12 / 54),
        13 / 55,
        None,
    )
    assert [
        row["doc_id"]
        for row in collect_sorted(
            decontamination.drop_contaminated(documents(spark, texts), items)
        )
    ] == [3, 4]


def test_splits_item_text_into_question_and_answer(spark):
    texts = ["One. Why so?\nBecause. ", "Why? Answer: a. b.", "Just this.", None]
    rows = collect_sorted(decontamination.split_items(documents(spark, texts)))
    expected = [
        ("One. Why so?", "Because. "),
        ("Why? ", " a. b."),
        ("Just this.", ""),
        ("", ""),
    ]
    assert [(row["question"], row["answer"]) for row in rows] == expected


def test_preserves_uncontaminated_edge_case_rows(spark):
    item = generate_text(Random(4), 30)
    items = spark.createDataFrame([(1, item, None)], ITEM_SCHEMA)
    texts = [*EDGE_CASE_TEXTS, item, EDGE_CASE_TEXTS[-1] + item]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1, *range(10)]), "leaks", "key"
    )
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert Counter(clean_docs.collect()) == Counter(
        row for row in docs.collect() if item not in (row.text or "")
    )
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(texts)
    assert decontamination.drop_contaminated(docs.limit(0), items).isEmpty()
