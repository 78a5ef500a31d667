import zlib
from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from routeledger.llm import language_model, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    reference_words,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

END = b""


class ReferenceModel:
    """Recursive reference implementation of the smoothed n-gram model."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def ngrams(self, text):
        tokens = (END, *reference_words(text), END)
        return [
            tokens[max(i + 1 - self.order, 0) : i + 1] for i in range(1, len(tokens))
        ]

    def probability(self, ngram):
        prior_weight, backoff_weight, pseudocount = language_model.SMOOTHING
        if len(ngram) == 1:
            return (self.counts[ngram] + pseudocount) / (
                self.total + pseudocount * (self.distinct + 1)
            )
        backoff_prob = self.probability(ngram[1:])
        smoothed_prob = (self.counts[ngram] + prior_weight * backoff_prob) / (
            self.counts[ngram[:-1]] + prior_weight
        )
        return (1 - backoff_weight) * smoothed_prob + backoff_weight * backoff_prob

    def row(self, text):
        ngrams = self.ngrams(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": self.total,
            "base_score": sum(log10(self.probability(ngram[-1:])) for ngram in ngrams),
            "score": sum(log10(self.probability(ngram)) for ngram in ngrams),
        }


def assert_scores(rows, texts, held_out, order):
    model = ReferenceModel(
        [
            text
            for text, is_held_out in zip(texts, held_out, strict=True)
            if not is_held_out
        ],
        order,
    )
    assert [row["held_out"] for row in rows] == held_out
    for row, expected in zip(rows, map(model.row, texts), strict=True):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_docs(
    spark, sample_data
):
    rows = collect_sorted(queries.score_by_language_model(spark, sample_data))
    texts = read_texts(sample_data)
    assert_scores(
        rows,
        texts,
        [zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in rows],
        language_model.ORDER,
    )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**6), (2, 300), (3, 2000), (5, 10**6)]
)
def test_scores_match_reference_across_orders_and_block_sizes(
    spark, order, block_bytes
):
    rng = Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.choice([0, 1, 2, 30, 300])) for _ in range(40)),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(60)]
    docs = with_conflicting_columns(
        documents(spark, texts), "held_out", "block", "score"
    )
    scored_df = language_model.score_texts(
        docs, col("doc_id") % 4 == 1, order, block_bytes=block_bytes
    )
    assert_scores(
        collect_sorted(scored_df),
        texts,
        [doc_id % 4 == 1 for doc_id in range(len(texts))],
        order,
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a b", "", "a"], 3)
    for history in [
        (),
        (END,),
        (END, b"a"),
        (b"b", b"a"),
        (b"c", b"c"),
        (b"a", b"unseen"),
    ]:
        probs = [
            model.probability((*history, word))
            for word in (b"a", b"b", b"c", END, b"unseen")
        ]
        assert sum(probs) == pytest.approx(1)


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    docs = documents(spark, ["a b", "a b", "a c"], [1, 1, None])
    assert_scores(
        collect_sorted(language_model.score_texts(docs, col("doc_id") > 5)),
        ["a b", "a b", "a c"],
        [False, False, True],
        2,
    )
    rows = language_model.score_texts(docs, lit(True)).collect()
    assert [row[2:] for row in rows] == [(3, 0, 0, 0, 0, 1)] * 3
    assert language_model.score_texts(docs.limit(0), lit(False)).isEmpty()
