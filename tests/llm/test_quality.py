"""Tests for quality resampling. Low-quality texts are generated by corrupting synthetic prose."""

from collections import Counter
from math import inf
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from routeledger.llm import quality
from routeledger.llm.queries import read_table
from tests.brute_force import assert_expected_frequency
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, sample_data):
    docs, labels = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    sample = quality.resample(docs, labels.filter("doc_id % 3 != 0"))
    confusion_matrix = Counter(
        (row.quality, row.keep)
        for row in sample.decisions.join(
            labels.filter("doc_id % 3 = 0"), "doc_id"
        ).collect()
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.85 * (confusion_matrix[0, True] + confusion_matrix[0, False])
        > 0
    )
    assert sorted(sample.kept(docs).select("doc_id").collect()) == sorted(
        sample.decisions.filter("keep").select("doc_id").collect()
    )


def test_resample_weights_by_likelihood_ratio_and_keeps_gumbel_top_k(spark):
    rng, buckets = Random(1), 32
    texts = [
        generate_text(rng, 40).replace(" ", " ## " if doc_id % 4 == 0 else " ")
        for doc_id in range(200)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 4) for doc_id in range(100)], LABEL_SCHEMA
    )
    rows = collect_sorted(
        quality.resample(
            documents(spark, texts), labels, size=60, buckets=buckets
        ).decisions
    )

    counts = np.array(
        [
            np.bincount(
                quality.hashed_ngrams(pa.array([text]), buckets)[0], minlength=buckets
            )
            for text in texts
        ]
    )
    target_counts = counts[[doc_id for doc_id in range(100) if doc_id % 4]].sum(0)
    raw_probs = (counts.sum(0) + 1) / (counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    assert [row["log_weight"] for row in rows] == pytest.approx(
        counts @ np.log(target_probs / raw_probs)
    )
    assert [
        row["keep"] for row in sorted(rows, key=lambda row: -row["gumbel_key"])
    ] == [True] * 60 + [False] * 140
    rerun = quality.resample(
        documents(spark, texts[::-1], range(199, -1, -1)).coalesce(1),
        labels,
        60,
        buckets=buckets,
    )
    assert collect_sorted(rerun.decisions) == rows


def test_gumbel_sampling_is_proportional_to_weights(spark):
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(4000) if doc_id % 2 or doc_id % 6 == 0],
        LABEL_SCHEMA,
    )
    rows = collect_sorted(
        quality.resample(
            documents(spark, ["light", "heavy"] * 2000), labels, buckets=64
        ).decisions
    )
    odds = np.exp(rows[1]["log_weight"] - rows[0]["log_weight"])
    assert odds == pytest.approx(3, rel=0.05) and all(row["keep"] for row in rows)
    pairs = zip(rows[::2], rows[1::2], strict=True)
    assert_expected_frequency(
        (heavy["gumbel_key"] > light["gumbel_key"], odds / (1 + odds))
        for light, heavy in pairs
    )


def test_hashed_ngrams_cover_words_punctuation_and_bigrams_and_normalize_repeats():
    features, doc_indices = quality.hashed_ngrams(
        pa.array(["so, so!!", "", "a. a. a. a. a.", "b b b b b b b b"]), 2**40
    )
    assert (
        np.bincount(doc_indices).tolist() == [7, 0, 19, 15]
        and len(set(features[doc_indices == 0])) == 6
    )
    assert Counter(features[doc_indices == 2]).most_common(2) == Counter(
        features[doc_indices == 3]
    ).most_common(2)


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (3, None), (4, 1), (4, 1), (99, 0)], [(4, 0)]]
)
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, labels):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [0, 1, 2, 3, 4, 4, None, *range(7, 11)]),
        "log_weight",
        "is_good",
    )
    sample = quality.resample(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    decisions = [
        (row["log_weight"] == -inf, row["keep"])
        for row in collect_sorted(sample.decisions)
    ]
    assert decisions == [(True, False)] * 3 + [(False, True)] * 8
    assert Counter(sample.kept(docs).collect()) == Counter(
        row for row in docs.collect() if (row.text or "").strip()
    )
