from random import Random

import pytest
from pyspark.sql.functions import col

from routeledger.llm import fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    reference_shingles,
    with_conflicting_columns,
)


def compare(spark, pairs, **options):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, one string, other string",
    )
    df = fingerprints.fingerprint(df, {"one": "a", "other": "b"}, **options)
    metrics = {
        "containment": fingerprints.containment("a", "b"),
        "resemblance": fingerprints.resemblance("a", "b"),
    }
    return collect_sorted(
        df.withColumns(metrics | {"merged": fingerprints.merge("a", "b")})
    )


def test_metrics_are_exact_without_hash_sampling(spark):
    rng = Random(1)
    parts = [generate_text(rng, rng.randint(1, 30)) for _ in range(40)]
    pairs = [
        tuple(" ".join(parts[start : start + 4]) for start in (n, n + n % 5))
        for n in range(30)
    ]
    for row in compare(spark, pairs, fraction=1):
        shingles_a, shingles_b = (
            set(reference_shingles(row[column], 5)) for column in ("one", "other")
        )
        assert row["containment"] == len(shingles_a & shingles_b) / len(shingles_a)
        assert row["resemblance"] == len(shingles_a & shingles_b) / len(
            shingles_a | shingles_b
        )
        assert row["merged"]["sketch"] == sorted(
            {*row["a"]["sketch"], *row["b"]["sketch"]}
        )


def test_sketch_keeps_exactly_the_hashes_below_threshold(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(Random(2), 8000)]),
        "fingerprint",
    )
    for full, sampled in zip(
        *(
            collect_sorted(fingerprints.fingerprint(docs, fraction=f))
            for f in (1, 1 / 8)
        ),
        strict=True,
    ):
        hashes = full["fingerprint"]["sketch"]
        assert hashes == sorted(hashes) and len(hashes) == len(
            set(reference_shingles(full["text"], 5))
        )
        assert sampled["fingerprint"]["sketch"] == [
            value for value in hashes if value < 2**60
        ]
    assert len(sampled["fingerprint"]["sketch"]) == pytest.approx(1000, abs=120)
    assert fingerprints.fingerprint(docs.limit(0)).isEmpty()


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rng = Random(3)
    shared = generate_text(rng, 1200)
    unique = generate_text(rng, 400)
    long_text = generate_text(rng, 150_000)
    full_match, partial_match = compare(
        spark,
        [
            (shared, f"{long_text} {shared}"),
            (f"{shared} {unique}", f"{shared.upper()} {long_text} {shared}"),
        ],
    )
    assert full_match["containment"] == 1 and full_match["resemblance"] < 0.02
    assert partial_match["containment"] == pytest.approx(0.75, abs=0.1)


def test_texts_with_empty_sketches_match_only_if_equal(spark):
    rows = compare(
        spark,
        [(None, ""), ("a b", "a b"), ("a b", "c d"), (None, "c d")],
        fraction=1e-9,
    )
    assert [(row["containment"], row["resemblance"]) for row in rows] == [
        (1, 1),
        (1, 1),
        (None, 0),
        (None, 0),
    ]


def test_short_substring_never_has_zero_containment(spark):
    rng = Random(5)
    parts = [generate_text(rng, 12) for _ in range(100)]
    rows = compare(
        spark, [(part, f"{generate_text(rng, 50)} {part}") for part in parts]
    )
    assert sum(row["containment"] == 0 for row in rows) == 0
    assert {(bool(row["a"]["sketch"]), row["containment"]) for row in rows} == {
        (True, 1),
        (False, None),
    }


def test_merges_document_sketches_into_corpus_sketch(spark):
    rng = Random(4)
    first, second, unseen = (generate_text(rng, 104) for _ in range(3))
    corpus = fingerprints.merge_sketches_by_group(
        fingerprints.fingerprint(documents(spark, [first, second] * 50), fraction=1)
    )
    docs = fingerprints.fingerprint(
        documents(spark, [f"{first} {second}", unseen, None]), fraction=1
    )
    assert corpus.count() == 200
    rows = collect_sorted(fingerprints.containment_in_corpus(docs, corpus))
    assert [row["containment"] for row in rows] == [200 / 204, 0, None]
    assert (
        docs.filter(col("doc_id") == 2)
        .select(fingerprints.format_fingerprint("fingerprint"))
        .first()[0]
        == "ef46db3751d8e999:"
    )
