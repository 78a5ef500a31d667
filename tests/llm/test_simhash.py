from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from routeledger.llm import hamming, queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_texts,
    reference_shingles,
    with_conflicting_columns,
)


def plain_simhash(text):
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle, 42)
            for shingle in reference_shingles(text, 4)
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [min(components[node]) for node in nodes]


def reference_groups(fingerprints):
    edges = (
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return reference_components(range(len(fingerprints)), edges)


def test_sample_data_groups_match_brute_force(spark, sample_data):
    rows = collect_sorted(queries.group_near_duplicates(spark, sample_data))
    fingerprints = list(map(plain_simhash, read_texts(sample_data)))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == reference_groups(fingerprints)
    assert len({row["component_id"] for row in rows}) < len(set(fingerprints))


@given(st.integers(0, 6), st.integers(3, 9), st.data())
def test_segment_hamming_balls_cover_all_pairs_within_max_bits(
    max_bits, segments, data
):
    diff_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=max_bits))
    )
    assert any(
        diff_bits & mask in ball
        for mask, ball in hamming.segment_balls(max_bits, segments)
    )


@pytest.mark.parametrize(
    ("max_bits", "segments", "block_values"), [(4, 3, 100), (4, 2, 1024), (1, 4, 7)]
)
def test_hamming_links_preserve_components_for_chains_and_skewed_buckets(
    spark, max_bits, segments, block_values
):
    rng, values = Random(1), {0, 2**64 - 1, 2**63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([max_bits] * 4 + [max_bits + 1])
                )
            )
            values.add(value)
    dense_cluster = {value ^ rng.getrandbits(10) << 40 for _ in range(500)}
    values = sorted(values | dense_cluster)
    df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "value bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in hamming.find_hamming_links(
            df, max_bits, segments, block_values
        ).collect()
    ]
    reference_edges = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= max_bits
    ]
    assert reference_components(values, edges) == reference_components(
        values, reference_edges
    )
    assert max_bits == 1 or len(edges) < len(reference_edges) / 3


def test_edge_case_groups_match_brute_force(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "simhash", "component_id", "first", "group"
    )
    rows = collect_sorted(simhash.near_duplicate_groups(docs))
    fingerprints = list(map(plain_simhash, EDGE_CASE_TEXTS))
    assert [row["simhash"] % 2**64 for row in rows] == fingerprints and fingerprints[
        :3
    ] == [0, 0, 0]
    assert [row["component_id"] for row in rows] == reference_groups(fingerprints)
    assert simhash.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = Random(2)
    text_a, text_b, text_c, text_d = (generate_text(rng, 3000) for _ in range(4))
    rows = [
        (None, text_a),
        (7, f"{text_a} more"),
        (9, text_a),
        (3, text_b),
        (3, text_b),
        (3, text_c),
        (None, text_d),
        (5, None),
    ]
    rows += [(doc_id, text_b) for doc_id in range(10, 300)] + [(6, " ")]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "simhash",
        "first",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, text_b),
        (3, text_c),
        (5, None),
        (7, f"{text_a} more"),
        (None, text_d),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
