"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance between 64-bit fingerprints.

Grouping reads the texts once and never shuffles them. Exact duplicates share a fingerprint, which is searched only
once regardless of the number of copies.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from routeledger.llm.batches import with_computed_fields
from routeledger.llm.expressions import sanitize_text, temp_column_name
from routeledger.llm.hamming import find_hamming_links
from routeledger.llm.words import raw_bytes, shingles, split_words
from routeledger.operators.graphs.linking import find_connected_components
from routeledger.operators.rows import join_aggregate
from routeledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add `simhash`, the bitwise majority vote of the shingles' XXH64 hashes. Tied bits are 0.

    Texts are ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined with spaces. Every
    occurrence of a shingle counts. A text with fewer than `shingle_words` words forms a single shingle, and a text with
    no words has fingerprint 0.
    """

    def process_batch(texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts))
        shingle_spans = shingles(words.bounds, shingle_words)
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        word_bytes, word_offsets = raw_bytes(
            pc.binary_join_element_wise(words.values, empty, space)
        )
        byte_slices = map(
            slice,
            memoryview(word_offsets[shingle_spans.starts]),
            memoryview(word_offsets[shingle_spans.starts + shingle_spans.sizes] - 1),
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            map(word_bytes.__getitem__, byte_slices),
            repeat(HASH_SEED),
        )
        hash_bytes = (
            np.fromiter(hashes, "<u8", len(shingle_spans.starts))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        byte_histograms = (
            np.bincount(shingle_spans.owners * 256 + byte, minlength=len(texts) * 256)
            for byte in hash_bytes.T
        )
        bit_counts = np.hstack(
            [
                histogram.reshape(-1, 256) @ _BITS_OF_BYTE
                for histogram in byte_histograms
            ]
        )
        majority_bits = (
            2 * bit_counts
            > np.bincount(shingle_spans.owners, minlength=len(texts))[:, None]
        )
        return {
            "simhash": np.packbits(majority_bits, axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        }

    return with_computed_fields(
        docs, sanitize_text(text), "simhash bigint", process_batch
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    text: str = "text",
) -> DataFrame:
    """Return only `doc_id`, `simhash` and `component_id` (the minimum id in the connected component) for each row.

    Two fingerprints are connected if their Hamming distance is at most `max_bits`. Rows with null ids are grouped like
    any others. If all ids in a component are null, its `component_id` is null.
    """
    fingerprints_df = materialize(
        fingerprint(docs.select("doc_id", text), shingle_words, text).select(
            "doc_id", "simhash"
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    )
    components_df = _assign_component_ids(distinct_df, max_bits).withColumnRenamed(
        "first", "component_id"
    )
    return join_aggregate(fingerprints_df, components_df, "simhash").select(
        "doc_id", "simhash", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest `doc_id`, nulls last.

    Ties on id are broken by the text's hash. If both id and text are equal, an arbitrary row is kept.
    """
    sort_key_col = temp_column_name()
    is_null_id = col("doc_id").isNull()
    sort_key = struct(is_null_id, coalesce("doc_id", lit(0)), xxhash64(text))
    # Cast to the type the key has after materialization, so the final deduplication and join can share one shuffle of
    # the texts.
    docs = docs.withColumn(
        sort_key_col,
        sort_key.cast("struct<has_no_id: boolean, id: bigint, text_hash: bigint>"),
    )
    fingerprints_df = fingerprint(docs.select(sort_key_col, text), shingle_words, text)
    distinct_df = materialize(
        fingerprints_df.groupBy("simhash").agg(F.min(sort_key_col).alias("first"))
    )
    retained_keys_df = (
        _assign_component_ids(distinct_df, max_bits)
        .select(col("first").alias(sort_key_col))
        .distinct()
    )
    return (
        docs.dropDuplicates([sort_key_col])
        .join(retained_keys_df, sort_key_col, "left_semi")
        .drop(sort_key_col)
    )


def _assign_component_ids(distinct_df: DataFrame, max_bits: int) -> DataFrame:
    """For each distinct `simhash`, replace `first` with the minimum value in its connected component."""
    edges_df = find_hamming_links(
        distinct_df.select(col("simhash").alias("value")), max_bits
    )
    components_df = materialize(
        distinct_df.join(
            find_connected_components(edges_df).withColumnRenamed("node", "simhash"),
            "simhash",
        )
    )
    component_min_df = join_aggregate(
        components_df,
        components_df.groupBy("group").agg(F.min("first").alias("lowest")),
        "group",
    )
    joined_df = distinct_df.join(
        component_min_df.select("simhash", "lowest"), "simhash", "left"
    )
    return joined_df.select("simhash", coalesce("lowest", "first").alias("first"))
