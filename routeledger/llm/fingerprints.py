"""Document fingerprints based on FracMinHash sketches (Broder, 1997; Irber et al., 2022).

A sketch contains every shingle hash below a fixed fraction of the hash range. Its size scales with the text, and
shingles are sampled consistently across texts. As a result, the sketch of a union is the union of the sketches, and
the containment of a short text in a very long one can be estimated, which fixed-size sketches do not support.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from routeledger.llm.batches import with_computed_fields, to_list_array
from routeledger.llm.expressions import sanitize_text
from routeledger.llm.words import shingles, split_words
from routeledger.operators.rows import join_aggregate

SHINGLE_WORDS = 5
FRACTION = 1 / 8

_FINGERPRINT_TYPE = "struct<digest: bigint, sketch: array<bigint>>"


def fingerprint(
    docs: DataFrame,
    columns: Mapping[str, str] = MappingProxyType({"text": "fingerprint"}),
    fraction: float = FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a fingerprint for each text column, without a shuffle. `columns` maps input to output column names.

    The `sketch` field contains the distinct sampled 63-bit hashes in ascending order. Text is split on ASCII whitespace
    with A-Z lowercased, and a text shorter than `shingle_words` forms a single shingle. The sketch is empty for empty
    text, and may also be empty for text of up to a few times 1 / `fraction` words. Such texts are compared by `digest`,
    a hash of the full text.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1: {fraction}")
    max_hash = int(fraction * 2**63) - 1
    names = list(columns.values())

    def fingerprint_texts(texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.ascii_lower(texts))
        ngrams = shingles(words.bounds, shingle_words)
        hashes = (ngrams.hashes(words.hashes()) >> np.uint64(1)).view(np.int64)
        doc_indices = ngrams.owners[hashes <= max_hash]
        hashes = hashes[hashes <= max_hash]
        hashes = hashes[np.lexsort((hashes, doc_indices))]
        is_first = (np.diff(hashes, prepend=-1) != 0) | (
            np.diff(doc_indices, prepend=-1) != 0
        )
        sketches = to_list_array(
            hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))
        )
        digests = np.fromiter(
            map(xxhash.xxh64_intdigest, texts.cast(pa.large_binary()).to_pylist()),
            np.uint64,
        )
        return pa.StructArray.from_arrays(
            [digests.view(np.int64), sketches], ["digest", "sketch"]
        )

    texts = struct(*(sanitize_text(text).alias(name) for text, name in columns.items()))
    fields = ", ".join(f"`{name}` {_FINGERPRINT_TYPE}" for name in names)
    return with_computed_fields(
        docs,
        texts,
        fields,
        lambda batch: dict(
            zip(names, map(fingerprint_texts, batch.flatten()), strict=True)
        ),
    )


def containment(query: str, reference: str) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`.

    The estimate is undefined if `query` has an empty sketch, so the result is then null unless the texts are equal.
    """
    return coalesce(
        try_divide(_intersection_size(query, reference), size(f"{query}.sketch")),
        _exact_match_score(query, reference),
    )


def resemblance(left: str, right: str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets."""
    union_size = (
        size(f"{left}.sketch")
        + size(f"{right}.sketch")
        - _intersection_size(left, right)
    )
    return coalesce(
        try_divide(_intersection_size(left, right), union_size),
        _exact_match_score(left, right),
        lit(0.0),
    )


def merge(left: str, right: str) -> Column:
    """Merge two fingerprints by unioning their sketches. The digest is null, as there is no single source text."""
    union = sort_array(array_union(f"{left}.sketch", f"{right}.sketch"))
    return struct(lit(None).cast("long").alias("digest"), union.alias("sketch"))


def format_fingerprint(name: str) -> Column:
    """Format a fingerprint as a string: 16 hex digits for the digest, a colon, then 16 hex digits per sketch hash."""
    hashes = array_join(
        transform(f"{name}.sketch", lambda value: lpad(F.hex(value), 16, "0")), ""
    )
    return lower(concat_ws(":", lpad(F.hex(f"{name}.digest"), 16, "0"), hashes))


def merge_sketches_by_group(
    df: DataFrame, by: Sequence[str] = (), name: str = "fingerprint"
) -> DataFrame:
    """Union sketches per group, or globally. Returns one row per `hash` because a sketch grows with its group."""
    return df.select(*by, explode(f"{name}.sketch").alias("hash")).distinct()


def containment_in_corpus(
    df: DataFrame, corpus: DataFrame, name: str = "fingerprint"
) -> DataFrame:
    """Estimate the `containment` of each `doc_id` in a corpus sketch from `merge_sketches_by_group`.

    The result is null for documents with an empty sketch.
    """
    hashes = df.select("doc_id", explode_outer(f"{name}.sketch").alias("hash"))
    corpus_hashes = corpus.select("hash").distinct().withColumn("is_known", lit(True))
    joined = join_aggregate(hashes, corpus_hashes, "hash", "left")
    return joined.groupBy("doc_id").agg(
        try_divide(count("is_known"), count("hash")).alias("containment")
    )


def _intersection_size(left: str, right: str) -> Column:
    return size(array_intersect(f"{left}.sketch", f"{right}.sketch"))


def _exact_match_score(left: str, right: str) -> Column:
    return when(col(f"{left}.digest") == col(f"{right}.digest"), 1.0)
