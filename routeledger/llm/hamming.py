"""Link 64-bit values within a Hamming distance threshold by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Values are split into segments, each indexed in its own hash table. Two values within the threshold are within a smaller
radius in at least one segment, so it is enough to probe the Hamming ball around each segment and verify the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from routeledger.operators.rows import join_aggregate
from routeledger.sources.scratch import materialize

SEGMENTS = 3

# Hash buckets are split into blocks of about this many values, so comparing two blocks takes a few milliseconds.
BLOCK_VALUES = 1024

# Chunk size for computing distances: the XOR of this many values with a block fits in the CPU cache.
_CACHED_ROWS = 64

_BUCKET = ["key", "segment"]


def find_hamming_links(
    values: DataFrame,
    max_distance: int,
    num_segments: int = SEGMENTS,
    block_size: int = BLOCK_VALUES,
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connectivity as all pairs of distinct `value`s within `max_distance`.

    The full set of pairs is never materialized: each pair of blocks yields at most one edge per value.
    """
    if not (0 <= max_distance < 64 and 1 <= num_segments <= 64):
        raise ValueError(
            f"cannot search {max_distance} bits in {num_segments} segments of a 64-bit value"
        )
    balls = segment_balls(max_distance, num_segments)
    blocks = _build_hash_table_blocks(values, [mask for mask, _ in balls], block_size)
    flip_masks = array(*(_long_array_literal(ball) for _, ball in balls))[
        col("segment")
    ]
    probes = blocks.withColumn("flip", explode(flip_masks)).withColumn(
        "wanted", col("key").bitwiseXOR(col("flip"))
    )
    # Avoid duplicate comparisons: probe each bucket pair from its lower key and, within a bucket, from the lower block.
    probes = probes.filter(col("wanted") >= col("key")).alias("a")
    table = blocks.alias("b")
    bucket_matches = expr("a.wanted = b.key AND a.segment = b.segment")
    is_canonical_pair = expr(
        "a.flip != 0 OR a.block < b.block OR (a.block = b.block AND size(a.members) > 1)"
    )
    # Bits that are set in every value of one block and in no value of the other differ in every pair.
    distance_lower_bound = expr(
        "bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))"
    )
    candidates = probes.join(
        table,
        bucket_matches & is_canonical_pair & (distance_lower_bound <= max_distance),
    )
    block_pairs = candidates.select(
        col("a.members").alias("left"), col("b.members").alias("right")
    )
    return block_pairs.mapInArrow(
        lambda batches: _verify(batches, max_distance), "src bigint, dst bigint"
    )


def segment_balls(max_distance: int, num_segments: int) -> list[tuple[int, list[int]]]:
    """Return the bit mask of each segment to search, along with the XOR masks that enumerate its Hamming ball.

    The sum of (radius + 1) over the segments exceeds `max_distance`, so a matching pair is within at least one radius.
    """
    balls = []
    for segment, (low, high) in enumerate(
        pairwise(64 * i // num_segments for i in range(num_segments + 1))
    ):
        bits = [1 << position for position in range(low, high)]
        radius = (max_distance - segment) // num_segments
        if radius >= 0:
            balls.append(
                (
                    sum(bits),
                    [
                        sum(subset)
                        for size in range(radius + 1)
                        for subset in combinations(bits, size)
                    ],
                )
            )
    return balls


def _long_array_literal(unsigned_values: list[int]) -> Column:
    return from_json(
        lit(str(np.array(unsigned_values, np.uint64).view(np.int64).tolist())),
        "array<bigint>",
    )


def _build_hash_table_blocks(
    values: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    entries = values.select(
        "value", posexplode(_long_array_literal(masks)).alias("segment", "mask")
    )
    entries = entries.select(
        "value", "segment", col("value").bitwiseAND(col("mask")).alias("key")
    )
    block_counts = entries.groupBy(*_BUCKET).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    entries = join_aggregate(
        entries, block_counts.filter(col("blocks") > 1), _BUCKET, "left"
    )
    block = pmod(xxhash64("value"), coalesce("blocks", lit(1))).alias("block")
    members = collect_list("value").alias("members")
    bit_aggs = bit_and("value").alias("in_all"), bit_or("value").alias("in_any")
    return materialize(entries.groupBy(*_BUCKET, block).agg(members, *bit_aggs))


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for matching block pairs. Most candidates in dense tables fail the initial minimum distance check."""
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for left, right in zip(
            _iter_block_values(batch["left"]),
            _iter_block_values(batch["right"]),
            strict=True,
        ):
            distances = _hamming_distances(left, right)
            if distances.min() <= max_distance:
                rows, columns = np.nonzero(distances <= max_distance)
                values = np.concatenate([left, right])
                roots = values[
                    _find_component_roots(len(values), rows, columns + len(left))
                ]
                edges.append(np.stack([values, roots])[:, values != roots])
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1).view(np.int64)), names=["src", "dst"]
        )


def _iter_block_values(blocks: pa.ListArray) -> Iterator[np.ndarray]:
    values = blocks.values.to_numpy().view(np.uint64)
    return (
        values[start:end] for start, end in pairwise(blocks.offsets.to_numpy().tolist())
    )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), _CACHED_ROWS):
        rows = slice(start, start + _CACHED_ROWS)
        np.bitwise_count(left[rows, None] ^ right, out=distances[rows])
    return distances


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        edge_roots = roots[src[roots_differ]], roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
