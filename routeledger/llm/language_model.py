"""Score texts with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is never broadcast or collected (compare Brants et al., 2007):

1. Texts are tokenized once and stored in blocks of bounded size.
2. Each block's distinct n-grams, with their counts in its training texts, are hash-partitioned into shards.
   This limits skew: an n-gram is sent at most once per block, and a frequent context is spread over all shards.
3. Each shard sums the counts and returns the totals to each block in request order.
4. Each block builds the automaton states and arcs reachable from its texts and traverses them from left to right.

N-grams are identified by 64-bit hashes. With 10^12 distinct n-grams, one in twenty million collides and shares a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from routeledger.llm.backoff import END, Automaton, Ngrams, Smoothing
from routeledger.llm.batches import (
    to_list_array,
    disable_huge_pages,
    concat_ranges,
    slice_by_size,
)
from routeledger.llm.expressions import sanitize_text
from routeledger.llm.words import raw_bytes, split_words
from routeledger.session import fixed_task_count
from routeledger.sources.scratch import materialize, materialize_with_shuffle_cleanup

ORDER = 2
SMOOTHING = Smoothing()

# A block with this much text, or a shard with this many requested n-grams, needs about 200 MB of task memory.
BLOCK_BYTES = 8 * 2**20
SHARD_NGRAMS = 2_000_000

# Use several shards per task to balance the load.
_SHARDS_PER_TASK = 4

# Words are never empty, so the end-of-text token can use the hash of the empty string.
_END_HASH = np.uint64(0xEF46DB3751D8E999)

# These rows are large, and by default Parquet buffers 100 rows before checking the page size.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}

# Large numeric arrays are serialized as binary, which Spark copies without per-element overhead.
_BLOCK_SCHEMA = "doc_ids array<bigint>, held_out array<boolean>, n_tokens bigint, vocabulary binary, tokens binary"
_REQUEST_SCHEMA = (
    "shard bigint, block bigint, n_unigrams bigint, keys binary, counts binary"
)
_RESPONSE_SCHEMA = (
    "shard bigint, block bigint, counts binary, train_tokens bigint, train_words bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    smoothing: Smoothing = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where `held_out` is false and score every row. Null is treated as held out.

    To score one corpus against another, union the two and hold out the first. Texts are split on ASCII whitespace, with
    A-Z lowercased and an end token appended, so an empty text has one token. Duplicate rows are counted each time.

    The result has only `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (the
    same in all rows), `base_score` and `score` (unigram and full-model log10 probabilities) and `perplexity`.
    Without training texts, every token maps to the unknown token and both scores are 0.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1: {order}")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)),
        sanitize_text(text_col),
    )
    blocks = texts.toDF("doc_id", "held_out", "text").mapInArrow(
        partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()),
        **_LARGE_ROW_WRITE_OPTIONS,
    )

    (total_tokens,) = _sum_columns(blocks, "n_tokens")
    shards = max(
        total_tokens * order // SHARD_NGRAMS + 1,
        _SHARDS_PER_TASK * fixed_task_count(docs.sparkSession),
    )
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_request_counts, order, shards), _REQUEST_SCHEMA
    )
    responses = materialize_with_shuffle_cleanup(
        requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _RESPONSE_SCHEMA
        ),
        **_LARGE_ROW_WRITE_OPTIONS,
    )
    train_tokens, train_words = _sum_columns(responses, "train_tokens", "train_words")

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, doc_indices, ngrams, keys = _decode_block(block, order)
        counts = np.zeros(len(keys), np.int64)
        counts[_sort_by_shard(keys, shards)[0]] = _unpack(
            responses.sort_by("shard")["counts"], "<i8"
        )[0]
        automaton = Automaton(ngrams, counts, train_tokens, train_words, smoothing)
        doc_lengths = np.bincount(doc_indices)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": block["held_out"][0].values,
                "n_tokens": doc_lengths,
                "n_known": np.bincount(
                    doc_indices[counts[ngrams.endings[0]] > 0],
                    minlength=len(doc_lengths),
                ),
                "train_tokens": np.full(len(doc_lengths), train_tokens),
                "base_score": np.bincount(doc_indices, automaton.root_weights(tokens)),
                "score": np.bincount(doc_indices, automaton.walk(tokens)),
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(
        responses.select("block", "shard", "counts").groupBy("block")
    )
    scores = cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(total or 0 for total in df.agg(*map(F.sum, columns)).first())


def _pack(values: np.ndarray, sizes: np.ndarray, dtype: str) -> pa.BinaryArray:
    offsets = (np.append(0, np.cumsum(sizes)) * np.dtype(dtype).itemsize).astype(
        np.int32
    )
    data = values.astype(dtype, copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack(packed: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all rows and the number of values per row."""
    data, offsets = raw_bytes(packed.combine_chunks())
    return np.frombuffer(data, dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    disable_huge_pages()
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], block_bytes):
            words = split_words(pc.ascii_lower(batch["text"][row_slice]))
            hashes, codes = words.vocabulary()
            tokens = np.insert(codes + 1, words.bounds[1:], END).astype("<i4")
            # The high bytes of token ids are mostly zero and compress better when separated from the low bytes.
            byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        batch["doc_id"][row_slice], [row_slice.stop - row_slice.start]
                    ),
                    "held_out": to_list_array(
                        batch["held_out"][row_slice], [row_slice.stop - row_slice.start]
                    ),
                    "n_tokens": [len(tokens)],
                    "vocabulary": [
                        np.insert(hashes, END, _END_HASH).astype("<u8").tobytes()
                    ],
                    "tokens": [zstandard.compress(byte_planes, 1)],
                }
            )


def _decode_block(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, Ngrams, np.ndarray]:
    """Return a stored block's tokens, the document index of each token, the n-grams and their hashes."""
    disable_huge_pages()
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_py()), np.uint8
    )
    tokens = byte_planes.reshape(4, -1).T.copy().view("<i4").ravel()
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), "<u8")
    ngrams = Ngrams(tokens, len(vocabulary), order)
    return (
        tokens,
        np.cumsum(tokens == END) - (tokens == END),
        ngrams,
        ngrams.keys(vocabulary),
    )


def _sort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root node indices in request order (sorted by shard) and their shard ids."""
    shard_ids = (keys[1:] % np.uint64(shards)).astype(np.min_scalar_type(shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices + 1, shard_ids[sort_indices].astype(np.int64)


def _request_counts(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request row per block and target shard. Unigrams come first within each row."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        _, doc_indices, ngrams, keys = _decode_block(block, order)
        counts = ngrams.counts(
            ~block["held_out"][0].values.to_numpy(zero_copy_only=False)[doc_indices]
        )
        nodes, shard_ids = _sort_by_shard(keys, shards)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        sizes = np.diff(starts, append=len(nodes))
        yield pa.record_batch(
            {
                "shard": shard_ids[starts],
                "block": pa.repeat(block["block"][0], len(starts)),
                "n_unigrams": np.add.reduceat(
                    nodes < ngrams.levels[0].stop, starts, dtype=np.int64
                ),
                "keys": _pack(keys[nodes], sizes, "<u8"),
                "counts": _pack(counts[nodes], sizes, "<i4"),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return total counts per request. The first row also holds the shard's training token and distinct word counts."""
    disable_huge_pages()
    keys, sizes = _unpack(requests["keys"], "<u8")
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, _unpack(requests["counts"], "<i4")[0]).astype(
        np.int64
    )
    is_unigram = np.zeros(len(totals), bool)
    is_unigram[
        key_indices[
            concat_ranges(np.cumsum(sizes) - sizes, requests["n_unigrams"].to_numpy())
        ]
    ] = True
    unigram_counts = totals[is_unigram]
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": _pack(totals[key_indices], sizes, "<i8"),
            "train_tokens": is_first * unigram_counts.sum(),
            "train_words": is_first * np.int64(np.count_nonzero(unigram_counts)),
        }
    )
