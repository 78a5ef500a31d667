"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models are fitted on hashed unigrams and bigrams: one for the target (the documents labelled as
good) and one for the raw corpus. A document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample of k documents without replacement.

Only bucket counts and one key per document are shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from routeledger.llm.batches import (
    with_computed_fields,
    disable_huge_pages,
    slice_by_size,
)
from routeledger.llm.expressions import sanitize_text, temp_column_name
from routeledger.llm.words import WORDS_AND_MARKS, combine_hashes, split_words
from routeledger.operators.numbering import assign_ids
from routeledger.sources.scratch import materialize

BUCKETS = 2**16
MAX_LABELS = 200_000
SEED = 42

# With fewer target n-grams per bucket, a document's own counts in the raw model would bias its weight downward.
_TARGET_PER_BUCKET = 128

# Maximum phrase length, in word and punctuation tokens, for detecting consecutive repeats.
_MAX_REPEAT_PERIOD = 4
_REPEAT_HASH = np.uint64(1)


class Sample(NamedTuple):
    """Resampling result. `decisions` holds each row's `doc_id`, `log_weight`, `gumbel_key` and `keep` flag."""

    decisions: DataFrame
    log_ratios: np.ndarray
    lowest_key: float
    seed: int

    def kept(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the sampled rows of `docs` unchanged. Recomputing the weights is cheaper than joining on `doc_id`."""
        weight_col = temp_column_name()
        weighted_df = add_importance_weights(
            docs, self.log_ratios, text_col, into=weight_col
        )
        return weighted_df.filter(
            col(weight_col) + _gumbel_noise(self.seed) >= self.lowest_key
        ).drop(weight_col)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = MAX_LABELS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    text_col: str = "text",
) -> Sample:
    """Sample `size` documents that resemble those whose `quality` in `labels` is above 0.

    At most `max_labels` labels are used, selected by id hash; the raw model is fitted on all documents. Null labels
    are ignored, and an id with multiple labels uses the lowest. If `size` is omitted, the size that best agrees with
    the labels is used, and all eligible documents are kept unless the labels cover both good and bad documents.

    Rows with the same id and text share a key, so they are kept or dropped together even if that exceeds `size`. A text
    without words or punctuation has weight 0 and is never sampled.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    doc_labels = doc_labels.select(
        "doc_id", (col("quality").cast("double") > 0).alias("is_good")
    )
    doc_labels = broadcast(
        materialize(doc_labels.orderBy(xxhash64("doc_id")).limit(max_labels))
    )
    labelled_df = docs.select("doc_id", sanitize_text(text_col).alias("text")).join(
        doc_labels, "doc_id", "left"
    )
    log_ratios = fit_log_ratios(labelled_df, buckets)
    weighted_df = add_importance_weights(labelled_df, log_ratios).drop("text")
    keyed_df = materialize(
        weighted_df.withColumn("gumbel_key", col("log_weight") + _gumbel_noise(seed))
    )
    eligible_df = keyed_df.filter(col("gumbel_key") > -inf)
    threshold = _top_k_threshold(
        eligible_df, _select_sample_size(eligible_df) if size is None else size
    )
    decisions = keyed_df.drop("is_good").withColumn(
        "keep", col("gumbel_key") >= threshold
    )
    return Sample(decisions, log_ratios, threshold, seed)


def fit_log_ratios(labelled_df: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the `is_good` texts to its probability in all texts.

    The number of `buckets` is halved until there are enough target n-grams per bucket. The target model is smoothed
    toward the raw model with a prior weight of one n-gram per bucket, so without target data all ratios are 1.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disable_huge_pages()
        raw, target = np.zeros((2, buckets), np.int64)
        for batch in batches:
            is_good = batch["is_good"].fill_null(False).to_numpy(zero_copy_only=False)
            for row_slice in slice_by_size(batch["text"]):
                features, doc_indices = hashed_ngrams(batch["text"][row_slice], buckets)
                raw += np.bincount(features, minlength=buckets)
                target += np.bincount(
                    features[is_good[row_slice][doc_indices]], minlength=buckets
                )
        yield pa.record_batch(
            {"bucket": np.arange(buckets), "raw": raw, "target": target}
        ).filter(raw > 0)

    counts = labelled_df.select("text", "is_good").mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    counts = (
        counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = np.zeros((2, buckets))
    raw[counts["bucket"].to_numpy()], target[counts["bucket"].to_numpy()] = (
        counts["raw"],
        counts["target"],
    )
    while len(raw) % 2 == 0 and target.sum() < _TARGET_PER_BUCKET * len(raw):
        raw, target = raw.reshape(2, -1).sum(0), target.reshape(2, -1).sum(0)
    raw_probs = (raw + 1) / (raw.sum() + len(raw))
    target_probs = (target + len(raw) * raw_probs) / (target.sum() + len(raw))
    return np.log(target_probs / raw_probs)


def add_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text_col: str = "text",
    into: str = "log_weight",
) -> DataFrame:
    """Add the log importance weight: the sum of a text's n-gram log ratios, or negative infinity if it has none."""

    def compute_log_weights(texts: pa.Array) -> dict:
        features, doc_indices = hashed_ngrams(texts, len(log_ratios))
        log_weights = np.bincount(doc_indices, log_ratios[features], len(texts))
        return {
            into: np.where(
                np.bincount(doc_indices, minlength=len(texts)) > 0, log_weights, -inf
            )
        }

    return with_computed_fields(
        docs, sanitize_text(text_col), f"`{into}` double", compute_log_weights
    )


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of each unigram and bigram of words and punctuation runs.

    From its third consecutive occurrence, a short phrase's tokens are replaced with a shared repeat token. Otherwise each
    repeated word would be a rare feature in its own bucket, and the model could not learn what such texts have in common.
    """
    words = split_words(texts, WORDS_AND_MARKS)
    hashes = words.hashes()
    doc_indices = words.owners()
    is_repeat = np.zeros(len(hashes), bool)
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        matches_lag = (hashes[period:] == hashes[:-period]) & (
            doc_indices[period:] == doc_indices[:-period]
        )
        is_repeat[2 * period :] |= matches_lag[period:] & matches_lag[:-period]
    hashes[is_repeat] = _REPEAT_HASH
    is_bigram = doc_indices[1:] == doc_indices[:-1]
    features = np.concatenate(
        [hashes, combine_hashes(hashes[:-1], hashes[1:])[is_bigram]]
    ) % np.uint64(buckets)
    return features.view(np.int64), np.concatenate(
        [doc_indices, doc_indices[1:][is_bigram]]
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from `doc_id` and `seed` alone, so it is deterministic across task retries."""
    uniform = (
        shiftrightunsigned(xxhash64(col("doc_id").cast("long"), lit(seed)), 12) + 0.5
    ) / 2.0**52
    return -log(-log(uniform))


def _select_sample_size(keyed_df: DataFrame) -> int:
    """Return the largest sample size that misclassifies the fewest labelled documents. Collects one row per label."""
    labelled = keyed_df.filter(col("is_good").isNotNull()).groupBy("doc_id", "is_good")
    labelled = labelled.agg(F.max("gumbel_key").alias("key")).toArrow().sort_by("key")
    keys = labelled["key"].to_numpy()
    is_good = labelled["is_good"].to_numpy(zero_copy_only=False)
    gains = np.cumsum(np.where(is_good, -1, 1))
    if not is_good.any() or gains.max() <= 0:
        return keyed_df.count()
    return keyed_df.filter(col("gumbel_key") > float(keys[gains.argmax()])).count()


def _top_k_threshold(keyed_df: DataFrame, size: int) -> float:
    """Return the lowest of the top `size` keys. Ranking is range-partitioned, as a large sample would not fit in one task."""
    ranked_df = assign_ids(keyed_df.select("gumbel_key"), "rank", [desc("gumbel_key")])
    return (
        ranked_df.filter(col("rank") <= size)
        .agg(coalesce(F.min("gumbel_key"), lit(inf)))
        .first()[0]
    )
