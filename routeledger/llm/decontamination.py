"""Detect benchmark contamination in training documents.

Benchmark questions and answers are indexed with BM25, and every document passage is run as a query. Each candidate
item is then verified by the exact n-gram overlap of its question and answer with the document. A long verbatim match
may cover only a small fraction of an item, so long n-grams are also looked up by hash. All matching ignores case,
punctuation and whitespace.

The index is shipped to the executors, so the search does not shuffle the documents. Benchmarks above the configured
size are split into shards, and the documents are scanned once per shard.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from routeledger.llm.batches import with_computed_fields
from routeledger.llm.bm25 import InvertedIndex, impacts
from routeledger.llm.expressions import sanitize_text, temp_column_name
from routeledger.llm.words import ALPHANUMERIC, shingles, split_words
from routeledger.operators.rows import union_all
from routeledger.sources.scratch import materialize

# This much item text produces a BM25 index of about 50 MB. The long n-gram lookup adds 16 bytes per word.
SHARD_BYTES = 4 * 2**20

# Maximum words per entry. Passages are twice as long with 50% overlap, so any entry fits within a single passage.
ENTRY_WORDS = 64

_LEAKS_TYPE = "array<struct<item_id: bigint, bm25_share: double, question_overlap: double, answer_overlap: double>>"


class LeakCriteria(NamedTuple):
    """Thresholds for flagging a benchmark item as leaked.

    An item is flagged if the fields that reach `min_overlap` have at least `min_words` matched words in total. Shorter
    items must match in full. A word matches if it is part of an n-gram of `run_words` words found in the document.

    An item becomes a candidate for verification when a passage has a normalized BM25 score of at least `min_share` for
    one of its entries. An index term is `term_words` consecutive words: bigrams have much shorter posting lists than
    unigrams, and texts that share longer n-grams also share bigrams.

    An item is also flagged, regardless of score and overlap, if the document contains `long_run_words` consecutive
    words from it. This match may span the question and the answer.
    """

    min_share: float = 0.3
    term_words: int = 2
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    long_run_words: int = 13


DEFAULT_CRITERIA = LeakCriteria()


def split_items(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Split each item's text into `question` and `answer` columns.

    The answer is the text after the last `Answer:`, falling back to the last sentence. Without that marker, a
    single-sentence item gets an empty answer.
    """
    item_text = sanitize_text(text)
    regexes = r"(?is)\A(.*)\banswer:(.*)", r"(?s)\A(.*[.?!])\s+(\S.*)", r"(?s)\A(.*)()"
    pattern = coalesce(*(when(item_text.rlike(regex), regex) for regex in regexes))
    question, answer = (
        get(regexp_extract_all(item_text, pattern, group), 0) for group in (1, 2)
    )
    return benchmark.withColumns({"question": question, "answer": answer})


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
    shard_bytes: int = SHARD_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add a `leaks` column listing the items (`item_id`, `question`, `answer`) found in each document, sorted by id.

    Each match has its best `bm25_share` and the fraction of matched words per field, `question_overlap` and
    `answer_overlap` (null if the field has no words). Null fields are treated as empty and items are deduplicated.
    An item shorter than one index term only matches a document that contains nothing else.
    """
    digest_col = temp_column_name()
    hits_col = temp_column_name()
    prior_hits_col = temp_column_name()
    num_shards, load_shard = _build_sharded_index(items, criteria, shard_bytes)

    def search(df: DataFrame, shard_id: int) -> DataFrame:
        if (shard := load_shard(shard_id)) is None:
            return df.withColumn(hits_col, array().cast(_LEAKS_TYPE))
        return with_computed_fields(
            df,
            sanitize_text(text),
            f"{hits_col} {_LEAKS_TYPE}",
            partial(shard.search, hits_col),
        )

    # Search shards sequentially. For all but the last one searched, materialize only the hits, keyed by text digest.
    docs, leaks = docs.withColumn(digest_col, sha2(sanitize_text(text), 256)), col(
        hits_col
    )
    hit_dfs = [
        materialize(
            search(docs, n).filter(size(hits_col) > 0).select(digest_col, hits_col)
        )
        for n in range(1, num_shards)
    ]
    docs = search(docs, 0)
    if hit_dfs:
        prior_hits = (
            union_all(hit_dfs)
            .groupBy(digest_col)
            .agg(flatten(collect_set(hits_col)).alias(prior_hits_col))
        )
        docs, leaks = docs.join(materialize(prior_hits), digest_col, "left"), concat(
            hits_col, coalesce(prior_hits_col, array())
        )
    return docs.withColumn("leaks", sort_array(leaks)).drop(
        digest_col, hits_col, prior_hits_col
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_leaks` and return the rest unchanged."""
    row_col = temp_column_name()
    with_leaks = find_leaks(
        docs.select(struct("*").alias(row_col)),
        items,
        criteria,
        text=f"{row_col}.{text}",
    )
    return with_leaks.filter(size("leaks") == 0).select(f"{row_col}.*")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    words = split_words(pc.utf8_lower(cleaned), ALPHANUMERIC)
    return words.hashes(), words.bounds


def _tokenize_fields(items: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the word hashes of each item's question and answer."""
    hashed = (_word_hashes(items[name]) for name in ("question", "answer"))
    return list(
        zip(*(np.split(hashes, bounds[1:-1]) for hashes, bounds in hashed), strict=True)
    )


def _build_postings(
    criteria: LeakCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield postings for each full item and for each field long enough to count as a leak on its own."""
    for items in batches:
        entries = [np.empty(0, np.uint64)]
        keys = [0]
        parts = [0]
        for key, fields in zip(
            items["key"].to_pylist(), _tokenize_fields(items), strict=True
        ):
            item_words = np.concatenate(fields)
            sources = [
                item_words,
                *(
                    field
                    for field in fields
                    if criteria.min_words <= len(field) < len(item_words)
                ),
            ]
            chunks = [
                chunk
                for words in sources
                for chunk in np.array_split(words, len(words) // ENTRY_WORDS + 1)
            ]
            entries += chunks
            keys += [key] * len(chunks)
            parts += range(len(chunks))
        ngrams = shingles(np.cumsum([0, *map(len, entries)]), criteria.term_words)
        terms = ngrams.hashes(np.concatenate(entries)).view(np.int64)
        yield pa.record_batch(
            {
                "key": np.take(keys, ngrams.owners),
                "part": np.take(parts, ngrams.owners),
                "term": terms,
            }
        )


def _build_sharded_index(
    items: DataFrame, criteria: LeakCriteria, shard_bytes: int
) -> tuple[int, Callable[[int], _Shard | None]]:
    """Return the shard count and a shard loader. BM25 weights are computed over all items, regardless of sharding."""
    items = items.select(
        col("item_id").cast("long"),
        *(sanitize_text(name).alias(name) for name in ("question", "answer")),
    )
    items = materialize(
        items.distinct().withColumn("key", xxhash64("item_id", "question", "answer"))
    )
    total_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer") + 1)).first()[
            0
        ]
        or 0
    )
    terms = items.mapInArrow(
        partial(_build_postings, criteria), "key bigint, part bigint, term bigint"
    )
    postings = terms.groupBy(struct("key", "part").alias("entry"), "term").agg(
        count("*").alias("frequency")
    )
    postings = materialize(
        impacts(materialize(postings)).select("entry.*", "term", "impact")
    )
    num_shards = total_bytes // shard_bytes + 1

    def load_shard(shard_id: int) -> _Shard | None:
        in_shard = pmod("key", lit(num_shards)) == shard_id
        shard_items = items.filter(in_shard).toArrow().sort_by("key")
        shard_postings = postings.filter(in_shard).toArrow()
        return (
            _Shard(
                shard_items.combine_chunks().to_batches()[0], shard_postings, criteria
            )
            if shard_postings
            else None
        )

    return num_shards, load_shard


class _Shard:
    def __init__(
        self, items: pa.RecordBatch, postings: pa.Table, criteria: LeakCriteria
    ):
        self.criteria = criteria
        self.item_ids = items["item_id"].to_pylist()
        self.fields = _tokenize_fields(items)
        entries, entry_ids = np.unique(
            np.stack([postings["key"], postings["part"]], 1),
            axis=0,
            return_inverse=True,
        )
        self.item_of_entry = (
            items["key"].to_numpy().searchsorted(entries[:, 0]).tolist()
        )
        self.index = InvertedIndex(
            postings["term"].to_numpy(), entry_ids, postings["impact"].to_numpy()
        )
        item_words = [np.concatenate(fields) for fields in self.fields]
        item_indices, long_ngrams = self._long_runs(
            np.concatenate(item_words), np.cumsum([0, *map(len, item_words)])
        )
        order = long_ngrams.argsort()
        self.long_runs = long_ngrams[order]
        self.item_of_run = item_indices[order]

    def search(self, output_col: str, texts: pa.Array) -> dict:
        hashes, bounds = _word_hashes(texts)
        leaks = [[] for _ in range(len(texts))]
        for doc, scores in self._retrieve(hashes, bounds).items():
            get_doc_ngrams = cache(
                partial(_ngram_set, hashes[bounds[doc] : bounds[doc + 1]].tolist())
            )
            for item, score in scores.items():
                if overlaps := self._verify(self.fields[item], get_doc_ngrams):
                    leaks[doc].append((self.item_ids[item], round(score, 9), *overlaps))
        return {output_col: leaks}

    def _retrieve(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return each document's candidate items, found by BM25 or a long n-gram match, with their best scores."""
        ngrams = shingles(bounds, self.criteria.term_words)
        positions, list_ids = self.index.look_up(ngrams.hashes(hashes).view(np.int64))
        doc_indices = ngrams.owners[positions]
        passage_offsets = np.append(0, np.cumsum(np.diff(bounds) // ENTRY_WORDS + 1))
        chunk_ids = (ngrams.starts[positions] - bounds[doc_indices]) // ENTRY_WORDS
        passages = np.concatenate([chunk_ids, np.maximum(chunk_ids - 1, 0)]) + np.tile(
            passage_offsets[doc_indices], 2
        )
        candidates = defaultdict(dict)
        for passage, entry, score in self.index.search_all(
            passages, np.tile(list_ids, 2), self.criteria.min_share
        ):
            scores = candidates[passage_offsets.searchsorted(passage, "right") - 1]
            item = self.item_of_entry[entry]
            scores[item] = max(score, scores.get(item, 0.0))
        for doc, item in self._sharing_long_runs(hashes, bounds):
            if item not in candidates[doc]:
                doc_slice = slice(*doc_indices.searchsorted([doc, doc + 1]))
                queries = passages.reshape(2, -1)[:, doc_slice].ravel(), np.tile(
                    list_ids[doc_slice], 2
                )
                entries = range(
                    bisect_left(self.item_of_entry, item),
                    bisect_left(self.item_of_entry, item + 1),
                )
                candidates[doc][item] = max(
                    self.index.best_score(*queries, entry) for entry in entries
                )
        return candidates

    def _long_runs(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram of exactly `long_run_words` words."""
        ngrams = shingles(bounds, self.criteria.long_run_words)
        is_full_length = ngrams.sizes == self.criteria.long_run_words
        return ngrams.owners[is_full_length], ngrams.hashes(hashes)[is_full_length]

    def _sharing_long_runs(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (document, item) index pairs that share a long n-gram."""
        if not len(self.long_runs):
            return set()
        doc_indices, ngrams = self._long_runs(hashes, bounds)
        starts = self.long_runs.searchsorted(ngrams)
        is_match = self.long_runs.take(starts, mode="clip") == ngrams
        ends = self.long_runs.searchsorted(ngrams[is_match], "right")
        hits = set(
            zip(
                doc_indices[is_match].tolist(),
                starts[is_match].tolist(),
                ends.tolist(),
                strict=True,
            )
        )
        return {
            (doc, item)
            for doc, start, end in hits
            for item in self.item_of_run[start:end].tolist()
        }

    def _verify(
        self, fields: tuple[np.ndarray, ...], get_doc_ngrams: Callable[[int], set]
    ) -> list[float | None] | None:
        """Return each field's overlap if the item meets the leak criteria, otherwise None."""
        overlaps, leaked_words = [], 0
        for words in (field.tolist() for field in fields):
            n = min(self.criteria.run_words, len(words))
            match_starts = (
                start
                for start, ngram in enumerate(_ngrams(words, n))
                if ngram in get_doc_ngrams(n)
            )
            matched_words = len(
                {pos for start in match_starts for pos in range(start, start + n)}
            )
            overlaps.append(matched_words / len(words) if words else None)
            leaked_words += matched_words * (
                matched_words >= self.criteria.min_overlap * len(words)
            )
        if leaked_words >= min(self.criteria.min_words, sum(map(len, fields))):
            return overlaps
        n = self.criteria.long_run_words
        return (
            None
            if get_doc_ngrams(n).isdisjoint(_ngrams(np.concatenate(fields).tolist(), n))
            else overlaps
        )


def _ngrams(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)), strict=False)


def _ngram_set(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(_ngrams(words, length))
