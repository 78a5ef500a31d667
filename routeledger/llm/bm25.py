"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Each entry's scores are normalized by the score of its own text, so one threshold works for both short and long
entries. A normalized score is the IDF-weighted fraction of the entry that appears in the query.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, log1p

from routeledger.llm.batches import concat_ranges
from routeledger.operators.rows import join_aggregate

K1 = 1.2
B = 0.75

# Block boundaries are aligned across posting lists so that their upper bounds can be summed before searching.
BLOCK_ENTRIES = 32

# Tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-9

# Number of (query, block) upper bounds computed per batch.
_BOUNDS_BATCH_SIZE = 2**18


def impacts(postings: DataFrame) -> DataFrame:
    """Add a BM25 `impact` to each posting (`entry`, `term`, `frequency`), normalized to sum to 1 per entry."""
    num_entries, total_terms = postings.agg(
        count_distinct("entry"), F.sum("frequency")
    ).first()
    entry_window = Window.partitionBy("entry")
    term_freq = col("frequency")
    doc_freq = col("count")
    idf = log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.sum(term_freq).over(entry_window) * (
        num_entries / (total_terms or 1)
    )
    weight = (
        idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))
    )
    weighted = join_aggregate(
        postings, postings.groupBy("term").count(), "term"
    ).withColumn("weight", weight)
    return weighted.select(
        *postings.columns,
        (col("weight") / F.sum("weight").over(entry_window)).alias("impact"),
    )


class InvertedIndex:
    """Posting lists stored in a flat array, sorted by term and then by entry. Entry ids start at 0."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        self.entries = entries[order]
        self.impacts = weights[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.list_bounds, self.list_maxima = np.append(
            starts, len(order)
        ), np.maximum.reduceat(self.impacts, starts)
        block_starts = np.union1d(
            starts, np.flatnonzero(np.diff(self.entries // BLOCK_ENTRIES)) + 1
        )
        self.blocks = self.entries[block_starts] // BLOCK_ENTRIES
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)
        self.block_bounds = block_starts.searchsorted(self.list_bounds)
        self.by_entry = self.entries.argsort(kind="stable")
        self.entry_bounds = np.append(0, np.cumsum(np.bincount(self.entries)))

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the `terms` that are in the index, and their posting list ids."""
        list_ids = np.minimum(self.terms.searchsorted(terms), len(self.terms) - 1)
        positions = np.flatnonzero(self.terms[list_ids] == terms)
        return positions, list_ids[positions]

    def search_all(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) meeting the threshold, given parallel arrays of query ids and list ids."""
        queries, list_ids = np.divmod(
            np.unique(queries * len(self.terms) + list_ids, return_counts=True)[0],
            len(self.terms),
        )
        for query in self._with_live_block(
            queries, list_ids, threshold - _ROUNDING_TOLERANCE
        ):
            query_lists = list_ids[
                queries.searchsorted(query) : queries.searchsorted(query, "right")
            ]
            yield from (
                (query, entry, score)
                for entry, score in self.search(query_lists.tolist(), threshold)
            )

    def search(
        self, list_ids: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield each (entry, score) meeting the threshold, given one query's distinct posting list ids."""
        entries, weights, bounds, maxima = map(
            memoryview, (self.entries, self.impacts, self.list_bounds, self.list_maxima)
        )
        cursors, threshold = [
            (entries[bounds[term]], bounds[term], term) for term in list_ids
        ], threshold - _ROUNDING_TOLERANCE
        while True:
            cursors.sort()
            upper_bounds = accumulate(maxima[term] for _, _, term in cursors)
            pivot = next(
                (
                    cursor[0]
                    for cursor, ub in zip(cursors, upper_bounds, strict=True)
                    if ub >= threshold
                ),
                None,
            )
            if pivot is None:
                return
            split = bisect_left(cursors, (pivot + 1,))
            leading, cursors, block = (
                cursors[:split],
                cursors[split:],
                pivot // BLOCK_ENTRIES,
            )
            if (
                sum(self._block_maximum(term, block) for _, _, term in leading)
                < threshold
            ):
                target = min(
                    [
                        (block + 1) * BLOCK_ENTRIES,
                        *(entry for entry, _, _ in cursors[:1]),
                    ]
                )
            elif leading[0][0] < pivot:
                target = pivot
            else:
                target = pivot + 1
                score = sum(weights[pos] for _, pos, _ in leading)
                if score >= threshold:
                    yield pivot, score
            for _, pos, term in leading:
                if (
                    next_pos := bisect_left(entries, target, pos, bounds[term + 1])
                ) < bounds[term + 1]:
                    cursors.append((entries[next_pos], next_pos, term))

    def best_score(
        self, queries: np.ndarray, list_ids: np.ndarray, entry: int
    ) -> float:
        """Return the maximum score of `entry`, with no threshold. Queries use the same format as in `search_all`."""
        postings = self.by_entry[
            self.entry_bounds[entry] : self.entry_bounds[entry + 1]
        ]
        entry_lists = self.list_bounds.searchsorted(postings, "right") - 1
        pos = np.minimum(entry_lists.searchsorted(list_ids), len(postings) - 1)
        queries, pos = np.divmod(
            np.unique((queries * len(postings) + pos)[entry_lists[pos] == list_ids]),
            len(postings),
        )
        scores = np.bincount(
            np.unique(queries, return_inverse=True)[1], self.impacts[postings[pos]]
        )
        return float(scores.max(initial=0))

    def _block_maximum(self, term: int, block: int) -> float:
        pos = bisect_left(
            self.blocks, block, self.block_bounds[term], self.block_bounds[term + 1] - 1
        )
        return self.block_maxima[pos] if self.blocks[pos] == block else 0.0

    def _with_live_block(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[int]:
        """Yield the queries whose upper bound meets the threshold in at least one block. The others cannot match."""
        num_blocks = int(self.blocks.max()) + 1
        batch_size = max(_BOUNDS_BATCH_SIZE // num_blocks, 1)
        for first_query in range(0, queries.max(initial=-1) + 1, batch_size):
            batch = slice(
                *queries.searchsorted([first_query, first_query + batch_size])
            )
            starts = self.block_bounds[list_ids[batch]]
            sizes = self.block_bounds[list_ids[batch] + 1] - starts
            block_indices = concat_ranges(starts, sizes)
            query_block_keys = (
                np.repeat(queries[batch] - first_query, sizes) * num_blocks
                + self.blocks[block_indices]
            )
            candidates = np.flatnonzero(
                np.bincount(query_block_keys, self.block_maxima[block_indices])
                >= threshold
            )
            yield from (first_query + np.unique(candidates // num_blocks)).tolist()
