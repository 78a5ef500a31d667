"""Genetic algorithm kernel for route search. One task runs all the generations that Spark supplied random draws for.

Results match the DataFrame operators in `operators.routing.breeding` exactly. The kernel has no randomness of its own,
and skips only the generations that Spark would discard due to early stopping (`patience`).

Candidates from multiple searches are stacked as rows of one matrix. Each row holds indices into its route's stop list,
excluding the start, and is padded with the end stop, which adds no length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from routeledger.kernels.legs import GreatCircleLegs
from routeledger.search_params import SearchParams

# Searches whose route sizes are within a factor of two are batched together, up to about this many visits in total.
_VISITS_AT_ONCE = 300_000
_USUAL_STOPS = 24

# Compact the matrix once finished searches account for this fraction of its rows.
_ENDED_SHARE = 0.1

_NO_LENGTH = np.iinfo(np.int64).max


def breed(
    batches: Iterator[pa.RecordBatch], trials: Sequence[SearchParams]
) -> Iterator[pa.RecordBatch]:
    """Evolve each `population` and replace its random draw columns with `bred`, the history of parent generations.

    A generation's draws are the 32-bit halves of `keys` times that generation's entry in `multipliers`. Its
    `visits` are recorded only if it improves on the best route so far.
    """
    for batch in batches:
        stop_counts, sizes = _list_sizes(batch, "stop_ids", "population")
        # A route that is too large for a distance matrix gets its own bucket.
        size_buckets = np.where(
            batch["leg_mm"].is_valid(),
            np.ceil(np.log2(stop_counts / _USUAL_STOPS)).clip(0),
            ~np.arange(len(batch)),
        )
        group_keys = np.column_stack([batch["trial"], size_buckets])
        for group in (
            np.flatnonzero((group_keys == key).all(axis=1))
            for key in np.unique(group_keys, axis=0)
        ):
            sorted_rows = group[np.argsort(stop_counts[group])]
            chunk_ids = np.cumsum((sizes * stop_counts)[sorted_rows]) // _VISITS_AT_ONCE
            for rows in np.split(sorted_rows, np.flatnonzero(np.diff(chunk_ids)) + 1):
                yield _evolve_batch(
                    batch.take(rows), trials[batch["trial"][rows[0]].as_py()]
                )


def _evolve_batch(searches: pa.RecordBatch, params: SearchParams) -> pa.RecordBatch:
    stop_counts, sizes, steps = _list_sizes(
        searches, "stop_ids", "population", "multipliers"
    )
    stop_ids = _to_padded_matrix(searches["stop_ids"], np.int32)
    multipliers = _to_padded_matrix(searches["multipliers"], np.uint32)
    orders = np.empty(
        (sizes.sum(), stop_counts.max() - 1), np.min_scalar_type(stop_counts.max())
    )
    vias = stop_counts - 2
    rows_by_search = np.split(orders, sizes.cumsum()[:-1])
    for ids, population, rows in zip(
        searches["stop_ids"], searches["population"], rows_by_search, strict=True
    ):
        rows[:] = len(ids) - 1
        rows[:, : len(ids) - 2] = np.searchsorted(
            ids.values, population.values.flatten()
        ).reshape(len(rows), -1)
    keys = (
        searches["keys"]
        .flatten()
        .to_numpy()
        .reshape(-1, 3 + (params.tournament + 1) // 2)
        .T
    )
    key_halves = np.stack([half for key in keys for half in (key >> 32, key)]).astype(
        np.uint32
    )
    full_layout = layout = _PopulationLayout(
        np.arange(len(searches)), sizes, vias, key_halves, params
    )
    evaluate = _make_length_evaluator(searches)
    row_ids = np.arange(len(orders))
    final_orders = orders.copy()
    lengths = evaluate(orders, full_layout.owner)

    progress = searches["progress"].field
    shortest = np.array(progress("dist_mm").fill_null(_NO_LENGTH))
    best_step = (
        np.array(progress("best_generation").fill_null(0), np.int64)
        - progress("generation").to_numpy()
        - 1
    )
    best_mm, mean_mm, is_new_best = (
        np.zeros(multipliers.shape, dtype) for dtype in (np.int64, float, bool)
    )
    best_orders = np.zeros((*multipliers.shape, orders.shape[1]), orders.dtype)
    for step in range(steps.max()):
        active = layout.searches
        ranked = layout.shortest_first(lengths)
        best_mm[active, step], mean_mm[active, step] = (
            lengths[ranked[0]],
            np.add.reduceat(lengths, layout.starts) / layout.sizes,
        )
        is_improved = lengths[ranked[0]] < shortest[active]
        improved = active[is_improved]
        rows = ranked[0, is_improved]
        shortest[improved], best_step[improved] = lengths[rows], step
        best_orders[improved, step], is_new_best[improved, step] = orders[rows], True
        steps[active[step - best_step[active] == params.patience]] = step + 1

        orders, lengths = layout.next_generation(
            orders, lengths, ranked, multipliers[active, step], evaluate
        )
        if (is_last_step := steps[active] == step + 1).any():
            final_orders[row_ids[is_last_step[layout.owner]]] = orders[
                is_last_step[layout.owner]
            ]
            # Sentinels prevent a finished search from triggering early stopping again before compaction removes it.
            shortest[active[is_last_step]], best_step[active[is_last_step]] = (
                -_NO_LENGTH,
                _NO_LENGTH,
            )
            is_running = steps[active] > step + 1
            if not is_running.any():
                break
            if (retained := is_running[layout.owner]).mean() <= 1 - _ENDED_SHARE:
                layout = layout.only(is_running)
                orders = orders[retained]
                lengths = lengths[retained]
                row_ids = row_ids[retained]

    def to_stop_ids(stop_idx: np.ndarray, search_idx: np.ndarray) -> np.ndarray:
        return stop_ids[search_idx[:, None], stop_idx][
            stop_idx <= vias[search_idx, None]
        ]

    is_executed = np.arange(multipliers.shape[1]) < steps[:, None]
    visits = _to_list_array(
        (is_new_best * vias[:, None])[is_executed],
        to_stop_ids(best_orders[is_new_best], is_new_best.nonzero()[0]),
    )
    history = pa.StructArray.from_arrays(
        [best_mm[is_executed], mean_mm[is_executed], visits],
        ["best_mm", "mean_mm", "visits"],
    )
    population = _to_list_array(
        sizes,
        _to_list_array(
            vias[full_layout.owner], to_stop_ids(final_orders, full_layout.owner)
        ),
    )
    retained = searches.drop_columns(
        ["population", "keys", "multipliers"]
    ).append_column("population", population)
    return retained.append_column("bred", _to_list_array(steps, history))


def _list_sizes(searches: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [
        searches[name].value_lengths().to_numpy().astype(np.int64) for name in names
    ]


def _to_padded_matrix(lists: pa.ListArray, kind: type) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), sizes.max()), kind)
    rows[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), values)


def _make_length_evaluator(
    searches: pa.RecordBatch,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes route lengths from padded rows and each row's search index."""
    if searches["leg_mm"].null_count:
        distances = GreatCircleLegs(
            *(searches[name].flatten().to_numpy() for name in ("lats", "lngs"))
        )
        return lambda orders, _: distances[0, orders[:, 0]] + distances[
            orders[:, :-1], orders[:, 1:]
        ].sum(axis=1)
    stop_counts = searches["stop_ids"].value_lengths().to_numpy()
    legs = searches["leg_mm"].flatten().to_numpy().copy()
    offsets = np.append(0, np.cumsum(stop_counts.astype(np.int64) ** 2))
    legs[offsets[1:] - 1] = 0

    def evaluate(orders: np.ndarray, search_idx: np.ndarray) -> np.ndarray:
        flat_idx = orders + offsets[search_idx, None]
        flat_idx[:, 1:] += orders[:, :-1] * stop_counts[search_idx, None]
        return np.einsum("ij->i", legs.take(flat_idx))

    return evaluate


class _PopulationLayout:
    """Row layout of the candidates and offspring of multiple searches, whose population `sizes` may differ.

    `keys` has one column per child and one row per draw, in the order defined by `breeding.random_draw_keys`.
    """

    def __init__(
        self,
        searches: np.ndarray,
        sizes: np.ndarray,
        vias: np.ndarray,
        keys: np.ndarray,
        params: SearchParams,
    ):
        self.searches = searches
        self.sizes = sizes
        self._vias = vias
        self._keys = keys
        self._params = params
        search_count = len(sizes)
        child_counts = ((sizes - params.elite + 1) // 2 * 2).clip(0)
        self.owner = np.repeat(np.arange(search_count), sizes)
        self.starts = sizes.cumsum() - sizes
        self._family = np.repeat(np.arange(search_count), child_counts)
        self._elite = min(params.elite, sizes.max())
        self._of_children = [
            values[self._family] for values in (searches, self.starts, sizes, vias)
        ]
        rank = np.arange(len(self.owner)) - self.starts[self.owner]
        child_idx = (
            (child_counts.cumsum() - child_counts)[self.owner] + rank - self._elite
        )
        self._successors = np.where(
            rank < self._elite,
            child_counts.sum() + rank * search_count + self.owner,
            child_idx,
        )

    def only(self, mask: np.ndarray) -> _PopulationLayout:
        keys = self._keys.compress(mask[self._family], axis=1)
        return _PopulationLayout(
            self.searches[mask], self.sizes[mask], self._vias[mask], keys, self._params
        )

    def shortest_first(self, lengths: np.ndarray) -> np.ndarray:
        """Return the row indices of the elite candidates by (rank, search), always including at least the best."""
        remaining, ranked = lengths.copy(), []
        for _ in range(max(self._elite, 1)):
            ties = np.flatnonzero(
                remaining
                == np.repeat(np.minimum.reduceat(remaining, self.starts), self.sizes)
            )
            ranked.append(ties[ties.searchsorted(self.starts)])
            remaining[ranked[-1]] = _NO_LENGTH
        return np.array(ranked)

    def next_generation(
        self,
        orders: np.ndarray,
        lengths: np.ndarray,
        ranked: np.ndarray,
        multipliers: np.ndarray,
        evaluate: Callable,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run tournament selection, crossover and mutation. Return the elites and offspring, and their lengths."""
        params, (search_idx, start, size, vias) = self._params, self._of_children
        bits = self._keys * multipliers.take(self._family)
        slots = range(min(params.tournament, self.sizes.max()))
        picks = [
            (bits[6 + slot] * (size - slot) >> 32).astype(np.int32) for slot in slots
        ]
        winners = start + picks[0]
        for slot, pick in enumerate(picks[1:], start=1):
            # Sample without replacement: each pick indexes the remaining candidates, so shift it past earlier picks.
            entrants = start + reduce(
                lambda acc, prev_pick: acc + (acc >= prev_pick),
                picks[slot - 1 :: -1],
                pick,
            )
            if slot >= self.sizes.min():
                entrants = np.where(slot < size, entrants, winners)
            winners += (entrants - winners) * (
                lengths.take(entrants) < lengths.take(winners)
            )

        parents = np.append(winners, ranked[: self._elite])
        orders = orders.take(parents, axis=0)
        lengths = lengths.take(parents)
        children = orders[: len(winners)]
        is_changed = np.zeros(len(winners), bool)
        operators = (
            (_apply_crossover, params.crossover),
            (_apply_swap_mutation, params.swap),
            (_apply_inversion_mutation, params.reversal),
        )
        for (operator, probability), trigger_bits, index_bits in zip(
            operators, bits[0:6:2], bits[1:6:2], strict=True
        ):
            is_changed[
                operator(
                    children,
                    *_sample_segments(
                        trigger_bits * 2.0**-32, index_bits, vias, probability
                    ),
                )
            ] = True
        changed = np.flatnonzero(is_changed)
        lengths[changed] = evaluate(
            children.take(changed, axis=0), search_idx.take(changed)
        )
        return orders.take(self._successors, axis=0), lengths.take(self._successors)


def _sample_segments(
    uniform_draws: np.ndarray, bits: np.ndarray, size: np.ndarray, probability: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample rows with the given probability, and return them with segment bounds i < j for each."""
    rows = np.flatnonzero((uniform_draws < probability) & (size >= 2))
    first = (uniform_draws[rows] / probability * size[rows]).astype(np.int32)
    second = (bits[rows] * (size[rows] - 1) >> 32).astype(np.int32)
    return rows, np.minimum(first, second), np.maximum(first, second + 1)


def _apply_crossover(
    orders: np.ndarray, rows: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Apply order crossover in place, using each row's paired row as donor. Return the rows that may have changed.

    Identical parents, which make up most of a converged population, are skipped.
    """
    row_bytes = orders.view(f"S{orders.shape[1] * orders.itemsize}").ravel()
    parents_differ = (row_bytes[::2] != row_bytes[1::2])[rows >> 1]
    rows = rows[parents_differ]
    i = i[parents_differ, None]
    j = j[parents_differ, None]
    parent = orders.take(rows, axis=0)
    donor = orders.take(rows ^ 1, axis=0)
    width = orders.shape[1]
    position = np.arange(width, dtype=np.int32)
    end_stop = parent[:, -1:]
    head = position < i
    tail = (position > j) & (parent != end_stop)

    row_offsets = np.arange(len(rows))[:, None] * width - 1
    outside_segment = np.empty(parent.size, dtype=bool)
    outside_segment[parent + row_offsets] = head | tail
    donor_mask = outside_segment.take(donor + row_offsets)

    # Concatenating each row with itself turns the wraparound scan starting after j into a left-to-right scan.
    fill = np.hstack([donor, donor]).compress(
        np.hstack([donor_mask & tail, donor_mask & ~tail]).ravel()
    )
    doubled = np.hstack([parent, parent])
    doubled[np.hstack([tail, head])] = fill
    orders[rows] = np.where(head, doubled[:, width:], doubled[:, :width])
    return rows


def _apply_swap_mutation(
    orders: np.ndarray, rows: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    orders[rows, i], orders[rows, j] = orders[rows, j], orders[rows, i]
    return rows


def _apply_inversion_mutation(
    orders: np.ndarray, rows: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    position = np.arange(orders.shape[1])
    i = i[:, None]
    j = j[:, None]
    source_idx = np.where((i <= position) & (position <= j), i + j - position, position)
    orders[rows] = orders.take(source_idx + rows[:, None] * orders.shape[1])
    return rows
