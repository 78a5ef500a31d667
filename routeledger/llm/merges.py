"""Compatibility checks for adjacent BPE tokens.

A token sequence is the BPE encoding of its text if and only if re-encoding each adjacent pair on its own yields the
same two tokens (Berglund and van der Merwe, 2023). This allows BPE to run as a left-to-right search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from math import inf

import numpy as np

# Sentinel for the predecessor of a word's first token.
NO_TOKEN = -1

# Number of slots in the per-task compatibility cache; a prime.
_SLOTS = 2_097_143


class MergeCompatibility:
    """Check token adjacency. `spellings` holds each token's unmerged symbols; `rank_of` is inf for unmergeable pairs."""

    def __init__(
        self, spellings: Sequence[Sequence[str]], rank_of: Callable[[str, str], float]
    ):
        self.spellings, self.rank_of = spellings, rank_of
        self.histories: dict[int, list[tuple[float, str, str]]] = {}

    @cached_property
    def remembered(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_SLOTS, -1), np.zeros(_SLOTS, bool)

    def allow_all(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        cached_keys, cached_results = self.remembered
        pair_keys = (left_tokens.astype(np.int64) - NO_TOKEN) * len(
            self.spellings
        ) + right_tokens
        slots = pair_keys % _SLOTS
        results = cached_results[slots]
        misses = np.flatnonzero(cached_keys[slots] != pair_keys)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            new_results = np.fromiter(
                map(
                    self._stay_apart,
                    left_tokens[misses[first_indices]].tolist(),
                    right_tokens[misses[first_indices]].tolist(),
                ),
                bool,
            )
            (
                cached_keys[new_keys % _SLOTS],
                cached_results[new_keys % _SLOTS],
                results[misses],
            ) = (new_keys, new_results, new_results[inverse])
        return results

    def allow(self, left: int, right: int) -> bool:
        cached_keys, cached_results = self.remembered
        pair_key = (left - NO_TOKEN) * len(self.spellings) + right
        if cached_keys[pair_key % _SLOTS] != pair_key:
            cached_keys[pair_key % _SLOTS], cached_results[pair_key % _SLOTS] = (
                pair_key,
                self._stay_apart(left, right),
            )
        return cached_results[pair_key % _SLOTS]

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) before each of a token's merges and after the last one.

        The history is empty for a token that BPE never produces.
        """
        symbols, history = list(self.spellings[token]), []
        while True:
            ranks = [self.rank_of(*pair) for pair in pairwise(symbols)]
            rank = min(ranks, default=inf)
            history.append((rank, symbols[0], symbols[-1]))
            if rank == inf:
                return self.histories.setdefault(
                    token, history if len(symbols) == 1 else []
                )
            index = ranks.index(rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both merge histories in rank order and check that no merge across the token boundary takes priority."""
        right_history = self.histories.get(right) or self._history(right)
        if left == NO_TOKEN or not right_history:
            return bool(right_history)
        left_steps = iter(self.histories.get(left) or self._history(left))
        right_steps = iter(right_history)
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.rank_of(tail, head)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_steps)
            elif left_rank < inf:
                left_rank, _, tail = next(left_steps)
            else:
                return True
