"""Lattice search shared by both tokenizers: find the best segmentation of every prefix of a word into pieces.

An Aho-Corasick automaton over the pieces scans each word once. At each position, its output links list the pieces that
end there, longest first, and each piece relaxes the best score for that position (Viterbi).
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routeledger.llm.merges import NO_TOKEN, MergeCompatibility
from routeledger.llm.words import raw_bytes

CODE_POINTS = 0x110000

# Words are deduplicated within each slice before the search, so tokenizers use larger slices than other steps.
TOKENIZER_SLICE_BYTES = 4 * 2**20

_ROOT = 0


def read_tokenizer(path: str | Path) -> bytes:
    """Read a vocabulary file. Relative paths are resolved against TOKENIZER_DIR if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class Spans(NamedTuple):
    """Texts or words concatenated into a flat integer array. Span i is `symbols[bounds[i]:bounds[i + 1]]`."""

    symbols: np.ndarray
    bounds: np.ndarray


def code_points(texts: list[str]) -> Spans:
    return Spans(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
        np.cumsum([0, *map(len, texts)]),
    )


def distinct_spans(spans: Spans) -> tuple[Spans, np.ndarray]:
    """Deduplicate spans of code points. Return the distinct spans and each input span's index into them."""
    buffers = [None, pa.py_buffer(spans.bounds * 4), pa.py_buffer(spans.symbols)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(spans.bounds) - 1, buffers
    ).dictionary_encode()
    data, offsets = raw_bytes(encoded.dictionary)
    return Spans(np.frombuffer(data, "<u4"), offsets // 4), encoded.indices.to_numpy()


class Paths(NamedTuple):
    """The automaton state and the best path's score, last token and length for the prefix ending at each symbol.

    A sentinel entry at index -1 represents the empty prefix of every word.
    """

    states: np.ndarray
    scores: np.ndarray
    last: np.ndarray
    lengths: np.ndarray


class Lattice:
    """Viterbi search over `pieces`, which maps each piece to its token id and a score of at most 0.

    `match_only_pieces` are matched but never selected. If given, `compatibility` restricts which tokens may be adjacent.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        compatibility: MergeCompatibility | None,
        match_only_pieces: Mapping[str, int] | None = None,
    ):
        match_only_pieces = match_only_pieces or {}
        patterns = {*pieces, *match_only_pieces}
        # Each state is a prefix of a piece. This ordering keeps the arcs sorted, with arc i leading to state i.
        prefixes = sorted(_prefixes(patterns), key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        arcs, failures, outputs = [-1], [_ROOT], [_ROOT]
        for prefix in prefixes[1:]:
            arcs.append(states[prefix[:-1]] * CODE_POINTS + ord(prefix[-1]))
            failures.append(
                next(
                    states[prefix[i:]]
                    for i in range(1, len(prefix) + 1)
                    if prefix[i:] in states
                )
            )
            outputs.append(
                states[prefix] if prefix in patterns else outputs[failures[-1]]
            )
        self.arcs = np.array([*arcs, len(prefixes) * CODE_POINTS])
        self.failures = np.array(failures)
        self.longest = np.array(outputs)
        self.output_links = self.longest[self.failures]
        self.sizes = np.array([len(prefix) for prefix in prefixes])
        self.tokens, self.scores = map(
            np.array, zip(*(pieces.get(p, (NO_TOKEN, -np.inf)) for p in prefixes))
        )
        self.other_tokens = np.array(
            [match_only_pieces.get(prefix, NO_TOKEN) for prefix in prefixes]
        )
        self.neighbours = compatibility

    def search(self, words: Spans, min_batch_size: int = 32) -> Paths:
        """Search all words in vectorized steps, then finish the longest few one by one. Each symbol must be a piece."""
        size = len(words.symbols) + 1
        paths = Paths(
            np.zeros(size, int),
            np.full(size, -np.inf),
            np.full(size, NO_TOKEN),
            np.zeros(size, int),
        )
        paths.scores[-1] = 0
        starts = words.bounds[:-1]
        ends = words.bounds[1:]
        position = 0
        while len(starts) >= min_batch_size:
            self._read_next(words.symbols, paths, starts + position, position)
            position += 1
            starts, ends = (
                starts[starts + position < ends],
                ends[starts + position < ends],
            )
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            self._read_rest(
                words.symbols[start + position : end].tolist(), paths, start, position
            )
        return paths

    def _read_next(
        self, symbols: np.ndarray, paths: Paths, indices: np.ndarray, position: int
    ) -> None:
        pending = indices
        states = paths.states[indices - 1] if position else np.full(len(indices), _ROOT)
        while len(pending):
            arc_keys = states * CODE_POINTS + symbols[pending]
            paths.states[pending] = arcs = self.arcs.searchsorted(arc_keys)
            failed = np.flatnonzero(self.arcs[arcs] != arc_keys)
            pending = pending[failed]
            states = self.failures[states[failed]]
        pieces = self.longest[paths.states[indices]]
        while len(indices):
            prev_indices = np.where(
                self.sizes[pieces] > position, -1, indices - self.sizes[pieces]
            )
            scores = paths.scores[prev_indices] + self.scores[pieces]
            tokens = self.tokens[pieces]
            improved = np.flatnonzero(scores > paths.scores[indices])
            if self.neighbours:
                improved = improved[
                    self.neighbours.allow_all(
                        paths.last[prev_indices[improved]], tokens[improved]
                    )
                ]
            paths.scores[indices[improved]], paths.last[indices[improved]] = (
                scores[improved],
                tokens[improved],
            )
            paths.lengths[indices[improved]] = paths.lengths[prev_indices[improved]] + 1
            pieces = self.output_links[pieces]
            can_improve = np.flatnonzero(
                (pieces != _ROOT) & (paths.scores[indices] < 0)
            )
            indices = indices[can_improve]
            pieces = pieces[can_improve]

    def _read_rest(
        self, symbols: list[int], paths: Paths, start: int, position: int
    ) -> None:
        states, scores, last_tokens, lengths = map(memoryview, paths)
        tables = (
            self.arcs,
            self.failures,
            self.longest,
            self.output_links,
            self.sizes,
            self.tokens,
            self.scores,
        )
        arcs, failures, longest, output_links, sizes, tokens, piece_scores = map(
            memoryview, tables
        )
        state = states[start + position - 1] if position else _ROOT
        for index, symbol in enumerate(symbols, start + position):
            while (
                arcs[arc := bisect_left(arcs, state * CODE_POINTS + symbol)]
                != state * CODE_POINTS + symbol
            ):
                state = failures[state]
            states[index], state, piece = arc, arc, longest[arc]
            while piece != _ROOT and scores[index] < 0:
                prev_index = (
                    index - sizes[piece] if index - sizes[piece] >= start else -1
                )
                score = scores[prev_index] + piece_scores[piece]
                if score > scores[index] and (
                    not self.neighbours
                    or self.neighbours.allow(last_tokens[prev_index], tokens[piece])
                ):
                    scores[index], last_tokens[index], lengths[index] = (
                        score,
                        tokens[piece],
                        lengths[prev_index] + 1,
                    )
                piece = output_links[piece]


def _prefixes(pieces: Iterable[str]) -> set[str]:
    return {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
