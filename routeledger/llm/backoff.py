"""A backoff n-gram model as a weighted automaton with failure arcs, restricted to the n-grams in one block of texts.

A state is a history of up to `order` - 1 tokens, and an arc is an n-gram seen in training. If a state has no arc for
the next token, the automaton applies its backoff weight and follows the failure arc, which drops the oldest token from
the history (Allauzen, Mohri and Roark, 2003). The root has an arc for every token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from routeledger.llm.words import combine_hashes

# Token 0 is the end-of-text marker. It leads to the start state for the next text.
END = 0
ROOT = 0

# Tokens per lane. Scoring splits a block into lanes of this length and is vectorized across them.
_LANE_TOKENS = 128


class Smoothing(NamedTuple):
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002). `added` is the unigram pseudocount.

    P(w | h) = (1 - share) * (c(h w) + prior * P(w | h')) / (c(h) + prior) + share * P(w | h'), where h' is h without
    its oldest token. Only counts are needed, so the n-grams of a frequent history need not be shuffled to one task.
    """

    prior: float = 30.0
    share: float = 0.5
    added: float = 0.1


class Ngrams:
    """A trie of a block's distinct n-grams, stored in level order: the root, the unigrams, then each higher order.

    A node's n-gram is its `history` node followed by its `label`; `suffix` is the n-gram without its first token.
    """

    def __init__(self, tokens: np.ndarray, vocab_size: int, order: int):
        self.token_kinds = vocab_size
        self.levels = [slice(1, vocab_size + 1)]
        # Per level, the node of the n-gram ending at each token, or ROOT if it would cross a text boundary.
        self.endings = [tokens + 1]
        arcs = [np.arange(-1, vocab_size)]
        suffixes = [np.zeros(vocab_size + 1, np.int32)]
        is_text_start = np.roll(tokens, 1) == END
        for length in range(2, order + 1):
            histories = np.roll(self.endings[-1], 1)
            is_valid = (histories != ROOT) & (~is_text_start if length > 2 else True)
            codes, unique_arcs = pd.factorize(
                histories[is_valid] * np.int64(vocab_size) + tokens[is_valid]
            )
            arcs.append(unique_arcs)
            suffixes.append(np.empty(len(unique_arcs), np.int32))
            suffixes[-1][codes] = self.endings[-1][is_valid]
            self.levels.append(
                slice(self.levels[-1].stop, self.levels[-1].stop + len(unique_arcs))
            )
            self.endings.append(np.full(len(tokens), ROOT, np.int32))
            self.endings[-1][is_valid] = codes + self.levels[-1].start
        self.arcs = np.concatenate(arcs)
        self.suffix = np.concatenate(suffixes)
        self.history, self.label = np.divmod(self.arcs, vocab_size)

    def keys(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return a hash key for each node that is stable across blocks."""
        keys = np.zeros(len(self.arcs), np.uint64)
        for level in self.levels:
            keys[level] = combine_hashes(
                keys[self.history[level]], token_hashes[self.label[level]]
            )
        return keys

    def counts(self, token_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each non-root node that end at a token selected by `token_mask`."""
        return sum(
            np.bincount(nodes[token_mask], minlength=len(self.arcs))
            for nodes in self.endings
        )


class Automaton:
    """A backoff automaton built from corpus-wide statistics: node `counts`, `total` tokens and `vocab_size`."""

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        total: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        prior, mix_weight, pseudocount = smoothing
        unigrams = ngrams.levels[0]
        backoff = mix_weight + (1 - mix_weight) * prior / (counts + prior)
        probability = np.ones(len(counts))
        targets = np.arange(len(counts))
        probability[unigrams] = (counts[unigrams] + pseudocount) / (
            total + pseudocount * (vocab_size + 1)
        )
        for level in ngrams.levels[1:]:
            history = ngrams.history[level]
            suffix = ngrams.suffix[level]
            discounted = (1 - mix_weight) * counts[level] / (counts[history] + prior)
            probability[level] = discounted + backoff[history] * probability[suffix]
            targets[level] = np.where(
                ngrams.label[level] == END, targets[suffix], targets[level]
            )
        targets[ngrams.levels[-1]] = targets[ngrams.suffix[ngrams.levels[-1]]]
        is_arc = counts > 0
        is_arc[ROOT], is_arc[unigrams] = False, True

        self.token_kinds = ngrams.token_kinds
        self.memory = len(ngrams.levels) - 1
        self.arcs = pd.Index(ngrams.arcs[is_arc])
        self.targets = targets[is_arc]
        self.weights = np.log10(probability[is_arc])
        self.failure_targets = ngrams.suffix
        self.failure_weights = np.log10(backoff)

    def root_weights(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self.weights[tokens]

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its left context.

        A state depends only on the last few tokens, so each lane recovers its initial state from the preceding ones.
        """
        padded = np.pad(
            tokens, (self.memory, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, self.memory + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT)
        weights = np.zeros(lanes.shape[::-1])
        for labels, step_weights in zip(lanes.T, weights, strict=True):
            pending = np.arange(len(lanes))
            while len(pending):
                current = states[pending]
                arcs = self.arcs.get_indexer(
                    current * self.token_kinds + labels[pending]
                )
                has_arc = arcs >= 0
                step_weights[pending] += np.where(
                    has_arc, self.weights[arcs], self.failure_weights[current]
                )
                states[pending] = np.where(
                    has_arc, self.targets[arcs], self.failure_targets[current]
                )
                pending = pending[~has_arc]
        return weights[self.memory :].T.ravel()[: len(tokens)]
