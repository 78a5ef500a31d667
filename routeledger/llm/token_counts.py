"""Exact token counts for every prefix of a text, used for totals, token budgets and truncation.

A prefix's count is the result of tokenizing that prefix on its own. The count can decrease as the prefix grows, when an
extra character completes a long token, so it cannot be derived from the token offsets of the full text.

Tokenizer files must be byte-level BPE in the `tokenizers` format, with or without an end-of-word suffix. If the
tokenizer applies NFC normalization, prefixes refer to the normalized text, which is almost always identical to the
input. None of these operations shuffle.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Regex, normalizers

from routeledger.llm.batches import with_computed_fields, to_list_array, concat_ranges
from routeledger.llm.expressions import sanitize_text
from routeledger.llm.lattice import (
    CODE_POINTS,
    TOKENIZER_SLICE_BYTES,
    Lattice,
    Spans,
    code_points,
    distinct_spans,
    read_tokenizer,
)
from routeledger.llm.merges import NO_TOKEN, MergeCompatibility

WORD_BPE = "word_bpe_49k.json"

# Pre-tokenization pattern for tokenizers that drop whitespace. The others keep digits together and keep a leading space.
_WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_BYTES = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))

_CLASS_MARKS = ((r"\p{L}", "x"), (r"\p{N}", "0"), (r"\s", " "), (r"[^x0 ]", "!"))
_DIGIT, _BLANK = b"0 "

# The only character that lowercases to two code points.
_DOTTED_I = "İ"


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path = WORD_BPE,
    budgets: Sequence[int] = (),
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `fit_chars`, the length of the longest prefix within each token budget.

    No special tokens are added, but any that appear in the text count as one token each. An empty text has no tokens.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError(f"budgets cannot be negative: {budgets}")

    def compute_fields(_: str, counts: np.ndarray) -> dict:
        return {
            "n_tokens": counts[-1],
            "fit_chars": [_longest_prefix(counts, budget) for budget in budgets],
        }

    counts_df = _with_prefix_count_fields(
        docs,
        tokenizer,
        text,
        "n_tokens bigint, fit_chars array<bigint>",
        compute_fields,
    )
    return counts_df.withColumn(
        "n_bytes", coalesce(octet_length(text), lit(0)).cast("long")
    )


def truncate(
    docs: DataFrame, budget: int, tokenizer: str | Path = WORD_BPE, text: str = "text"
) -> DataFrame:
    """Add `truncated`, the longest prefix that has at most `budget` tokens, and its `n_tokens`."""
    if budget < 0:
        raise ValueError(f"the budget cannot be negative: {budget}")

    def compute_fields(normalized_text: str, counts: np.ndarray) -> dict:
        length = _longest_prefix(counts, budget)
        return {"truncated": normalized_text[:length], "n_tokens": counts[length]}

    return _with_prefix_count_fields(
        docs, tokenizer, text, "truncated string, n_tokens bigint", compute_fields
    )


def prefix_counts(
    docs: DataFrame, tokenizer: str | Path = WORD_BPE, text: str = "text"
) -> DataFrame:
    """Add `prefix_tokens` for downstream SQL queries. Element i is the token count of the first i code points."""
    return _with_prefix_count_fields(
        docs,
        tokenizer,
        text,
        "prefix_tokens array<int>",
        lambda _, counts: {"prefix_tokens": counts},
    )


def _with_prefix_count_fields(
    docs: DataFrame,
    tokenizer: str | Path,
    text: str,
    output_schema: str,
    compute_fields: Callable[..., dict],
) -> DataFrame:
    counter = PrefixCounter(json.loads(read_tokenizer(tokenizer)))

    def process_batch(texts: pa.Array) -> dict:
        normalized_texts = [counter.compose(text) for text in texts.to_pylist()]
        rows = list(
            map(compute_fields, normalized_texts, counter.tables(normalized_texts))
        )
        return {name: [row[name] for row in rows] for name in rows[0]}

    return with_computed_fields(
        docs, sanitize_text(text), output_schema, process_batch, TOKENIZER_SLICE_BYTES
    )


def _longest_prefix(counts: np.ndarray, budget: int) -> int:
    return (
        len(counts) - 1
        if counts[-1] <= budget
        else int(np.flatnonzero(counts <= budget)[-1])
    )


class PrefixCounter:
    """Compute the token count of every prefix using dynamic programming.

    Of the tokens ending at a given byte, exactly one is compatible with the last token of the preceding prefix, so the
    count at that byte is that prefix's count plus one. Words are tokenized independently, so their counts sum to the
    text's count.
    """

    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        normalizer_json = json.dumps(config["normalizer"])
        pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
        self.keeps_space = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if "merges" not in model or not (
            self.keeps_space
            or pre_tokenizer.get("pattern") == {"Regex": _WORDS_WITHOUT_SPACE}
        ):
            raise ValueError(
                "the tokenizer is not byte-level BPE with one of the two usual word patterns"
            )
        self.composes = '"NFC"' in normalizer_json
        self.lowers = '"Lowercase"' in normalizer_json
        special_token_pattern = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self.specials = re.compile(f"({special_token_pattern or '(?!)'})")

        # Match tokens by their bytes, decoded as Latin-1. The end-of-word suffix is part of a token's last symbol.
        suffix = model["end_of_word_suffix"] or ""
        inner_tokens = {}
        word_end_tokens = {}
        token_symbols = [()] * (max(model["vocab"].values()) + 1)
        for token, token_id in model["vocab"].items():
            base_token = token.removesuffix(suffix)
            token_symbols[token_id] = (
                token
                if base_token == token
                else (*base_token[:-1], base_token[-1] + suffix)
            )
            if base_token == token:
                inner_tokens[base_token.translate(_TO_BYTES)] = token_id, 0.0
            if token.endswith(suffix):
                word_end_tokens[base_token.translate(_TO_BYTES)] = token_id
        merge_ranks = {
            merge if isinstance(merge, str) else " ".join(merge): rank
            for rank, merge in enumerate(model["merges"])
        }
        self.lattice = Lattice(
            inner_tokens,
            MergeCompatibility(
                token_symbols, lambda a, b: merge_ranks.get(f"{a} {b}", inf)
            ),
            word_end_tokens,
        )

    def compose(self, text: str) -> str:
        if self.composes and not unicodedata.is_normalized("NFC", text):
            return normalizers.NFC().normalize_str(text)
        return text

    def tables(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield an array of token counts for each normalized text, indexed by prefix length in code points.

        A partial special token is treated as ordinary text. Once complete, it counts as a single token.
        """
        splits = [self.specials.split(text) for text in texts]
        segments = []
        for *parts, trailing_text in splits:
            for preceding_text, special_token in zip(
                parts[::2], parts[1::2], strict=True
            ):
                segments += [preceding_text + special_token[:-1], preceding_text]
            segments.append(trailing_text)
        segment_counts = self._plain_tables(segments)
        for parts in splits:
            count_arrays, total = [], 0
            for _ in parts[1::2]:
                count_arrays.append(total + next(segment_counts))
                total += next(segment_counts)[-1] + 1
            yield np.concatenate([*count_arrays, total + next(segment_counts)])

    def _plain_tables(self, texts: list[str]) -> Iterator[np.ndarray]:
        text_spans = code_points(
            [text.replace(_DOTTED_I, _DOTTED_I.lower()) for text in texts]
            if self.lowers
            else texts
        )
        counts = self._running_counts(text_spans)
        for text, (start, end) in zip(
            texts, pairwise(text_spans.bounds.tolist()), strict=True
        ):
            text_counts = counts[start : end + 1] - counts[start]
            yield (
                text_counts
                if end - start == len(text)
                else text_counts[np.cumsum([0, *(1 + (c == _DOTTED_I) for c in text)])]
            )

    def _running_counts(self, texts: Spans) -> np.ndarray:
        symbols, char_classes = self._lower_and_classify(texts.symbols)
        is_text_boundary = np.zeros(len(symbols) + 1, bool)
        is_text_boundary[texts.bounds] = True
        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self.keeps_space:
            # Split off the last whitespace character before a word, and attach it to the word if it is a space.
            run_bounds = np.flatnonzero(is_word_start)
            is_gap = (char_classes[run_bounds[:-1]] == _BLANK) & ~is_text_boundary[
                run_bounds[1:]
            ]
            gap_starts = run_bounds[:-1][is_gap]
            gap_ends = run_bounds[1:][is_gap]
            is_word_start[gap_ends - 1], is_word_start[gap_ends] = True, symbols[
                gap_ends - 1
            ] != ord(" ")
        else:
            is_word_start[:-1] |= char_classes == _DIGIT
        long_contraction_starts = _split_contractions(
            symbols, is_word_start, is_text_boundary
        )
        deltas = self._steps(Spans(symbols, np.flatnonzero(is_word_start)))
        counts = np.zeros(len(symbols) + 1, np.int32)
        np.cumsum(
            deltas if self.keeps_space else deltas * (char_classes != _BLANK),
            out=counts[1:],
        )

        # Prefixes ending in a partial contraction or in whitespace are pre-tokenized differently from the full text.
        counts[long_contraction_starts + 2] = counts[long_contraction_starts] + 2
        if self.keeps_space:
            starts = gap_starts[gap_ends - gap_starts > 1]
            sizes = (gap_ends - gap_starts)[gap_ends - gap_starts > 1]
            gaps = Spans(symbols[concat_ranges(starts, sizes)], np.cumsum([0, *sizes]))
            counts[starts + sizes] = counts[starts] + np.add.reduceat(
                self._steps(gaps), gaps.bounds[:-1], dtype=int
            )
        return counts

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(CODE_POINTS, "<u4"), np.zeros(CODE_POINTS, np.uint8)

    def _lower_and_classify(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points, lowercased if the tokenizer requires it, and their character classes.

        `tokenizers` has its own Unicode tables, so each character is looked up there on first use and cached.
        """
        lowercase_cache, class_cache = self._characters
        char_classes = class_cache.take(symbols)
        if not char_classes.all():
            classifier = normalizers.Sequence(
                [
                    normalizers.Replace(Regex(pattern), marker)
                    for pattern, marker in _CLASS_MARKS
                ]
            )
            for symbol in np.flatnonzero(
                np.bincount(symbols[char_classes == 0])
            ).tolist():
                normalized_char = (
                    normalizers.Lowercase().normalize_str(chr(symbol))
                    if self.lowers
                    else chr(symbol)
                )
                lowercase_cache[symbol], class_cache[symbol] = ord(
                    normalized_char
                ), ord(classifier.normalize_str(normalized_char))
            char_classes = class_cache.take(symbols)
        return lowercase_cache.take(symbols), char_classes

    def _steps(self, words: Spans) -> np.ndarray:
        """Return the change in a word's token count caused by each of its characters."""
        distinct_words, inverse_indices = distinct_spans(words)
        utf8_bytes = np.frombuffer(
            distinct_words.symbols.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
        counts = self._word_counts(Spans(utf8_bytes, offsets[distinct_words.bounds]))[
            offsets[1:] - 1
        ]
        deltas = np.diff(counts, prepend=0)
        deltas[distinct_words.bounds[:-1]] = counts[distinct_words.bounds[:-1]]
        return (
            to_list_array(deltas.astype(np.int16), np.diff(distinct_words.bounds))
            .take(inverse_indices)
            .flatten()
            .to_numpy()
        )

    def _word_counts(self, words: Spans) -> np.ndarray:
        """Count the tokens in each prefix as a standalone word: a path of inner tokens plus an end-of-word token."""
        lattice = self.lattice
        paths = self.lattice.search(words)
        word_starts = np.repeat(words.bounds[:-1], np.diff(words.bounds))
        positions = np.arange(len(words.symbols))
        counts = np.zeros(len(words.symbols), int)
        pieces = lattice.longest[paths.states[:-1]]
        while len(positions):
            previous_positions = positions - lattice.sizes[pieces]
            token_ids = lattice.other_tokens[pieces]
            previous_positions[previous_positions < word_starts[positions]] = -1
            can_end_word = token_ids != NO_TOKEN
            can_end_word[can_end_word] = lattice.neighbours.allow_all(
                paths.last[previous_positions[can_end_word]], token_ids[can_end_word]
            )
            counts[positions] = paths.lengths[previous_positions] + 1
            pieces = lattice.output_links[pieces]
            unresolved_indices = np.flatnonzero(~can_end_word & (pieces > 0))
            positions = positions[unresolved_indices]
            pieces = pieces[unresolved_indices]
        return counts


def _split_contractions(
    symbols: np.ndarray, is_word_start: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Mark each contraction whose apostrophe starts a word as a separate word, updating `is_word_start` in place.

    Return the start offsets of the two-letter contractions.
    """
    apostrophes = np.flatnonzero((symbols == ord("'")) & is_word_start[:-1])
    long_contraction_starts = []
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[symbols[starts + offset] == ord(letter)]
        is_word_start[starts + 1], is_word_start[starts + len(contraction)] = (
            False,
            True,
        )
        long_contraction_starts += [starts] * (len(contraction) == 3)
    return np.concatenate(long_contraction_starts)
