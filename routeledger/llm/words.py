"""Tokenize a batch of texts into words and hashed shingles without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from routeledger.llm.batches import concat_ranges

# A word is a run of bytes of the same class; class 0 marks delimiters. Non-ASCII bytes count as letters.
_BYTES = [bytes([value]) for value in range(256)]
BETWEEN_SPACES = bytes(not byte.isspace() for byte in _BYTES)
ALPHANUMERIC = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
WORDS_AND_MARKS = bytes(
    a + b for a, b in zip(BETWEEN_SPACES, ALPHANUMERIC, strict=True)
)


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab)),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        vocab_hashes, indices = self.vocabulary()
        return vocab_hashes[indices]


class Shingles(NamedTuple):
    """Word n-grams, each described by its source text index, first word index and word count."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        shingle_hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(self.sizes.max(initial=0)):
            extended_hashes = combine_hashes(
                shingle_hashes, word_hashes.take(self.starts + offset, mode="clip")
            )
            np.copyto(shingle_hashes, extended_hashes, where=self.sizes > offset)
        return shingle_hashes


def split_words(texts: pa.Array, classes: bytes = BETWEEN_SPACES) -> Words:
    data, text_bounds = raw_bytes(texts)
    byte_classes = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_word = byte_classes[run_offsets[:-1]] != 0
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(is_word),
        [None, pa.py_buffer(run_offsets), pa.py_buffer(data)],
    )
    return Words(
        runs.filter(is_word), run_offsets[:-1][is_word].searchsorted(text_bounds)
    )


def shingles(bounds: np.ndarray, length: int) -> Shingles:
    """Return all `length`-word shingles, including duplicates. A shorter text yields one, or none if it has no words."""
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    return Shingles(
        text_indices,
        concat_ranges(bounds[:-1], shingle_counts),
        np.minimum(word_counts, length)[text_indices],
    )


def combine_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last word."""
    mixed = (prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ (mixed >> np.uint64(32))


def raw_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a null-free text array, with each start offset and the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
    ), bounds - bounds[0]
