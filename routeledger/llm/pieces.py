"""SentencePiece encoding and decoding, with token ids that match the `sentencepiece` library.

Encoding uses the single-pass Viterbi search in `lattice`, driven by an Aho-Corasick automaton over the model's pieces.
Unigram scores are log probabilities and are summed along a path. BPE scores are only merge ranks, so a BPE step
scores 0 if its piece is compatible with the previous one and negative infinity otherwise. The only remaining path
is the BPE encoding.

The library is used only to load the vocabulary and apply the model's text normalization rules. No shuffle is required.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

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
from routeledger.llm.merges import MergeCompatibility
from routeledger.llm.words import raw_bytes

PIECE_BPE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
_SPACE = "▁"

# Model protobuf constants: field numbers (pieces, trainer spec, and the type field of each), model types and piece types.
_PIECE, _TRAINING, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_path: str | Path = PIECE_BPE, text_col: str = "text"
) -> DataFrame:
    """Add `piece_ids`, `n_pieces` and `round_trips` (whether decoding the ids reproduces the text).

    No BOS or EOS token is added, so an empty text has no ids. Out-of-vocabulary characters fall back to their UTF-8
    bytes if the model has byte pieces, and to the unknown piece otherwise.
    """
    codec = PieceCodec(read_tokenizer(model_path))

    def encode_batch(texts: pa.Array) -> dict:
        texts = texts.to_pylist()
        ids = codec.encode(texts)
        round_trips = [
            original == decoded
            for original, decoded in zip(texts, codec.decode(ids), strict=True)
        ]
        return {
            "piece_ids": ids,
            "n_pieces": ids.value_lengths(),
            "round_trips": round_trips,
        }

    schema = "piece_ids array<int>, n_pieces bigint, round_trips boolean"
    return with_computed_fields(
        docs, sanitize_text(text_col), schema, encode_batch, TOKENIZER_SLICE_BYTES
    )


def decode(
    df: DataFrame, model_path: str | Path = PIECE_BPE, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add the `decoded` text. Null lists are treated as empty; null or out-of-range ids map to the unknown piece."""
    codec = PieceCodec(read_tokenizer(model_path))
    ids = coalesce(col(ids_col).try_cast("array<int>"), array())
    return with_computed_fields(
        df, ids, "decoded string", lambda ids: {"decoded": codec.decode(ids)}
    )


class PieceCodec:
    """SentencePiece codec. Splits texts at character pairs found in no piece and encodes each distinct word once."""

    def __init__(self, content: bytes):
        self.library, (model_type, piece_types) = SentencePieceProcessor(
            model_proto=content
        ), _parse_model_types(content)
        if model_type not in (_UNIGRAM, _BPE) or not set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "the model must be unigram or BPE, without user-defined or unused pieces"
            )
        tokens = list(range(len(piece_types)))
        pieces = self.library.id_to_piece(tokens)
        scores = self.library.get_score(tokens)
        normal_pieces = {
            pieces[token]: token for token in tokens if piece_types[token] == _NORMAL
        }
        if model_type == _BPE:
            ranks = {piece: -scores[token] for piece, token in normal_pieces.items()}
            compatibility = MergeCompatibility(
                pieces, lambda left, right: ranks.get(left + right, inf)
            )
            self.lattice = Lattice(
                {piece: (token, 0.0) for piece, token in normal_pieces.items()},
                compatibility,
            )
        else:
            self.lattice = Lattice(
                {
                    piece: (token, scores[token])
                    for piece, token in normal_pieces.items()
                },
                None,
            )
        self.sizes = np.array([len(piece) for piece in pieces])
        self.is_known = np.zeros(CODE_POINTS, bool)
        self.may_join = np.zeros(2**16, bool)
        self.is_known[[ord(piece) for piece in normal_pieces if len(piece) == 1]] = True
        char_pairs = code_points(
            [a + b for piece in normal_pieces for a, b in pairwise(piece)]
        ).symbols
        self.may_join[_hash_char_pairs(char_pairs[::2], char_pairs[1::2])] = True

        self.unknown = piece_types.index(_UNKNOWN)
        self.byte_tokens = sorted(
            (token for token in tokens if piece_types[token] == _BYTE),
            key=pieces.__getitem__,
        )
        self.prefix = _SPACE if self.library.normalize("a").startswith(_SPACE) else ""
        special_surfaces = {_UNKNOWN: self.library.decode([self.unknown]), _CONTROL: ""}
        self.surfaces = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if piece_type == _BYTE
                else special_surfaces.get(piece_type, piece).encode()
            )
            for piece, piece_type in zip(pieces, piece_types, strict=True)
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        symbols, text_bounds = code_points(
            [self.library.normalize(text) for text in texts]
        )
        is_known = self.is_known.take(symbols)
        is_boundary = np.ones(len(symbols) + 1, bool)
        can_split = ~self.may_join.take(_hash_char_pairs(symbols[:-1], symbols[1:]))
        is_boundary[1:-1] = (is_known[1:] != is_known[:-1]) | (is_known[1:] & can_split)
        is_boundary[text_bounds] = True
        words = Spans(symbols, np.flatnonzero(is_boundary))
        distinct_words, word_indices = distinct_spans(words)
        ids = self._encode_words(distinct_words).take(word_indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(words.bounds.searchsorted(text_bounds)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        tokens = np.where(
            (tokens < 0) | (tokens >= len(self.surfaces)), self.unknown, tokens
        )
        data, starts = raw_bytes(self.surfaces.take(tokens))
        texts = (
            _decode_utf8(data[start:end])
            for start, end in pairwise(starts[offsets - offsets[0]].tolist())
        )
        return [text.removeprefix(self.prefix).replace(_SPACE, " ") for text in texts]

    def _encode_words(self, words: Spans) -> pa.ListArray:
        starts = words.bounds[:-1]
        sizes = np.diff(words.bounds)
        is_known = self.is_known[words.symbols[starts]]
        known_words = Spans(
            words.symbols[concat_ranges(starts[is_known], sizes[is_known])],
            np.append(0, sizes[is_known].cumsum()),
        )
        unknown_bounds = zip(
            starts[~is_known], words.bounds[1:][~is_known], strict=True
        )
        fallbacks = pa.array(
            [self._fall_back(words.symbols[a:b]) for a, b in unknown_bounds],
            pa.list_(pa.int32()),
        )
        word_indices = (
            np.where(is_known, is_known.cumsum(), is_known.sum() + (~is_known).cumsum())
            - 1
        )
        return pa.concat_arrays([self._best_paths(known_words), fallbacks]).take(
            word_indices
        )

    def _best_paths(self, words: Spans) -> pa.ListArray:
        paths = self.lattice.search(words)
        indices = words.bounds[1:] - 1
        lengths = paths.lengths[indices]
        tokens = np.empty(lengths.sum(), np.int32)
        out_indices = lengths.cumsum() - 1
        while len(indices):
            tokens[out_indices] = paths.last[indices]
            has_more = paths.lengths[indices] > 1
            indices = (indices - self.sizes[paths.last[indices]])[has_more]
            out_indices = out_indices[has_more] - 1
        return to_list_array(tokens, lengths)

    def _fall_back(self, symbols: np.ndarray) -> list[int]:
        data = symbols.tobytes().decode("utf-32-le").encode()
        return (
            [self.byte_tokens[byte] for byte in data]
            if self.byte_tokens
            else [self.unknown]
        )


def _hash_char_pairs(left_chars: np.ndarray, right_chars: np.ndarray) -> np.ndarray:
    """Return a 16-bit hash of each character pair. A collision only makes a word longer than necessary."""
    return left_chars.astype(np.uint16) * np.uint16(257) + right_chars.astype(np.uint16)


def _parse_model_types(content: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which the library does not expose."""
    field_types = [
        (field_number, dict(_iter_protobuf_fields(payload)).get(_TYPE, 1))
        for field_number, payload in _iter_protobuf_fields(content)
        if field_number <= _TRAINING
    ]
    return dict(field_types).get(_TRAINING, _UNIGRAM), [
        piece_type for field_number, piece_type in field_types if field_number == _PIECE
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
