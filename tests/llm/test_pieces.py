from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from routeledger.llm import pieces, queries
from routeledger.llm.lattice import Lattice, code_points, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_texts,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"abe .1\n\t▁é😀中𝔘\x00",
    "the",
    "ing",
    "aaaa",
    "   ",
    " " * 17,
    "<s>",
    "=====",
]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(pieces.PIECE_BPE))


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def codec_and_library(request):
    """Return a codec and its SentencePiece reference.

    The unigram model reuses the BPE vocabulary with synthetic scores and no byte-fallback pieces.
    """
    model_proto = read_tokenizer(pieces.PIECE_BPE)
    rng = Random(1)
    if request.param == "unigram":
        model = pytest.importorskip(
            "sentencepiece.sentencepiece_model_pb2"
        ).ModelProto.FromString(model_proto)
        model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
            model.trainer_spec.UNIGRAM,
            False,
        )
        del model.pieces[3:259]
        for piece in model.pieces:
            piece.score = -rng.randrange(2**12, 2**15) / 2**10
        model_proto = model.SerializeToString()
    return pieces.PieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@given(texts=st.lists(edge_case_texts, min_size=1, max_size=40))
def test_encode_and_decode_match_sentencepiece(codec_and_library, texts):
    codec, reference = codec_and_library
    assert codec.encode(texts).to_pylist() == reference.encode(texts)
    assert codec.decode(codec.encode(texts)) == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@given(ids=st.lists(st.integers(0, 400), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec_and_library, ids):
    codec, reference = codec_and_library
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        reference.decode(ids)
    ]


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, 0)),
    st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_viterbi_finds_optimal_segmentation(scores, words, min_batch_size):
    scores = {"a": -5, "b": -5} | scores

    def best_score(word):
        return (
            max(
                score + best_score(word[len(p) :])
                for p, score in scores.items()
                if word.startswith(p)
            )
            if word
            else 0
        )

    lattice = Lattice(
        {
            piece: (token_id, float(scores[piece]))
            for token_id, piece in enumerate(scores)
        },
        None,
    )
    actual = lattice.search(code_points(words), min_batch_size).scores[:-1]
    assert np.array_equal(
        actual, [best_score(word[: i + 1]) for word in words for i in range(len(word))]
    )


def test_sample_data_piece_ids_match_sentencepiece(spark, sample_data, library):
    rows = collect_sorted(queries.encode_pieces(spark, sample_data))
    assert [row["piece_ids"] for row in rows] == library.encode(read_texts(sample_data))
    assert all(
        row["round_trips"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_round_trip_handles_edge_case_rows(spark, library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, *range(8)]),
        "piece_ids",
        "decoded",
    )
    rows = collect_sorted(pieces.decode(pieces.encode(docs)))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row["text"] or ""
        assert row["piece_ids"] == library.encode(text)
        assert (row["decoded"], row["round_trips"]) == (
            text.replace("▁", " "),
            "▁" not in text,
        )
    assert pieces.encode(docs.limit(0)).isEmpty()


def test_decode_handles_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(0, None), (1, [None, 10**6, -1, 2**40])],
        "doc_id int, piece_ids array<bigint>",
    )
    assert [row["decoded"] for row in collect_sorted(pieces.decode(df))] == [
        "",
        " ⁇ " * 4,
    ]
