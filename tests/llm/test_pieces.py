"""Tests for transducer encoding and decoding against the ``sentencepiece`` package."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from spoolhouse.llm import pieces
from spoolhouse.llm.piece_transducer import read_piece_model
from spoolhouse.llm.vocabulary_files import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "a",
    "aaaa",
    "the",
    "ing",
    "=",
    "----",
    "é",
    "<s>",
]
# Inputs that normalisation composes, expands, case-folds, replaces with a space or removes.
FRAGMENTS += [
    "e\u0301",
    "\u0323",
    "\u1100\u1161",
    "ｶﾞ",
    "ﬃ",
    "ﷺ",
    "´",
    "THE",
    "\u00a0",
    "\x01",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)
IDS = st.lists(
    st.integers(0, 262) | st.integers(0, 31_999) | st.just(28_705), max_size=8
)

CHARACTER_MAPS = {"mapping": "nmt_nfkc", "folding and squeezing": "nmt_nfkc_cf"}
MODEL_VARIANTS = [
    "as published",
    "squeezing",
    "no leading space",
    "unigram",
    *CHARACTER_MAPS,
]


def load_public_model() -> ModelProto:
    return ModelProto.FromString(
        resolve_tokenizer_path("piece_bpe_32k.model").read_bytes()
    )


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def codec(request, tmp_path_factory):
    """Return the encoder, decoder and reference processor for the public model or a variant."""
    spec = load_public_model()
    spec.normalizer_spec.remove_extra_whitespaces = "squeezing" in request.param
    spec.normalizer_spec.add_dummy_prefix = request.param != "no leading space"
    if rule_name := CHARACTER_MAPS.get(request.param):
        normalizer = SentencePieceNormalizer(rule_name=rule_name)
        normalizer_proto = ModelProto.FromString(normalizer.serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = (
            normalizer_proto.normalizer_spec.precompiled_charsmap
        )
    if request.param == "unigram":
        spec.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(3)
        # Use synthetic scores that sum without floating-point rounding error.
        for piece in spec.pieces:
            piece.score = -rng.randrange(1, 4096) / 64
    path = tmp_path_factory.mktemp("pieces") / "variation.model"
    path.write_bytes(spec.SerializeToString())
    model = read_piece_model(path)
    return (
        pieces.Encoder(model),
        pieces.Decoder(model),
        SentencePieceProcessor(str(path)),
    )


@pytest.fixture(scope="module")
def model():
    return read_piece_model(resolve_tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_shortest_path_encoding_matches_sentencepiece(codec, texts):
    encoder, _, reference = codec
    [encoded] = encoder.encode([pa.array(texts)])
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]


@settings(max_examples=400, deadline=None)
@given(encoded=st.lists(IDS, min_size=1, max_size=4))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, encoded):
    _, decoder, reference = codec
    decoded = decoder.decode(pa.array(encoded, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in encoded]


def test_edge_case_rows_round_trip(frame, model):
    reference = SentencePieceProcessor(
        model_proto=load_public_model().SerializeToString()
    )
    documents_df = with_conflicting_columns(frame, make_edge_case_rows())
    rows = pieces.encode_and_decode(documents_df, model).collect()
    assert (
        rows
        == pieces.decode_pieces(
            pieces.encode_pieces(documents_df, model), model
        ).collect()
    )
    for row, (_, text) in zip(rows, make_edge_case_rows(), strict=True):
        assert row.piece_ids == reference.encode(text or "")
        assert row.decoded_text == (text or "").replace("▁", " ")


def test_decoding_skips_nulls_and_replaces_out_of_range_ids(frame, model):
    word_id = model.ids["▁word"]
    encoded_df = frame(
        [(None,), ([None, word_id],), ([word_id, -1, 32_000],)], "piece_ids array<long>"
    )
    decoded = pieces.decode_pieces(encoded_df.coalesce(1), model).collect()
    assert [row.decoded_text for row in decoded] == ["", "word", "word��"]


def test_empty_input_returns_no_rows(frame, model):
    assert pieces.encode_and_decode(frame([], DOCUMENT_SCHEMA), model).collect() == []


def test_rejects_model_without_byte_fallback(tmp_path):
    spec = load_public_model()
    spec.trainer_spec.byte_fallback = False
    (tmp_path / "other.model").write_bytes(spec.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        read_piece_model(tmp_path / "other.model")
