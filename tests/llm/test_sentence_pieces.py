"""Parity tests between the rebuilt SentencePiece tokenizer and the ``sentencepiece`` library."""

from __future__ import annotations

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfwait.llm import piece_model as proto
from shelfwait.llm.corpus import tokenizer_path
from shelfwait.llm.queries import PIECE_MODEL_FILE, document_pieces
from shelfwait.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    create_df,
)
from tests.support.compare import collect_tuples


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def build_synthetic_model(
    vocab, model_type=proto.UNIGRAM, byte_fallback=True, normalizer=b"", step=1
):
    """Build a serialized SentencePiece model with synthetic pieces and scores."""
    pieces = [("<unk>", 0.0, proto.UNKNOWN), ("<s>", 0.0, proto.CONTROL)]
    pieces += [(f"<0x{n:02X}>", 0.0, proto.BYTE) for n in range(256 * byte_fallback)]
    pieces += [
        (text, -((7 + step * n) ** 0.61), proto.NORMAL) for n, text in enumerate(vocab)
    ]
    pieces += [("<sep>", 0.0, proto.USER_DEFINED)]
    serialized_pieces = [
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = field(proto.MODEL_TYPE, model_type) + field(
        proto.BYTE_FALLBACK, byte_fallback
    )
    fields = [
        *(field(proto.PIECES, piece) for piece in serialized_pieces),
        field(proto.TRAINER, trainer_spec),
    ]
    return b"".join([*fields, field(proto.NORMALIZER, normalizer)])


PIECES = [
    "▁",
    "a",
    "b",
    "c",
    "▁a",
    "ab",
    "bc",
    "▁abc",
    "<",
    ">",
    "s",
    "é",
    "f",
    "i",
    *"0x41",
]
MODELS = {
    "published BPE": lambda: Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes(),
    "unigram": lambda: build_synthetic_model(
        PIECES, normalizer=field(proto.SQUEEZE_SPACES, 0)
    ),
    "unigram across words": lambda: build_synthetic_model(
        [*PIECES, "c▁a"], byte_fallback=False
    ),
    "normalising unigram": lambda: build_synthetic_model(
        PIECES,
        normalizer=SentencePieceNormalizer(
            rule_name="nmt_nfkc",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        ).serialized_normalizer_spec(),
    ),
}
TEXT_FRAGMENTS = [
    "abc",
    "b",
    "c",
    " ",
    "   ",
    "\n",
    "é",
    "ﬁ",
    "図",
    "😀",
    "▁",
    "<s>",
    "<sep>",
    "<0x41>",
]


@pytest.fixture(scope="module", params=MODELS)
def codecs(request):
    model_bytes = MODELS[request.param]()
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=150)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids, parity = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert parity.all()
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_parity_mismatch_is_flagged_only_for_affected_text():
    # When merge scores tie, one library picks the leftmost merge and the other the first listed.
    codec = PieceCodec(
        build_synthetic_model(["▁", "a", "b", "c", "bc", "ab"], proto.BPE, step=0)
    )
    ids, parity = codec.encode(pa.array(["ab bc", "ab abc", "c"]))
    assert parity.tolist() == [True, False, True]
    assert codec.decode(ids).to_pylist() == ["ab bc", "ab abc", "c"]


def test_sample_corpus_matches_full_text_encoding(spark, sample):
    reference = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    texts = read_column_by_id(sample, "documents", "text")
    expected = zip(texts, reference.encode(list(texts.values())))
    actual = sorted(collect_tuples(document_pieces(spark, sample)))
    assert actual == sorted(
        (doc_id, ids, True, True, len(ids)) for doc_id, ids in expected
    )


def test_edge_case_rows_round_trip(spark):
    model_path = tokenizer_path(PIECE_MODEL_FILE)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    rows += [(None, "long text\n" * 200_000), (None, "x" * 50_000)]
    documents_df = create_df(spark, "doc_id long, text string, ids int", rows)
    encoded_df = encode_documents(documents_df, model_path)
    assert (
        collect_tuples(
            decode_documents(encoded_df.filter("parity AND round_trip"), model_path)
        )
        == rows
    )
    assert (
        collect_tuples(
            decode_documents(
                encode_documents(create_documents_df(spark, []), model_path), model_path
            )
        )
        == []
    )
    untyped_df = spark.sql("SELECT NULL AS doc_id, NULL AS text")
    assert collect_tuples(encode_documents(untyped_df, model_path)) == [
        (None, None, True, True)
    ]


def test_decode_handles_special_and_invalid_ids():
    model_bytes = MODELS["published BPE"]()
    reference = SentencePieceProcessor(model_proto=model_bytes)
    valid_ids = [[1, 264, 2], [0, 264], [3 + 0xE5, 3 + 0x9B, 264], [3 + 0x20, 264], [2]]
    id_lists = pa.array(
        [*valid_ids, [264, 32_000], [-1], [None], None], pa.list_(pa.int32())
    )
    assert PieceCodec(model_bytes).decode(id_lists).to_pylist() == [
        *reference.decode(valid_ids),
        *[None] * 4,
    ]


@pytest.mark.parametrize(
    "content", [b"", b"{}", b"plain text", build_synthetic_model(PIECES)[:-12]]
)
def test_rejects_invalid_model_file(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        proto.PieceModel.parse(content)
