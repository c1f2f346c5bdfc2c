"""Tests for splitting tokenized documents into pieces and bin packing them into sequences."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwait.llm import word_encoder
from shelfwait.llm.corpus import tokenizer_path
from shelfwait.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shelfwait.llm.queries import WORD_TOKENIZER_FILE, packed_documents
from shelfwait.llm.word_encoder import TextEncoder
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    best_fit_decreasing,
    read_column_by_id,
    create_documents_df,
    create_df,
)
from tests.support.compare import collect_tuples


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(st.lists(st.text() | st.text("aBsßÉΣ'.,!1 \n ́\x1c"), max_size=6))
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
def test_fast_paths_and_full_cache_preserve_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_encoder, "CACHE_BYTES", 5_000)
        token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    non_null_texts = [text or "" for text in texts.values()]
    encodings = tokenizer.encode_batch(non_null_texts, add_special_tokens=False)
    for doc_id, encoding in zip(texts, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(placements, capacity):
    """Return the number of sequences, asserting that each has no gaps and fits the capacity.

    ``placements`` contains ``(sequence_id, offset, length)`` tuples.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_is_split_correctly_and_packed_near_capacity(spark, sample):
    rows = collect_tuples(packed_documents(spark, sample))
    pieces = expected_pieces(read_column_by_id(sample, "documents", "text"), 2048)
    assert sorted(row[:5] for row in rows) == sorted(
        (*row[:4], crc32(row[4])) for row in pieces
    )
    n_sequences = count_sequences([(row[5], row[6], row[3]) for row in rows], 2048)
    assert n_sequences <= 1.01 * sum(row[3] for row in rows) / 2048


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "word " * 20_000]))
    rows = [(*row, 7) for row in [*texts.items(), (3, texts[3]), (None, "nameless")]]
    df = create_df(spark, "doc_id long, text string, length int", rows)
    packed = pack_pieces(
        split_into_pieces(df, tokenizer_path(WORD_TOKENIZER_FILE), 16), 16
    )

    sequences = {row[0]: row[2] for row in collect_tuples(assemble_sequences(packed))}
    unpacked_pieces = [
        (*piece_key, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece_key, length, _, sequence_id, offset in collect_tuples(packed)
    ]
    assert sorted(unpacked_pieces) == sorted(expected_pieces(texts, 16))


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param([35] * 900, id="all equal"),
        pytest.param([51] * 100 + [1] * 4_000, id="crumbs"),
        pytest.param(
            [*Random(1).choices(range(1, 70), k=1_000), *[30] * 500], id="hot length"
        ),
    ],
)
def test_packing_is_within_two_percent_of_best_fit_decreasing(cluster, lengths):
    packed = pack_pieces(create_df(cluster, "length int", zip(lengths)), 100)
    placements = collect_tuples(packed.select("sequence_id", "offset", "length"))
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert count_sequences(placements, 100) <= 1.02 * best_fit_decreasing(lengths, 100)


@pytest.mark.parametrize(("shortest", "longest"), [(400, 800), (350, 550), (200, 600)])
def test_long_pieces_pack_within_one_percent_of_best_fit_decreasing(
    spark, shortest, longest
):
    lengths = Random(1).choices(range(shortest, longest + 1), k=3_000)
    packed = pack_pieces(create_df(spark, "length int", zip(lengths)), 2048)
    placements = collect_tuples(packed.select("sequence_id", "offset", "length"))
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert count_sequences(placements, 2048) <= 1.01 * best_fit_decreasing(
        lengths, 2048
    )


def test_pieces_use_best_fit_and_invalid_lengths_get_null_placement(spark):
    lengths = [60, 70, 80, 30, 19, None, 0, 101]
    df = create_df(
        spark, "length int, id string, offset string", [(n, "a", "b") for n in lengths]
    )
    placements = {
        length: placement for length, *placement in collect_tuples(pack_pieces(df, 100))
    }
    assert placements[30] == ["a", placements[70][1], 70]
    assert placements[19] == ["a", placements[80][1], 80]
    assert placements[None] == placements[0] == placements[101] == ["a", None, None]


def test_empty_input_produces_no_sequences(spark):
    pieces = split_into_pieces(
        create_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER_FILE)
    )
    assert collect_tuples(pack_pieces(pieces)) == []
