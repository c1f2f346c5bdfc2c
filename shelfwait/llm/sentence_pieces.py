"""SentencePiece encoding and decoding with the ``tokenizers`` library as the backend."""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwait.distributed.tasks import Batches
from shelfwait.llm.batches import (
    EncodedWords,
    to_binary_array,
    byte_values,
    chunks,
    map_text_batches,
    lengths_to_offsets,
    to_python_bytes,
    row_sums,
)
from shelfwait.llm.corpus import select_texts
from shelfwait.llm.piece_model import (
    CONTROL,
    WHITESPACE_MARKER,
    PieceModel,
    without_normalization,
)
from shelfwait.llm.word_encoder import WordCache, set_tokenizer_threads

# Number of token id lists to decode at a time.
ROWS_PER_DECODE = 256
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame, model_file: str, num_threads: int = 2
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id``, token ``ids`` and two checks.

    ``parity`` is true if the ``sentencepiece`` library produces the same normalized text and the
    same ids for each word. Ties between overlapping merges go to the first one listed, so parity
    is false where ``sentencepiece`` chooses differently. ``round_trip`` is true if the ids decode
    to the exact input text. It is false if normalization changes the text or the text contains a
    literal metaspace marker.

    Null text yields null ids and empty text yields an empty list; both pass the checks. Control
    token names are encoded as plain text. Duplicate rows and rows with a null ``doc_id`` are
    encoded as usual. Other columns are ignored. Empty input yields no rows.

    Args:
        num_threads: number of threads each worker uses to encode a batch.
    """
    model = _broadcast_model(documents, model_file)

    def encode_batches(batches: Batches) -> Batches:
        set_tokenizer_threads(num_threads)
        for batch in batches:
            codec = _get_worker_codec(model.value)
            for row_slice in chunks(batch["text"]):
                texts = batch["text"][row_slice]
                ids, parity = codec.encode(texts)
                round_trip = pc.equal(codec.decode(ids), texts).fill_null(True)
                columns = [batch["doc_id"][row_slice], ids, parity, round_trip]
                yield pa.record_batch(
                    columns, names=["doc_id", "ids", "parity", "round_trip"]
                )

    schema = "doc_id long, ids array<int>, parity boolean, round_trip boolean"
    return map_text_batches(select_texts(documents), encode_batches, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Control tokens are skipped, and each invalid UTF-8 byte becomes U+FFFD. The text is null if
    ``ids`` is null or contains a null or out-of-vocabulary id. Other columns are ignored.
    """
    model = _broadcast_model(encoded, model_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_DECODE):
                rows = batch[start : start + ROWS_PER_DECODE]
                texts = _get_worker_codec(model.value).decode(rows["ids"])
                yield pa.record_batch({"doc_id": rows["doc_id"], "text": texts})

    id_lists = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_text_batches(id_lists, decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encodes and decodes chunks of rows. Each distinct word is encoded and parity-checked once."""

    def __init__(self, content: bytes) -> None:
        self._model = model = PieceModel.parse(content)
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._by_words = model.splits_at_spaces
        self._cache = WordCache(self._checked_ids)
        self._word_judge = SentencePieceProcessor(
            model_proto=without_normalization(content)
        )
        self._text_judge = SentencePieceProcessor(model_proto=content)
        # The second half of the lookup table holds each piece's start-of-text surface form.
        surfaces = model.surfaces()
        leading_surfaces = [
            surface[1:] if piece.text.startswith(WHITESPACE_MARKER) else surface
            for surface, piece in zip(surfaces, model.pieces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._opens_text = np.array(
            [
                piece.kind != CONTROL
                and not (model.squeeze_spaces and piece.text == WHITESPACE_MARKER)
                for piece in model.pieces
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether they match the ``sentencepiece`` reference."""
        normalized, parity = self._normalize(texts.fill_null("").cast(pa.string()))
        ids, offsets = self._cache.encode(self._words(normalized))
        if ids.min(initial=0) < 0:
            parity &= row_sums(ids < 0, offsets) == 0
            ids = np.where(ids < 0, ~ids, ids)
        list_offsets = pa.array(offsets, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, ids, mask=texts.is_null()), parity

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._model.pieces)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_null[
            offsets.searchsorted(
                np.flatnonzero((ids < 0) | (ids >= vocab_size)), "right"
            )
            - 1
        ] = True
        ids = ids.clip(0, vocab_size - 1).astype(np.int32)
        if self._model.dummy_prefix or self._model.squeeze_spaces:
            ids[self._opening_places(ids, offsets)] += vocab_size
        content, byte_offsets = byte_values(self._surfaces.take(ids))
        texts = map(
            _decode_utf8,
            to_python_bytes(to_binary_array(content, byte_offsets[offsets])),
        )
        return pa.array(list(texts), pa.string(), mask=is_null)

    def _normalize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized texts, with metaspace markers as spaces, and their parity flags."""
        raw_texts = []
        if self._normalizer:
            raw_texts = [
                text.decode(errors="replace") for text in to_python_bytes(texts)
            ]
            texts = pa.array(
                map(self._normalizer.normalize_str, raw_texts), pa.string()
            )
        if self._model.dummy_prefix:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        texts = pc.replace_substring(texts, WHITESPACE_MARKER, " ")
        if not raw_texts:
            return texts, np.ones(len(texts), bool)
        expected = [
            self._text_judge.normalize(text).replace(WHITESPACE_MARKER, " ")
            for text in raw_texts
        ]
        return texts, pc.equal(texts, pa.array(expected)).to_numpy(zero_copy_only=False)

    def _words(self, texts: pa.Array) -> EncodedWords:
        """Split before each run of spaces if the model allows; otherwise each text is one word."""
        content, offsets = byte_values(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_words:
            is_space = content == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return EncodedWords.coded(
            to_binary_array(content, word_offsets), word_offsets.searchsorted(offsets)
        )

    def _checked_ids(self, words: list[str]) -> list[list[int]]:
        """Return each word's ids, bitwise inverted to flag a mismatch with ``sentencepiece``."""
        actual_ids = [
            encoding.ids for encoding in self._tokenizer.encode_batch_fast(words)
        ]
        expected_ids = self._word_judge.encode(words, num_threads=1)
        return [
            ids if ids == expected else [~n for n in ids]
            for ids, expected in zip(actual_ids, expected_ids)
        ]

    def _opening_places(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of pieces whose leading whitespace marker must be stripped.

        These are all pieces up to and including the first content piece of each text.
        """
        leading_positions = [offsets[:0]]
        positions = offsets[:-1]
        ends = offsets[1:]
        while (in_bounds := positions < ends).any():
            positions = positions[in_bounds]
            ends = ends[in_bounds]
            leading_positions.append(positions)
            should_advance = ~self._opens_text[ids[positions]]
            positions = positions[should_advance] + 1
            ends = ends[should_advance]
        return np.concatenate(leading_positions)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast[bytes]:
    """Validate the model on the driver and broadcast it, so executors do not need the file."""
    content = Path(model_file).read_bytes()
    PieceModel.parse(content)
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _get_worker_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)
