"""Tokenize each distinct word only once, for tokenizers that never cross word boundaries."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwait.llm.batches import (
    EncodedWords,
    to_binary_array,
    byte_values,
    lengths_to_offsets,
    to_python_bytes,
)

# Per-worker memory budget for the word cache, and Python's overhead per cache entry.
CACHE_BYTES = 48 << 20
ENTRY_BYTES = 130
# Number of words passed to the tokenizer per call.
WORDS_PER_CALL = 2048

# Most words are "plain": Latin-1 letters with optional trailing punctuation.
LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
PUNCTUATION = "!#$%&*,.:;?"
PLAIN_WORD = f"^[{LETTERS}]+[{PUNCTUATION}]*$"
# A plain word after lowercasing and stripping punctuation.
STEM = re.compile(f"[{LETTERS.lower()}]+")
PLAIN_SAMPLES = (
    "Reading",
    "SHELVES,",
    "naïveté?!",
    "Größe.",
    "ÑANDÚ;",
    "overdue***",
    "x:",
)
WHITESPACE_SAMPLE = " One  two,\tthree\n4 5\r\n\x0bit's\x0ć ."

Encode = Callable[[list[str]], Iterable[Sequence[int]]]


class WordCache:
    """A memory-bounded cache of token ids by word. Caching never affects results."""

    def __init__(self, encode: Encode) -> None:
        self._encode = encode
        self._packed: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all words, and the offset of each text."""
        if self._bytes > CACHE_BYTES:
            self._forget_latest()
        vocabulary = to_python_bytes(words.vocabulary)
        packed = list(map(self._packed.get, vocabulary))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            encoded = self._encode(
                [vocabulary[index].decode(errors="replace") for index in indices]
            )
            for index, ids in zip(indices, encoded):
                word = vocabulary[index]
                packed[index] = self._packed[word] = array("i", ids).tobytes()
                self._bytes += ENTRY_BYTES + len(word) + len(packed[index])
        return _gather_token_ids(pa.array(packed, pa.binary()), words)

    def _forget_latest(self) -> None:
        """Evict the newest entries first, since frequent words tend to be cached early."""
        while self._bytes > 0.8 * CACHE_BYTES:
            word, ids = self._packed.popitem()
            self._bytes -= ENTRY_BYTES + len(word) + len(ids)


class TextEncoder:
    """Encodes text to the same ids as a ``tokenizers`` definition, without adding special tokens.

    Two fast paths are enabled if they match the tokenizer's output on sample texts: encoding each
    distinct word once, and passing the stems of plain words directly to the tokenizer's model.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._merge = self._tokenizer.model.tokenize
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = {
            codepoint: pre_tokenize(chr(codepoint))[0][0]
            for codepoint in range(0xC0, 0x100)
        }

        ids, offsets = WordCache(self._word_ids).encode(
            _split_stems_and_punctuation(pa.array(PLAIN_SAMPLES))
        )
        ids_from_stems = [
            sample_ids.tolist() for sample_ids in np.split(ids, offsets[1:-1])
        ]
        ids_from_words = [
            token_id
            for ids in self._library_ids(WHITESPACE_SAMPLE.split())
            for token_id in ids
        ]
        self._by_words = [ids_from_words] == self._library_ids([WHITESPACE_SAMPLE])
        self._by_stems = self._by_words and ids_from_stems == self._library_ids(
            list(PLAIN_SAMPLES)
        )
        self._cache = WordCache(self._word_ids if self._by_stems else self._library_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text. Nulls count as empty."""
        texts = texts.fill_null("")
        if self._by_stems:
            words = EncodedWords.of(texts)
            ids, offsets = self._cache.encode(
                _split_stems_and_punctuation(words.vocabulary)
            )
            return _gather_token_ids(to_binary_array(ids, offsets), words)
        if self._by_words:
            return self._cache.encode(EncodedWords.of(texts))
        ids_per_text = self._library_ids(
            [text.decode(errors="replace") for text in to_python_bytes(texts)]
        )
        ids = np.array(
            [token_id for text_ids in ids_per_text for token_id in text_ids], np.int32
        )
        return ids, lengths_to_offsets([len(text_ids) for text_ids in ids_per_text])

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``end_id`` to every text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _word_ids(self, words: list[str]) -> Iterator[list[int]]:
        stem_mask = list(map(bool, map(STEM.fullmatch, words)))
        fallback_ids = iter(
            self._library_ids(
                [word for word, is_stem in zip(words, stem_mask) if not is_stem]
            )
        )
        for word, is_stem in zip(words, stem_mask):
            if is_stem:
                byte_level_word = (
                    word if word.isascii() else word.translate(self._spelling)
                )
                yield [token.id for token in self._merge(byte_level_word)]
            else:
                yield next(fallback_ids)


def _split_stems_and_punctuation(words: pa.Array) -> EncodedWords:
    """Split plain words into (stem, punctuation) pairs; other words become (word, "").

    This lets all case and punctuation variants of a plain word share one cache entry.
    """
    is_plain = pc.match_substring_regex(words, PLAIN_WORD)
    plain_words = pc.if_else(is_plain, words, "")
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(plain_words, PUNCTUATION)), words
    )
    parts = pa.concat_arrays(
        [stems, pc.utf8_ltrim(plain_words, LETTERS)]
    ).dictionary_encode()
    codes = parts.indices.to_numpy().reshape(2, len(words)).T.ravel()
    return EncodedWords(parts.dictionary, codes, 2 * np.arange(len(words) + 1))


def _gather_token_ids(
    packed: pa.Array, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Assemble the token ids and offsets of full texts from their vocabulary's ``packed`` ids."""
    id_bytes, offsets = byte_values(packed.take(words.codes))
    return id_bytes.view(np.int32), offsets[words.offsets] // 4


@lru_cache(maxsize=1)
def worker_encoder(definition: str, specials_as_text: bool = False) -> TextEncoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    set_tokenizer_threads()
    return TextEncoder(definition, specials_as_text)


def set_tokenizer_threads(threads: int | None = None) -> None:
    """Set the thread count for this worker's tokenizers, defaulting to the task's CPU count.

    A process sizes its thread pool only once, for the first task that requests multiple threads.
    Single-threaded tasks therefore bypass the pool, so a later task can still set its size.
    """
    if task_context := TaskContext.get():
        threads = threads or task_context.cpus()
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
