"""Text statistics that distinguish prose from lists, all-caps text, markup and repetition."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwait.llm.batches import (
    EncodedWords,
    all_characters,
    code_points,
    factorize_keys,
    offsets_to_row_indices,
    to_python_bytes,
    row_sums,
)

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
SPACE, SYMBOL, CAPITAL, LETTER, DIGIT, MARK = KINDS = range(6)

# Must be a power of two because n-grams are compared by repeatedly doubling their width.
REPEAT_WINDOW = 8
SHORT_WORD_CHARS = 3

Counts = Mapping[str, np.ndarray]


def compute_text_statistics(texts: pa.Array) -> Counts:
    """Compute exact character, word and line counts for each text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    class_counts = _count_char_classes(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    words = EncodedWords.of(texts)
    # Key by (row, word) so the same word gets a different id in each text.
    word_ids, unique_keys = factorize_keys(
        offsets_to_row_indices(words.offsets) << 32 | words.codes
    )
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, unique_keys >> 32, np.bincount(word_ids))
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= SHORT_WORD_CHARS
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_sums(_mark_repeated_ngrams(word_ids), words.offsets),
        "n_lines": n_lines,
        "n_capitals": class_counts[:, CAPITAL],
        "n_digits": class_counts[:, DIGIT],
        "n_marks": class_counts[:, MARK],
        "n_short_words": row_sums(is_short[words.codes], words.offsets),
        "n_distinct_words": np.bincount(unique_keys >> 32, minlength=len(texts)),
        "n_top_word": max_word_counts,
    }


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    char_classes = np.full(len(characters), MARK, np.uint8)
    char_classes[np.strings.isdigit(characters)] = DIGIT
    char_classes[np.strings.isalpha(characters)] = LETTER
    char_classes[np.strings.isupper(characters)] = CAPITAL
    char_classes[list(SYMBOLS.encode())] = SYMBOL
    char_classes[list(SPACES.encode())] = SPACE
    return char_classes


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    char_codes, offsets = code_points(texts)
    char_classes = _build_char_class_table().take(char_codes)
    counts = [
        np.bincount(char_classes[start:end], minlength=len(KINDS))
        for start, end in pairwise(offsets.tolist())
    ]
    return np.array(counts, np.int64).reshape(-1, len(KINDS))


def _count_lines(texts: pa.Array) -> np.ndarray:
    nonblank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in to_python_bytes(texts)
    )
    return (
        np.array([(len(lines), len(set(lines))) for lines in nonblank_lines], np.int64)
        .reshape(-1, 2)
        .T
    )


def _mark_repeated_ngrams(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    N-grams get collision-free ids by prefix doubling, pairing only halves that are themselves
    repeated. An n-gram that spans two texts never matches, because texts share no word ids.
    """
    ngram_ids = word_ids
    is_repeated = np.bincount(word_ids)[word_ids] > 1
    width = 1
    while width < REPEAT_WINDOW:
        starts = np.flatnonzero(is_repeated[:-width] & is_repeated[width:])
        pair_ids, _ = factorize_keys(
            ngram_ids[starts] << 32 | ngram_ids[starts + width]
        )
        ngram_ids = np.zeros_like(word_ids)
        is_repeated = np.zeros(len(word_ids), bool)
        ngram_ids[starts], is_repeated[starts] = (
            pair_ids,
            np.bincount(pair_ids)[pair_ids] > 1,
        )
        width *= 2
    is_covered = is_repeated.copy()
    for shift in range(1, REPEAT_WINDOW):
        is_covered[shift:] |= is_repeated[:-shift]
    return is_covered
