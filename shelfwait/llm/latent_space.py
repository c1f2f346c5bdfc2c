"""Latent semantic analysis of hashed words, word shapes and repeated words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwait.llm.batches import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    byte_values,
    list_values,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Every word contributes two terms: the hash bucket of its normalized form, and its shape (the
# classes of its first and last characters). A word that repeats the previous one adds a third.
WORD_BUCKETS = 4096
EDGE_CHAR_CLASSES = (string.ascii_uppercase, string.digits, *string.punctuation)
NUM_WORD_SHAPES = (len(EDGE_CHAR_CLASSES) + 1) ** 2
REPEAT_TERM = WORD_BUCKETS + NUM_WORD_SHAPES
NUM_TERMS = REPEAT_TERM + 1

# Randomized SVD parameters (Halko, Martinsson and Tropp, 2011).
SVD_OVERSAMPLES = 16
POWER_ITERATIONS = 3
# Number of document-term matrix rows densified at a time.
DENSE_BLOCK_ROWS = 512


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: each term's IDF (``rarity``) and the top singular vectors (``directions``)."""

    rarity: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, counts: pa.StructArray, dimensions: int) -> LatentSpace:
        """Compute the top right singular vectors of the TF-IDF weighted :func:`term_counts`."""
        doc_freq = np.bincount(
            list_values(counts.field("terms"))[0], minlength=NUM_TERMS
        )
        idf = (1 + np.log((1 + len(counts)) / (1 + doc_freq))).astype(np.float32)

        def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
            products = (
                rows.T @ (rows @ basis) for rows in _iter_tfidf_blocks(counts, idf)
            )
            return sum(products, np.zeros_like(basis))

        shape = (NUM_TERMS, dimensions + SVD_OVERSAMPLES)
        basis = np.random.default_rng(0).standard_normal(shape, np.float32)
        for _ in range(POWER_ITERATIONS):
            basis, _ = np.linalg.qr(apply_gram_matrix(basis))
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ apply_gram_matrix(basis))
        # A small corpus can have rank below ``dimensions``; the remaining components are noise.
        top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1][
            :dimensions
        ]
        return cls(idf, basis @ eigenvectors[:, top_indices])

    def embed(self, counts: pa.StructArray) -> np.ndarray:
        """Return each text's unit-length embedding, or zeros if its projection is zero."""
        blocks = [
            rows @ self.directions for rows in _iter_tfidf_blocks(counts, self.rarity)
        ]
        return _l2_normalize(np.concatenate([self.directions[:0], *blocks]))


def term_counts(texts: pa.Array) -> pa.StructArray:
    """Return each text's ``terms`` and ``counts``: at most ``NUM_TERMS`` entries at any length."""
    words = EncodedWords.of(texts)
    content, byte_offsets = byte_values(words.vocabulary)
    first_class = _edge_char_class_table()[content[byte_offsets[:-1]]]
    last_class = _edge_char_class_table()[content[byte_offsets[1:] - 1]]
    shapes = WORD_BUCKETS + first_class * (len(EDGE_CHAR_CLASSES) + 1) + last_class
    normalized = pc.ascii_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    buckets = (
        EncodedWords(normalized, words.codes, words.offsets).hashes() % WORD_BUCKETS
    )

    row_starts = offsets_to_row_indices(words.offsets) * NUM_TERMS
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(row_starts) == 0)
    flat_indices = np.r_[
        row_starts + buckets.astype(np.int64),
        row_starts + shapes[words.codes],
        row_starts[1:][is_repeat] + REPEAT_TERM,
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    offsets = lengths_to_offsets(
        np.bincount(flat_indices // NUM_TERMS, minlength=len(texts))
    )
    return to_struct_array(
        terms=to_list_array((flat_indices % NUM_TERMS).astype(np.int16), offsets),
        counts=to_list_array(counts.astype(np.int32), offsets),
    )


@cache
def _edge_char_class_table() -> np.ndarray:
    """Map each byte to its 1-based index in ``EDGE_CHAR_CLASSES``, or 0 if it is in no class."""
    table = np.zeros(256, np.int64)
    for class_id, characters in enumerate(EDGE_CHAR_CLASSES, start=1):
        table[list(characters.encode())] = class_id
    return table


def _iter_tfidf_blocks(counts: pa.StructArray, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield dense blocks of the TF-IDF matrix: ``sqrt(count) * idf``, with L2-normalized rows."""
    for start in range(0, len(counts), DENSE_BLOCK_ROWS):
        block = counts[start : start + DENSE_BLOCK_ROWS]
        terms, offsets = list_values(block.field("terms"))
        weights = np.sqrt(list_values(block.field("counts"))[0]) * idf[terms]
        rows = np.zeros((len(block), NUM_TERMS), np.float32)
        rows[offsets_to_row_indices(offsets), terms] = weights
        yield _l2_normalize(rows)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows / np.where(norms > 1e-6, norms, np.inf)
