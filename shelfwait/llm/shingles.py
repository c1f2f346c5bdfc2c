"""Word shingle sets used to represent texts in a similarity join."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwait.llm.batches import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
)


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    A shingle is ``width`` consecutive words after ASCII lowercasing. A shorter text yields one
    shingle, and a text with no words yields none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still produce one full-width shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        np.arange(len(words.codes))
        + offsets_to_row_indices(words.offsets) * (width - 1)
    ] = words.hashes()

    offsets = lengths_to_offsets(np.maximum(words.counts - width + 1, words.counts > 0))
    starts = (
        np.arange(offsets[-1])
        + (padded_offsets - offsets)[offsets_to_row_indices(offsets)]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for word_index in range(width):
        hashes = mix64(hashes + padded[starts + word_index])

    shingles = hashes.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def fingerprints(texts: pa.Array, width: int) -> pa.StructArray:
    """Return each shingle set's ``size`` and 128-bit ``digest`` (null for an empty set)."""
    shingles, offsets = compute_shingle_hashes(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets.tolist())
    ]
    return to_struct_array(size=np.diff(offsets), digest=pa.array(digests, pa.binary()))


def shingle_lists(texts: pa.Array, width: int, share: float = 1.0) -> pa.ListArray:
    """Sample each text's shingles, keeping those in the lowest ``share`` of the hash range."""
    shingles, offsets = compute_shingle_hashes(texts, width)
    is_sampled = shingles <= min(int(share * 2**64), 2**64 - 1) - 2**63
    return to_list_array(shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets])
