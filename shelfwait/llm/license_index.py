"""A positional inverted index of license templates, keyed by their rarest words.

A template is indexed by its *anchors*: the words of its key phrases that have the highest inverse
document frequency (IDF) across all templates. Only those words of a text are looked up. Each hit
implies a start position for its template, and a template is verified only where all its anchors
agree on that position. Anchors are mandatory words, so the results equal an exhaustive scan's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfwait.llm.batches import (
    EncodedWords,
    to_binary_array,
    byte_values,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from shelfwait.llm.license_templates import Template

# Byte lookup table that lowercases A to Z and maps non-alphanumeric ASCII to a space.
CASE_FOLD_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)

# Number of anchors in a template's first key phrase. Every later key phrase has one.
LEADING_ANCHORS = 2
# Number of candidate positions verified at a time.
POSITIONS_PER_BLOCK = 2048


def tokenize_license_text(texts: pa.Array) -> EncodedWords:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A to Z."""
    content, offsets = byte_values(texts)
    return EncodedWords.of(
        to_binary_array(CASE_FOLD_TABLE.take(content), offsets).view(pa.string())
    )


@dataclass(frozen=True)
class EncodedTemplate:
    """A template whose ``words`` are encoded as vocabulary ids.

    Attributes:
        weights: each word's IDF, normalized to sum to 1.
        phrases: the spans of the key phrases.
        anchors: the anchor positions, starting with the rarest word of the first key phrase.
    """

    words: np.ndarray
    weights: np.ndarray
    phrases: list[slice]
    anchors: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, idf: np.ndarray, phrases: list[slice]
    ) -> EncodedTemplate:
        positions_by_idf = [
            phrase.start + np.argsort(-idf[phrase], kind="stable") for phrase in phrases
        ]
        anchors = [
            *positions_by_idf[0][:LEADING_ANCHORS],
            *(positions[0] for positions in positions_by_idf[1:]),
        ]
        return cls(words, idf / idf.sum(), phrases, np.array(anchors))

    @property
    def key_words(self) -> int:
        return sum(phrase.stop - phrase.start for phrase in self.phrases)

    def coverage(self, windows: np.ndarray, slack: int) -> np.ndarray:
        """Return the total weight of the matched words per window, or 0 if a key phrase is missing.

        Each row of ``windows`` holds a candidate span plus ``slack`` words on either side.
        """
        matches = sliding_window_view(windows, len(self.words), axis=1) == self.words
        has_key_phrases = matches[:, slack, self.phrases[0]].all(axis=1)
        for phrase in self.phrases[1:]:
            has_key_phrases &= matches[:, :, phrase].all(axis=2).any(axis=1)
        return has_key_phrases * (1 - ~matches.any(axis=1) @ self.weights)


@dataclass(frozen=True)
class LicenseIndex:
    """The encoded templates (``wordings``) and their anchors, with ids running across templates.

    Attributes:
        vocabulary: the templates' words. Out-of-vocabulary words get the id ``len(vocabulary)``.
        first_anchors: the id of each template's first anchor, followed by the total anchor count.
        postings: the anchor ids, sorted by word.
        first_postings: the start offset of each word's postings, followed by the final end offset.
    """

    vocabulary: pa.Array
    wordings: list[EncodedTemplate]
    first_anchors: np.ndarray
    postings: np.ndarray
    first_postings: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[Template]) -> LicenseIndex:
        if not templates:
            raise ValueError("give at least one template")
        words = tokenize_license_text(pa.array([text for _, text in templates]))
        sequences = np.split(words.codes, words.offsets[1:-1])
        idf = np.log1p(
            len(sequences) / np.bincount(np.concatenate([*map(np.unique, sequences)]))
        )
        encoded_templates = [
            EncodedTemplate.of(word_ids, idf[word_ids], _find_key_phrases(template))
            for word_ids, template in zip(sequences, templates)
        ]
        anchor_words = np.concatenate(
            [encoded.words[encoded.anchors] for encoded in encoded_templates]
        )
        return cls(
            words.vocabulary,
            encoded_templates,
            lengths_to_offsets([len(encoded.anchors) for encoded in encoded_templates]),
            np.argsort(anchor_words, kind="stable"),
            lengths_to_offsets(
                np.bincount(anchor_words, minlength=len(words.vocabulary) + 1)
            ),
        )

    def search(
        self, words: EncodedWords, slack: int, min_coverage: float
    ) -> Iterator[tuple]:
        """Yield blocks of matches as (template id, positions of its first key word, coverages).

        Positions are global across all the texts in ``words``, but no match spans two texts.
        """
        unknown_id = len(self.vocabulary)
        vocab_ids = pc.index_in(words.vocabulary, self.vocabulary).fill_null(unknown_id)
        word_ids = vocab_ids.to_numpy()[words.codes]
        for template_id, candidates in self.candidates(word_ids, slack):
            template = self.wordings[template_id]
            window_offsets = (
                np.arange(-slack, len(template.words) + slack)
                - template.phrases[0].start
            )
            for start in range(0, len(candidates), POSITIONS_PER_BLOCK):
                positions = candidates[start : start + POSITIONS_PER_BLOCK]
                row = words.offsets.searchsorted(positions, "right")[:, None] - 1
                indices = positions[:, None] + window_offsets
                in_bounds = (words.offsets[row] <= indices) & (
                    indices < words.offsets[row + 1]
                )
                windows = np.where(
                    in_bounds, word_ids.take(indices, mode="clip"), unknown_id
                )
                coverage = template.coverage(windows, slack)
                yield template_id, positions[coverage >= min_coverage], coverage[
                    coverage >= min_coverage
                ]

    def candidates(
        self, word_ids: np.ndarray, slack: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield template ids with the first key word positions on which all their anchors agree."""
        posting_counts = np.diff(self.first_postings)
        positions = np.flatnonzero((posting_counts > 0)[word_ids])
        anchor_words = word_ids[positions]
        run_offsets = lengths_to_offsets(posting_counts[anchor_words])
        hit_indices = offsets_to_row_indices(run_offsets)
        index_in_run = np.arange(run_offsets[-1]) - run_offsets[hit_indices]
        anchor_ids = self.postings[
            self.first_postings[anchor_words][hit_indices] + index_in_run
        ]
        hit_counts = np.bincount(anchor_ids, minlength=self.first_anchors[-1])
        positions = positions[hit_indices[np.argsort(anchor_ids, kind="stable")]]
        bounds = lengths_to_offsets(hit_counts)

        for template_id in np.flatnonzero(
            np.minimum.reduceat(hit_counts, self.first_anchors[:-1])
        ):
            template = self.wordings[template_id]
            starts = None
            first_phrase = template.phrases[0]
            for anchor_id, offset in enumerate(
                template.anchors, self.first_anchors[template_id]
            ):
                implied_starts = (
                    positions[bounds[anchor_id] : bounds[anchor_id + 1]]
                    - offset
                    + first_phrase.start
                )
                tolerance = 0 if offset < first_phrase.stop else slack
                starts = (
                    implied_starts
                    if starts is None
                    else _filter_nearby_positions(starts, implied_starts, tolerance)
                )
            yield template_id, starts[starts >= 0]


def _find_key_phrases(template: Template) -> list[slice]:
    bracketed = template.text if "[" in template.text else f"[{template.text}]"
    segments = tokenize_license_text(
        pa.array(re.split(r"\[(.*?)\]", bracketed, flags=re.DOTALL))
    )
    phrases = [slice(*bounds) for bounds in pairwise(segments.offsets.tolist())][1::2]
    if not phrases or any(phrase.start == phrase.stop for phrase in phrases):
        raise ValueError(f"a key phrase of {template} is not closed or has no word")
    return phrases


def _filter_nearby_positions(
    positions: np.ndarray, targets: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return the ``positions`` within ``tolerance`` of any of the sorted ``targets``."""
    return positions[
        targets.searchsorted(positions - tolerance)
        < targets.searchsorted(positions + tolerance + 1)
    ]
