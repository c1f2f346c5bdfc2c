"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector *binds* its letters: the product
of their vectors, each permuted by its position. A text's profile *bundles* its trigrams by
summing their vectors, and a language's prototype bundles its texts (Joshi, Halseth and Kanerva,
"Language geometry using random indexing", 2016).
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import Batches
from shelfwait.llm.batches import (
    all_characters,
    to_struct_array,
    chunks,
    code_points,
    factorize_keys,
    map_text_batches,
    offsets_to_row_indices,
    mix64,
    make_text_udf,
)

UNDETERMINED = "und"
# Default threshold without calibration data. Unrelated profiles score about ``dimensions ** -0.5``.
MIN_SCORE = 0.15

# Number of trigram vectors materialized at a time.
TRIGRAMS_PER_BLOCK = 1024
# Prototypes are sent to every task, so their count is capped, above the number of real languages.
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages`` in alphabetical order, and a row of ``prototypes`` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@dataclass(frozen=True)
class TrigramMatrix:
    """A sparse text-by-trigram matrix for one chunk of texts, sorted by trigram."""

    text_count: int
    letters: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TrigramMatrix:
        """Build the matrix from padded, lowercased texts, collapsing non-letter runs to one space.

        A trigram's weight is the rounded square root of its count, so no repeated word dominates.
        """
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        char_codes, offsets = code_points(padded)
        char_codes = _lowercase_letter_table().take(char_codes)
        keep_mask = char_codes != 0
        keep_mask[1:] |= char_codes[:-1] != 0
        keep_mask[offsets[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        char_codes = char_codes[positions].astype(np.int64)
        row_ids = offsets_to_row_indices(positions.searchsorted(offsets))

        same_text = row_ids[:-2] == row_ids[2:]
        columns, keys = factorize_keys(
            (char_codes[:-2] << 42 | char_codes[1:-1] << 21 | char_codes[2:])[same_text]
        )
        flat_indices, counts = np.unique(
            columns * len(texts) + row_ids[2:][same_text], return_counts=True
        )
        columns, rows = np.divmod(flat_indices, max(len(texts), 1))
        letters = keys[:, None] >> [42, 21, 0] & (1 << 21) - 1
        return cls(len(texts), letters, rows, columns, np.rint(np.sqrt(counts)))

    def bundle(self, dimensions: int, groups: np.ndarray | None = None) -> np.ndarray:
        """Return each text's profile, or the summed profiles per group if ``groups`` is given."""
        groups = np.arange(self.text_count) if groups is None else groups
        num_groups = groups.max(initial=-1) + 1
        profiles = np.zeros((num_groups, dimensions))
        for start in range(0, len(self.letters), TRIGRAMS_PER_BLOCK):
            vectors = bind_letter_vectors(
                self.letters[start : start + TRIGRAMS_PER_BLOCK], dimensions
            )
            entries = slice(*self.columns.searchsorted([start, start + len(vectors)]))
            flat_indices = (
                groups[self.rows[entries]] * len(vectors)
                + self.columns[entries]
                - start
            )
            weights = np.bincount(
                flat_indices, self.weights[entries], num_groups * len(vectors)
            )
            profiles += weights.reshape(num_groups, -1).astype(np.float32) @ vectors
        return profiles


def letter_vectors(char_codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return random bits seeded only by the code point, packed 64 per word. A set bit means -1."""
    seeds = mix64(char_codes.astype(np.uint64) + np.uint64(1))
    return mix64(seeds[:, None] + np.arange(dimensions // 64, dtype=np.uint64))


def bind_letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each row of letters into a vector, using word rotation to permute and XOR to multiply."""
    bound = np.zeros((len(letters), dimensions // 64), np.uint64)
    for char_codes in letters.T:
        bound = np.roll(bound, 1, axis=1) ^ letter_vectors(char_codes, dimensions)
    bits = np.unpackbits(bound.view(np.uint8), axis=1).view(np.int8)
    return (1 - 2 * bits).astype(np.float32)


def fit_language_model(documents: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per language from the full ``text`` of every row with a ``lang``.

    Each task pre-aggregates its rows, so a dominant language does not become a hot key. Texts
    without letters are ignored, and duplicate rows count each time.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    labelled = documents.select(F.col("lang").cast("string"), "text").dropna()
    partial_sums = map_text_batches(
        labelled,
        partial(_sum_language_vectors, dimensions=dimensions),
        "lang string, sums array<long>",
    )
    prototypes = (
        partial_sums.select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    _check_language_count(len(prototypes))
    sums = pc.list_flatten(prototypes["prototype"]).to_numpy().reshape(-1, dimensions)
    return LanguageModel(tuple(prototypes["lang"].to_pylist()), sums.astype(np.float64))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its ``score`` for each input row.

    The score is the cosine similarity of profile and prototype, clipped at 0. Only ``text`` is
    used, without truncation. Ties are broken alphabetically. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if the model has no languages. Duplicate rows and
    null ids are processed like any other row, and empty input gives an empty result.
    """
    prediction = _predict_language(documents, model).alias("guess")
    return documents.select("doc_id", prediction).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows whose predicted language scores at least ``min_score``, with all their columns.

    If ``languages`` is given, the predicted language must be one of them. A model with no
    languages has no basis for rejecting a text, so all rows are kept.
    """
    if not model.languages:
        return documents
    prediction = _predict_language(documents, model)
    accepted = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return documents.filter(
        prediction["lang_pred"].isin(*accepted) & (prediction["score"] >= min_score)
    )


def calibrate_min_score(
    examples: DataFrame, model: LanguageModel, max_reject_rate: float = 0.005
) -> float:
    """Return a threshold rejecting at most ``max_reject_rate`` of held-out target-language texts.

    It filters out languages that the model was not trained on but that share an alphabet with a
    known one. Low quantiles are unreliable on small samples, so it is capped at half the median.
    """
    # Filtering here would score every text twice, using two workers per task.
    score = F.when(F.col("lang_pred") != UNDETERMINED, F.col("score"))
    predictions = identify_languages(examples, model)
    (quantiles,) = predictions.select(
        F.percentile_approx(score, [max_reject_rate, 0.5])
    ).first()
    return min(quantiles[0], quantiles[1] / 2) if quantiles else MIN_SCORE


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Return a lookup table from code point to lowercase code point, or 0 for non-letters."""
    characters = all_characters()
    is_letter = np.strings.isalpha(characters)
    table = np.zeros(len(characters), np.uint32)
    table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return table


def _sum_language_vectors(batches: Batches, dimensions: int) -> Batches:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows in chunks(batch["text"]):
            languages = batch["lang"][rows].dictionary_encode()
            trigrams = TrigramMatrix.of(batch["text"][rows])
            profiles = trigrams.bundle(dimensions, languages.indices.to_numpy())
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                if profile.any():
                    sums[language] = sums.get(language, 0) + profile.astype(np.int64)
            _check_language_count(len(sums))
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    predict = partial(_closest_language, model=model)
    return make_text_udf(
        documents.sparkSession, predict, "lang_pred string, score double"
    )("text")


def _closest_language(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    label_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        profiles = TrigramMatrix.of(texts).bundle(model.prototypes.shape[1])
        has_letters = profiles.any(axis=1)
        profiles = profiles[has_letters]
        norms = [
            np.linalg.norm(matrix, axis=1) for matrix in (profiles, model.prototypes)
        ]
        similarities = profiles @ model.prototypes.T / np.outer(*norms)
        label_ids[has_letters], scores[has_letters] = similarities.argmax(
            axis=1
        ), similarities.max(axis=1).clip(0, 1)
    return to_struct_array(lang_pred=labels.take(label_ids), score=scores)
