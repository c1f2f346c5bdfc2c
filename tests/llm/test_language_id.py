"""Tests for language identification using hyperdimensional trigram profiles."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pytest import approx

from shelfwait.llm.language_id import (
    TrigramMatrix,
    identify_languages,
    filter_by_language,
    fit_language_model,
    letter_vectors,
)
from shelfwait.llm.queries import document_languages, train_language_model
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    write_corpus_tables,
    create_df,
    generate_words,
)
from tests.support.compare import collect_tuples

SCHEMA = "doc_id long, text string, lang string, guess int, score int"


def compute_trigram_profile(text, dimensions):
    """Compute a reference profile by binding and bundling +1/-1 vectors one trigram at a time."""
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    letters = f"\0{chr(0).join(words)}\0"
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        bits = letter_vectors(np.array(list(map(ord, trigram))), dimensions).view(
            np.uint8
        )
        first, second, third = 1 - 2.0 * np.unpackbits(bits, axis=1)
        profile += round(count**0.5) * np.roll(first, 128) * np.roll(second, 64) * third
    return profile


def test_profiles_are_sums_of_bound_letter_vectors():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a",
        "aaaa, AAAA!",
        " ".join(generate_words(Random(1), 600)),
    ]
    profiles = TrigramMatrix.of(pa.array(texts)).bundle(256)
    assert profiles.tolist() == [
        compute_trigram_profile(text, 256).tolist() for text in texts
    ]


def test_predictions_and_scores_match_reference_implementation(spark, tmp_path):
    rng = Random(2)
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "aegh"}
    languages = enumerate(rng.choices(list(alphabets), k=40))
    rows = [
        (doc_id, " ".join(generate_words(rng, 6, alphabets[language])), language)
        for doc_id, language in languages
    ]
    profiles = [compute_trigram_profile(text, 2048) for _, text, _ in rows]
    prototypes = Counter()
    for doc_id, _, language in rows:
        prototypes[language] += profiles[doc_id] * bool(crc32(b"%d" % doc_id) % 5)

    source = write_corpus_tables(tmp_path, documents=create_df(spark, SCHEMA, rows))
    for doc_id, _, prediction, score in collect_tuples(
        document_languages(spark, source)
    ):
        unit_vector = profiles[doc_id] / np.linalg.norm(profiles[doc_id])
        cosines = {
            name: unit_vector @ prototype / np.linalg.norm(prototype)
            for name, prototype in prototypes.items()
        }
        assert (prediction, score) == (
            max(cosines, key=cosines.get),
            approx(max(cosines.values())),
        )


def test_held_out_documents_are_classified_accurately(spark, sample):
    languages = read_column_by_id(sample, "documents", "lang")
    rows = collect_tuples(document_languages(spark, sample))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, crc32(b"%d" % doc_id) % 5 == 0) for doc_id in languages
    ]
    assert (
        np.mean(
            [
                prediction == languages[doc_id]
                for doc_id, held_out, prediction, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_held_out_documents_are_excluded_from_training(spark):
    rows = [
        (doc_id, "some text", "seen" if crc32(b"%d" % doc_id) % 5 else "hidden")
        for doc_id in range(40)
    ]
    assert train_language_model(create_df(spark, SCHEMA, rows)).languages == ("seen",)


def test_handles_edge_case_rows_and_ties(spark):
    training_examples = [
        ("the cat sat", "en"),
        ("the cat sat", "same"),
        ("кот сидел", "ru"),
        ("12", "none"),
    ]
    training_examples += [(None, "null"), ("ausgelassen", None)]
    model = fit_language_model(
        create_df(spark, SCHEMA, [(1, *example) for example in training_examples])
    )
    assert model.languages == ("en", "ru", "same")

    texts = [
        "THE CAT",
        "THE CAT",
        "1 " * 500_000 + "сидел",
        None,
        "",
        "12 + 3 ́ 😀",
        "图书馆",
    ]
    df = create_df(spark, SCHEMA, [(None, text, "ru", 1, 2) for text in texts])
    predictions = collect_tuples(identify_languages(df, model))
    assert [prediction for _, prediction, _ in predictions[:3]] == ["en", "en", "ru"]
    assert predictions[3:6] == [(None, "und", 0)] * 3
    assert predictions[6][1] in model.languages
    assert collect_tuples(filter_by_language(df, model)) == collect_tuples(df)[:3]


def test_empty_model_predicts_undetermined_and_keeps_all_rows(spark):
    empty_df = create_df(spark, SCHEMA, [])
    df = create_df(spark, SCHEMA, [(1, "text")])
    model = fit_language_model(empty_df)
    assert collect_tuples(identify_languages(df, model)) == [(1, "und", 0)]
    assert collect_tuples(identify_languages(empty_df, model)) == []
    assert filter_by_language(df, model).count() == 1
