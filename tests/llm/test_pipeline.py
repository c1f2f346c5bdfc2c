"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwait.llm.corpus import read_table
from shelfwait.storage.scratch import materialize
from tests.llm.brute_force import EDGE_CASE_TEXTS, create_df, generate_words
from tests.support.compare import collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, id int"


def write_corpus(spark, output_dir, rows, labels):
    create_df(spark, SCHEMA, rows).write.parquet(str(output_dir / "documents.parquet"))
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = Random(1)
    clean = {n: " ".join(generate_words(rng, 150, "aeinrst")) for n in range(30)}
    clean[29] = " ".join(generate_words(rng, 30_000, "aeinrst"))
    low_quality = {
        100 + n: "$$$ ".join(generate_words(rng, 150, "aeinrst")) for n in range(20)
    }
    non_english = {200: " ".join(generate_words(rng, 150, "абвгдеж"))}
    duplicates = {300: clean[0], 301: clean[1] + " one more"}
    texts = (
        clean
        | low_quality
        | non_english
        | duplicates
        | dict(enumerate(EDGE_CASE_TEXTS, start=400))
    )
    rows = [
        (n, text, "en" if 0 < n < 200 else None, None, None, 0, 0)
        for n, text in texts.items()
    ]
    rows += [rows[2], (None, clean[3])]
    labels = [(n, 1) for n in range(5, 25)] + [(n, 0) for n in range(100, 115)]

    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(df, name):
        stage_outputs.append(original_materialize(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))

    after_quality, after_language, after_dedup = (
        collect_tuples(df) for df in stage_outputs[:3]
    )
    assert {row[0] for row in after_quality} == {
        *clean,
        *non_english,
        *duplicates,
        None,
    }
    assert {row[0] for row in after_language} == {*clean, *duplicates, None}
    assert sorted(after_dedup) == rows[:30]
    chunk_counts = Counter(row[0] for row in collect_tuples(packed_df))
    assert chunk_counts.pop(29) > 30_000 / 2_048
    assert chunk_counts == dict.fromkeys(range(29), 1)


@pytest.mark.parametrize("labelled", ["lang", "if(lang = 'en', lang, NULL)"])
def test_language_stage_keeps_english_with_or_without_other_labels(
    spark, sample, labelled
):
    documents_df = read_table(spark, sample, "documents")
    quality_df = corpus_pipeline.apply_quality_rules(spark, documents_df, sample)
    quality_df = materialize(
        quality_df.withColumns({"truth": F.col("lang"), "lang": F.expr(labelled)}),
        "good",
    )
    english_df = corpus_pipeline.apply_language_id(spark, quality_df, sample)
    before, after = (
        Counter(row.truth for row in df.collect()) for df in (quality_df, english_df)
    )
    assert after["en"] >= 0.98 * before["en"]
    assert all(
        after[language] < 0.05 * before[language] for language in ("de", "es", "fr")
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
