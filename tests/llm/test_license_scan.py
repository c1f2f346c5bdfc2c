"""Tests for license scanning against brute-force template matching. All notices are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from math import log1p
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shelfwait.llm.license_index import LicenseIndex, tokenize_license_text
from shelfwait.llm.license_scan import scan_licenses
from shelfwait.llm.license_templates import BASE_PHRASES, Template, standard_templates
from shelfwait.llm.queries import document_licenses
from tests.llm.brute_force import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    write_corpus_tables,
    create_documents_df,
)
from tests.support.compare import collect_by_key, collect_tuples

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize_words(text):
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))


def compute_base_columns(text):
    words = tokenize_words(text)
    phrases = {label: tokenize_words(phrase) for label, phrase in BASE_PHRASES}
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_notices_brute_force(text, templates, min_coverage, slack):
    """Return the match count, first and last start, and best coverage of each matched template."""
    words = dict(enumerate(tokenize_words(text)))
    matches = {}
    template_frequency = Counter(
        word
        for _, template_text in templates
        for word in set(tokenize_words(template_text))
    )

    def matches_at(phrase, position, tolerance):
        starts = range(position - tolerance, position + tolerance + 1)
        return any(
            phrase == [words.get(start + n) for n in range(len(phrase))]
            for start in starts
        )

    for template_id, (_, template_text) in enumerate(templates):
        key_phrases = [
            (
                len(tokenize_words(template_text[: match.start()])),
                tokenize_words(match.group()),
            )
            for match in re.finditer(r"\[.*?\]", template_text)
        ] or [(0, tokenize_words(template_text))]
        weights = [
            (word, log1p(len(templates) / template_frequency[word]))
            for word in tokenize_words(template_text)
        ]
        coverages = {}
        for start in words:
            template_start = start - key_phrases[0][0]
            if matches_at(key_phrases[0][1], start, 0) and all(
                matches_at(phrase, template_start + offset, slack)
                for offset, phrase in key_phrases
            ):
                matched_weights = [
                    weight * matches_at([word], template_start + offset, slack)
                    for offset, (word, weight) in enumerate(weights)
                ]
                coverages[start] = sum(matched_weights) / sum(
                    weight for _, weight in weights
                )
        if starts := [start for start in coverages if coverages[start] >= min_coverage]:
            best_coverage = pytest.approx(max(coverages.values()))
            matches[template_id] = len(starts), starts[0], starts[-1], best_coverage
    return matches


def scan_labels_by_text(spark, texts):
    scanned = collect_by_key(
        scan_licenses(create_documents_df(spark, enumerate(texts))), "doc_id"
    )
    return {
        text: ",".join(scanned[doc_id]["labels"]) for doc_id, text in enumerate(texts)
    }


def test_detects_base_phrases_in_sample_without_false_positives(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    rows = collect_tuples(document_licenses(spark, sample))
    assert {row[0]: row[1:6] for row in rows} == {
        doc_id: compute_base_columns(texts[doc_id]) for doc_id in texts
    }
    for doc_id, *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        license_mention = re.search("(?i)rights reserved|license", texts[doc_id])
        assert bool(labels) == bool(license_mention) == (score > 0)
    assert {"gpl-3", "all-rights-reserved"} <= {row[6] for row in rows}


def test_handles_edge_case_long_and_duplicate_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "under the",
        "MIT license",
        "UNDER\nthe_mit-License cc/by/nc/sa cc by ncé İ CC BY NC Apache License Version 20",
        "cc by nc " * 5_000 + "filler " * 300_000 + "(Apache License, Version 2.0)",
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (None, "cc by nc")]
    conflicting_columns = {
        name: F.lit("x") for name in ("labels", "scan", "base", "score")
    }
    source = write_corpus_tables(
        tmp_path,
        documents=create_documents_df(spark, rows).withColumns(conflicting_columns),
    )
    actual = collect_tuples(document_licenses(spark, source))
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *compute_base_columns(text)) for doc_id, text in rows
    )
    assert {row[6:] for row in actual if row[0] in range(len(texts) - 2)} == {("", 0.0)}
    assert [row[6] for row in actual if row[0] == len(texts) - 2] == [
        "cc-by-nc,cc-by-nc-sa,mit"
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(scan_licenses(create_documents_df(spark, []))) == []


@pytest.mark.parametrize(("min_coverage", "slack"), [(0.83, 2), (0.51, 0), (1.0, 5)])
def test_indexed_scan_matches_brute_force(spark, min_coverage, slack):
    rng = Random(slack)

    def make_text(min_words, max_words):
        return " ".join(
            rng.choices("abcdefg", range(1, 8), k=rng.randint(min_words, max_words))
        )

    templates = [Template("plain", make_text(1, 3)) for _ in range(4)] + [
        Template(
            "keyed",
            f"{make_text(0, 3)} [{make_text(1, 3)}] {make_text(0, 4)} [{make_text(1, 2)}] {make_text(0, 2)}",
        )
        for _ in range(12)
    ]
    texts = [make_text(0, 60) for _ in range(150)]
    scanned = scan_licenses(
        create_documents_df(spark, enumerate(texts)), templates, min_coverage, slack
    )
    for doc_id, notices in collect_tuples(scanned.select("doc_id", "notices")):
        actual = {notice["template"]: tuple(notice.values())[2:6] for notice in notices}
        assert actual == find_notices_brute_force(
            texts[doc_id], templates, min_coverage, slack
        )


def test_each_standard_template_matches_only_its_own_label(spark):
    expected = {text: label for label, text in standard_templates()}
    assert scan_labels_by_text(spark, list(expected)) == expected


def test_tolerates_wording_changes_only_outside_key_phrases(spark):
    expected = {
        " * Permission is hereby granted, free of charge, to any person who is obtaining a copy\n"
        " * of this font software and associated files (the 'Software'), to deal\n"
        " * in the Software without restriction": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software with "
        "one restriction": "",
        "# under the terms of the GNU Lesser General Public License as published by the\n"
        "# Free Software Foundation, Inc.; either version 2.1 of the License": "lgpl-2.1",
        "Send a cc by Friday, with the version of the general public's license plates.": "",
    }
    assert scan_labels_by_text(spark, list(expected)) == expected


def test_candidates_are_limited_to_positions_where_rare_words_match():
    index = LicenseIndex.of(standard_templates())
    near_misses = "under the sea mit the old license " * 500
    words = tokenize_license_text(pa.array([near_misses + "under the MIT license"]))
    vocabulary_ids = pc.index_in(words.vocabulary, index.vocabulary)
    token_ids = vocabulary_ids.fill_null(len(index.vocabulary)).to_numpy()[words.codes]
    assert [
        position
        for _, positions in index.candidates(token_ids, 8)
        for position in positions
    ] == [3_500]


@pytest.mark.parametrize("text", ["", "an [open phrase", "an [?] empty phrase"])
def test_rejects_template_without_valid_key_phrase(text):
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex.of([Template("faulty", text)])
