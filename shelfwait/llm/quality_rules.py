"""Document quality rules learned by gradient-boosted trees over text statistics."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfwait.llm.batches import (
    to_list_array,
    to_struct_array,
    list_values,
    make_text_udf,
)
from shelfwait.llm.boosting import GradientBoosting, Forest
from shelfwait.llm.corpus import sample_labelled_documents
from shelfwait.llm.text_statistics import Counts, compute_text_statistics

# Base rules: hard thresholds that apply regardless of the model score.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# (numerator, denominator, monotonic constraint). With -1, a higher value never raises the score.
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_marks", "word_chars", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
)

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in REPORTED_COUNTS)
VERDICT_SCHEMA = f"{COUNTS_SCHEMA}, base_failed boolean, kept boolean, score double"


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> Forest:
    """Fit the trees to ``labels.quality`` on at most ``sample_size`` labelled documents.

    Only the sample's features are collected to the driver. Null labels and labels with no matching
    document are ignored. If there are no labels, the trees reject nothing.
    """
    features_udf = make_text_udf(
        documents.sparkSession, _extract_features, "array<double>"
    )
    sample = sample_labelled_documents(documents, labels, sample_size)
    table = sample.select(
        "doc_id", "label", features_udf("text").alias("features")
    ).toArrow()
    table = table.sort_by("doc_id")
    features = list_values(table["features"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    return boosting.fit(
        features, table["label"].to_numpy(), [constraint for *_, constraint in FEATURES]
    )


def evaluate_quality(documents: DataFrame, rules: Forest) -> DataFrame:
    """Return ``doc_id``, the ``REPORTED_COUNTS`` and the quality result for each input row.

    ``base_failed`` is true if the text has fewer than ``MIN_WORDS`` words or its repeated words
    exceed ``MAX_REPEAT_PERCENT``. ``score`` is the predicted probability that the text is high
    quality. ``kept`` is true if it passes the base rules and scores at least 0.5.

    A null or empty text has zero counts and fails. Texts are never truncated. Duplicate rows and
    null ids are evaluated normally, and other columns are ignored. Empty input produces empty output.
    """
    result_col = _verdict_column(documents, rules).alias("verdict")
    return documents.select("doc_id", result_col).select("doc_id", "verdict.*")


def filter_by_quality(documents: DataFrame, rules: Forest) -> DataFrame:
    """Return the full rows that :func:`evaluate_quality` marks as ``kept``, without a shuffle."""
    return documents.filter(_verdict_column(documents, rules)["kept"])


def build_feature_matrix(counts: Counts) -> np.ndarray:
    columns = [
        counts[num] / (np.maximum(counts[denom], 1) if denom else 1)
        for num, denom, _ in FEATURES
    ]
    return np.column_stack(columns)


def _extract_features(texts: pa.Array) -> pa.ListArray:
    features = build_feature_matrix(compute_text_statistics(texts))
    return to_list_array(features.ravel(), len(FEATURES) * np.arange(len(texts) + 1))


def _verdict_column(documents: DataFrame, rules: Forest) -> Column:
    quality_udf = make_text_udf(
        documents.sparkSession, partial(_evaluate_texts, rules=rules), VERDICT_SCHEMA
    )
    return quality_udf("text")


def _evaluate_texts(texts: pa.Array, rules: Forest) -> pa.StructArray:
    counts = compute_text_statistics(texts)
    n_words = counts["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    score = rules.probability(build_feature_matrix(counts))
    reported = {name: counts[name] for name in REPORTED_COUNTS}
    return to_struct_array(
        **reported, base_failed=failed, kept=~failed & (score >= 0.5), score=score
    )
