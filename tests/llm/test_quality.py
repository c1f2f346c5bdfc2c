"""Tests for the gradient-boosted quality rules and k-NN quality scoring."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwait.llm.boosting import GradientBoosting
from shelfwait.llm.corpus import sample_labelled_documents, read_table
from shelfwait.llm.latent_space import NUM_TERMS, LatentSpace, term_counts
from shelfwait.llm.quality_rules import (
    REPORTED_COUNTS,
    build_feature_matrix,
    fit_quality_rules,
    evaluate_quality,
    filter_by_quality,
)
from shelfwait.llm.quality_votes import (
    KnnQualityModel,
    fit_knn_quality_model,
    score_quality,
)
from shelfwait.llm.queries import quality_scores, quality_verdicts
from shelfwait.llm.text_statistics import compute_text_statistics
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    base_counts,
    read_column_by_id,
    create_documents_df,
    create_df,
    generate_words,
)
from tests.support.compare import collect_by_key, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"
FRAGMENT_STRATEGY = st.sampled_from(["a ", "a ", "a\n", "é# ", " \n"])


@given(st.lists(st.lists(FRAGMENT_STRATEGY, max_size=40), max_size=5))
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_counts_are_exact_and_do_not_leak_between_texts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists * 2]
    counts = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in REPORTED_COUNTS))) == list(
        map(base_counts, texts)
    )


def test_only_base_rules_apply_without_labels(spark):
    words = generate_words(Random(1), 200_000)
    at_limit, over_limit = (words[:15] + words[:num_words] for num_words in (85, 84))
    texts = [
        " ".join(doc_words)
        for doc_words in (words[:20], at_limit, words, words[:19], over_limit)
    ]
    rows = [(None, text, "mine", 1) for text in [*texts, texts[-1], *EDGE_CASE_TEXTS]]
    documents_df = create_df(
        spark, "doc_id long, text string, kept string, verdict int", rows
    )
    rules = fit_quality_rules(
        documents_df, create_df(spark, LABELS_SCHEMA, [(1, None), (None, 0), (2, 0)])
    )

    assert [
        row[:8] for row in collect_tuples(evaluate_quality(documents_df, rules))
    ] == [(None, *base_counts(row[1]), n >= 3, n < 3) for n, row in enumerate(rows)]
    assert collect_tuples(filter_by_quality(documents_df, rules)) == rows[:3]
    assert collect_tuples(evaluate_quality(create_documents_df(spark, []), rules)) == []


def test_boosted_trees_classify_held_out_documents(spark, sample):
    documents_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(documents_df, labels_df.filter("doc_id % 3 != 0"))
    evaluated_df = evaluate_quality(documents_df, rules).filter(
        "doc_id % 3 = 0 AND NOT base_failed"
    )
    outcomes = collect_tuples(
        evaluated_df.join(labels_df, "doc_id").select("quality", "kept")
    )
    assert np.mean([kept for quality, kept in outcomes if quality]) >= 0.97
    assert np.mean([kept for quality, kept in outcomes if not quality]) <= 0.1


def test_sample_corpus_counts_match_reference(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    actual = {
        row[0]: row[1:6] for row in collect_tuples(quality_verdicts(spark, sample))
    }
    assert actual == {doc_id: base_counts(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize("trend", [-1, 0, 1])
def test_monotonic_constraint_holds_on_non_monotonic_data(trend):
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 2))
    labels = np.sin(9 * features[:, 0]) + 4 * features[:, 1] - 2 > 0
    model = GradientBoosting(trees=30).fit(features, labels, [trend, 0])

    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 40)] * 2, indexing="ij"), axis=2)
    deltas = np.diff(model.probability(grid.reshape(-1, 2)).reshape(40, 40), axis=0)
    assert (trend * deltas >= -1e-12).all()
    accuracy = np.mean((model.probability(features) >= 0.5) == labels)
    assert accuracy >= (0.8 if trend else 0.97)


def test_labelled_sample_is_bounded_and_deterministic(spark):
    documents_df = create_documents_df(spark, [(n, "text") for n in range(1_000)] * 2)
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, quality) for n in range(500, 3_000) for quality in (0, 1)],
    )
    first, second = (
        collect_tuples(
            sample_labelled_documents(documents_df.repartition(n), labels_df, 50)
        )
        for n in (1, 3)
    )
    assert sorted(first) == sorted(second)
    assert len({doc_id for doc_id, label, _ in first if label == 0}) == len(first) == 50


def test_knn_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores = collect_by_key(quality_scores(spark, sample), "doc_id")
    assert all(
        row["held_out"] == (crc32(b"%d" % n) % 3 == 1) for n, row in scores.items()
    )
    labels = read_column_by_id(sample, "labels", "quality")
    for label in (0, 1):
        held_out_rows = [
            scores[n] for n in labels if labels[n] == label and scores[n]["held_out"]
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_labels = [(n, label ^ scores[n]["held_out"]) for n, label in labels.items()]
    create_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_by_key(quality_scores(spark, str(tmp_path)), "doc_id") == scores


def test_knn_vote_includes_ties_and_weights_by_cosine_similarity():
    vectors = np.array(
        [[1, 0], [0.6, 0.8], [0.6, -0.8], [0.1, 0.99], [-1, 0]], np.float32
    )
    model = KnnQualityModel(None, vectors, np.array([1, 0, 1, 0, 0]))
    query_vectors = np.array([[1, 0], [0, 0]], np.float32)
    assert model.vote(query_vectors, 2) == pytest.approx([1.6 / 2.2, 0.4])
    assert model.vote(query_vectors, 9) == pytest.approx([1.6 / 2.3, 0.4])


def test_full_rank_latent_space_preserves_cosine_similarity():
    rng = Random(2)
    counts = term_counts(
        pa.array([" ".join(generate_words(rng, 50, "ab")) for _ in range(12)])
    )
    space = LatentSpace.fit(counts, 64)
    term_vectors = np.zeros((12, NUM_TERMS))
    for row, doc in zip(term_vectors, counts.to_pylist()):
        row[doc["terms"]] = np.sqrt(doc["counts"]) * space.rarity[doc["terms"]]
        row /= np.linalg.norm(row)
    embeddings = space.embed(counts)
    assert embeddings.shape == (12, 12)
    assert embeddings @ embeddings.T == pytest.approx(
        term_vectors @ term_vectors.T, abs=1e-4
    )


def test_scores_all_edge_case_rows(spark):
    texts = [
        "plain words of prose",
        "BUY!! NOW!!",
        "more plain words",
        "BUY!! " * 300_000,
    ]
    rows = [(n, text, "mine") for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    documents_df = create_df(
        spark,
        "doc_id long, text string, score string",
        [*rows, rows[1], (None, "", "")],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(0, 1), (1, 0), (1, 0), (2, 1), (5, None), (None, 0)]
    )

    scored = collect_tuples(
        score_quality(documents_df, fit_knn_quality_model(documents_df, labels_df))
    )
    assert [score for _, score, _ in scored[:6]] == pytest.approx(
        [1, 0, 1, 0, 2 / 3, 2 / 3]
    )
    assert scored[-2:] == [scored[1], (None, pytest.approx(2 / 3), 1)]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )

    empty_model = fit_knn_quality_model(create_documents_df(spark, []), labels_df)
    assert {
        row[1:] for row in collect_tuples(score_quality(documents_df, empty_model))
    } == {(0.5, 1)}
    assert (
        collect_tuples(score_quality(create_documents_df(spark, []), empty_model)) == []
    )


def test_verdicts_match_reference_tree_traversal(spark, small_sample):
    tables = (read_table(spark, small_sample, name) for name in ("documents", "labels"))
    model = fit_quality_rules(*tables)
    texts = read_column_by_id(small_sample, "documents", "text")
    for doc_id, row in collect_by_key(
        quality_verdicts(spark, small_sample), "doc_id"
    ).items():
        (features,) = build_feature_matrix(
            compute_text_statistics(pa.array([texts[doc_id]]))
        )
        margin = model.bias
        for node in model.roots:
            while model.left[node] != node:
                goes_left = features[model.feature[node]] <= model.threshold[node]
                node = model.left[node] if goes_left else model.right[node]
            margin += model.value[node]
        n_words, *_, n_repeat_words = base_counts(texts[doc_id])
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-margin)))
        assert row["kept"] == (
            n_words >= 20 and n_repeat_words <= 0.3 * n_words and margin >= 0
        )


def test_scores_match_brute_force_knn(spark, small_sample):
    documents_df, labels_df = (
        read_table(spark, small_sample, name) for name in ("documents", "labels")
    )
    model = fit_knn_quality_model(
        documents_df, labels_df.filter("crc32(string(doc_id)) % 3 != 1")
    )
    texts = read_column_by_id(small_sample, "documents", "text")
    for doc_id, _, score, predicted in collect_tuples(
        quality_scores(spark, small_sample)
    ):
        (vector,) = model.space.embed(term_counts(pa.array([texts[doc_id]])))
        candidates = sorted(
            zip(
                (float(vector @ train_vector) for train_vector in model.vectors),
                model.labels,
            )
        )
        neighbours = [
            candidate
            for candidate in candidates
            if candidate[0] >= max(candidates[-7][0] - 1e-6, 1e-6)
        ]
        expected = sum(cosine * label for cosine, label in neighbours) / sum(
            cosine for cosine, _ in neighbours
        )
        assert (score, predicted) == (
            pytest.approx(expected, abs=1e-5),
            expected >= 0.5,
        )
