"""Tests for product quantization, checked against brute-force nearest-centroid search."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwait.llm import part_trie
from shelfwait.llm.part_trie import PartTrie
from shelfwait.llm.queries import compressed_embeddings
from shelfwait.llm.statements import COMPRESSED_EMBEDDINGS_SQL
from shelfwait.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from tests.llm.brute_force import (
    write_corpus_tables,
    create_embeddings_df,
    query_corpus_table,
)
from tests.support.compare import assert_same_rows, collect_tuples


def assert_matches_reference_sql(spark, corpus_dir):
    expected = query_corpus_table(corpus_dir, "embeddings", COMPRESSED_EMBEDDINGS_SQL)
    assert_same_rows(compressed_embeddings(spark, corpus_dir), expected)
    return expected


def test_compressed_embeddings_match_reference_sql(spark, sample):
    assert assert_matches_reference_sql(spark, sample).num_rows > 64


@pytest.mark.parametrize("count", [0, 5, 3_000])
def test_handles_ties_duplicates_invalid_vectors_and_null_label_skew(
    cluster, tmp_path, count
):
    rng = np.random.default_rng(count)
    vectors = (rng.integers(-3, 3, (count, 32)) / 400).tolist()
    vectors[::3] = vectors[:1] * len(vectors[::3])
    invalid_vectors = [None, [nan] * 32, [0.0] * 31 + [None], [inf] + [0.0] * 31]
    labels = rng.choice([None, None, 1, 2], count + len(invalid_vectors))
    embeddings_df = create_embeddings_df(
        cluster, zip(range(-4, count), invalid_vectors + vectors, labels)
    )
    name_collision_df = embeddings_df.withColumns(
        {name: F.lit("x") for name in ("code", "error", "group")}
    )
    corpus_dir = write_corpus_tables(tmp_path, embeddings=name_collision_df)
    assert assert_matches_reference_sql(cluster, corpus_dir).num_rows == count


@pytest.mark.parametrize(
    ("width", "nodes_per_visit"), [(1, 512), (5, 512), (5, 1), (5, 7)]
)
def test_trie_finds_nearest_centroid_and_breaks_ties_by_index(
    monkeypatch, width, nodes_per_visit
):
    monkeypatch.setattr(part_trie, "NODES_PER_VISIT", nodes_per_visit)
    rng = np.random.default_rng(width)
    subvectors = rng.integers(-2, 2, (2_000, width))
    centroids = rng.integers(-2, 2, (9, width))
    distances = np.square(subvectors[:, None] - centroids).sum(axis=2)

    trie = PartTrie.of(subvectors)
    codes, errors = trie.nearest(centroids)
    assert (codes[trie.leaf_of] == distances.argmin(axis=1)).all()
    assert (errors[trie.leaf_of] == distances.min(axis=1)).all()
    assignment_mask = distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
    assert (
        trie.tally(centroids)
        == assignment_mask @ np.c_[np.ones(len(subvectors), int), subvectors]
    ).all()


def test_trie_has_one_node_per_distinct_prefix():
    subvectors = np.random.default_rng(0).integers(-2, 2, (500, 6))
    trie = PartTrie.of(subvectors)
    assert [*map(len, trie.values)] == [
        len(np.unique(subvectors[:, :n], axis=0)) for n in range(1, 7)
    ]
    assert (trie.leaves == np.unique(subvectors, axis=0)).all()


def test_reconstruction_error_matches_reported_error(spark):
    matrix = np.random.default_rng(1).standard_normal((400, 10))
    rows = [
        (n, vector, 0) for n, vector in enumerate([*matrix.tolist(), None, [1.0], []])
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    codebooks = fit_codebooks(
        embeddings_df, parts=4, entries=16, iterations=3, scale=32
    )
    decoded_df = decode_vectors(encode_vectors(embeddings_df, codebooks), codebooks)
    _, reconstructed, errors = zip(
        *sorted(collect_tuples(decoded_df.select("vec_id", "embedding", "error")))
    )

    assert reconstructed[400:] == errors[400:] == (None,) * 3
    residuals = np.floor(32 * matrix) - np.floor(32 * np.array(reconstructed[:400]))
    assert np.square(residuals).sum(axis=1).tolist() == list(errors[:400])
    initial_codebooks = fit_codebooks(
        embeddings_df, parts=4, entries=16, iterations=0, scale=32
    )
    assert (
        sum(errors[:400])
        < encode_vectors(embeddings_df, initial_codebooks)
        .agg(F.sum("error"))
        .first()[0]
    )


def test_handles_null_and_duplicate_ids_and_extreme_values(spark):
    rows = [(None, [0.0], 0), (1, [1e300], 0), (1, [-1e300], 0)]
    codebooks = fit_codebooks(
        create_embeddings_df(spark, rows), parts=1, entries=1, iterations=0
    )
    clip_limit = -codebooks.entries.item()
    errors_df = encode_vectors(create_embeddings_df(spark, rows), codebooks).select(
        "error"
    )
    assert sorted(collect_tuples(errors_df)) == [
        (0,),
        (clip_limit**2,),
        (4 * clip_limit**2,),
    ]
