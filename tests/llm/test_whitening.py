"""Tests for PCA whitening, checked against an in-memory decomposition of the full matrix."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from shelfwait.llm.queries import whitened_embeddings
from shelfwait.llm.whitening import (
    fit_whitening,
    identity_error,
    solve_triangular,
    whiten,
)
from tests.llm.brute_force import write_corpus_tables, create_embeddings_df
from tests.support.compare import collect_tuples


def matrix_to_embeddings_df(spark, matrix):
    return create_embeddings_df(
        spark, [(n, row, 0) for n, row in enumerate(matrix.tolist())]
    )


def assert_whitened_like_numpy(result_df, vectors):
    """Assert that the result matches NumPy whitening of ``vectors``, the valid inputs in id order."""
    quantized = np.floor(1024 * np.array(vectors, float)).astype(int) + 100_000
    count = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    top_indices = np.flatnonzero(eigenvalues > 1e-6)[::-1][:8]
    expected = (
        centred @ eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    )

    table = result_df.toArrow().sort_by(
        [("component", "ascending"), ("vec_id", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(-1, count).T for name in table.column_names
    }
    assert (actual["component"] == np.arange(len(top_indices)) + 1).all()
    assert (actual["n"] == count).all()
    assert (
        actual["deviation"].T
        == np.square(count * quantized - quantized.sum(axis=0)).sum(1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert_allclose(actual["whitened"] * signs, expected, atol=1e-9)
    assert_allclose(
        actual["explained"][0], eigenvalues[top_indices] / eigenvalues.sum(), rtol=1e-11
    )
    assert 0 <= actual["identity_error"].max() < 1e-12


def test_whitened_corpus_matches_covariance_eigendecomposition(cluster, sample):
    vectors = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    result_df = whitened_embeddings(cluster, sample)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    assert_whitened_like_numpy(result_df, vectors.to_pylist())


def test_excludes_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid_vectors = [
        [0.5, -0.25, 0.0, 1.0],
        [0.0] * 4,
        [0.1, 0.2, 0.0, -0.3],
        [0.1, 0.2, 0.0, -0.3],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 0.0, 0.0],
        [nan] * 4,
        [1.0, 2.0, 3.0, -inf],
    ]
    rows = [
        (min(n, 2), vector, None)
        for n, vector in enumerate(valid_vectors + invalid_vectors)
    ]
    name_collision_df = create_embeddings_df(spark, rows).withColumns(
        {"whitened": F.lit("x"), "n": F.lit(0)}
    )
    corpus_dir = write_corpus_tables(tmp_path, embeddings=name_collision_df)
    assert_whitened_like_numpy(whitened_embeddings(spark, corpus_dir), valid_vectors)


@pytest.mark.parametrize("vectors", [[], [None], [[0.3, 0.1]], [[0.3, 0.1]] * 3])
def test_zero_variance_produces_no_components(spark, tmp_path, vectors):
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    assert len(fit_whitening(embeddings_df).components) == 0
    assert (
        collect_tuples(
            whitened_embeddings(
                spark, write_corpus_tables(tmp_path, embeddings=embeddings_df)
            )
        )
        == []
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    embeddings_df = create_embeddings_df(spark, [(1, [1e30], 0), (None, [0.0], 0)])
    whitened_df = whitened_embeddings(
        spark, write_corpus_tables(tmp_path, embeddings=embeddings_df)
    )
    result_df = whitened_df.select("vec_id", "deviation", F.round("whitened", 9))
    assert set(collect_tuples(result_df)) == {(1, None, 1.0), (None, None, -1.0)}


def test_recovers_small_components_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((2_000, 12))
    basis, _ = np.linalg.qr(noise - noise.mean(axis=0))
    rotation, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    std_devs = np.logspace(0, -11, 12)
    matrix = basis * np.sqrt(len(basis)) * std_devs @ rotation
    assert abs(np.linalg.eigvalsh(np.cov(matrix.T))[0]) > 100 * std_devs[-1] ** 2

    embeddings_df = matrix_to_embeddings_df(spark, matrix).repartition(7)
    whitening = fit_whitening(embeddings_df)
    assert_allclose(np.sqrt(whitening.variances), std_devs, rtol=1e-4)
    assert identity_error(embeddings_df, whitening) < 1e-4


def test_handles_rank_deficient_input_with_equal_eigenvalues(spark):
    points = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    embeddings_df = matrix_to_embeddings_df(
        spark, np.c_[points, points, np.full(4, 7.0)]
    )
    whitening = fit_whitening(embeddings_df)
    assert_allclose(whitening.explained, [0.5, 0.5])
    assert identity_error(embeddings_df, whitening) < 1e-12


def test_fitted_whitening_transforms_new_rows_and_detects_drift(spark):
    matrix = np.random.default_rng(1).standard_normal((300, 5))
    whitening = fit_whitening(matrix_to_embeddings_df(spark, matrix), components=2)
    assert identity_error(
        matrix_to_embeddings_df(spark, 2 * matrix), whitening
    ) == pytest.approx(3)

    new_df = create_embeddings_df(
        spark, [(1, matrix[0].tolist(), 4), (2, [nan] * 5, 5)]
    )
    valid_row, invalid_row = sorted(
        collect_tuples(whiten(new_df, whitening).select("label", "whitened"))
    )
    assert_allclose(valid_row[1], whitening.apply(matrix)[0])
    assert invalid_row == (5, None)


def test_solve_triangular_inverts_matrix_product():
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((9, 7))
    factor = np.triu(rng.random((7, 7))) + np.eye(7)
    assert_allclose(solve_triangular(matrix @ factor, factor), matrix)
