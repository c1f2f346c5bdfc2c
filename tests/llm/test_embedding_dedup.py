"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pytest

from shelfwait.llm.cap_filters import (
    BLOCKS,
    design_filters,
    subcode_size,
    normalize_rows,
)
from shelfwait.llm.embedding_dedup import find_near_duplicate_vectors
from shelfwait.llm.links import TILE_SIZE, screen_pairs
from shelfwait.llm.queries import similar_embeddings
from shelfwait.llm.statements import SIMILAR_EMBEDDINGS_SQL
from tests.llm.brute_force import (
    create_embeddings_df,
    create_df,
    compute_connected_components,
    query_corpus_table,
)
from tests.support.compare import assert_same_rows, collect_tuples


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Return random unit vectors whose cosine similarity to the inputs is exactly ``cosine``."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_and_components_match_brute_force(cluster):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((100, 48)))
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    dense_cluster = rotate_to_cosine(rng, base_vectors[[0] * (TILE_SIZE + 100)], 0.99)
    above_threshold = rotate_to_cosine(rng, base_vectors, 0.9801)
    below_threshold = rotate_to_cosine(rng, base_vectors, 0.9799)
    vectors = np.concatenate(
        [
            dense_cluster,
            *chain,
            base_vectors,
            3 * above_threshold,
            below_threshold,
            base_vectors[[2] * 40],
            base_vectors[:20],
        ]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    labels = [0] * (len(vectors) - 20) + [1] * 20
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels))

    is_similar = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    expected = compute_connected_components(
        {n: n for n in range(len(rows))}, lambda a, b: is_similar[a, b]
    )
    df = create_df(cluster, "vec_id long, embedding array<float>, label int", rows)
    assert sorted(collect_tuples(find_near_duplicate_vectors(df))) == [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in expected.items()
    ]


def test_vectors_with_common_direction_yield_few_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    direction = normalize_rows(rng.standard_normal((1, 64)))
    non_duplicates = rotate_to_cosine(rng, direction.repeat(19_000, axis=0), 0.75**0.5)
    vectors = np.r_[
        non_duplicates, rotate_to_cosine(rng, non_duplicates[:1_000], 0.980001)
    ]
    candidate_counts = []

    def spy_on_screen_pairs(candidates, *args):
        candidate_counts.append(candidates.select("tile", "other").distinct().count())
        return screen_pairs(candidates, *args)

    monkeypatch.setattr(
        "shelfwait.llm.embedding_dedup.screen_pairs", spy_on_screen_pairs
    )
    df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    component_by_id = dict(
        collect_tuples(find_near_duplicate_vectors(df).select("vec_id", "component_id"))
    )
    assert (
        sum(component_by_id[n] == component_by_id[19_000 + n] for n in range(1_000))
        >= 995
    )
    assert candidate_counts[0] < 0.01 * 20_000**2 / 2


def test_finds_all_links_when_label_is_one_dense_cluster(spark):
    rng = np.random.default_rng(5)
    vectors = rotate_to_cosine(
        rng, normalize_rows(np.ones((1_500, 8))), rng.uniform(0.9, 1, (1_500, 1))
    )
    df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    link_counts = find_near_duplicate_vectors(df).orderBy("vec_id").toArrow()["n_links"]
    assert (
        link_counts.to_pylist()
        == ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [49.0, 9.0, 3.0, 3.0], 0)]
    assert sorted(
        collect_tuples(find_near_duplicate_vectors(create_embeddings_df(spark, rows)))
    ) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (n, vector, "a", 0) for n, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    rows += [
        (30, [1.0, 2.0], None, 0),
        (31, [1.0, 2.0], None, 0),
        (32, [1.0, 2.0, 0.0], "a", 0),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 2.0], "a", 0),
        (2, [1e300, 2e300], "a", 0),
        (3, [1e-300, 2e-300], "a", 0),
    ]
    rows += [(1, [1.0, 2.0], "a", 0), (None, [1.0, 2.0], "a", 0)]
    df = create_df(
        spark, "vec_id long, embedding array<double>, label string, id int", rows
    )
    expected_linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert (
        sorted(collect_tuples(find_near_duplicate_vectors(df)))
        == expected_linked + expected_singletons
    )
    assert collect_tuples(find_near_duplicate_vectors(df.limit(0))) == []


def test_sample_matches_reference_sql(spark, sample):
    expected = query_corpus_table(sample, "embeddings", SIMILAR_EMBEDDINGS_SQL)
    assert_same_rows(similar_embeddings(spark, sample), expected)


def test_decode_returns_exactly_the_filters_a_vector_passes():
    filters = design_filters(20, 9, 0.98, 0.5)
    unit_vectors = normalize_rows(np.random.default_rng(2).standard_normal((60, 20)))
    expected = set()
    axes = np.r_[filters.rotation, -filters.rotation]
    for (code, permutation), row in product(
        enumerate(filters.shuffles[: filters.codes[0]]), range(60)
    ):
        subcode_vectors = filters.subcodes @ axes[permutation].reshape(BLOCKS, -1, 20)
        projections = reduce(np.add.outer, subcode_vectors @ unit_vectors[row]).ravel()
        filter_ids = code * len(projections) + np.flatnonzero(
            projections >= filters.height
        )
        expected.update((row, filter_id) for filter_id in filter_ids)
    assert expected
    assert set(zip(*filters.decode(unit_vectors))) == expected


@pytest.mark.parametrize(("dimensions", "vector_count"), [(64, 10**4), (256, 10**8)])
def test_recall_at_threshold_holds_for_small_and_large_codes(dimensions, vector_count):
    rng = np.random.default_rng(3)
    filters = design_filters(dimensions, subcode_size(vector_count), 0.98, 1e-4)
    unit_vectors = normalize_rows(rng.standard_normal((1000, dimensions)))
    original_hits, rotated_hits = (
        set(zip(*filters.decode(v)))
        for v in (unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.98))
    )
    assert len({row for row, _ in original_hits & rotated_hits}) >= 995
    # Unrelated vectors should rarely collide in the same filter.
    assert len({filter_id for _, filter_id in original_hits}) >= 0.99 * len(
        original_hits
    )
