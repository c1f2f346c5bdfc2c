"""Tests for the shingle Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from functools import partial
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwait.distributed.skew import broadcast_if_few
from shelfwait.llm import families, links
from shelfwait.llm.families import TILE_FIELDS, Family, RankedSet, count_member_overlaps
from shelfwait.llm.jaccard_join import (
    BLOCK_ENTRIES,
    find_candidate_family_pairs,
    drop_near_duplicates,
    jaccard_join,
    probe_blocks,
)
from shelfwait.llm.links import TILE_SIZE
from shelfwait.llm.queries import similar_documents
from shelfwait.llm.shingles import compute_shingle_hashes
from shelfwait.llm.statements import SIMILAR_DOCUMENTS_SQL
from shelfwait.storage.folder import OwnedFolder
from tests.llm import brute_force
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    compute_jaccard_components,
    generate_words,
)
from tests.support.compare import assert_same_rows, collect_tuples

INDEX_SCHEMA = "tile long, shingle array<long>, size array<long>, position array<long>"


def run_jaccard_join(spark, rows, **options):
    return {
        row[0]: row[1:]
        for row in collect_tuples(
            jaccard_join(create_documents_df(spark, rows), **options)
        )
    }


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["the", "of", *generate_words(rng, 1)]
        )
    return words


def build_edge_case_corpus():
    """Build a corpus of edge cases for the similarity join.

    It includes exact duplicates, a cluster larger than a tile, a chain of overlapping documents,
    templated documents and texts of widely varying length.
    """
    rng = Random(1)
    duplicate_words, template, chain_words, book = (
        generate_words(rng, n) for n in (120, 200, 400, 40_000)
    )
    texts = [duplicate_words] * 60 + [
        apply_random_edits(rng, duplicate_words, 1 + n % 4)
        for n in range(TILE_SIZE + 150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    texts += [
        template + generate_words(rng, suffix_length)
        for suffix_length in range(5, 90, 2)
    ]
    texts += [template[:60] + generate_words(rng, 80) for _ in range(100)]
    texts += [
        book,
        apply_random_edits(rng, book, 500),
        book[:20_000],
        ["again"] * 30,
        ["again"] * 6,
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        texts[0].upper().replace(" ", "\n\t"),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-50))


def test_matches_brute_force_with_broadcast_disabled(cluster, monkeypatch):
    never_broadcast = partial(broadcast_if_few, most=0)
    monkeypatch.setattr("shelfwait.llm.jaccard_join.broadcast_if_few", never_broadcast)
    texts = build_edge_case_corpus()
    assert run_jaccard_join(cluster, texts.items()) == compute_jaccard_components(texts)


def test_custom_width_and_threshold_on_heavily_overlapping_sets(spark):
    rng = Random(2)
    texts = {
        n: " ".join(rng.choices("abcde", k=rng.randint(0, 14))) for n in range(400)
    }
    assert run_jaccard_join(
        spark, texts.items(), width=2, percent=65
    ) == compute_jaccard_components(texts, 2, 65)


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    words = generate_words(Random(3), 300)
    rows = [(1, words[:104]), (2, words[:84]), (3, words[150:254]), (4, words[150:233])]
    rows = [(doc_id, " ".join(text)) for doc_id, text in rows]
    rows += [rows[0], (None, rows[0][1]), (5, "a"), (5, "b"), (5, None), (6, "b")]
    assert run_jaccard_join(spark, rows) == {
        1: (100, 1, 1),
        2: (80, 1, 1),
        3: (100, 3, 0),
        4: (79, 4, 0),
        5: (1, 5, 1),
        6: (1, 5, 1),
    }


def test_sample_matches_reference_sql(spark, sample):
    expected = brute_force.query_corpus_table(
        sample, "documents", SIMILAR_DOCUMENTS_SQL
    )
    assert_same_rows(similar_documents(spark, sample), expected)


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    rows = [
        ("x", 2, "same", None, []),
        ("y", 1, "SAME", 7, [(1, 2)]),
        (None, 3, None, 7, []),
    ]
    schema = "id string, doc_id long, text string, component_id int, row map<int, int>"
    df = create_df(spark, schema, rows * 2)
    assert (
        sorted(collect_tuples(drop_near_duplicates(df)), key=lambda row: row[1])
        == rows[1:]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_jaccard_join(spark, []) == {}


def test_positional_filter_prunes_candidate_pairs(spark):
    # A set of 100 shingles needs an overlap of 89 with another set of 100, or 87 with a set of 95.
    entries = {
        1: (100, 11),
        2: (100, 3),
        3: (100, 12),
        4: (95, 8),
        5: (95, 9),
        6: (70, 0),
    }
    tiles = create_df(
        spark,
        INDEX_SCHEMA,
        [
            (tile, [42], [size], [position])
            for tile, (size, position) in entries.items()
        ],
    )
    pairs = {
        tuple(sorted(pair))
        for pair in collect_tuples(find_candidate_family_pairs(tiles, 80))
    }
    assert {(a, b) for a, b in pairs if a != b} == {
        (1, 2),
        (1, 4),
        (2, 4),
        (3, 4),
        (4, 5),
    }


def test_long_posting_list_is_split_into_full_blocks_and_most_are_skipped(spark):
    sizes = Random(4).choices(range(100, 1_000), k=10 * BLOCK_ENTRIES)
    rows = [(tile, [42], [size], [tile % 10]) for tile, size in enumerate(sizes)]
    tiles = create_df(spark, INDEX_SCHEMA, rows).repartition(8)
    probe_counts = probe_blocks(tiles, 80).groupBy(F.size("block"), "skipped").count()
    (*_, n_scanned), (*_, n_skipped) = count_rows = sorted(collect_tuples(probe_counts))
    assert [row[:2] for row in count_rows] == [
        (BLOCK_ENTRIES, False),
        (BLOCK_ENTRIES, True),
    ]
    assert n_scanned + n_skipped == 10 * len(rows)
    assert n_skipped > 3 * n_scanned


def test_screening_prunes_most_pairs_of_templated_documents_sharing_rare_shingles(
    spark, monkeypatch
):
    rng = Random(5)
    paragraph_variants = [
        [" ".join(generate_words(rng, 30)) for _ in range(6)] for _ in range(10)
    ]
    texts = {n: " ".join(map(rng.choice, paragraph_variants)) for n in range(1_000)}
    texts |= {-n: texts[n] + " sincerely" * (n % 7) for n in range(1, 30)}
    spies = {
        name: Mock(wraps=getattr(links, name))
        for name in ("screen_pairs", "link_tiles")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(f"shelfwait.llm.jaccard_join.{name}", spy)
    monkeypatch.setattr(OwnedFolder, "discard", OwnedFolder.discard_on_exit)

    assert run_jaccard_join(spark, texts.items()) == compute_jaccard_components(texts)
    n_candidates = (
        spies["screen_pairs"]
        .call_args.args[0]
        .filter("tile < other")
        .distinct()
        .count()
    )
    assert spies["link_tiles"].call_args.args[1].count() < n_candidates / 100


@given(st.lists(st.text("aAbé \n\t ", max_size=30), max_size=8), st.integers(1, 5))
@settings(deadline=None, database=None, derandomize=True)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    values, offsets = compute_shingle_hashes(pa.array(texts, pa.string()), width)
    hash_sets = [set(hashes) for hashes in np.split(values, offsets[1:])[:-1]]
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, shingle_sets)
    )
    assert actual == expected


def build_family_row(sets):
    ranked_sets = [
        RankedSet(0, 1, len(values), *[np.array(sorted(values))] * 2) for values in sets
    ]
    family = Family(ranked_sets[0])
    for member in ranked_sets[1:]:
        family.add(member)
    return dict(zip(TILE_FIELDS, family.row()))


SETS_STRATEGY = st.lists(
    st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6
)


@given(SETS_STRATEGY, SETS_STRATEGY)
@settings(deadline=None, database=None, derandomize=True)
def test_member_overlaps_derived_from_family_leaders_are_exact(left, right):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(families, "DENSE_COLUMNS", 4)
        overlaps = count_member_overlaps(
            build_family_row(left), build_family_row(right)
        )
    assert overlaps.tolist() == [[len(a & b) for b in right] for a in left]
