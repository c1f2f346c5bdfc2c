"""Tests for the generic distributed algorithms against brute-force results on skewed inputs."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwait.distributed import cooccurrence, ordering, skew
from shelfwait.distributed.components import connected_components
from shelfwait.distributed.page_rank import bipartite_page_rank
from shelfwait.distributed.similarity import find_similar_pairs
from shelfwait.functions.sorting import nulls_last
from shelfwait.distributed.tasks import rebatch_by_group
from shelfwait.session import create_literal_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import shuffles

ROW_COUNT = 30_000


def table(spark, names, rows):
    return create_literal_df(
        spark, **dict(zip(names.split(), zip(*rows, strict=True), strict=True))
    )


def compute_max_task_share(df):
    partition_sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame with 50% key 0, 25% null keys and a nullable, low-cardinality ``value``."""
    return cluster.range(ROW_COUNT).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id div 40 END AS key",
        "nullif(pmod(xxhash64(id), 4), 0) AS value",
    )


@pytest.fixture(scope="module")
def lookup(cluster):
    return cluster.range(0, 1_000, 2).selectExpr("id AS key", "-id AS label")


def test_hot_keys_including_null_get_proportional_salt_buckets(cluster, skewed):
    (zero_hash,) = cluster.range(1).select(F.xxhash64("id")).first()
    assert skew.find_hot_keys(skewed, "key") == {zero_hash: 16, skew.NULL_KEY_HASH: 8}
    assert skew.find_hot_keys(skewed, "id") == {}


def test_multi_column_hot_key_detection_matches_per_column_detection(skewed):
    hot_keys = skew.find_hot_keys_of(skewed, *skewed.columns)
    assert hot_keys == {
        column: skew.find_hot_keys(skewed, column) for column in skewed.columns
    }


def test_rebatching_sorted_batches_does_not_split_groups():
    batch_keys = [[1, 1], [1, 2, 3], [], [3], [4], [4, 4], [5, 6]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched_keys == [[1, 1, 1, 2], [3, 3], [4, 4, 4, 5], [6]]


def test_many_to_many_join_uses_lower_hot_key_threshold(cluster):
    df = cluster.range(300_000).selectExpr("greatest(id, 3000) AS key")
    assert skew.find_hot_keys(df, "key") == {}
    assert len(skew.find_hot_keys(df, "key", many_to_many=True)) == 1


def test_hot_key_detection_skips_broadcastable_input(spark):
    unreadable_df = spark.range(10).select(
        F.raise_error("read").cast("long").alias("key")
    )
    assert skew.find_hot_keys(unreadable_df, "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(skewed, lookup, how):
    salted_df = skew.salted_join(skewed, lookup, "key", how, spread_by="id")
    unsalted_df = skewed.join(lookup, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert compute_max_task_share(salted_df) < 0.4 < compute_max_task_share(unsalted_df)


def test_salted_join_any_match_deduplicates_lookup_rows(skewed, lookup):
    duplicated_df = lookup.union(lookup)
    joined_df = skew.salted_join(
        skewed, duplicated_df, "key", "left", spread_by="id", any_match=True
    )
    assert joined_df.count() == ROW_COUNT


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(skewed, lookup, "key", "full", spread_by="id")


def test_salted_join_rejects_mismatched_join_key_types(skewed, lookup):
    int_key_df = lookup.withColumn("key", F.col("key").cast("int"))
    with pytest.raises(TypeError, match="bigint to int on key"):
        skew.salted_join(skewed, int_key_df, "key", spread_by="id")


def test_join_children_reduces_skew_and_keeps_unmatched_parents(skewed, lookup):
    joined_df = skew.join_children(lookup, skewed, "key")
    assert_same_rows(joined_df, lookup.join(skewed, "key", "left"))
    assert compute_max_task_share(joined_df) < 0.4


def test_hot_key_is_split_into_even_slices_that_are_not_coalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sliced_df = ordering.slice_in_order(
        session.range(ROW_COUNT).withColumn("key", F.lit(0)), "key", "id"
    )
    assert (
        max(
            size
            for _, size in collect_tuples(sliced_df.groupBy(ordering.SLICE_COL).count())
        )
        < 0.3 * ROW_COUNT
    )


def test_add_row_numbers_matches_window_functions(skewed):
    df = skewed.withColumn("part", F.nullif(F.col("id") % 3, F.lit(0)))
    sort_keys = [*nulls_last("value"), "id"]
    window = Window.partitionBy("key").orderBy(*sort_keys)
    expected_df = df.withColumns(
        {
            "position": F.count("*").over(window),
            "group_size": F.count("*").over(Window.partitionBy("key")),
            "previous": F.lag("part").over(window),
            "subgroup_position": F.count("*").over(window.partitionBy("key", "part")),
        }
    )
    numbered_df = ordering.add_row_numbers(
        df, ["key"], sort_keys, subgroup=["part"], lag="part"
    )
    assert_same_rows(numbered_df, expected_df)


def test_rank_rows_matches_window_rank_with_many_ties(skewed):
    sort_keys = [*nulls_last("key"), F.col("value") > 2]
    expected_df = skewed.withColumn(
        "place", F.rank().over(Window.orderBy(*sort_keys)).cast("long")
    )
    assert_same_rows(ordering.rank_rows(skewed, sort_keys, "place"), expected_df)


def test_connected_components_handles_long_chains_hubs_and_cycles(cluster):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(-2_000, 0), 2_000)
    edges = [
        *pairwise(range(1_000)),
        *pairwise(shuffled_nodes),
        *((2**62, spoke) for spoke in range(10_000, 12_000)),
        *(
            (rng.randrange(20_000, 21_000), rng.randrange(20_000, 21_000))
            for _ in range(500)
        ),
        *((5, 6), (6, 5), (30_000, 30_000)),
    ]
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (a, b)), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    result_df = connected_components(table(cluster, "a b", edges))
    components_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    expected = {
        tuple(sorted(nodes))
        for node, nodes in component_by_node.items()
        if node == min(nodes)
    }
    assert {tuple(nodes) for _, nodes in collect_tuples(components_df)} == {
        c for c in expected if len(c) > 1
    }


def test_similarity_join_balances_identical_set_pairs_on_small_input(spark):
    word = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(9_000).select("id", F.array(word, word + 10_000).alias("words"))
    pairs_df = find_similar_pairs(df, Fraction(4, 5))
    partition_sizes = [
        size
        for _, size in collect_tuples(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3_000 * 2_999 // 2
    assert max(partition_sizes) <= 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5), Fraction(1)])
def test_similarity_join_matches_brute_force_jaccard(cluster, threshold):
    rng = Random(4)
    vocabulary = [f"w{n}" for n in range(60)]
    word_sets = [{"same", "in", "many", "rows"}] * 40
    for size in range(1, 41):
        base_words = rng.sample(vocabulary, size)
        for _ in range(8):
            sampled_words = rng.sample(base_words, max(1, size - rng.randint(0, 4)))
            word_sets.append(
                {*sampled_words, *rng.sample(vocabulary, rng.randint(0, 3))}
            )
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(word_sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    df = table(cluster, "id words", enumerate(map(sorted, word_sets)))
    assert sorted(collect_tuples(find_similar_pairs(df, threshold))) == expected


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 4), (2, 4), (3, 4), (3, 50), (3, 500)]
)
def test_pair_counts_are_exact_regardless_of_oversized_baskets(
    cluster, min_baskets, tile_size
):
    rng = Random(5)
    sizes = [80, 70, 70, 30, *(rng.randint(1, 8) for _ in range(60))]
    baskets = [sorted(rng.sample(range(90), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]

    basket_items_df = table(cluster, "basket item", basket_items)
    pairs_df = cooccurrence.frequent_pairs(basket_items_df, min_baskets, tile_size)
    assert sorted(collect_tuples(pairs_df)) == sorted(expected)


def test_pair_counts_are_exact_when_hot_items_are_split(cluster, monkeypatch):
    monkeypatch.setattr(cooccurrence, "BASKETS_PER_PIECE", 4)
    rng = Random(8)
    baskets = [sorted(rng.sample(range(40), rng.randint(2, 12))) for _ in range(40)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    pairs_df = cooccurrence.frequent_pairs(
        table(cluster, "basket item", basket_items), 3, tile_size=10
    )
    actual = sorted(collect_tuples(pairs_df.select("a", "b", "baskets_both")))
    assert actual == sorted((a, b, n) for (a, b), n in pair_counts.items() if n >= 3)


def test_shuffle_partitions_scale_with_pair_count(cluster, monkeypatch):
    recorded_shuffles = []
    original_materialize = cooccurrence.materialize

    def materialize_spy(df, label):
        recorded_shuffles.extend(shuffles(df))
        return original_materialize(df, label)

    monkeypatch.setattr(cooccurrence, "materialize", materialize_spy)
    # These 80,000 rows generate nearly eight million pairs.
    basket_items_df = cluster.range(80_000).selectExpr(
        "id div 200 AS basket", "id % 200 AS item"
    )
    pairs_df = cooccurrence.frequent_pairs(basket_items_df, 3)
    assert sorted(collect_tuples(pairs_df)) == [
        (a, b, 400, 400, 400) for a, b in combinations(range(200), 2)
    ]
    assert (
        max(partitions for keys, partitions in recorded_shuffles if {"a", "b"} <= keys)
        == 8
    )


def test_oversized_basket_is_not_self_joined(cluster):
    # Self-joining the first basket would generate five billion rows.
    basket_items_df = cluster.range(100_000).selectExpr(
        "explode(array(-1, id div 2, -2 - id)) AS basket", "id AS item"
    )
    pairs_df = cooccurrence.frequent_pairs(basket_items_df, 2)
    assert sorted(collect_tuples(pairs_df)) == [
        (a, a + 1, 2, 3, 3) for a in range(0, 100_000, 2)
    ]


@pytest.mark.parametrize("iterations", [0, 1, 13])
def test_page_rank_matches_synchronous_power_iteration(spark, iterations):
    rng = Random(6)
    edges = {(rng.randrange(20), rng.randrange(100, 130)) for _ in range(80)}
    degree = Counter(node for edge in edges for node in edge)
    scores = dict.fromkeys(degree, 1.0)
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(degree, 0.15)
        for a, b in edges:
            scores[a] += 0.85 * previous_scores[b] / degree[b]
            scores[b] += 0.85 * previous_scores[a] / degree[a]

    result_df = bipartite_page_rank(
        table(spark, "a b", edges), "a", "b", iterations, 0.85
    )
    assert dict(collect_tuples(result_df.drop("degree"))) == pytest.approx(
        {a: scores[a] for a, _ in edges}
    )
