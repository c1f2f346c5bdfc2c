"""Exact co-occurrence counts for item pairs that share at least ``k`` baskets.

Pair generation is quadratic in basket size, so one very large basket would dominate the cost.
However, a pair that shares ``k`` baskets must share one that is not among the ``k - 1`` largest of
either item. Candidate generation therefore skips each item's ``k - 1`` largest oversized baskets,
which are looked up afterwards only for the candidate pairs from other baskets. An oversized basket
thus generates pairs only for items that occur in ``k - 1`` even larger baskets, and that work is
split into tiles distributed across the cluster.

Pairs far outnumber the input rows, so the number of tasks that generate and count them is based on
the estimated pair count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import (
    add_group_aggregates,
    expanding_join,
    find_hot_keys,
    salted_join,
    estimate_task_count,
)
from shelfwait.storage.scratch import materialize

# Baskets with more items than this are oversized. This is also the side length of a tile.
TILE_SIZE = 256

# If both items occur in more baskets than this, the pair's count is salted across several tasks.
BASKETS_PER_PIECE = 100_000


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs ``a`` < ``b`` that co-occur in at least ``min_baskets`` baskets.

    The result includes the support counts ``baskets_both``, ``baskets_a`` and ``baskets_b``.
    ``basket_items`` must be a materialized table of distinct (``basket``, ``item``) rows.
    """
    hot_items = find_hot_keys(basket_items, "item")
    with_sizes = add_group_aggregates(
        basket_items, "basket", F.count("*").alias("size"), spread_by="item"
    )
    frequent_items = materialize(
        _find_frequent_items(basket_items, with_sizes, min_baskets, tile_size), "items"
    )

    eligible_items = salted_join(
        with_sizes.filter("size > 1"),
        frequent_items,
        "item",
        spread_by="basket",
        hot=hot_items,
    )
    eligible_items = eligible_items.filter(
        ~F.array_contains("skipped", F.col("basket"))
    )
    pairs = _count_pairs(eligible_items, min_baskets, tile_size)
    for side, other_side in (("a", "b"), ("b", "a")):
        item_stats = frequent_items.toDF(side, f"baskets_{side}", f"skipped_{side}")
        pairs = salted_join(
            pairs, item_stats, side, spread_by=other_side, hot=hot_items
        )
    pairs = materialize(pairs, "pairs")

    return (
        pairs.join(_count_skipped(pairs, basket_items), ["a", "b"], "left")
        .withColumn("baskets_both", F.col("seen") + F.zeroifnull("found"))
        .filter(F.col("baskets_both") >= min_baskets)
        .select("a", "b", "baskets_both", "baskets_a", "baskets_b")
    )


def _find_frequent_items(
    basket_items: DataFrame, with_sizes: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return each frequent ``item`` with its support (``baskets``) and its ``skipped`` baskets."""
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    skipped_baskets = (
        with_sizes.filter(F.col("size") > tile_size)
        .withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") < min_baskets)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("skipped"))
    )
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(skipped_baskets, "item", "left")
        .withColumn("skipped", F.coalesce("skipped", F.array()))
    )


def _count_pairs(
    eligible_items: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs that could reach ``min_baskets``, with partial counts in ``seen``."""
    salt_buckets = F.ceil(F.col("baskets") / BASKETS_PER_PIECE).alias("pieces")
    entry = F.struct("item", F.size("skipped").alias("skips"), salt_buckets)
    item_blocks = materialize(
        eligible_items.withColumn("strips", F.ceil(F.col("size") / tile_size))
        .groupBy("basket", "strips", F.pmod(F.xxhash64("item"), "strips").alias("own"))
        .agg(F.collect_list(entry).alias("entries")),
        "strips",
    )
    # Each block is paired with every block in its basket, and those are roughly equal in size.
    (estimated_pairs,) = item_blocks.agg(
        F.zeroifnull(F.sum(F.size("entries") ** 2 * F.col("strips") / 2))
    ).first()
    tasks = estimate_task_count(eligible_items.sparkSession, estimated_pairs)
    may_be_frequent = F.col("seen") + F.col("unseen_at_most") >= min_baskets
    return (
        _generate_item_pairs(item_blocks, tasks)
        .withColumn(
            "piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("basket"), "pieces"))
        )
        .repartition(tasks, "a", "b", "piece")
        .groupBy("a", "b", "piece")
        .agg(F.count("*").alias("seen"), F.max("skips").alias("unseen_at_most"))
        .filter(may_be_frequent | F.isnotnull("piece"))
        .groupBy("a", "b")
        .agg(
            F.sum("seen").alias("seen"), F.max("unseen_at_most").alias("unseen_at_most")
        )
        .filter(may_be_frequent)
    )


def _generate_item_pairs(item_blocks: DataFrame, tasks: int) -> DataFrame:
    """Generate pairs ``a`` < ``b`` per ``basket``, with their max ``skips`` and min ``pieces``."""
    other_block = F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    replicated = item_blocks.select("basket", "own", other_block, "entries")
    left = replicated.toDF("basket", "row", "column", "firsts")
    right = replicated.toDF("basket", "column", "row", "seconds")
    join_keys = ["basket", "row", "column"]
    return (
        expanding_join(left, right, join_keys, spread_by=join_keys, hot={}, tasks=tasks)
        .select("basket", F.explode("firsts").alias("first"), "seconds")
        .select("basket", "first", F.explode("seconds").alias("second"))
        .filter("first.item < second.item")
        .select(
            "basket",
            F.col("first.item").alias("a"),
            F.col("second.item").alias("b"),
            F.greatest("first.skips", "second.skips").alias("skips"),
            F.least("first.pieces", "second.pieces").alias("pieces"),
        )
    )


def _count_skipped(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count each pair's co-occurrences in the baskets skipped for either item, as ``found``."""
    skipped_by_a = F.array_contains("skipped_a", F.col("basket"))
    other_item = F.when(skipped_by_a, F.col("b")).otherwise(F.col("a"))
    skipped_baskets = pairs.withColumn(
        "basket", F.explode(F.array_union("skipped_a", "skipped_b"))
    )
    lookups = skipped_baskets.select("a", "b", "basket", other_item.alias("item"))
    return (
        salted_join(
            lookups, basket_items, ["basket", "item"], "left_semi", spread_by=["a", "b"]
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("found"))
    )
