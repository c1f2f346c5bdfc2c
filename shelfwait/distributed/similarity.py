"""An exact Jaccard similarity join over word sets.

Identical sets are deduplicated first. Two distinct sets can reach the threshold only if their two
rarest shared words fall in the prefix of both when words are sorted by frequency (prefix filtering:
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Sets are
therefore joined only on pairs of rare words. Frequent words, such as a prolific author's name or a
stock phrase, sort last and generate no candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import (
    add_group_aggregates,
    expanding_join,
    find_hot_keys,
    find_hot_keys_of,
    salted_join,
)
from shelfwait.functions.numbers import ceil_div
from shelfwait.storage.scratch import materialize


def assign_set_ids(df: DataFrame) -> DataFrame:
    """Add ``set_id``, the minimum ``id`` with the same sorted ``words``, and materialize the result."""
    # Leading the join key with a hash avoids most full array comparisons.
    hashed = df.withColumn("digest", F.xxhash64("words"))
    set_id = F.min("id").alias("set_id")
    members = add_group_aggregates(hashed, ["digest", "words"], set_id, spread_by="id")
    return materialize(members.drop("digest"), "word-sets")


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets whose Jaccard similarity is at least ``threshold``.

    ``members`` is the output of :func:`assign_set_ids`. The result has the columns ``set_id``,
    ``other_set_id`` and ``similarity``.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            "the threshold must lie above one half, so that a pair shares two words"
        )
    sets = materialize(
        _rank_shared_words(members.filter("id = set_id")), "shared-words"
    )
    # The smaller set of a pair must share more of its words, so a shorter prefix suffices for it.
    short_signatures = _build_prefix_signatures(sets, 2 * threshold / (1 + threshold))
    short_signatures = short_signatures.toDF("other_set_id", "other_size", "signature")
    # The candidate join carries only ids and sizes. Words are joined back after deduplicating pairs.
    candidates = materialize(
        expanding_join(
            _build_prefix_signatures(sets, threshold),
            short_signatures,
            "signature",
            spread_by="set_id",
        )
        .filter("size > other_size OR (size = other_size AND set_id > other_set_id)")
        .filter(
            F.col("other_size") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select("set_id", "other_set_id")
        .distinct(),
        "candidates",
    )
    hot = find_hot_keys_of(candidates, "set_id", "other_set_id")
    other_sets = sets.toDF(*[f"other_{name}" for name in sets.columns])
    partial_pairs = salted_join(
        candidates, sets, "set_id", spread_by="other_set_id", hot=hot["set_id"]
    )

    intersection_size = F.size(F.array_intersect("words", "other_words"))
    union_size = F.col("size") + F.col("other_size") - intersection_size
    return (
        salted_join(
            partial_pairs,
            other_sets,
            "other_set_id",
            spread_by="set_id",
            hot=hot["other_set_id"],
        )
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "set_id",
            "other_set_id",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def find_similar_pairs(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return id pairs ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``df`` has the columns ``id`` and ``words``. Rows with identical sets are expanded into pairs
    only in this last step, where the output requires it.
    """
    members = assign_set_ids(df)
    self_matches = (
        members.filter("id != set_id").select("set_id", "set_id", F.lit(1.0)).distinct()
    )
    matches = find_similar_sets(members, threshold).union(self_matches)

    ids = members.select("set_id", "id")
    hot = find_hot_keys(ids, "set_id", many_to_many=True)
    partial_pairs = expanding_join(ids, matches, "set_id", spread_by="id", hot=hot)
    other_ids = ids.toDF("other_set_id", "other_id")
    return (
        expanding_join(
            partial_pairs, other_ids, "other_set_id", spread_by="id", hot=hot
        )
        .filter("set_id != other_set_id OR id < other_id")
        .select(
            F.least("id", "other_id").alias("a"),
            F.greatest("id", "other_id").alias("b"),
            "similarity",
        )
    )


def _rank_shared_words(sets: DataFrame) -> DataFrame:
    """Return each set's full ``size`` and the ``words`` it shares with other sets, rarest first."""
    words = sets.select(
        "set_id", F.size("words").alias("size"), F.explode("words").alias("word")
    )
    return (
        add_group_aggregates(
            words, "word", F.count("*").alias("uses"), spread_by="set_id"
        )
        .filter("uses > 1")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "word")))["word"].alias(
                "words"
            )
        )
    )


def _build_prefix_signatures(sets: DataFrame, share: Fraction) -> DataFrame:
    """Hash each word pair in a set's prefix, sized for an overlap of at least ``share`` of the set."""
    min_overlap = ceil_div(F.col("size") * share.numerator, F.lit(share.denominator))
    prefix_length = F.greatest(F.size("words") - min_overlap + 2, F.lit(0)).cast("int")
    return (
        sets.select(
            "*",
            F.posexplode(F.slice("words", 1, prefix_length)).alias("place", "second"),
        )
        .withColumn("first", F.explode(F.slice("words", 1, F.col("place"))))
        .select("set_id", "size", F.xxhash64("first", "second").alias("signature"))
    )
