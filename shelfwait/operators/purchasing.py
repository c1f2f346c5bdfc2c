"""Compute purchase quantities and allocate them by pickup location or within a budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import rank_rows
from shelfwait.functions.numbers import ceil_div, floor_div, multiply_exact
from shelfwait.functions.sorting import nulls_last
from shelfwait.operators.triage import total_copies
from shelfwait.policy import NO_COPIES, SYSTEM_WIDE

# Number of service levels evaluated in each pass of the budget search.
SEARCH_WIDTH = 256


def copy_shortfall(ratio_limit: Column) -> Column:
    """Return the extra copies needed to reduce a target's holds per copy to ``ratio_limit``."""
    return ceil_div(F.col("count_active_holds"), ratio_limit) - total_copies()


def compute_purchase_needs(targets: DataFrame) -> DataFrame:
    """Return ``holds``, ``stock`` and ``copies_to_buy`` for oversubscribed or no-copies targets."""
    needs_copies = F.col("report").isin(SYSTEM_WIDE, NO_COPIES) & (
        F.col("count_active_holds") > 0
    )
    return targets.filter(needs_copies).select(
        "record_id",
        F.col("count_active_holds").alias("holds"),
        total_copies().alias("stock"),
        copy_shortfall(F.col("ratio_limit")).alias("copies_to_buy"),
    )


def allocate_by_pickup(needs: DataFrame, holds: DataFrame) -> DataFrame:
    """Allocate each target's ``copies_to_buy`` to pickup codes by the largest remainder method.

    Adds ``pickup_holds`` and ``copies_here``. Windows run over one row per code, not per hold.
    """
    pickup_counts = holds.groupBy("record_id", "pickup_location_code").agg(
        F.count("*").alias("pickup_holds")
    )
    target_window = Window.partitionBy("record_id")
    quota_numerator = multiply_exact(F.col("copies_to_buy"), F.col("pickup_holds"))
    remainder_window = target_window.orderBy(
        F.desc(quota_numerator % F.col("queue")), *nulls_last("pickup_location_code")
    )
    unallocated_copies = F.col("copies_to_buy") - F.sum("whole").over(target_window)
    gets_extra_copy = F.row_number().over(remainder_window) <= unallocated_copies
    return (
        pickup_counts.join(needs, "record_id")
        .withColumn("queue", F.sum("pickup_holds").over(target_window))
        .withColumn("whole", floor_div(quota_numerator, F.col("queue")))
        .withColumn("copies_here", F.col("whole") + gets_extra_copy.cast("long"))
    )


def allocate_budget(needs: DataFrame, budget: int) -> DataFrame:
    """Add ``copies_granted``, each target's share of the ``budget`` highest-priority copies.

    A copy's priority is the target's holds per copy after buying it; ties go to the lowest id.
    To avoid exploding and sorting every requested copy, this searches for the highest service level
    (copies per hold) that the budget covers for all targets. Levels are fine-grained enough that
    the next one adds at most one copy per target, and only those marginal copies are ranked.
    ``needs`` must be materialized.
    """
    level, scale, cost = _find_max_affordable_level(needs, budget)
    base_allocation = needs.withColumn(
        "copies_granted", _copies_at_level(F.lit(level), scale)
    )
    marginal = base_allocation.filter(
        _copies_at_level(F.lit(level + 1), scale) > F.col("copies_granted")
    )
    priority = F.col("holds") / (F.col("stock") + F.col("copies_granted") + 1)
    ranked = rank_rows(marginal, [-priority, "record_id"], "place")
    extra_allocation = ranked.filter(F.col("place") <= budget - cost).select(
        "record_id", "place"
    )
    return (
        base_allocation.join(extra_allocation, "record_id", "left")
        .withColumn(
            "copies_granted",
            F.col("copies_granted") + F.isnotnull("place").cast("long"),
        )
        .drop("place")
    )


def _copies_at_level(level: Column, scale: int) -> Column:
    """Return how many requested copies fit within ``level / scale`` total copies per hold."""
    max_copies = floor_div(multiply_exact(F.col("holds"), level), F.lit(scale))
    return F.greatest(F.lit(0), F.least("copies_to_buy", max_copies - F.col("stock")))


def _find_max_affordable_level(needs: DataFrame, budget: int) -> tuple[int, int, int]:
    """Return the highest affordable ``level / scale`` and its cost.

    The returned scale exceeds the length of every queue.
    """
    max_queue_length = needs.agg(F.max("holds")).first()[0] or 0
    grouped_needs = needs.groupBy("holds", "stock", "copies_to_buy").count()
    level, scale, cost = 0, 1, 0
    while scale <= max_queue_length:
        level = level * SEARCH_WIDTH
        scale = scale * SEARCH_WIDTH
        candidate_levels = F.explode(
            F.sequence(F.lit(level), F.lit(level + SEARCH_WIDTH))
        )
        level, cost = (
            grouped_needs.withColumn("level", candidate_levels)
            .groupBy("level")
            .agg(
                F.sum(F.col("count") * _copies_at_level(F.col("level"), scale)).alias(
                    "cost"
                )
            )
            .filter(F.col("cost") <= budget)
            .orderBy(F.desc("level"))
            .first()
        )
    return level, scale, cost
