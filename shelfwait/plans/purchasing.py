"""Purchasing jobs: order recommendations, copy allocation and substitute editions."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.skew import find_hot_keys, salted_join
from shelfwait.functions.numbers import holds_ratio, ceil_div
from shelfwait.operators import titles
from shelfwait.operators.demand import filter_waiting_holds
from shelfwait.operators.purchasing import (
    compute_purchase_needs,
    allocate_budget,
    allocate_by_pickup,
)
from shelfwait.operators.supply import count_usable_copies
from shelfwait.operators.triage import triage
from shelfwait.policy import BIB, DEFAULT_REPORT_DATE, NO_COPIES, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize


def waiting_on_order(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Return targets with no usable copy but an open order to follow up, which no report lists.

    ``order_too_small`` flags those that will exceed their ratio limit even after the order arrives.
    """
    order_capacity = F.col("ratio_limit") * F.col("count_copies_on_order")
    return (
        triage(open_catalog(spark, source), report_date, policy)
        .filter("count_active_copies = 0 AND count_copies_on_order > 0")
        .select(
            "record_id",
            "bib_record_id",
            "count_active_holds",
            "count_copies_on_order",
            "aged_holds",
            "open_orders",
            (F.col("count_active_holds") > order_capacity).alias("order_too_small"),
        )
    )


def surplus_orders(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Return held titles with more copies on order than their queues need, to free up budget.

    A title needs enough new copies to bring its own queue, and the queue of each of its volumes,
    down to the ratio limit. A copy of a volume also counts towards the title, so ``copies_needed``
    is the greater of the title's shortfall and the total shortfall of its volumes.
    """
    required_copies = ceil_div(F.col("count_active_holds"), F.col("ratio_limit"))
    shortfall = F.greatest(required_copies - F.col("count_active_copies"), F.lit(0))
    is_bib = F.col("record_type_code") == BIB
    copies_needed = F.greatest(
        F.sum(F.when(is_bib, shortfall)), F.sum(F.when(~is_bib, shortfall))
    )
    return (
        triage(open_catalog(spark, source), report_date, policy)
        .filter("count_copies_on_order > 0")
        .groupBy("bib_record_id")
        .agg(
            F.sum("count_active_holds").alias("active_holds"),
            F.max("open_orders").alias("open_orders"),
            F.max("count_copies_on_order").alias("copies_on_order"),
            copies_needed.alias("copies_needed"),
        )
        .withColumn("surplus_copies", F.col("copies_on_order") - F.col("copies_needed"))
        .filter("surplus_copies > 0")
    )


def purchase_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Compute the copies each undersupplied target needs to meet its ratio limit, by location.

    Copies are allocated to pickup locations in proportion to their waiting holds.
    """
    catalog = open_catalog(spark, source)
    purchase_needs = compute_purchase_needs(triage(catalog, report_date, policy))
    return (
        allocate_by_pickup(purchase_needs, filter_waiting_holds(catalog["holds"]))
        .filter("copies_here > 0")
        .select(
            "record_id",
            "pickup_location_code",
            "copies_to_buy",
            "pickup_holds",
            "copies_here",
        )
    )


def purchase_budget_allocation(
    spark: SparkSession,
    source: Source,
    *,
    budget_share: Fraction = Fraction(1, 4),
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Fund ``budget_share`` of the recommended copies, prioritising by holds relieved per copy.

    Returns every undersupplied target, funded or not, with its resulting holds-per-copy ratio.
    """
    if budget_share < 0:
        raise ValueError("the budget cannot be negative")
    targets = triage(open_catalog(spark, source), report_date, policy)
    purchase_needs = materialize(compute_purchase_needs(targets), "needs")
    total_to_buy = purchase_needs.agg(F.sum("copies_to_buy")).first()[0] or 0
    ratio_after = holds_ratio(F.col("holds"), F.col("stock") + F.col("copies_granted"))
    return allocate_budget(purchase_needs, int(total_to_buy * budget_share)).select(
        "record_id", "copies_to_buy", "copies_granted", ratio_after.alias("ratio_after")
    )


def substitute_editions(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """For each title without copies, find another edition its holds could be transferred to.

    Editions share a normalised title and author. Candidates are ranked by matching material type,
    then most usable copies, then smallest ID. They are pre-aggregated to the best per material type
    before the join, which avoids a quadratic self-join for works with many editions.
    """
    catalog = open_catalog(spark, source)
    editions = titles.bibs(catalog).select(
        F.col("bib_record_id").alias("record_id"),
        "bcode2",
        titles.work_key().alias("work"),
    )
    # Candidates have a counted copy and targets have none, so a target never matches itself.
    copies = F.col(
        "as_bib.usable" if policy.count_suppressed_copies else "as_bib.unsuppressed"
    )
    sort_key = F.struct(
        -copies, F.col("record_id").alias("id"), copies.alias("copies"), "bcode2"
    )
    candidates = (
        editions.join(count_usable_copies(catalog, report_date, policy), "record_id")
        .filter(F.isnotnull("work") & (copies > 0))
        .groupBy("work", "bcode2")
        .agg(F.count("*").alias("candidates"), F.min(sort_key).alias("best"))
        .groupBy("work")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.collect_list("best").alias("per_material"),
        )
    )
    no_copy_titles = triage(catalog, report_date, policy).filter(
        (F.col("report") == NO_COPIES) & (F.col("record_type_code") == BIB)
    )
    targets = editions.join(no_copy_titles, "record_id", "left_semi")
    hot_keys = find_hot_keys(editions, "work")

    material_matches = F.filter(
        "per_material", lambda edition: edition["bcode2"] == F.col("bcode2")
    )
    same_material = F.when(F.isnotnull("best"), F.equal_null("best.bcode2", "bcode2"))
    return (
        salted_join(
            targets, candidates, "work", "left", spread_by="record_id", hot=hot_keys
        )
        .withColumn(
            "best",
            F.coalesce(F.array_min(material_matches), F.array_min("per_material")),
        )
        .select(
            "record_id",
            F.zeroifnull("candidates").alias("candidates"),
            F.col("best.id").alias("substitute_bib_id"),
            F.col("best.copies").alias("substitute_copies"),
            same_material.alias("same_material"),
        )
    )
