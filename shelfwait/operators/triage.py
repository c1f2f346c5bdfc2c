"""Demand and supply per target, and the prioritised rules that assign each to at most one report.

A *target* is the title or volume that a hold is placed on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.functions.rules import is_reported_material, ratio_limit, assign_report
from shelfwait.operators.demand import (
    record_demand,
    resolve_title,
    filter_waiting_holds,
)
from shelfwait.operators.joins import join_bib, join_child, join_parent
from shelfwait.operators.supply import (
    count_copies_on_order,
    copy_link_type,
    get_usable_items,
    deduplicate_links,
    count_usable_copies,
)
from shelfwait.policy import BIB, BIB_ITEM, VOLUME_ITEM, Policy
from shelfwait.sources.catalog import Catalog

COUNT_COLUMNS = ("count_active_holds", "count_active_copies", "count_copies_on_order")

# The source tables that triage reads.
TRIAGE_TABLES = (
    "holds",
    "record_metadata",
    "patron_record",
    "bib_record",
    "item_record",
    "record_link",
    "checkout",
    "order_record",
)


def active_copies(policy: Policy) -> Column:
    """Return the number of a target's usable copies that count under ``policy``."""
    return F.col(
        "usable_copies" if policy.count_suppressed_copies else "unsuppressed_copies"
    )


def total_copies() -> Column:
    """Return the sum of a target's active copies and copies on order."""
    return F.col("count_active_copies") + F.col("count_copies_on_order")


def get_reportable_bibs(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return ``bib_record_id`` and ``bcode2`` for catalogued titles, excluding periodicals."""
    is_reportable = F.isnotnull("cataloging_date_gmt") & is_reported_material(
        F.col("bcode2"), policy
    )
    bibs = catalog["bib_record"].filter(is_reportable)
    return bibs.select(F.col("record_id").alias("bib_record_id"), "bcode2")


def get_held_targets(catalog: Catalog, policy: Policy) -> DataFrame:
    """Return the targets with their type, bib and material, without computing metrics."""
    held_ids = filter_waiting_holds(catalog["holds"]).select("record_id").distinct()
    records = resolve_title(catalog).join(held_ids, "record_id")
    return join_bib(records, get_reportable_bibs(catalog, policy), catalog)


def compute_target_supply(
    catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    """Compute supply for every title and volume that could be a target, without reading holds."""
    return _attach_supply(resolve_title(catalog), catalog, report_date, policy)


def compute_target_metrics(
    catalog: Catalog, report_date: date, policy: Policy, *extra_aggs: Column
) -> DataFrame:
    """Return one row per target with its demand, supply and any ``extra_aggs`` over its holds.

    Holds on a volume do not count for its title, but every volume is credited with all the open
    orders of its title.
    """
    demand = record_demand(catalog, report_date, policy, *extra_aggs).filter(
        "waiting_holds > 0"
    )
    held_records = resolve_title(catalog).join(demand, "record_id")
    return _attach_supply(held_records, catalog, report_date, policy)


def assign_reports(targets: DataFrame, policy: Policy) -> DataFrame:
    """Add ``ratio_limit`` and ``report`` to targets that have demand and supply metrics.

    A target is assigned together with all its holds, so other targets' metrics are unaffected and
    all the rules can be evaluated in one expression.
    """
    limit = ratio_limit(F.col("record_type_code"), F.col("bcode2"), policy)
    report = assign_report(*map(F.col, (*COUNT_COLUMNS, "aged_holds", "ratio_limit")))
    return targets.withColumn("ratio_limit", limit).withColumn("report", report)


def triage(catalog: Catalog, report_date: date, policy: Policy) -> DataFrame:
    """Return one row per target with its demand, supply, ratio limit and report."""
    return assign_reports(compute_target_metrics(catalog, report_date, policy), policy)


def join_target_links(
    targets: DataFrame, links: DataFrame, catalog: Catalog
) -> DataFrame:
    """Join each target to its copy ``links``, keeping those that match its record type."""
    parents = targets.withColumn("parent_record_id", F.col("record_id"))
    matches_type = F.col("link_type") == copy_link_type(F.col("record_type_code"))
    return join_parent(links, parents, catalog).filter(matches_type)


def get_target_copies(
    targets: DataFrame,
    catalog: Catalog,
    report_date: date,
    policy: Policy,
    item_attributes: DataFrame,
) -> DataFrame:
    """Return one row per target and distinct active copy, left-joined to ``item_attributes``.

    ``item_attributes`` must have at most one row per ``child_record_id``.
    """
    items = get_usable_items(catalog, report_date, policy)
    if not policy.count_suppressed_copies:
        items = items.filter(~F.col("is_suppressed"))
    items = items.select("child_record_id").join(
        item_attributes, "child_record_id", "left"
    )
    links = join_child(
        deduplicate_links(catalog, BIB_ITEM, VOLUME_ITEM), items, catalog
    )
    return join_target_links(targets, links, catalog)


def _attach_supply(
    records: DataFrame, catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    """Add supply counts, joining by record first and by bib last to need only two shuffles."""
    with_copies = records.join(
        count_usable_copies(catalog, report_date, policy), "record_id", "left"
    )
    bibs = get_reportable_bibs(catalog, policy).join(
        count_copies_on_order(catalog), "bib_record_id", "left"
    )

    def get_copy_count(field: str) -> Column:
        bib_count = F.when(F.col("record_type_code") == BIB, F.col(f"as_bib.{field}"))
        return bib_count.otherwise(F.col(f"as_volume.{field}"))

    counts = {
        "usable_copies": get_copy_count("usable"),
        "unsuppressed_copies": get_copy_count("unsuppressed"),
    }
    return (
        join_bib(
            with_copies.withColumns(counts).drop("as_bib", "as_volume"), bibs, catalog
        )
        .fillna(0, [*counts, "count_copies_on_order", "open_orders"])
        .withColumn("count_active_copies", active_copies(policy))
    )
