"""Jobs that build follow-up lists of titles, copies and patrons from the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.rules import is_aged_hold, is_stale, hold_effective_time
from shelfwait.functions.sorting import first_by
from shelfwait.functions.text import join_with_commas
from shelfwait.operators.demand import filter_waiting_holds
from shelfwait.operators.joins import join_bib, join_child, join_parent, join_record
from shelfwait.operators.supply import (
    copy_link_type,
    get_item_loans,
    get_last_updates,
    deduplicate_links,
)
from shelfwait.operators.titles import get_best_titles
from shelfwait.operators.triage import triage
from shelfwait.policy import (
    BIB_ITEM,
    DEFAULT_REPORT_DATE,
    IN_CIRCULATION,
    IN_TRANSIT,
    NINETY_DAY,
    REPORTS,
    RUNNING_POLICY,
    VOLUME,
    VOLUME_ITEM,
    Policy,
)
from shelfwait.sources.catalog import Source, open_catalog


def title_rollup(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Roll volume demand up to title level and flag titles that appear on multiple reports."""
    report_matches = [
        F.when(F.bool_or(F.col("report") == report), report) for report in REPORTS
    ]
    reports = F.array_compact(F.array(*report_matches))
    return (
        triage(open_catalog(spark, source), report_date, policy)
        .groupBy("bib_record_id")
        .agg(
            F.count_if(F.col("record_type_code") == VOLUME).alias("held_volumes"),
            F.sum("count_active_holds").alias("active_holds"),
            F.max("count_copies_on_order").alias("copies_on_order"),
            F.count("report").alias("reported_targets"),
            join_with_commas(reports).alias("reports"),
            (F.size(reports) > 1).alias("on_several_reports"),
        )
    )


def ninety_day_problem_copies(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Find copies of 90-day report targets that are stuck in transit, long overdue or shelved."""
    catalog = open_catalog(spark, source)
    status, due_at, updated_at = map(
        F.col, ("item_status_code", "due_gmt", "record_last_updated_gmt")
    )
    problem = (
        F.when(
            (status == IN_TRANSIT) & is_stale(updated_at, report_date, policy),
            "stuck_in_transit",
        )
        .when(is_stale(due_at, report_date, policy), "long_overdue")
        .when((status == IN_CIRCULATION) & F.isnull("loans"), "on_shelf")
    )
    problem_items = (
        get_item_loans(catalog)
        .join(get_last_updates(catalog), "record_id", "left")
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
        .select(
            F.col("record_id").alias("child_record_id"),
            "problem",
            F.when(F.col("problem") == "long_overdue", due_at)
            .otherwise(updated_at)
            .alias("since"),
        )
    )
    targets = (
        triage(catalog, report_date, policy)
        .filter(F.col("report") == NINETY_DAY)
        .select(F.col("record_id").alias("parent_record_id"), "record_type_code")
    )
    links = join_parent(
        deduplicate_links(catalog, BIB_ITEM, VOLUME_ITEM), targets, catalog
    )
    copy_links = links.filter(
        F.col("link_type") == copy_link_type(F.col("record_type_code"))
    )
    return join_child(copy_links, problem_items, catalog).select(
        F.col("parent_record_id").alias("record_id"),
        F.col("child_record_id").alias("item_record_id"),
        "problem",
        "since",
    )


def patron_wait_notices(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """List patrons to contact about holds on the 90-day report, by team (outreach or general).

    Each notice identifies the patron's longest-waiting hold.
    """
    catalog = open_catalog(spark, source)
    reported = triage(catalog, report_date, policy).filter(
        F.col("report") == NINETY_DAY
    )
    targets = join_bib(reported, get_best_titles(catalog), catalog)
    is_outreach = F.col("pickup_location_code") == policy.outreach_pickup
    team = F.when(is_outreach, "outreach").otherwise("general").alias("team")
    wait_stats = (
        filter_waiting_holds(catalog["holds"])
        .filter(is_aged_hold(report_date, policy))
        .dropna(subset=["patron_record_id", "pickup_location_code"])
        .groupBy("patron_record_id", team, "record_id")
        .agg(
            F.count("*").alias("holds"),
            F.min(F.struct(hold_effective_time().alias("since"), "id")).alias(
                "longest"
            ),
        )
    )
    return (
        join_record(wait_stats, targets, catalog, spread_by="patron_record_id")
        .groupBy("patron_record_id", "team")
        .agg(
            F.sum("holds").alias("aged_holds"),
            F.count("*").alias("targets"),
            F.min("longest")["since"].alias("waiting_since"),
            F.min("longest")["id"].alias("longest_hold_id"),
            first_by("best_title", "longest").alias("longest_title"),
        )
    )
