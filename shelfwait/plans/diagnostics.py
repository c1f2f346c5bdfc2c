"""Jobs that inspect report inputs and explain why a title or hold is included or excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.rules import (
    is_reported_material,
    is_unflagged,
    hold_effective_time,
)
from shelfwait.functions.times import add_days, calendar_age, timestamp_ntz_literal
from shelfwait.operators import demand, supply, titles
from shelfwait.operators.joins import join_bib, join_material, join_record
from shelfwait.operators.lookup import filter_catalog_by_title
from shelfwait.operators.triage import COUNT_COLUMNS, compute_target_metrics, triage
from shelfwait.policy import (
    BIB,
    BIB_ITEM,
    BIB_VOLUME,
    DEFAULT_REPORT_DATE,
    ITEM,
    RUNNING_POLICY,
    SYSTEM_WIDE,
    VOLUME,
    Policy,
)
from shelfwait.sources.catalog import Source, open_catalog


def missed_report_reasons(
    spark: SparkSession,
    source: Source,
    *,
    bib_num: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Return the reason each held record is included in or excluded from the reports.

    Pass ``bib_num``, such as ``b1234567a``, to look up one title and its volumes. Metrics are then
    computed only for those records.
    """
    catalog = open_catalog(spark, source)
    if bib_num is not None:
        catalog = filter_catalog_by_title(catalog, bib_num)
    known_records = demand.get_records_with_title(catalog).withColumn(
        "known", F.lit(True)
    )
    triaged = triage(catalog, report_date, policy).select(
        "record_id", "report", *COUNT_COLUMNS
    )
    records = (
        catalog["holds"]
        .filter(F.isnotnull("record_id"))
        .groupBy("record_id")
        .agg(F.count_if(is_unflagged()).alias("waiting_holds"))
        .join(known_records, "record_id", "left")
        .join(triaged, "record_id", "left")
    )
    bib_numbers = titles.get_bib_numbers(catalog).withColumn("keyed", F.lit(True))
    bibs = titles.bibs(catalog).withColumn("described", F.isnotnull("bib_property"))
    enriched = join_bib(
        records, bibs.join(bib_numbers, "bib_record_id", "full"), catalog, "left"
    )
    reasons = join_material(enriched, catalog).select(
        "record_id", "bib_num", _exclusion_reason(policy).alias("reason"), "report"
    )
    return reasons if bib_num is None else reasons.filter(F.col("bib_num") == bib_num)


def _exclusion_reason(policy: Policy) -> Column:
    """Return the first report criterion a held record fails, or ``reported`` if it passes all."""
    record_type = F.col("record_type_code")
    unreported_reason = (
        F.when(F.col("count_active_copies") == 0, "waiting_on_order")
        .when(F.col("count_active_holds") == 0, "no_active_holds")
        .otherwise("within_limits")
    )
    return (
        F.when(F.isnull("known"), "unknown_record")
        .when(record_type.isNull() | ~record_type.isin(BIB, VOLUME), "wrong_level")
        .when(F.col("waiting_holds") == 0, "holds_excluded")
        .when(F.isnull("described"), "no_bib")
        .when(F.isnull("cataloging_date_gmt"), "uncatalogued")
        .when(~is_reported_material(F.col("bcode2"), policy), "excluded_material")
        .when(F.isnull("report"), unreported_reason)
        .when(F.isnull("keyed") | ~F.col("described"), "no_title_details")
        .when(
            (F.col("report") == SYSTEM_WIDE) & F.isnull("material_name"),
            "unnamed_material",
        )
        .otherwise("reported")
    )


def holds_by_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count holds per record type, in total and matching each baseline filter."""
    catalog = open_catalog(spark, source)
    conditions = {
        "all_holds": F.lit(True),
        "inter_library": F.col("is_ir") | F.col("is_ill"),
        "frozen": F.col("is_frozen"),
        "unflagged": is_unflagged(),
    }
    eligible = demand.get_eligible_records(catalog).select(
        "record_id", F.lit(1).alias("passes")
    )
    return (
        catalog["holds"]
        .groupBy("record_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .join(
            catalog["record_metadata"].withColumnRenamed("id", "record_id"),
            "record_id",
            "left",
        )
        .join(eligible, "record_id", "left")
        .withColumn("eligible", F.col("unflagged") * F.zeroifnull("passes"))
        .groupBy("record_type_code")
        .agg(*[F.sum(name).alias(name) for name in (*conditions, "eligible")])
    )


def item_level_hold_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve item-level holds, which the reports exclude, to their title.

    A copy linked to several titles resolves to the one with the smallest id.
    """
    catalog = open_catalog(spark, source)
    holds = demand.filter_waiting_holds(catalog["holds"])
    parent_bibs = (
        catalog.links(BIB_ITEM)
        .groupBy(F.col("child_record_id").alias("record_id"))
        .agg(
            F.min("parent_record_id").alias("bib_record_id"),
            F.count_distinct("parent_record_id").alias("parent_bibs"),
        )
    )
    held_items = (
        catalog["record_metadata"]
        .filter(F.col("record_type_code") == ITEM)
        .select(F.col("id").alias("record_id"))
        .join(holds.select("record_id").distinct(), "record_id")
        .join(catalog["item_record"], "record_id", "left")
        .join(parent_bibs, "record_id", "left")
    )
    items_with_title = join_bib(
        held_items, titles.get_best_titles(catalog), catalog, "left"
    )
    return join_record(holds, items_with_title, catalog).select(
        "id",
        F.col("record_id").alias("item_record_id"),
        "bib_record_id",
        F.zeroifnull("parent_bibs").alias("parent_bibs"),
        "best_title",
        "item_status_code",
    )


def active_copy_counts(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Count the usable copies of every title and volume, with or without holds.

    ``active_copies`` matches the reports' count, including duplicate links and loans. The other
    columns are variants that exclude suppressed copies, deduplicate copies, or count all linked
    copies.
    """
    return supply.count_copies_by_parent(
        open_catalog(spark, source), report_date, policy
    )


def labelled_volume_counts(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Return demand, supply and display keys for held volumes, one row per volume statement."""
    catalog = open_catalog(spark, source)
    targets = compute_target_metrics(catalog, report_date, policy)
    volumes = targets.filter(F.col("record_type_code") == VOLUME)
    volumes_with_bib_num = join_bib(volumes, titles.get_bib_numbers(catalog), catalog)
    return titles.attach_volume_statements(volumes_with_bib_num, catalog).select(
        "record_id",
        "bib_num",
        titles.record_display_key().alias("vol_num"),
        F.col("vol").alias("volume_number"),
        "bcode2",
        *COUNT_COLUMNS,
    )


def linked_record_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the copies and volumes linked to each held title, per level of its eligible holds."""
    catalog = open_catalog(spark, source)
    link_counts = (
        catalog.links(BIB_ITEM, BIB_VOLUME)
        .groupBy(F.col("parent_record_id").alias("bib_record_id"))
        .agg(
            F.count_if(F.col("link_type") == BIB_ITEM).alias("count_items_linked"),
            F.count_if(F.col("link_type") == BIB_VOLUME).alias("count_volumes_linked"),
        )
    )
    held_records = (
        demand.filter_waiting_holds(catalog["holds"]).select("record_id").distinct()
    )
    return (
        held_records.join(demand.get_eligible_records(catalog), "record_id")
        .select("bib_record_id", "record_type_code")
        .distinct()
        .join(link_counts, "bib_record_id", "left")
        .fillna(0, ["count_items_linked", "count_volumes_linked"])
    )


def hold_delay_status(
    spark: SparkSession,
    source: Source,
    *,
    patron_id: int | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Return each eligible hold's not-wanted-before time and whether its delay has elapsed.

    Pass ``patron_id`` to look up one patron; the filter is pushed down to the holds scan.
    """
    holds = demand.select_eligible_holds(open_catalog(spark, source))
    if patron_id is not None:
        holds = holds.filter(F.col("patron_record_id") == patron_id)
    delay_end = add_days(F.col("placed_gmt"), F.col("delay_days"))
    delay_elapsed = (F.col("delay_days") != 0) & (
        delay_end <= timestamp_ntz_literal(report_date)
    )
    return holds.select(
        "id",
        "patron_record_id",
        "delay_days",
        delay_end.alias("not_wanted_before"),
        delay_elapsed.eqNullSafe(True).alias("past_not_wanted_before"),
    )


def hold_calendar_ages(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Return each hold's wait as the calendar age used by the reports, not as elapsed days."""
    holds = open_catalog(spark, source)["holds"].select(
        "id", hold_effective_time().alias("effective_at")
    )
    age = calendar_age(F.col("effective_at"), report_date)
    holds_with_age = holds.withColumns({"age_months": age.months, "age_days": age.days})
    return holds_with_age.withColumn(
        "is_aged", F.col("age_days") >= policy.aged_after_days
    )


def media_label_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count titles and title holds per material code, with both labels, including unnamed codes."""
    catalog = open_catalog(spark, source)
    material_counts = (
        catalog["bib_record"]
        .join(demand.count_holds_per_record(catalog["holds"]), "record_id", "left")
        .groupBy("bcode2")
        .agg(
            F.count("*").alias("titles"),
            F.zeroifnull(F.sum("hold_count")).alias("title_holds"),
        )
    )
    labels = catalog["material_property"].withColumnRenamed("code", "bcode2")
    return labels.join(material_counts, "bcode2", "right")
