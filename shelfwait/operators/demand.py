"""Aggregate raw holds into demand per record."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.functions.rules import (
    is_active_hold,
    is_aged_hold,
    is_local_request,
    is_unflagged,
)
from shelfwait.operators.joins import join_bib, join_patron, join_record
from shelfwait.policy import BIB, BIB_VOLUME, VOLUME, Policy
from shelfwait.sources.catalog import Catalog

# The :func:`record_demand` counts that determine which report a record appears on.
DEMAND_COLUMNS = ("waiting_holds", "count_active_holds", "aged_holds")


def filter_waiting_holds(holds: DataFrame) -> DataFrame:
    """Return queued holds: local, not frozen and with a non-null ``record_id``."""
    return holds.filter(is_unflagged() & F.isnotnull("record_id"))


def filter_counted_holds(holds: DataFrame, policy: Policy) -> DataFrame:
    """Return waiting holds, plus frozen ones if ``policy`` exempts any patron type."""
    condition = (
        is_local_request() if policy.frozen_exempt_patron_types else is_unflagged()
    )
    return holds.filter(condition & F.isnotnull("record_id"))


def get_volume_parents(catalog: Catalog) -> DataFrame:
    """Return each linked volume (``record_id``) with its lowest parent id as ``parent_bib``."""
    by_volume = catalog.links(BIB_VOLUME).groupBy(
        F.col("child_record_id").alias("record_id")
    )
    return by_volume.agg(F.min("parent_record_id").alias("parent_bib"))


def get_records_with_title(catalog: Catalog) -> DataFrame:
    """Return every record with its type, number and, for a title or linked volume, its bib id."""
    record_type = F.col("record_type_code")
    bib_id = F.when(record_type == BIB, F.col("record_id")).when(
        record_type == VOLUME, F.col("parent_bib")
    )
    return (
        catalog["record_metadata"]
        .withColumnRenamed("id", "record_id")
        .join(get_volume_parents(catalog), "record_id", "left")
        .select(
            "record_id", "record_type_code", "record_num", bib_id.alias("bib_record_id")
        )
    )


def resolve_title(catalog: Catalog) -> DataFrame:
    """Filter :func:`get_records_with_title` to titles and volumes, the types that reports cover."""
    return get_records_with_title(catalog).filter(
        F.col("record_type_code").isin(BIB, VOLUME)
    )


def drop_uncatalogued(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop records whose bib is not yet catalogued. Records with an unknown bib are kept."""
    uncatalogued = catalog["bib_record"].filter(F.isnull("cataloging_date_gmt"))
    bib_ids = uncatalogued.select(F.col("record_id").alias("bib_record_id"))
    return join_bib(records, bib_ids, catalog, "left_anti")


def get_eligible_records(catalog: Catalog) -> DataFrame:
    """Return the titles and volumes whose holds are eligible for the reports."""
    return drop_uncatalogued(resolve_title(catalog), catalog)


def select_eligible_holds(catalog: Catalog) -> DataFrame:
    """Return waiting holds on eligible records, with the record's type, number and bib id.

    All record-level filters are applied before the join, so the holds are shuffled only once.
    """
    return join_record(
        filter_waiting_holds(catalog["holds"]), get_eligible_records(catalog), catalog
    )


def attach_patron(holds: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join the patron columns, prefixed with ``patron_``. Unmatched holds get nulls."""
    patrons = catalog["patron_record"]
    prefixed = patrons.toDF(*[f"patron_{name}" for name in patrons.columns])
    return join_patron(holds, prefixed, catalog, "left")


def count_active_holds(report_date: date, policy: Policy) -> Column:
    """Return an aggregate that counts active holds. Expects local holds joined to their patrons."""
    return F.count_if(is_active_hold(F.col("patron_ptype_code"), report_date, policy))


def record_demand(
    catalog: Catalog, report_date: date, policy: Policy, *more: Column
) -> DataFrame:
    """Compute all per-record hold metrics for the reports in a single pass over the holds.

    Only ``count_active_holds`` depends on the patron. ``waiting_holds``, the aged counts and the
    oldest and newest dates cover every unfrozen local hold. ``more`` adds extra aggregates.
    """
    is_waiting = ~F.col("is_frozen")
    holds = filter_counted_holds(catalog["holds"], policy).withColumns(
        {
            "aged": is_waiting & is_aged_hold(report_date, policy),
            "outreach": F.col("pickup_location_code") == policy.outreach_pickup,
            "hold_date": F.when(is_waiting, F.col("placed_gmt").cast("date")),
        }
    )
    is_aged = F.col("aged")
    is_outreach = F.col("outreach")
    return (
        attach_patron(holds, catalog)
        .groupBy("record_id")
        .agg(
            F.count_if(is_waiting).alias("waiting_holds"),
            count_active_holds(report_date, policy).alias("count_active_holds"),
            F.count_if(is_aged).alias("aged_holds"),
            F.count_if(is_aged & is_outreach).alias("over_90_os"),
            F.count_if(is_aged & ~is_outreach).alias("over_90_not_os"),
            F.min("hold_date").alias("oldest_hold_date"),
            F.max("hold_date").alias("newest_hold_date"),
            *more,
        )
    )


def count_holds_per_record(holds: DataFrame) -> DataFrame:
    """Return ``hold_count`` per ``record_id``."""
    return holds.groupBy("record_id").agg(F.count("*").alias("hold_count"))


def get_title_requests(catalog: Catalog) -> DataFrame:
    """Return the distinct (``patron_record_id``, ``bib_record_id``) pairs of title-level holds.

    Hold flags are ignored. ``latest_hold_id`` is the maximum hold id for each pair.
    """
    pairs = (
        catalog["holds"]
        .dropna(subset=["patron_record_id", "record_id"])
        .groupBy("patron_record_id", "record_id")
        .agg(F.max("id").alias("latest_hold_id"))
    )
    title_ids = catalog["bib_record"].select("record_id")
    matched = join_record(pairs, title_ids, catalog, spread_by="patron_record_id")
    return matched.withColumnRenamed("record_id", "bib_record_id")
