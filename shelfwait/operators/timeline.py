"""Triage for multiple report dates in a single pass over the tables.

State changes are modelled as events on report dates: a hold is placed, becomes active or ages, or a
copy goes stale. Events are aggregated per target and date, and running sums give the counts. A
target has rows only for dates with events, so its row count is bounded by the number of dates.

A *step* is the zero-based index of a report date. Step ``len(dates)`` is a sentinel for "never".
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.functions import rules
from shelfwait.functions.times import EPOCH
from shelfwait.operators.demand import (
    DEMAND_COLUMNS,
    attach_patron,
    filter_counted_holds,
    resolve_title,
)
from shelfwait.operators.joins import join_bib, join_child
from shelfwait.operators.supply import (
    count_copies_on_order,
    get_last_updates,
    get_weighted_links,
)
from shelfwait.operators.triage import assign_reports, get_reportable_bibs
from shelfwait.policy import BIB, BIB_ITEM, IN_TRANSIT, VOLUME_ITEM, Policy
from shelfwait.sources.catalog import Catalog

HOLD_SUM_COLUMNS = (*DEMAND_COLUMNS, "over_90_os", "over_90_not_os")
COPY_LINK_TYPES = (BIB_ITEM, VOLUME_ITEM)

NOON = timedelta(hours=12)


def build_triage_timeline(
    catalog: Catalog, dates: Sequence[date], policy: Policy
) -> DataFrame:
    """Triage each target on the ascending ``dates``, using the holds placed before each date.

    A row is valid from ``step`` (inclusive) to ``until`` (exclusive). A target whose holds are all
    placed later or have no timestamp gets one row with an empty validity interval.
    """
    if not dates or list(dates) != sorted(set(dates)):
        raise ValueError("give at least one report date, and give them in rising order")
    events = (
        _build_hold_events(catalog, dates, policy)
        .unionByName(
            _build_copy_events(catalog, dates, policy), allowMissingColumns=True
        )
        .groupBy("record_id", "step")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*HOLD_SUM_COLUMNS, *COPY_LINK_TYPES)
            ],
            F.min("hold_date").alias("oldest_hold_date"),
            F.max("hold_date").alias("newest_hold_date"),
        )
    )
    bibs = get_reportable_bibs(catalog, policy).join(
        count_copies_on_order(catalog), "bib_record_id", "left"
    )
    records = join_bib(resolve_title(catalog), bibs.drop("open_orders"), catalog)

    step_window = Window.partitionBy("record_id").orderBy("step")
    bib_copy_delta = F.when(F.col("record_type_code") == BIB, F.col(BIB_ITEM))
    window_exprs = {name: F.sum(name) for name in HOLD_SUM_COLUMNS} | {
        "count_active_copies": F.sum(bib_copy_delta.otherwise(F.col(VOLUME_ITEM))),
        "oldest_hold_date": F.min("oldest_hold_date"),
        "newest_hold_date": F.max("newest_hold_date"),
        "until": F.lead("step", default=len(dates)),
    }
    metrics = (
        events.join(records, "record_id")
        .withColumns(
            {name: expr.over(step_window) for name, expr in window_exprs.items()}
        )
        .fillna(0, ["count_copies_on_order"])
        .filter("waiting_holds > 0")
        .drop(*COPY_LINK_TYPES)
    )
    return assign_reports(metrics, policy)


def get_listed_targets_by_date(
    catalog: Catalog, dates: Sequence[date], policy: Policy
) -> DataFrame:
    """Explode the :func:`build_triage_timeline` rows that have a report to one per ``report_date``."""
    all_dates = _array_literal([day.isoformat() for day in dates], "array<date>")
    valid_dates = F.slice(all_dates, F.col("step") + 1, F.col("until") - F.col("step"))
    listed_targets = build_triage_timeline(catalog, dates, policy).filter(
        F.isnotnull("report")
    )
    return listed_targets.withColumn("report_date", F.explode(valid_dates)).drop(
        "step", "until"
    )


def _build_hold_events(
    catalog: Catalog, dates: Sequence[date], policy: Policy
) -> DataFrame:
    sentinel_step = F.lit(len(dates))
    day_starts = [datetime.combine(day, time()) for day in dates]
    prior_day_ends = [day_start - datetime.resolution for day_start in day_starts]

    def find_first_step(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
        return F.coalesce(
            F.get(_cutoff_transition_steps(timestamp_col, cutoffs), 0), sentinel_step
        )

    due_step = F.when(rules.is_due_immediately(policy), 0).otherwise(
        find_first_step("wanted_from", day_starts)
    )
    ageing_steps = _cutoff_transition_steps(
        "wanted_from", [rules.aged_cutoff(day, policy) for day in dates]
    )
    events = F.posexplode(F.concat(F.array("entry", due_step), ageing_steps)).alias(
        "event", "step"
    )

    event_index = F.col("event")
    is_waiting = ~F.col("is_frozen")
    is_entry = is_waiting & (event_index == 0)
    is_activation = rules.is_eligible_hold(F.col("patron_ptype_code"), policy) & (
        event_index == 1
    )
    aged_delta = F.when(is_waiting & (event_index >= 2), _alternating_sign(event_index))
    is_outreach = F.col("pickup_location_code") == policy.outreach_pickup
    return (
        attach_patron(filter_counted_holds(catalog["holds"], policy), catalog)
        .withColumns(
            {
                "wanted_from": rules.hold_effective_time(),
                "entry": find_first_step("placed_gmt", prior_day_ends),
            }
        )
        .select("*", events)
        .select(
            "record_id",
            F.greatest("step", "entry").alias("step"),
            is_entry.cast("int").alias("waiting_holds"),
            is_activation.cast("int").alias("count_active_holds"),
            aged_delta.alias("aged_holds"),
            F.when(is_outreach, aged_delta).alias("over_90_os"),
            F.when(~is_outreach, aged_delta).alias("over_90_not_os"),
            F.when(is_entry, F.col("placed_gmt").cast("date")).alias("hold_date"),
        )
    )


def _build_copy_events(
    catalog: Catalog, dates: Sequence[date], policy: Policy
) -> DataFrame:
    """Build copy count deltas: each loan, or copy not on loan, counts from step 0 until stale."""
    cutoffs = [rules.stale_cutoff(day, policy) for day in dates]
    loans = (
        catalog["checkout"]
        .withColumns(
            {
                "record_id": F.col("item_record_id"),
                "late": _cutoff_transition_steps("due_gmt", cutoffs),
            }
        )
        .groupBy("record_id", "late")
        .agg(F.count("*").alias("loans"))
    )
    status = F.col("item_status_code")
    suppression_filter = F.lit(policy.count_suppressed_copies) | ~F.col("is_suppressed")
    stale_transit_steps = F.when(
        status == IN_TRANSIT,
        _cutoff_transition_steps("record_last_updated_gmt", cutoffs),
    )
    transitions = F.concat(
        F.array(F.lit(0)), F.coalesce(stale_transit_steps, "late", F.array())
    )
    items = (
        catalog["item_record"]
        .filter(status.isin(*policy.usable_statuses, IN_TRANSIT) & suppression_filter)
        .join(get_last_updates(catalog), "record_id")
        .join(loans, "record_id", "left")
        .select(
            F.col("record_id").alias("child_record_id"),
            "loans",
            transitions.alias("switches"),
        )
    )
    copy_delta = (
        _alternating_sign(F.col("event"))
        * F.col("times")
        * F.coalesce("loans", F.lit(1))
    )
    return (
        join_child(get_weighted_links(catalog, *COPY_LINK_TYPES), items, catalog)
        .select("*", F.posexplode("switches").alias("event", "step"))
        .select(
            F.col("parent_record_id").alias("record_id"),
            "step",
            *[
                F.when(F.col("link_type") == link_type, copy_delta).alias(link_type)
                for link_type in COPY_LINK_TYPES
            ],
        )
    )


def _cutoff_transition_steps(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return the steps at which ``timestamp_col <= cutoff`` changes value, starting from false.

    Cutoffs need not be monotonic, because a calendar age can decrease at the end of a month. Each
    cutoff is midnight, noon or the instant before either, so results are precomputed for four
    buckets per day: midnight, morning, noon and after noon. A null timestamp has no transitions.
    """
    cutoff_buckets = np.array(
        [
            4 * (cutoff.date() - EPOCH).days
            + sum(_time_of_day_flags(cutoff - datetime.combine(cutoff, time())))
            for cutoff in cutoffs
        ]
    )
    min_bucket = int(cutoff_buckets.min())
    max_bucket = int(cutoff_buckets.max()) + 1
    transitions_by_bucket = [
        np.flatnonzero(np.diff(bucket <= cutoff_buckets, prepend=False)).tolist()
        for bucket in range(min_bucket, max_bucket + 1)
    ]
    day = F.col(timestamp_col).cast("date")
    flags = _time_of_day_flags(F.col(timestamp_col) - day.cast("timestamp_ntz"))
    bucket = 4 * F.unix_date(day) + sum(flag.cast("int") for flag in flags)
    clamped_bucket = F.greatest(F.least(bucket, F.lit(max_bucket)), F.lit(min_bucket))
    return _array_literal(transitions_by_bucket, "array<array<int>>")[
        clamped_bucket - min_bucket
    ]


def _time_of_day_flags(time_of_day: Column | timedelta) -> tuple:
    return time_of_day > timedelta(0), time_of_day >= NOON, time_of_day > NOON


def _alternating_sign(event_index: Column) -> Column:
    return 1 - 2 * (event_index % 2)


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal from JSON, since ``F.lit`` makes one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
