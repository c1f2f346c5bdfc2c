"""Policy rules as column expressions: active holds, usable copies and report assignment.

Hold, item and order predicates read the columns of their source table by name.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwait.functions.times import age_cutoff, effective_time, timestamp_ntz_literal
from shelfwait.policy import (
    BIB,
    IN_TRANSIT,
    MULTI_LOCATION,
    NINETY_DAY,
    NO_COPIES,
    ON_ORDER,
    SYSTEM_WIDE,
    Policy,
)


def is_local_request() -> Column:
    """Return whether both of the hold's inter-library flags are false. A null flag does not match."""
    return ~F.col("is_ir") & ~F.col("is_ill")


def is_unflagged() -> Column:
    """Return whether the hold is local and not frozen. A null flag does not match."""
    return is_local_request() & ~F.col("is_frozen")


def hold_effective_time() -> Column:
    """Return the time the hold was placed plus its delay."""
    return effective_time(F.col("placed_gmt"), F.col("delay_days"))


def is_eligible_hold(patron_type: Column, policy: Policy) -> Column:
    """Return whether a local hold is eligible to count as demand once it is due."""
    unfrozen_or_exempt = ~F.col("is_frozen") | patron_type.isin(
        *policy.frozen_exempt_patron_types
    )
    return patron_type.isin(*policy.active_patron_types) & unfrozen_or_exempt


def is_due_immediately(policy: Policy) -> Column:
    """Return whether the hold has no delay or the policy ignores delays."""
    return F.lit(policy.count_delayed_holds) | (F.coalesce("delay_days", F.lit(0)) == 0)


def is_due(report_date: date, policy: Policy) -> Column:
    """Return whether the hold is due immediately or its delay has elapsed by ``report_date``."""
    return is_due_immediately(policy) | (
        hold_effective_time() <= timestamp_ntz_literal(report_date)
    )


def is_active_hold(patron_type: Column, report_date: date, policy: Policy) -> Column:
    """Return whether a local hold counts as demand on ``report_date``."""
    return is_eligible_hold(patron_type, policy) & is_due(report_date, policy)


def aged_cutoff(report_date: date, policy: Policy) -> datetime:
    """Return the latest effective time of an aged hold, allowing half a day as ages are rounded."""
    return age_cutoff(report_date, policy.aged_after_days - 0.5)


def stale_cutoff(report_date: date, policy: Policy) -> datetime:
    """Return the latest due or dispatch time for which a copy is considered stale."""
    return age_cutoff(report_date, policy.stale_after_days)


def is_aged_hold(report_date: date, policy: Policy) -> Column:
    """Return whether the hold has reached the policy's age threshold."""
    return hold_effective_time() <= timestamp_ntz_literal(
        aged_cutoff(report_date, policy)
    )


def is_stale(timestamp: Column, report_date: date, policy: Policy) -> Column:
    """Return whether a due or dispatch time is at or before the stale cutoff; false for null."""
    return timestamp.isNotNull() & (
        timestamp <= timestamp_ntz_literal(stale_cutoff(report_date, policy))
    )


def active_copy_count(
    loans: Column, stale_loans: Column, report_date: date, policy: Policy
) -> Column:
    """Count an item's active copies: one per non-stale loan, or one if it is not on loan.

    For an item in transit, staleness is based on its last update instead of its due dates.
    """
    status = F.col("item_status_code")
    base_count = F.coalesce(loans, F.lit(1))
    recently_updated = ~is_stale(F.col("record_last_updated_gmt"), report_date, policy)
    return (
        F.when((status == IN_TRANSIT) & recently_updated, base_count)
        .when(
            status.isin(*policy.usable_statuses), base_count - F.zeroifnull(stale_loans)
        )
        .otherwise(0)
    )


def is_open_order() -> Column:
    """Return whether the order is active with nothing received. One receipt closes all its lines."""
    unreceived = F.isnull("received_ids") | (F.size("received_ids") == 0)
    return (F.col("order_status_code") == ON_ORDER) & unreceived


def is_real_location(code: Column) -> Column:
    """Return whether the code is non-null and not the pseudo-location totalling an order's lines."""
    return code != MULTI_LOCATION


def is_reported_material(material: Column, policy: Policy) -> Column:
    """Return whether the material is non-null and not excluded by the policy (periodicals)."""
    return material.isNotNull() & ~material.isin(*policy.excluded_materials)


def ratio_limit(record_type: Column, material: Column, policy: Policy) -> Column:
    """Return the maximum holds per copy for a title or volume of this material."""

    def lookup_limit(limits: Mapping[str, int]) -> Column:
        overrides = (F.when(material == code, limit) for code, limit in limits.items())
        return F.coalesce(*overrides, F.lit(policy.default_ratio_limit))

    bib_limit = F.when(record_type == BIB, lookup_limit(policy.bib_ratio_limits))
    return bib_limit.otherwise(lookup_limit(policy.volume_ratio_limits))


def exceeds_ratio(
    holds: Column, copies: Column, on_order: Column, limit: Column
) -> Column:
    """Return whether a usable copy exists and holds per owned or ordered copy exceed ``limit``."""
    supply = copies + on_order
    return (copies > 0) & (supply > 0) & (holds > limit * supply)


def has_supply_and_demand(holds: Column, copies: Column) -> Column:
    """Return whether there is at least one active hold and one usable copy."""
    return (copies > 0) & (holds > 0)


def has_no_supply(copies: Column, on_order: Column) -> Column:
    """Return whether there are no usable copies and none on order."""
    return (copies == 0) & (on_order == 0)


def assign_report(
    holds: Column, copies: Column, on_order: Column, aged_holds: Column, limit: Column
) -> Column:
    """Return the highest-priority report that a target qualifies for, or null if none applies."""
    return (
        F.when(exceeds_ratio(holds, copies, on_order, limit), SYSTEM_WIDE)
        .when(has_supply_and_demand(holds, copies) & (aged_holds > 0), NINETY_DAY)
        .when(has_no_supply(copies, on_order), NO_COPIES)
    )
