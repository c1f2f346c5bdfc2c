"""Estimate the fill time of a new hold from copy turnover.

Filled holds are not retained, and the age of an open hold is not a completed wait. The model
instead uses open loans to estimate the circulation rate, which determines how fast a queue moves.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.skew import salted_join
from shelfwait.functions.rules import hold_effective_time
from shelfwait.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from shelfwait.operators.demand import filter_waiting_holds
from shelfwait.operators.supply import get_item_loans
from shelfwait.operators.triage import compute_target_metrics, get_target_copies
from shelfwait.policy import DEFAULT_REPORT_DATE, IN_TRANSIT, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Catalog, Source, open_catalog
from shelfwait.storage.scratch import materialize

# Weight of the library-wide prior, as a pseudo-count of loans or holds, when smoothing the
# estimate for a material or pickup location.
PRIOR_EXAMPLES = 20

ON_SHELF = "on_shelf"
IN_TURN = "in_turn"
AWAITING_ORDER = "awaiting_order"
UNFILLABLE = "unfillable"


def hold_fill_time_model(
    spark: SparkSession,
    source: Source,
    *,
    loan_days: float = 21,
    order_days: float = 45,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Predict the days until a new hold is filled, per target and pickup location in use.

    ``predicted_days`` is the sum of ``queue_days`` (until a copy is available) and ``pickup_days``
    (until that copy is picked up). Two parameters are estimated from the data:

    - ``turnover_days``, per material: the time between consecutive checkouts, based on due dates.
      Falls back to ``loan_days`` only if there are no active loans at all.
    - ``pickup_days``, per location: based on holds that already have a copy on the shelf. These
      holds are still open, but if waiting times are memoryless, their mean age equals the mean
      completed wait.

    Orders have no dates, so ordered copies are assumed to arrive in ``order_days``. ``outlook`` is
    ``on_shelf``, ``in_turn``, ``awaiting_order`` or ``unfillable``. An unfillable target has no
    copies and none on order, and its prediction is null.
    """
    catalog = open_catalog(spark, source)
    targets = materialize(
        _get_target_availability(catalog, report_date, policy), "stock"
    )
    with_turnover = salted_join(
        targets,
        _estimate_turnover_days(targets, loan_days),
        "bcode2",
        spread_by="record_id",
    )

    age = _days_between(hold_effective_time(), timestamp_ntz_literal(report_date))
    age = F.when(age >= 0, age)
    queues = materialize(
        filter_waiting_holds(catalog["holds"])
        .groupBy("record_id", F.struct("pickup_location_code").alias("pickup"))
        .agg(F.count(age).alias("wanted_holds"), F.sum(age).alias("days_waited"))
        .join(with_turnover, "record_id"),
        "queues",
    )
    outlook = (
        F.when(F.col("shelved") > F.col("queue_length"), ON_SHELF)
        .when(F.col("copies") > 0, IN_TURN)
        .when(F.col("on_order") > 0, AWAITING_ORDER)
        .otherwise(UNFILLABLE)
    )
    return (
        salted_join(
            queues, _estimate_pickup_days(queues), "pickup", spread_by="record_id"
        )
        .withColumns(
            {"outlook": outlook, "queue_days": _estimate_queue_days(order_days)}
        )
        .select(
            "record_id",
            "pickup.pickup_location_code",
            "queue_length",
            "copies",
            "on_order",
            "outlook",
            "turnover_days",
            "queue_days",
            "pickup_days",
            (F.col("queue_days") + F.col("pickup_days")).alias("predicted_days"),
        )
    )


def _get_target_availability(
    catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    """Return each target's queue length and the availability of its distinct usable copies."""
    targets = materialize(
        compute_target_metrics(catalog, report_date, policy).select(
            "record_id",
            "record_type_code",
            "bcode2",
            F.col("waiting_holds").alias("queue_length"),
            F.greatest("count_copies_on_order", F.lit(0)).alias("on_order"),
        ),
        "targets",
    )
    days_left = _days_between(timestamp_ntz_literal(report_date), F.col("due_gmt"))
    loans = get_item_loans(catalog).select(
        F.col("record_id").alias("child_record_id"),
        (F.isnull("loans") & (F.col("item_status_code") != IN_TRANSIT)).alias(
            "is_shelved"
        ),
        F.when(days_left > 0, days_left).alias("days_left"),
    )
    agg_exprs = {
        "copies": F.count("*"),
        "shelved": F.count_if("is_shelved"),
        "running_loans": F.count("days_left"),
        "days_left": F.sum("days_left"),
    }
    availability = (
        get_target_copies(targets, catalog, report_date, policy, loans)
        .groupBy("record_id")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return targets.join(availability, "record_id", "left").fillna(0, list(agg_exprs))


def _estimate_turnover_days(targets: DataFrame, loan_days: float) -> DataFrame:
    """Estimate ``turnover_days`` per material.

    Active loans are half complete on average, so the loan period is twice the mean time remaining.
    Overdue and in-transit copies lengthen the cycle in proportion to their count (Little's law).
    """
    active_loans = F.sum("running_loans")
    loan_period = F.try_divide(2 * F.sum("days_left"), active_loans)
    turnover = loan_period * F.try_divide(
        F.sum(F.col("copies") - F.col("shelved")), active_loans
    )
    prior = targets.agg(turnover).first()[0] or loan_days
    return targets.groupBy("bcode2").agg(
        _shrink_to_prior(turnover, active_loans, prior).alias("turnover_days")
    )


def _estimate_pickup_days(queues: DataFrame) -> DataFrame:
    """Estimate ``pickup_days`` per location from queues with a shelved copy for every hold."""
    is_covered = F.col("shelved") >= F.col("queue_length")
    hold_count = F.zeroifnull(F.sum(F.when(is_covered, F.col("wanted_holds"))))
    mean_age = F.try_divide(F.sum(F.when(is_covered, F.col("days_waited"))), hold_count)
    prior = queues.agg(mean_age).first()[0] or 0.0
    return queues.groupBy("pickup").agg(
        _shrink_to_prior(mean_age, hold_count, prior).alias("pickup_days")
    )


def _estimate_queue_days(order_days: float) -> Column:
    """Estimate the days until a copy is available for a new hold, assuming evenly spaced returns."""
    queue_length = F.col("queue_length")
    owned = F.col("copies")
    ordered = F.col("on_order")

    def estimate_wait(copies: Column, days_until_available: Column) -> Column:
        circulation_days = F.col("turnover_days") * (queue_length - (copies - 1) / 2)
        return F.when(
            copies > 0,
            F.greatest((days_until_available + circulation_days) / copies, F.lit(0.0)),
        )

    wait_without_order = estimate_wait(owned, F.col("days_left"))
    wait_with_order = estimate_wait(
        owned + ordered, F.col("days_left") + order_days * ordered
    )
    # Ordered copies cannot fill a hold before they arrive, so the lead time is a lower bound.
    clamped_wait = F.when(
        ordered > 0, F.greatest(wait_with_order, F.lit(float(order_days)))
    )
    return F.when(F.col("shelved") > queue_length, 0.0).otherwise(
        F.least(wait_without_order, clamped_wait)
    )


def _shrink_to_prior(estimate: Column, sample_size: Column, prior: float) -> Column:
    return (F.zeroifnull(estimate) * sample_size + prior * PRIOR_EXAMPLES) / (
        sample_size + PRIOR_EXAMPLES
    )


def _days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY
