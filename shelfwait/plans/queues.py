"""Hold-level jobs: queue positions, wait time estimates and copy assignment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import add_row_numbers
from shelfwait.operators.assignment import assign_copies
from shelfwait.operators.demand import filter_waiting_holds
from shelfwait.operators.queues import estimate_fills, queue_order, get_shelf_candidates
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Source, open_catalog

QUEUE_COLUMNS = ("id", "record_id", "placed_gmt", "pickup_location_code")


def hold_queue_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each waiting hold's position in its record's queue, overall and by pickup location."""
    holds = filter_waiting_holds(open_catalog(spark, source)["holds"]).select(
        *QUEUE_COLUMNS
    )
    numbered_df = add_row_numbers(
        holds, ["record_id"], queue_order(), subgroup=["pickup_location_code"], lag="id"
    )
    return numbered_df.select(
        "id",
        "record_id",
        F.col("position").alias("queue_position"),
        F.col("group_size").alias("queue_length"),
        F.col("subgroup_position").alias("pickup_position"),
        F.col("previous").alias("previous_hold_id"),
    )


def hold_fill_estimates(
    spark: SparkSession,
    source: Source,
    *,
    loan_days: int = 21,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Estimate each hold's remaining wait in days from its queue position and copy due dates.

    Assumes that every loan lasts ``loan_days`` and that queues do not compete for copies.
    Long-overdue copies are excluded.
    """
    estimates = estimate_fills(
        open_catalog(spark, source), report_date, policy, loan_days
    )
    return estimates.select("id", "record_id", "item_record_id", "wait_days")


def shelf_pull_list(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each on-shelf copy to at most one waiting hold, oldest hold first.

    Title-, volume- and item-level holds all compete for the same copies.
    """
    catalog = open_catalog(spark, source)
    holds = filter_waiting_holds(catalog["holds"]).select(*QUEUE_COLUMNS)
    return assign_copies(holds, get_shelf_candidates(catalog)).drop("placed_gmt")
