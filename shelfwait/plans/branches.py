"""Jobs that compare copy locations with hold pickup branches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import is_broadcastable, salted_join
from shelfwait.operators.assignment import assign_copies
from shelfwait.operators.demand import filter_waiting_holds
from shelfwait.operators.joins import join_pickup
from shelfwait.operators.queues import get_shelf_candidates
from shelfwait.operators.transfers import assign_nearest_copies
from shelfwait.operators.triage import get_held_targets, get_target_copies
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_catalog,
    open_validated_catalog,
)
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import materialize, create_scratch_dir
from shelfwait.storage.sheets import SHEET_COLUMN, Workbook

TRANSFER_TABLES = (
    "holds",
    "item_record",
    "record_link",
    "checkout",
    "item_location",
    "branch_location",
)
SENDING_LISTS = "sending_lists"
UNKNOWN_BRANCH = "unknown"
SENDING_LABELS = {
    "id": "hold",
    "record_id": "requested record",
    "item_record_id": "copy",
    "from_branch": "from branch",
    "to_branch": "to branch",
    "needs_trip": "needs trip",
}


def branch_supply_balance(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Compare usable copies with waiting holds by branch and material.

    ``unstocked_holds`` counts holds whose pickup branch has no copy of their target.
    ``fair_copies`` is the branch's allocation if each target's copies were distributed in
    proportion to its holds. A copy is counted once per target, and unknown branches are grouped
    under null.
    """
    catalog = open_catalog(spark, source)
    targets = materialize(get_held_targets(catalog, policy), "targets")
    group_keys = ["record_id", "branch_code_num"]
    holds = join_pickup(filter_waiting_holds(catalog["holds"]), catalog)
    copies = get_target_copies(
        targets, catalog, report_date, policy, get_item_branches(catalog)
    )

    # After aggregation, each window partition has only one row per branch.
    target_window = Window.partitionBy("record_id")
    hold_share = F.col("hold_count") / F.sum("hold_count").over(target_window)
    return (
        holds.select(*group_keys, F.lit(1).alias("holds"), F.lit(0).alias("copies"))
        .union(copies.select(*group_keys, F.lit(0), F.lit(1)))
        .groupBy(*group_keys)
        .agg(F.sum("holds").alias("hold_count"), F.sum("copies").alias("copies"))
        .join(targets, "record_id")
        .withColumn("fair_copies", F.sum("copies").over(target_window) * hold_share)
        .groupBy("branch_code_num", "bcode2")
        .agg(
            F.sum("hold_count").alias("hold_count"),
            F.sum("copies").alias("copies"),
            F.sum(F.expr("if(copies = 0, hold_count, 0)")).alias("unstocked_holds"),
            F.sum("fair_copies").alias("fair_copies"),
        )
    )


def copy_transfers(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Assign shelf copies to waiting holds, minimising transfers between branches.

    Serves the same holds as the pull list, so older holds keep their priority; only the copies are
    reassigned. ``needs_trip`` is true unless ``from_branch`` and ``to_branch`` are non-null and
    equal, and the number of trips is minimal. Publishes ``sending_lists``, with one sheet per
    sending branch and one for copies whose branch is unknown. A rerun replaces all sheets.
    """
    catalog = open_validated_catalog(spark, source, *TRANSFER_TABLES)
    candidates = materialize(get_shelf_candidates(catalog), "offers")
    holds = join_pickup(filter_waiting_holds(catalog["holds"]), catalog).select(
        "id", "record_id", "placed_gmt", F.col("branch_code_num").alias("to_branch")
    )
    served_holds = materialize(
        assign_copies(holds, candidates).drop("item_record_id"), "served"
    )
    item_branches = get_item_branches(catalog).toDF("item_record_id", "from_branch")
    copies = salted_join(
        candidates, item_branches, "item_record_id", "left", spread_by="record_id"
    )
    transfers = assign_nearest_copies(served_holds, materialize(copies, "located"))
    transfers = materialize(transfers.select(*SENDING_LABELS), "transfers")

    sheet_name = F.coalesce(F.col("from_branch").cast("string"), F.lit(UNKNOWN_BRANCH))
    sort_columns = [F.col("needs_trip"), F.col("to_branch")]
    sheet_rows = transfers.withColumn(SHEET_COLUMN, sheet_name)
    workbook = Workbook(
        SENDING_LISTS, [UNKNOWN_BRANCH], sheet_rows, sort_columns, SENDING_LABELS
    )
    with Publication(
        spark, output_dir or create_scratch_dir(spark, "transfers")
    ).publish() as draft:
        workbook.write(draft.path_for(workbook.name))
    return transfers


def get_item_branches(catalog: Catalog) -> DataFrame:
    """Return ``branch_code_num`` for each copy (``child_record_id``) with a known location."""
    join_key = "location_code"
    locations = catalog["branch_location"].withColumnRenamed("code", join_key)
    hot_keys = (
        {}
        if is_broadcastable(locations)
        else catalog.hot_keys("item_location", join_key)
    )
    items = catalog["item_location"]
    joined = salted_join(
        items, locations, join_key, spread_by="item_record_id", hot=hot_keys
    )
    return joined.select(
        F.col("item_record_id").alias("child_record_id"), "branch_code_num"
    )
