"""Match hold queues to the copies that can fill them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import add_row_numbers
from shelfwait.functions.numbers import floor_div
from shelfwait.functions.rules import is_stale
from shelfwait.functions.sorting import nulls_last
from shelfwait.operators.demand import count_holds_per_record, filter_waiting_holds
from shelfwait.operators.joins import join_child, join_parent, join_record
from shelfwait.operators.supply import get_item_loans
from shelfwait.policy import BIB_ITEM, IN_CIRCULATION, VOLUME_ITEM, Policy
from shelfwait.session import run_steps_concurrently
from shelfwait.sources.catalog import Catalog

# Number of consecutive loans of one copy that share a join key.
LOANS_PER_CHUNK = 1_000


def queue_order() -> list[Column]:
    """Return the sort keys for filling holds: oldest first, null timestamps last."""
    return [*nulls_last("placed_gmt"), F.col("id")]


def get_circulating_items(catalog: Catalog) -> DataFrame:
    """Return items (``child_record_id``) that are on the shelf or on loan, with their loans."""
    items = get_item_loans(catalog).filter(F.col("item_status_code") == IN_CIRCULATION)
    return items.select(F.col("record_id").alias("child_record_id"), "loans", "due_gmt")


def join_queues_to_copies(items: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each queue (``record_id``, ``hold_count``) to the ``items`` that could fill it.

    A copy (``item_record_id``) can fill holds on itself, its titles and its volumes.
    """
    self_links = catalog["item_record"].select("record_id", "record_id")
    parent_links = catalog.links(BIB_ITEM, VOLUME_ITEM).select(
        "parent_record_id", "child_record_id"
    )
    candidates = join_child(parent_links.union(self_links).distinct(), items, catalog)
    queues = count_holds_per_record(filter_waiting_holds(catalog["holds"]))
    matched = join_parent(
        candidates, queues.toDF("parent_record_id", "hold_count"), catalog
    )
    return matched.withColumnsRenamed(
        {"parent_record_id": "record_id", "child_record_id": "item_record_id"}
    )


def get_shelf_candidates(catalog: Catalog) -> DataFrame:
    """Pair each queue (``record_id``) with its matching on-shelf copies (``item_record_id``)."""
    shelf_items = get_circulating_items(catalog).filter(F.isnull("loans"))
    return join_queues_to_copies(shelf_items, catalog).select(
        "record_id", "item_record_id"
    )


def estimate_fills(
    catalog: Catalog, report_date: date, policy: Policy, loan_days: int
) -> DataFrame:
    """Assign each queue's holds to its copies round-robin, earliest available copy first.

    Adds ``item_record_id`` and ``wait_days`` to the numbered holds; both are null without copies.
    """
    due = F.col("due_gmt")
    days_until_available = F.greatest(
        F.datediff(due.cast("date"), F.lit(report_date)), F.lit(0)
    )
    items = get_circulating_items(catalog).filter(~is_stale(due, report_date, policy))
    candidates = join_queues_to_copies(
        items.select("child_record_id", days_until_available.alias("free_in")), catalog
    )
    waiting_holds = filter_waiting_holds(catalog["holds"]).select(
        "id", "record_id", "placed_gmt"
    )
    copies, holds = run_steps_concurrently(
        catalog.spark,
        lambda: add_row_numbers(
            candidates, ["record_id"], ["free_in", "item_record_id"]
        ),
        lambda: add_row_numbers(waiting_holds, ["record_id"], queue_order()),
    )
    copies = copies.withColumnsRenamed({"position": "turn", "group_size": "copies"})

    copy_counts = copies.groupBy("record_id").agg(F.count("*").alias("copies"))
    holds_ahead = F.col("position") - 1
    num_copies = F.coalesce("copies", F.lit(1))
    assigned_holds = join_record(holds, copy_counts, catalog, "left").withColumns(
        {
            "turn": holds_ahead % num_copies + 1,
            "loans_ahead": floor_div(holds_ahead, num_copies),
        }
    )

    # A long queue with few copies would skew the join onto a few keys. Replicate each copy once
    # per chunk of its upcoming loans, which adds fewer rows than there are holds.
    chunk_size = F.lit(LOANS_PER_CHUNK)
    last_chunk = floor_div(F.col("hold_count"), F.col("copies") * chunk_size)
    schedule = copies.select(
        "record_id",
        "turn",
        F.explode(F.sequence(F.lit(0), last_chunk)).alias("stretch"),
        "item_record_id",
        "free_in",
    )
    return (
        assigned_holds.withColumn(
            "stretch", floor_div(F.col("loans_ahead"), chunk_size)
        )
        .join(schedule, ["record_id", "turn", "stretch"], "left")
        .withColumn("wait_days", F.col("free_in") + loan_days * F.col("loans_ahead"))
    )
