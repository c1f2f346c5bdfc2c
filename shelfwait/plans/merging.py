"""Merge duplicate title records along with their holds and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import add_row_numbers
from shelfwait.distributed.skew import add_group_aggregates
from shelfwait.functions.rules import is_unflagged
from shelfwait.functions.sorting import first_by, nulls_last
from shelfwait.operators import titles
from shelfwait.operators.joins import join_parent, join_record
from shelfwait.operators.queues import queue_order
from shelfwait.session import run_steps_concurrently, run_concurrently
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_validated_catalog,
    get_table_filename,
)
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import materialize, create_scratch_dir

SURVIVORS_OUTPUT = "survivors"


def duplicate_title_merge(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Merge titles sharing material type, normalised title and author into the first catalogued.

    New ``holds`` and ``record_link`` tables and the ``survivors`` mapping are published atomically;
    the source is not modified. Queues are merged in request order, and a patron with multiple
    waiting holds in a merged queue keeps the earliest. The merge is idempotent.

    Returns every hold on a merged title with its action (``kept``, ``moved`` or ``cancelled``) and
    its queue position before and after the merge.
    """
    catalog = open_validated_catalog(
        spark, source, "holds", "bib_record", "record_link"
    )
    with Publication(
        spark, output_dir or create_scratch_dir(spark, "merge")
    ).publish() as draft:
        survivors = draft.write_table(SURVIVORS_OUTPUT, _select_survivors(catalog))
        affected_holds = _decide_actions(survivors, catalog)
        tables = {
            "holds": _merged_holds(affected_holds, catalog["holds"]),
            "record_link": _merge_survivor_links(survivors, catalog),
        }
        holds, _ = run_concurrently(
            spark,
            lambda name: draft.write_table(get_table_filename(name), tables[name]),
            tables,
        )
        cancelled = affected_holds.filter(F.col("action") == "cancelled")
        input_count, *output_counts = run_steps_concurrently(
            spark, catalog["holds"].count, holds.count, cancelled.count
        )
        if input_count != sum(output_counts):
            raise ValueError(
                f"of {input_count} holds, {output_counts[0]} were written and {output_counts[1]} cancelled"
            )
    return _with_positions(affected_holds)


def _select_survivors(catalog: Catalog) -> DataFrame:
    """Map the ``record_id`` of every title that has a duplicate to its ``survivor_id``."""
    bibs = titles.bibs(catalog).withColumn("work", titles.work_key())
    survivor_id = first_by(
        "bib_record_id", *nulls_last("cataloging_date_gmt"), "bib_record_id"
    )
    grouped = add_group_aggregates(
        bibs.filter("bcode2 != '' AND work IS NOT NULL"),
        ["bcode2", "work"],
        survivor_id.alias("survivor_id"),
        F.count("*").alias("records"),
        spread_by="bib_record_id",
    )
    return grouped.filter("records > 1").selectExpr(
        "bib_record_id AS record_id", "survivor_id"
    )


def _decide_actions(survivors: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the holds on duplicate titles with ``survivor_id`` and ``action`` columns added."""
    holds = materialize(
        join_record(catalog["holds"], survivors, catalog), "grouped-holds"
    )
    is_dedup_candidate = is_unflagged() & F.isnotnull("patron_record_id")
    earliest_holds = (
        holds.filter(is_dedup_candidate)
        .groupBy("survivor_id", "patron_record_id")
        .agg(first_by("id", *queue_order()).alias("id"))
        .select("id", F.lit(True).alias("is_first"))
    )
    action = (
        F.when(is_dedup_candidate & F.isnull("is_first"), "cancelled")
        .when(F.col("record_id") != F.col("survivor_id"), "moved")
        .otherwise("kept")
    )
    return materialize(
        holds.join(earliest_holds, "id", "left").withColumn("action", action), "actions"
    )


def _merged_holds(affected_holds: DataFrame, holds: DataFrame) -> DataFrame:
    return (
        holds.join(affected_holds.select("id", "survivor_id", "action"), "id", "left")
        .filter(~F.col("action").eqNullSafe("cancelled"))
        .withColumn("record_id", F.coalesce("survivor_id", "record_id"))
        .select(*holds.columns)
    )


def _merge_survivor_links(survivors: DataFrame, catalog: Catalog) -> DataFrame:
    """Move each group's links to its survivor, deduplicated. Other links keep their duplicates."""
    links = catalog["record_link"]
    parents = survivors.withColumnRenamed("record_id", "parent_record_id")
    survivor_links = (
        join_parent(links, parents, catalog)
        .groupBy(
            F.col("survivor_id").alias("parent_record_id"),
            "child_record_id",
            "link_type",
        )
        .agg(F.min("display_order").alias("display_order"))
    )
    return join_parent(links, parents, catalog, "left_anti").unionByName(survivor_links)


def _with_positions(affected_holds: DataFrame) -> DataFrame:
    def compute_positions(
        holds: DataFrame, queue_col: str, output_col: str
    ) -> DataFrame:
        waiting_holds = holds.filter(is_unflagged()).select(
            "id", queue_col, "placed_gmt"
        )
        numbered = add_row_numbers(waiting_holds, [queue_col], queue_order())
        return numbered.select("id", F.col("position").alias(output_col))

    remaining_holds = affected_holds.filter(F.col("action") != "cancelled")
    old_positions, new_positions = run_steps_concurrently(
        affected_holds.sparkSession,
        lambda: compute_positions(affected_holds, "record_id", "old_position"),
        lambda: compute_positions(remaining_holds, "survivor_id", "new_position"),
    )
    actions = affected_holds.select("id", "record_id", "survivor_id", "action")
    return actions.join(old_positions, "id", "left").join(new_positions, "id", "left")
