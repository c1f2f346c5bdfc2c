"""Incrementally update per-record counts from the diff between two snapshots.

Every count is a sum over holds, copies or orders. Its delta is therefore the sum of the affected
rows in the new snapshot minus their sum in the old one, and unaffected rows need not be joined.
A new hold on a bestseller requires processing only that hold, not its whole queue.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.differences import COUNT_DELTA_COL, signed_difference
from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.functions.rules import is_aged_hold, is_due, is_open_order, is_stale
from shelfwait.operators.demand import DEMAND_COLUMNS, record_demand
from shelfwait.operators.supply import (
    count_copies_on_order,
    ordered_copies,
    count_usable_copies,
)
from shelfwait.policy import BIB_VOLUME, Policy
from shelfwait.session import run_steps_concurrently, run_concurrently
from shelfwait.sources.catalog import Catalog
from shelfwait.storage.scratch import Materializer

# Additive metrics computed for every record, target or not: hold counts, usable copies at the
# title and volume levels, and copies on order.
SUM_COLUMNS = (*DEMAND_COLUMNS, "bib_copies", "volume_copies", "ordered_copies")

# Maps each supply table to the column that holds the copy or order id.
SUPPLY_TABLE_KEYS = {
    "record_metadata": "id",
    "item_record": "record_id",
    "checkout": "item_record_id",
    "order_record": "record_id",
    "record_link": "child_record_id",
}

Differences = Mapping[str, DataFrame]


class DatedCatalog(NamedTuple):
    catalog: Catalog
    report_date: date


def build_sum_terms(snapshot: DatedCatalog, policy: Policy, sign: int = 1) -> DataFrame:
    """Return partial sums as rows of ``record_id`` and ``SUM_COLUMNS`` multiplied by ``sign``."""
    count_field = "usable" if policy.count_suppressed_copies else "unsuppressed"
    copies = count_usable_copies(*snapshot, policy).select(
        "record_id",
        F.col("as_bib")[count_field].alias("bib_copies"),
        F.col("as_volume")[count_field].alias("volume_copies"),
    )
    orders = count_copies_on_order(snapshot.catalog).selectExpr(
        "bib_record_id AS record_id", "count_copies_on_order AS ordered_copies"
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    terms = reduce(union_by_name, [record_demand(*snapshot, policy), copies, orders])
    return terms.select(
        "record_id", *[(sign * F.zeroifnull(name)).alias(name) for name in SUM_COLUMNS]
    )


def sum_by_record(*terms: DataFrame) -> DataFrame:
    """Union ``terms`` and sum ``SUM_COLUMNS`` per ``record_id``."""
    unioned = reduce(
        DataFrame.union, (df.select("record_id", *SUM_COLUMNS) for df in terms)
    )
    return unioned.groupBy("record_id").agg(
        *[F.sum(name).alias(name) for name in SUM_COLUMNS]
    )


def diff_snapshots(
    old: DatedCatalog, new: DatedCatalog, policy: Policy, materialize: Materializer
) -> Differences:
    """Return the signed diff of each triage input table, limited to the columns triage reads.

    Timestamps are compared through flags derived as of each snapshot's date, so a hold that aged
    overnight appears in the diff and a loan renewed on time does not. Holds also keep their raw
    time columns so they can be counted directly from the diff.
    """
    before = _select_triage_inputs(*old, policy)
    after = _select_triage_inputs(*new, policy)

    def diff_table(table: str) -> DataFrame:
        return signed_difference(
            before[table], after[table], before[table].columns[0], materialize
        )

    return dict(
        zip(
            before, run_concurrently(new.catalog.spark, diff_table, before), strict=True
        )
    )


def compute_sum_deltas(
    old: DatedCatalog,
    new: DatedCatalog,
    diffs: Differences,
    policy: Policy,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``SUM_COLUMNS`` deltas for records with at least one nonzero delta.

    The key filters may pass unaffected holds, copies and orders. These false positives contribute
    equally to both snapshots and cancel out. Each table is scanned once per snapshot.
    """
    supply_filter = KeyFilter(_ids(*[diffs[table] for table in SUPPLY_TABLE_KEYS]))
    patron_filter = KeyFilter(_ids(diffs["patron_record"]))

    def filter_snapshot(snapshot: DatedCatalog, sign: int) -> DatedCatalog:
        catalog = snapshot.catalog
        patron_holds = patron_filter.sift(catalog["holds"], "patron_record_id")
        changed_holds = patron_filter.remainder(
            _expand_diff_rows(diffs["holds"], sign), "patron_record_id"
        )
        holds = patron_holds.unionByName(changed_holds, allowMissingColumns=True)
        filtered_catalog = catalog.replace(
            holds=holds.select(*patron_holds.columns),
            **{
                table: supply_filter.sift(catalog[table], key)
                for table, key in SUPPLY_TABLE_KEYS.items()
            },
        )
        return snapshot._replace(catalog=filtered_catalog)

    def build_delta_terms(snapshot: DatedCatalog, sign: int) -> DataFrame:
        filtered_catalog = snapshot.catalog
        # Materialize these two because they are scanned for hot keys before being joined.
        holds = materialize(filtered_catalog["holds"])
        links = materialize(filtered_catalog["record_link"])
        requester_filter = KeyFilter(holds.select("patron_record_id"))
        filtered_catalog = filtered_catalog.replace(
            holds=holds,
            record_link=links,
            patron_record=requester_filter.sift(
                filtered_catalog["patron_record"], "record_id"
            ),
        )
        return build_sum_terms(
            snapshot._replace(catalog=filtered_catalog), policy, sign
        )

    # Key filters are built lazily, so apply both before the threads start.
    steps = [
        partial(build_delta_terms, filter_snapshot(snapshot, sign), sign)
        for snapshot, sign in ((old, -1), (new, 1))
    ]
    terms = run_steps_concurrently(new.catalog.spark, *steps)
    return materialize(
        sum_by_record(*terms).filter(
            " OR ".join(f"{name} != 0" for name in SUM_COLUMNS)
        )
    )


def find_affected_records(
    new_catalog: Catalog,
    diffs: Differences,
    deltas: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Return each ``record_id`` whose sums, type, title, or title's details or orders changed."""
    title_ids = _ids(diffs["bib_record"], deltas.filter("ordered_copies != 0"))
    links = KeyFilter(title_ids).select(
        new_catalog.links(BIB_VOLUME), "parent_record_id", ["child_record_id"]
    )
    link_changes = diffs["record_link"].filter(F.col("link_type") == BIB_VOLUME)
    by_type = diffs["record_metadata"].groupBy("id", "record_type_code")
    type_changes = by_type.agg(F.sum(COUNT_DELTA_COL).alias(COUNT_DELTA_COL)).filter(
        F.col(COUNT_DELTA_COL) != 0
    )
    return materialize(
        _ids(
            deltas,
            title_ids,
            links.select("child_record_id"),
            link_changes,
            type_changes,
        ).distinct()
    )


def _select_triage_inputs(
    catalog: Catalog, report_date: date, policy: Policy
) -> dict[str, DataFrame]:
    """Project each table to the columns triage reads, with the hold or record id first."""
    aged = is_aged_hold(report_date, policy).alias("aged")
    due = is_due(report_date, policy).alias("due")
    stale_record, stale_loan = (
        is_stale(F.col(timestamp_col), report_date, policy).alias("stale")
        for timestamp_col in ("record_last_updated_gmt", "due_gmt")
    )
    is_open = is_open_order().alias("is_open")
    copies = ordered_copies().alias("copies")
    flag_cols = ("is_ir", "is_ill", "is_frozen")
    time_cols = ("placed_gmt", "delay_days")
    columns_by_table = {
        "holds": [
            "id",
            "record_id",
            "patron_record_id",
            *flag_cols,
            *time_cols,
            aged,
            due,
        ],
        "record_metadata": ["id", "record_type_code", stale_record],
        "patron_record": ["record_id", "ptype_code"],
        "bib_record": [
            "record_id",
            "bcode2",
            F.isnull("cataloging_date_gmt").alias("pending"),
        ],
        "item_record": ["record_id", "item_status_code", "is_suppressed"],
        "record_link": ["child_record_id", "parent_record_id", "link_type"],
        "checkout": ["item_record_id", stale_loan],
        "order_record": ["record_id", is_open, copies],
    }
    return {
        table: catalog[table].select(*columns)
        for table, columns in columns_by_table.items()
    }


def _expand_diff_rows(diff: DataFrame, sign: int) -> DataFrame:
    """Explode a diff into its added (``sign`` 1) or removed (-1) rows, one per occurrence."""
    repeat_count = (sign * F.col(COUNT_DELTA_COL)).cast("int")
    changed_rows = diff.filter(repeat_count > 0)
    return changed_rows.withColumn(
        COUNT_DELTA_COL, F.explode(F.array_repeat(COUNT_DELTA_COL, repeat_count))
    ).drop(COUNT_DELTA_COL)


def _ids(*tables: DataFrame) -> DataFrame:
    id_dfs = (df.select(df.columns[0]) for df in tables)
    return reduce(DataFrame.union, id_dfs).toDF("record_id")
