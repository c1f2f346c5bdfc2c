"""Audit ledger showing how each hold, copy and order contributes to a target's counts."""

from __future__ import annotations

from datetime import date
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.skew import get_shuffle_partitions
from shelfwait.functions import rules
from shelfwait.operators import supply
from shelfwait.operators.joins import (
    join_bib,
    join_child,
    join_parent,
    join_patron,
    join_record,
)
from shelfwait.operators.titles import get_bib_numbers
from shelfwait.operators.triage import (
    TRIAGE_TABLES,
    get_held_targets,
    join_target_links,
)
from shelfwait.policy import (
    BIB_ITEM,
    BIB_ORDER,
    DEFAULT_REPORT_DATE,
    IN_TRANSIT,
    ON_ORDER,
    RUNNING_POLICY,
    VOLUME_ITEM,
    Policy,
)
from shelfwait.sources.catalog import Catalog, Source, open_validated_catalog
from shelfwait.storage.folder import Folder
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import materialize, create_scratch_dir

BUCKET_COLUMN = "key_bucket"
# Lower bound on the bucket count, which otherwise matches the session's shuffle partition count.
MIN_BUCKETS = 16

LEDGER_OUTPUT = "ledger"
LEDGER_SCHEMA = "record_id bigint, bib_num string, kind string, entry_id bigint, counted bigint, reason string"


def title_count_ledger(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the ledger of each target's holds, copies and orders for the report date.

    ``counted`` is the entry's contribution to the target's count for that ``kind``. When it is 0,
    ``reason`` names the first check the entry failed. The ledger is hash-partitioned by title, so
    :func:`look_up_title` reads only one bucket. A rerun overwrites the same date.
    """
    catalog = open_validated_catalog(spark, source, *TRIAGE_TABLES)
    with_bib_num = join_bib(
        get_held_targets(catalog, policy), get_bib_numbers(catalog), catalog, "left"
    )
    targets = materialize(with_bib_num, "targets")
    entries = [
        _holds(targets, catalog, report_date, policy),
        _build_copy_entries(targets, catalog, report_date, policy),
        _build_order_entries(targets, catalog),
    ]
    num_buckets = max(MIN_BUCKETS, get_shuffle_partitions(spark))
    publication = _get_ledger_publication(
        spark, output_dir or create_scratch_dir(spark, "ledger"), report_date
    )
    with publication.publish() as draft:
        path = draft.path_for(LEDGER_OUTPUT)
        draft.notes = {"buckets": num_buckets}
        (
            reduce(DataFrame.union, entries)
            .withColumn(BUCKET_COLUMN, F.zeroifnull(F.crc32("bib_num")) % num_buckets)
            .hint("rebalance", BUCKET_COLUMN)
            .sortWithinPartitions(BUCKET_COLUMN, "bib_num")
            .write.partitionBy(BUCKET_COLUMN)
            .parquet(path)
        )
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).drop(BUCKET_COLUMN)


def look_up_title(
    spark: SparkSession,
    output_dir: str,
    bib_num: str,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Return ledger entries for a title (e.g. ``b1234567a``) and its volumes; empty if unknown."""
    publication = _get_ledger_publication(spark, output_dir, report_date)
    ledger_dir = Folder(spark, publication.path_of(LEDGER_OUTPUT))
    partition = (
        f"{BUCKET_COLUMN}={crc32(bib_num.encode()) % publication.notes()['buckets']}"
    )
    paths = [ledger_dir / partition] if partition in ledger_dir else []
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(*paths)
        .filter(F.col("bib_num") == bib_num)
    )


def _get_ledger_publication(
    spark: SparkSession, output_dir: str, report_date: date
) -> Publication:
    return Publication(spark, f"{output_dir}/ledger/report_date={report_date}")


def _to_ledger_entries(
    df: DataFrame, kind: str, id_col: str, contribution: Column, reason: Column
) -> DataFrame:
    contribution = F.zeroifnull(contribution.cast("long"))
    return df.select(
        "record_id",
        "bib_num",
        F.lit(kind).alias("kind"),
        F.col(id_col).alias("entry_id"),
        contribution.alias("counted"),
        F.when(contribution == 0, reason).alias("reason"),
    )


def _holds(
    targets: DataFrame, catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    patrons = catalog["patron_record"].select(
        F.col("record_id").alias("patron_record_id"),
        "ptype_code",
        F.lit(True).alias("known"),
    )
    holds = join_patron(
        join_record(catalog["holds"], targets, catalog), patrons, catalog, "left"
    )
    patron_type = F.col("ptype_code")
    is_counted = rules.is_local_request() & rules.is_active_hold(
        patron_type, report_date, policy
    )
    reason = (
        F.when(~rules.is_unflagged().eqNullSafe(True), "flagged")
        .when(F.isnull("known"), "unknown_patron")
        .when(patron_type.isin(*policy.active_patron_types), "delayed")
        .otherwise("patron_type")
    )
    return _to_ledger_entries(holds, "hold", "id", is_counted, reason)


def _build_copy_entries(
    targets: DataFrame, catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    items = supply.get_counted_items(catalog, report_date, policy).select(
        "child_record_id", "item_status_code", "is_suppressed", "copies"
    )
    links = join_child(
        supply.deduplicate_links(catalog, BIB_ITEM, VOLUME_ITEM), items, catalog, "left"
    )
    status = F.col("item_status_code")
    is_included = ~F.col("is_suppressed") | F.lit(policy.count_suppressed_copies)
    reason = (
        F.when(F.isnull("copies"), "unknown_item")
        .when(F.col("copies") > 0, "suppressed")
        .when(status == IN_TRANSIT, "stuck_in_transit")
        .when(status.isin(*policy.usable_statuses), "long_overdue")
        .otherwise("unusable_status")
    )
    contribution = F.when(is_included, F.col("times") * F.col("copies"))
    target_links = join_target_links(targets, links, catalog)
    return _to_ledger_entries(
        target_links, "copy", "child_record_id", contribution, reason
    )


def _build_order_entries(targets: DataFrame, catalog: Catalog) -> DataFrame:
    orders = catalog["order_record"].select(
        F.col("record_id").alias("child_record_id"),
        F.col("order_status_code").eqNullSafe(ON_ORDER).alias("stands"),
        F.when(rules.is_open_order(), F.zeroifnull(supply.ordered_copies())).alias(
            "copies"
        ),
    )
    links = join_child(
        supply.deduplicate_links(catalog, BIB_ORDER), orders, catalog, "left"
    )
    reason = (
        F.when(F.isnull("stands"), "unknown_order")
        .when(~F.col("stands"), "not_open")
        .when(F.isnull("copies"), "received")
        .otherwise("nothing_ordered")
    )
    targets_by_bib = targets.withColumnRenamed("bib_record_id", "parent_record_id")
    target_links = join_parent(links, targets_by_bib, catalog)
    return _to_ledger_entries(
        target_links,
        "order",
        "child_record_id",
        F.col("times") * F.col("copies"),
        reason,
    )
