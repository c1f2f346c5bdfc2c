"""Incremental refresh of the stored counts and report assignments from snapshot diffs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.operators import deltas
from shelfwait.operators.deltas import SUM_COLUMNS, DatedCatalog
from shelfwait.operators.demand import resolve_title
from shelfwait.operators.joins import join_bib
from shelfwait.operators.triage import (
    COUNT_COLUMNS,
    TRIAGE_TABLES,
    assign_reports,
    get_reportable_bibs,
)
from shelfwait.policy import BIB, BIB_VOLUME, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Catalog, Source, open_validated_catalog
from shelfwait.storage.folder import Folder
from shelfwait.storage.scratch import create_scratch_dir, workspace
from shelfwait.storage.tables import BatchedTable, upsert_by_key

IDENTITY_COLUMNS = ("record_id", "bib_record_id", "record_type_code", "bcode2")
VALUE_COLUMNS = (*COUNT_COLUMNS, "aged_holds", "report")

RECORDS_SCHEMA = (
    "record_id bigint, bib_record_id bigint, record_type_code string, bcode2 string, "
    + "".join(
        f"{name} bigint, " for name in dict.fromkeys((*SUM_COLUMNS, *COUNT_COLUMNS))
    )
    + "report string, is_target boolean, snapshot string, change string, old_report string"
)


@dataclass(frozen=True)
class Snapshot:
    """The source tables as of a report date. ``label`` distinguishes snapshots of the same date."""

    source: Source
    report_date: date
    label: str = ""

    @property
    def name(self) -> str:
        return f"{self.report_date} {self.label}".rstrip()


def refresh_targets(
    spark: SparkSession,
    old: Snapshot,
    new: Snapshot,
    *,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the target table from ``old`` to ``new``, initializing it from ``old`` if needed.

    Handles any source change, including filled holds, returned copies, received orders and moved
    volumes, as well as age cutoffs that shift with the report date. Returns
    :meth:`TargetTable.changes`. Reruns are idempotent and return the same result.
    """
    table = TargetTable(
        spark, f"{output_dir or create_scratch_dir(spark, 'refresh')}/targets", policy
    )
    if table.snapshot_name() is None:
        table.build(old)
    table.refresh(old, new)
    return table.changes()


class TargetTable:
    """Counts and report assignment per target, matching a full triage of the latest snapshot.

    Sums for non-target records are also stored, but hidden from readers, so nothing needs to be
    recomputed when a title is catalogued or gets its first hold. Each refresh is one atomic commit
    containing only the affected records; readers see the previous version until it completes.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy = RUNNING_POLICY
    ) -> None:
        Folder(spark, path).pin_settings(policy=policy)
        self._spark = spark
        self._policy = policy
        self._records = BatchedTable(
            spark, path, RECORDS_SCHEMA, upsert_by_key("record_id")
        )

    def snapshot_name(self) -> str | None:
        """Return the name of the latest committed snapshot, if any."""
        return next(reversed(self._records.batches()), None)

    def read(self) -> DataFrame:
        """Return each target's title, type, material, counts, ``aged_holds`` and ``report``."""
        return (
            self._records.read()
            .filter("is_target")
            .select(*IDENTITY_COLUMNS, *VALUE_COLUMNS)
        )

    def changes(self) -> DataFrame:
        """Return values and ``old_report`` for targets present before or after the latest refresh.

        ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``. A removed target has
        null values.
        """
        in_latest_batch = F.col("snapshot") == self.snapshot_name()
        is_target = F.col("is_target")
        records = self._records.read().select(
            "record_id",
            F.when(in_latest_batch, F.col("change"))
            .when(is_target, "unchanged")
            .alias("change"),
            *[F.when(is_target, F.col(name)).alias(name) for name in VALUE_COLUMNS],
            F.when(in_latest_batch, F.col("old_report"))
            .otherwise(F.col("report"))
            .alias("old_report"),
        )
        return records.filter(F.isnotnull("change"))

    def build(self, snapshot: Snapshot) -> None:
        """Initialize the empty table with a full load of ``snapshot``."""
        self._expect(None)
        dated_catalog = self._open(snapshot)
        with workspace(self._spark, "refresh") as materialize:
            sums = materialize(
                deltas.sum_by_record(
                    deltas.build_sum_terms(dated_catalog, self._policy)
                )
            )
            records = _with_title(sums, dated_catalog.catalog)
            self._add(
                records, sums, self._records.read(), dated_catalog.catalog, snapshot
            )

    def refresh(self, old: Snapshot, new: Snapshot) -> None:
        """Apply the diff between two snapshots. No-op if the table is already at ``new``.

        Both snapshots are scanned, but only the changes are shuffled, joined and written.

        Raises:
            ValueError: if the table is at neither snapshot, or ``new.name`` has already been used.
        """
        if old.name != new.name == self.snapshot_name():
            return
        self._expect(old.name)
        if new.name in self._records:
            raise ValueError(
                f"there has been a snapshot {new.name}; give this one another label"
            )
        before, after = self._open(old), self._open(new)
        with workspace(self._spark, "refresh") as materialize:
            diffs = deltas.diff_snapshots(before, after, self._policy, materialize)
            sum_deltas = deltas.compute_sum_deltas(
                before, after, diffs, self._policy, materialize
            )
            # The remaining steps only need title-to-volume links.
            catalog = after.catalog.replace(
                record_link=materialize(after.catalog.links(BIB_VOLUME))
            )
            affected_ids = deltas.find_affected_records(
                catalog, diffs, sum_deltas, materialize
            )

            key_columns = {"record_metadata": "id", "record_link": "child_record_id"}
            records = materialize(
                _with_title(
                    affected_ids, catalog.sifted(KeyFilter(affected_ids), key_columns)
                )
            )
            # Volumes inherit their title's orders, so read the title even if it is unaffected.
            bib_ids = records.select("bib_record_id")
            previous_df = materialize(
                self._records.read(keys=records.select("record_id").union(bib_ids))
            )
            sums = deltas.sum_by_record(previous_df, sum_deltas)
            bib_catalog = catalog.sifted(
                KeyFilter(bib_ids), {"bib_record": "record_id"}
            )
            self._add(
                records.join(sums, "record_id"), sums, previous_df, bib_catalog, new
            )

    def _add(
        self,
        records: DataFrame,
        sums: DataFrame,
        previous_df: DataFrame,
        catalog: Catalog,
        snapshot: Snapshot,
    ) -> None:
        batch_df = _classify_changes(
            _triage_records(records, sums, catalog, self._policy), previous_df
        )
        self._records.add(
            batch_df.withColumn("snapshot", F.lit(snapshot.name)), snapshot.name
        )

    def _open(self, snapshot: Snapshot) -> DatedCatalog:
        catalog = open_validated_catalog(self._spark, snapshot.source, *TRIAGE_TABLES)
        return DatedCatalog(catalog, snapshot.report_date)

    def _expect(self, name: str | None) -> None:
        if self.snapshot_name() != name:
            raise ValueError(
                f"the table stands at snapshot {self.snapshot_name()}, not {name}"
            )


def _with_title(records: DataFrame, catalog: Catalog) -> DataFrame:
    return records.join(resolve_title(catalog).drop("record_num"), "record_id", "left")


def _triage_records(
    records: DataFrame, sums: DataFrame, catalog: Catalog, policy: Policy
) -> DataFrame:
    """Add supply counts, ``is_target`` and ``report`` to records joined to their title and sums."""
    orders = sums.selectExpr(
        "record_id AS bib_record_id", "ordered_copies AS title_orders"
    )
    bibs = get_reportable_bibs(catalog, policy).join(orders, "bib_record_id", "left")
    bib_copies = F.when(F.col("record_type_code") == BIB, F.col("bib_copies"))
    metrics_df = join_bib(records, bibs, catalog, "left").withColumns(
        {
            "count_active_copies": bib_copies.otherwise(F.col("volume_copies")),
            "count_copies_on_order": F.zeroifnull("title_orders"),
            "is_target": F.isnotnull("bcode2") & (F.col("waiting_holds") > 0),
        }
    )
    report = F.when(F.col("is_target"), F.col("report"))
    return assign_reports(metrics_df, policy).withColumn("report", report)


def _classify_changes(records: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add ``change`` and ``old_report``; both are null if a record is a target in neither version."""
    old_values = previous_df.filter("is_target").select(
        "record_id", F.struct(*VALUE_COLUMNS).alias("was")
    )
    change_type = (
        F.when(F.isnull("was"), F.when(F.col("is_target"), "added"))
        .when(~F.col("is_target"), "removed")
        .when(F.col("was") == F.struct(*VALUE_COLUMNS), "unchanged")
        .otherwise("changed")
    )
    joined_df = records.join(old_values, "record_id", "left")
    return joined_df.withColumns(
        {"change": change_type, "old_report": F.col("was.report")}
    )
