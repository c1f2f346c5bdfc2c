"""Nightly job: build all three hold reports from shared counts and publish them atomically."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.operators import report_rows
from shelfwait.operators.triage import triage
from shelfwait.plans import workbooks
from shelfwait.plans.reports import ALL_REPORT_TABLES
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.session import create_literal_df, run_concurrently
from shelfwait.sources.catalog import Source, open_validated_catalog
from shelfwait.storage.publication import Draft
from shelfwait.storage.sheets import SHEET_COLUMN, Workbook

log = logging.getLogger(__name__)

TARGETS_OUTPUT = "listed_targets"
MANIFEST_OUTPUT = "manifest"

# Maps each valid ``deliver`` value to its output name.
REPORT_OUTPUTS = {
    "system-wide": workbooks.SYSTEM_WIDE_OUTPUT,
    "ninety-day": workbooks.NINETY_DAY_OUTPUT,
    "holds-no-copies": workbooks.NO_COPIES_OUTPUT,
}


def nightly_holds_run(
    spark: SparkSession,
    source: Source,
    *,
    deliver: str | None = "holds-no-copies",
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    collation: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish all three hold reports for a date, and flag one for delivery.

    The counts, reports and manifest are committed atomically: a failed or interrupted run publishes
    nothing, and a rerun overwrites only that date. An unknown or missing ``deliver`` is logged and
    no report is flagged. The caller is responsible for sending the flagged files.
    ``collation`` and ``file_format`` behave as in the individual report jobs.

    Returns the manifest: row and active hold counts per sheet, computed from the written files.
    """
    if deliver not in REPORT_OUTPUTS:
        log.error(
            "nothing to deliver: %r is not one of %s",
            deliver,
            ", ".join(REPORT_OUTPUTS),
        )
    catalog = open_validated_catalog(spark, source, *ALL_REPORT_TABLES)
    listed_targets = triage(catalog, report_date, policy).filter(F.isnotnull("report"))
    with workbooks.get_report_publication(
        spark, output_dir, report_date
    ).publish() as draft:
        targets = draft.write_table(TARGETS_OUTPUT, listed_targets)
        detail_tables = report_rows.filter_detail_tables(targets, catalog)
        system_wide = report_rows.build_system_wide_rows(targets, detail_tables)
        ninety_day = report_rows.build_ninety_day_rows(targets, detail_tables)
        no_copies = report_rows.build_no_copies_rows(targets, detail_tables, policy)
        report_workbooks = [
            workbooks.build_system_wide_workbook(system_wide, report_date, collation),
            workbooks.build_ninety_day_workbook(ninety_day, collation),
            workbooks.build_no_copies_workbook(no_copies, policy, collation),
        ]
        summaries = run_concurrently(
            spark, partial(_write_and_summarize, draft, file_format), report_workbooks
        )
        manifest = reduce(DataFrame.unionByName, summaries).select(
            "output_name",
            SHEET_COLUMN,
            F.lit(report_date).alias("report_date"),
            "row_count",
            "active_holds",
            F.col("output_name")
            .eqNullSafe(REPORT_OUTPUTS.get(deliver))
            .alias("to_deliver"),
        )
        return draft.write_table(MANIFEST_OUTPUT, manifest)


def _write_and_summarize(draft: Draft, file_format: str, book: Workbook) -> DataFrame:
    path = draft.path_for(book.name)
    book.write(path, file_format)
    all_sheets = create_literal_df(book.rows.sparkSession, sheet=book.sheets)
    return (
        book.read(path, file_format)
        .unionByName(all_sheets, allowMissingColumns=True)
        .groupBy(SHEET_COLUMN)
        .agg(
            F.count("count_active_holds").alias("row_count"),
            F.zeroifnull(F.sum("count_active_holds")).alias("active_holds"),
        )
        .withColumn("output_name", F.lit(book.name))
    )
