"""Standalone jobs for the three hold reports and the branch location list.

Reports sort strings by code point unless a ``collation`` such as ``DISPLAY_COLLATION`` is given.
Sheets are written in ``file_format``, either ``csv`` or ``parquet``.
"""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import rank_rows, rank_slices, slice_in_order
from shelfwait.operators import report_rows
from shelfwait.operators.triage import TRIAGE_TABLES, triage
from shelfwait.plans import workbooks
from shelfwait.policy import (
    DEFAULT_REPORT_DATE,
    NINETY_DAY,
    NO_COPIES,
    RUNNING_POLICY,
    SYSTEM_WIDE,
    Policy,
)
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_catalog,
    open_validated_catalog,
)
from shelfwait.storage.scratch import materialize
from shelfwait.storage.sheets import Workbook

# The source tables that each report reads.
REPORT_TABLES = {
    SYSTEM_WIDE: (*TRIAGE_TABLES, "varfield", "material_property"),
    NINETY_DAY: (*TRIAGE_TABLES, "varfield"),
    NO_COPIES: (*TRIAGE_TABLES, "varfield", "phrase_entry", "material_property"),
}
ALL_REPORT_TABLES = tuple(dict.fromkeys(chain(*REPORT_TABLES.values())))


def system_wide_report(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    collation: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report of titles and volumes with too many active holds per copy.

    Returns the report rows with ``sort_rank``, their rank in the published order; ties share a rank.
    """
    report_df = report_rows.build_system_wide_rows(
        *_load_report_targets(spark, source, SYSTEM_WIDE, report_date, policy)
    )
    sort_keys = report_rows.system_wide_order(collation)
    sliced_df = slice_in_order(report_df, *sort_keys, *workbooks.SYSTEM_WIDE_LABELS)
    workbook = workbooks.build_system_wide_workbook(sliced_df, report_date, collation)
    _publish_workbook(workbook, file_format, output_dir, report_date)
    return rank_slices(sliced_df, sort_keys, "sort_rank")


def ninety_day_report(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    collation: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report of titles and volumes that have copies but a hold unfilled for 90 days.

    Aged holds are counted separately for outreach and other pickup locations. Returns the report
    rows with ``sort_rank``, their rank in the published order.
    """
    report_df = report_rows.build_ninety_day_rows(
        *_load_report_targets(spark, source, NINETY_DAY, report_date, policy)
    )
    sort_keys = report_rows.ninety_day_order(collation)
    sliced_df = slice_in_order(report_df, *sort_keys, *workbooks.NINETY_DAY_LABELS)
    _publish_workbook(
        workbooks.build_ninety_day_workbook(sliced_df, collation),
        file_format,
        output_dir,
        report_date,
    )
    return rank_slices(sliced_df, sort_keys, "sort_rank").drop("title_norm")


def no_copies_report(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    collation: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report of held titles and volumes with no usable copies and none on order.

    ``sort_to_sheet`` is the responsible department. Returns the report rows with ``sort_rank``,
    their rank in the published order.
    """
    targets, detail_catalog = _load_report_targets(
        spark, source, NO_COPIES, report_date, policy
    )
    report_df = report_rows.build_no_copies_rows(targets, detail_catalog, policy)
    sort_keys = report_rows.no_copies_order(collation)
    sliced_df = slice_in_order(report_df, *sort_keys, *workbooks.NO_COPIES_LABELS)
    workbook = workbooks.build_no_copies_workbook(sliced_df, policy, collation)
    _publish_workbook(workbook, file_format, output_dir, report_date)
    return rank_slices(sliced_df, sort_keys, "sort_rank")


def no_copies_department_sheets(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    collation: str | None = None,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the no-copies report as one sheet of all rows and one per department.

    Returns the sheet contents, read back from the published files.
    """
    targets, detail_catalog = _load_report_targets(
        spark, source, NO_COPIES, report_date, policy
    )
    report_df = report_rows.build_no_copies_rows(targets, detail_catalog, policy)
    workbook = workbooks.build_no_copies_workbook(report_df, policy, collation)
    return workbook.read(
        _publish_workbook(workbook, file_format, output_dir, report_date), file_format
    )


def locations_by_branch(spark: SparkSession, source: Source) -> DataFrame:
    """List the location codes of all existing branches, ranked by branch number."""
    locations = (
        open_catalog(spark, source)["branch_location"]
        .filter(F.isnotnull("branch_code_num") & F.isnotnull("branch_name"))
        .select(
            F.col("code").alias("location_code"),
            "branch_code_num",
            F.col("is_public").cast("int"),
        )
    )
    return rank_rows(locations, ["branch_code_num"], "sort_rank")


def _load_report_targets(
    spark: SparkSession, source: Source, report: str, report_date: date, policy: Policy
) -> tuple[DataFrame, Catalog]:
    """Return a report's materialized targets and a catalog of detail tables filtered to them."""
    catalog = open_validated_catalog(spark, source, *REPORT_TABLES[report])
    triaged_df = triage(catalog, report_date, policy).filter(F.col("report") == report)
    targets = materialize(triaged_df, "targets")
    return targets, report_rows.filter_detail_tables(targets, catalog)


def _publish_workbook(
    workbook: Workbook, file_format: str, output_dir: str | None, report_date: date
) -> str:
    publication = workbooks.get_report_publication(
        workbook.rows.sparkSession, output_dir, report_date
    )
    with publication.publish() as draft:
        path = draft.path_for(workbook.name)
        workbook.write(path, file_format)
    return path
