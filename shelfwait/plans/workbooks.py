"""Workbook layouts and output locations for the three hold reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.operators.report_rows import (
    ninety_day_order,
    no_copies_order,
    system_wide_order,
)
from shelfwait.policy import OTHER_DEPARTMENT, Policy
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import create_scratch_dir
from shelfwait.storage.sheets import SHEET_COLUMN, Workbook

SYSTEM_WIDE_OUTPUT = "system_wide_holds"
NINETY_DAY_OUTPUT = "90_day_holds"
NO_COPIES_OUTPUT = "holds_no_copies"

ALL_ROWS_SHEET = "all"

# Each report's published columns, mapped to their staff-facing headers.
SYSTEM_WIDE_LABELS = {
    "bib_num": "bib number",
    "pub_year": "year published",
    "cat_date": "date cataloged",
    "media_type": "media type(s)",
    "title": "title",
    "call_number": "call number",
    "vol": "volume",
    "count_active_holds": "active holds",
    "count_active_copies": "active copies",
    "count_copies_on_order": "copies on order",
    "ratio": "ratio",
}
NINETY_DAY_LABELS = {
    "bib_num": "bib_num",
    "vol": "vol",
    "pub_year": "pub_year",
    "cat_date": "cat_date",
    "media_type": "media_type",
    "title": "title",
    "call_number": "call_number",
    "over_90_not_os": "over_90_not_os",
    "over_90_os": "over_90_os",
    "count_active_holds": "active_holds",
    "count_active_copies": "active_copies",
    "count_copies_on_order": "copies_on_order",
}
NO_COPIES_LABELS = {
    "bib_record_num": "bib record number",
    "publish_year": "year published",
    "cataloging_date": "date cataloged",
    "mat_type": "material type",
    "best_title": "title",
    "call_number": "call number",
    "volume_statement": "vol",
    "count_active_holds": "count active holds",
    "oldest_hold_date": "oldest hold date",
    "newest_hold_date": "newest hold date",
    "bib_locations": "bib locations",
    "isbn": "isbn",
}


def get_report_publication(
    spark: SparkSession, output_dir: str | None, report_date: date
) -> Publication:
    """Return the publication for a ``report_date`` partition. Each is published independently."""
    root = output_dir or create_scratch_dir(spark, "reports")
    return Publication(spark, f"{root}/report_date={report_date}")


def build_system_wide_workbook(
    report_df: DataFrame, report_date: date, collation: str | None = None
) -> Workbook:
    """Build the system-wide workbook with a single sheet named after the report date."""
    sheet_name = report_date.isoformat()
    sheet_df = report_df.withColumn(SHEET_COLUMN, F.lit(sheet_name))
    sort_keys = system_wide_order(collation)
    return Workbook(
        SYSTEM_WIDE_OUTPUT, [sheet_name], sheet_df, sort_keys, SYSTEM_WIDE_LABELS
    )


def build_ninety_day_workbook(
    report_df: DataFrame, collation: str | None = None
) -> Workbook:
    """Build the 90-day workbook with a single sheet named after the output."""
    sheet_name = NINETY_DAY_OUTPUT
    sheet_df = report_df.withColumn(SHEET_COLUMN, F.lit(sheet_name))
    sort_keys = ninety_day_order(collation)
    return Workbook(
        NINETY_DAY_OUTPUT, [sheet_name], sheet_df, sort_keys, NINETY_DAY_LABELS
    )


def build_no_copies_workbook(
    report_df: DataFrame, policy: Policy, collation: str | None = None
) -> Workbook:
    """Build the no-copies workbook with one sheet of all rows and one per department."""
    sheet_by_department = {
        department: department if department == OTHER_DEPARTMENT else department.upper()
        for department in policy.departments
    }
    sheet_lookup = F.map_from_arrays(
        F.lit(list(sheet_by_department)), F.lit(list(sheet_by_department.values()))
    )
    row_sheets = F.array(F.lit(ALL_ROWS_SHEET), sheet_lookup[F.col("sort_to_sheet")])
    sheet_df = report_df.withColumn(SHEET_COLUMN, F.explode(row_sheets))
    sheet_names = [ALL_ROWS_SHEET, *sheet_by_department.values()]
    return Workbook(
        NO_COPIES_OUTPUT,
        sheet_names,
        sheet_df,
        no_copies_order(collation),
        NO_COPIES_LABELS,
    )
