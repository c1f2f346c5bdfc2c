"""Archive all three reports for every date in one typed table that staff query in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import rank_slices, slice_in_order
from shelfwait.functions.sorting import DISPLAY_COLLATION
from shelfwait.operators import report_rows
from shelfwait.operators.timeline import get_listed_targets_by_date
from shelfwait.operators.titles import VOLUME_FIELD
from shelfwait.plans.history import DEFAULT_HISTORY_DATES
from shelfwait.plans.reports import ALL_REPORT_TABLES
from shelfwait.policy import NINETY_DAY, NO_COPIES, RUNNING_POLICY, SYSTEM_WIDE, Policy
from shelfwait.session import run_concurrently
from shelfwait.sources.catalog import Catalog, Source, open_validated_catalog
from shelfwait.storage.archive import DatePartitionedArchive
from shelfwait.storage.scratch import materialize, create_scratch_dir

PARTITION_COLUMN = "report_date"
ARCHIVE_TABLE = "report_archive"
ARCHIVE_SCHEMA = (
    "report_date date, report string, sort_to_sheet string, bib_num string, vol string, "
    "pub_year int, cat_date date, media_type string, title string, call_number string, "
    "count_active_holds bigint, count_active_copies bigint, count_copies_on_order bigint, "
    "ratio double, over_90_not_os bigint, over_90_os bigint, oldest_hold_date date, "
    "newest_hold_date date, bib_locations string, isbn string, reading_rank bigint"
)

# Maps the no-copies report's column names to those used by the other two reports.
COLUMN_RENAMES = {
    "bib_record_num": "bib_num",
    "volume_statement": "vol",
    "publish_year": "pub_year",
    "cataloging_date": "cat_date",
    "mat_type": "media_type",
    "best_title": "title",
}

# Title detail columns that no archived report uses.
UNARCHIVED_DETAILS = (
    "bcode2",
    "cataloging_date_gmt",
    "bib_property",
    "best_author",
    "best_author_norm",
)


def open_archive(
    spark: SparkSession, output_dir: str, table: str = ARCHIVE_TABLE
) -> DatePartitionedArchive:
    """Register the archive under ``output_dir`` as ``table`` in the session catalog."""
    partition_by = [PARTITION_COLUMN, "report", "sort_to_sheet"]
    return DatePartitionedArchive(
        spark, f"{output_dir}/archive", table, ARCHIVE_SCHEMA, partition_by
    )


def archive_reports(
    spark: SparkSession,
    source: Source,
    *,
    report_dates: Sequence[date] = DEFAULT_HISTORY_DATES,
    policy: Policy = RUNNING_POLICY,
    collation: str = DISPLAY_COLLATION,
    table: str = ARCHIVE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the three reports for each date in one typed table for SQL queries.

    Each date's reports use the holds placed before it and overwrite that date's partition, even if
    they are empty. Columns that a report lacks are null. ``reading_rank`` is a row's rank within
    its date and report, with strings sorted by ``collation``; ties share a rank.

    All dates are computed together and committed atomically. Queries that filter ``table`` by date,
    report or department (``sort_to_sheet``) use partition pruning. Without ``output_dir`` the
    archive is temporary and the table name gets a unique suffix. Returns the whole table.
    """
    catalog = open_validated_catalog(spark, source, *ALL_REPORT_TABLES)
    if output_dir is None:
        output_dir = create_scratch_dir(spark, "reports")
        table = f"{table}_{uuid4().hex}"
    archive = open_archive(spark, output_dir, table)

    dates = sorted(set(report_dates))
    targets = materialize(get_listed_targets_by_date(catalog, dates, policy), "targets")
    titles, statements = _materialize_details(
        report_rows.filter_detail_tables(targets, catalog)
    )
    detail_catalog = catalog.replace(varfield=statements)
    reports = {
        SYSTEM_WIDE: report_rows.build_system_wide_rows(
            targets, detail_catalog, PARTITION_COLUMN, described=titles
        ),
        NINETY_DAY: report_rows.build_ninety_day_rows(
            targets, detail_catalog, PARTITION_COLUMN, described=titles
        ),
        NO_COPIES: report_rows.build_no_copies_rows(
            targets, detail_catalog, policy, PARTITION_COLUMN, described=titles
        ),
    }
    sort_keys = {
        SYSTEM_WIDE: report_rows.system_wide_order(collation),
        NINETY_DAY: report_rows.ninety_day_order(collation),
        NO_COPIES: report_rows.no_copies_order(collation),
    }

    def rank_report(report: str) -> DataFrame:
        ranked = _rank_by_date(reports[report], sort_keys[report])
        return ranked.withColumnsRenamed(COLUMN_RENAMES).withColumn(
            "report", F.lit(report)
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    archive.replace(
        reduce(union_by_name, run_concurrently(spark, rank_report, reports)), dates
    )
    return spark.sql(f"SELECT * FROM {archive.name}")


def _materialize_details(catalog: Catalog) -> list[DataFrame]:
    """Materialize title details and volume statements once for reuse by all three reports."""
    titles = report_rows.get_title_details(catalog).drop(*UNARCHIVED_DETAILS)
    statements = catalog["varfield"].filter(F.col("varfield_type_code") == VOLUME_FIELD)
    materialize_table = partial(materialize, label="details")
    return run_concurrently(catalog.spark, materialize_table, [titles, statements])


def _rank_by_date(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Rank rows per date with one global sort, subtracting the row count of earlier dates."""
    sort_keys = [PARTITION_COLUMN, *sort_keys]
    sliced = slice_in_order(df, *sort_keys, F.xxhash64(*df.columns))
    offset = F.sum("count").over(Window.orderBy(PARTITION_COLUMN)) - F.col("count")
    date_offsets = (
        sliced.groupBy(PARTITION_COLUMN)
        .count()
        .select(PARTITION_COLUMN, offset.alias("earlier_rows"))
    )
    ranked = rank_slices(sliced, sort_keys, "overall_rank").join(
        F.broadcast(date_offsets), PARTITION_COLUMN
    )
    return ranked.withColumn(
        "reading_rank", F.col("overall_rank") - F.col("earlier_rows")
    )
