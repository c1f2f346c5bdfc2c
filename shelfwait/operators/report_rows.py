"""Build the rows and sort orders of the three hold reports from triaged targets.

``extra_cols`` names target columns to pass through, such as the date when targets span several.
Reports built together can share title details through ``described``, a materialized result of
:func:`get_title_details`. If it is omitted, each report looks up the details it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.functions.numbers import display_ratio, holds_ratio
from shelfwait.functions.sorting import collated, nulls_last
from shelfwait.operators import titles
from shelfwait.operators.joins import join_bib, join_material
from shelfwait.operators.triage import COUNT_COLUMNS, total_copies
from shelfwait.policy import NINETY_DAY, NO_COPIES, SYSTEM_WIDE, Policy
from shelfwait.sources.catalog import Catalog

# Maps each table of target details to the column that holds the title or volume id.
DETAIL_TABLES = {
    "bib_record": "record_id",
    "record_metadata": "id",
    "record_link": "parent_record_id",
    "varfield": "record_id",
    "phrase_entry": "record_id",
}


def filter_detail_tables(targets: DataFrame, catalog: Catalog) -> Catalog:
    """Filter the catalog's detail tables to the materialized ``targets``.

    Other records are dropped at scan time, using the target ids if they can be broadcast and a
    Bloom filter otherwise. The few false positives match no target in later joins.
    """
    target_filter = KeyFilter(
        targets.select("record_id").union(targets.select("bib_record_id"))
    )
    return catalog.sifted(target_filter, DETAIL_TABLES)


def get_title_details(catalog: Catalog) -> DataFrame:
    """Return printable titles with all details the reports need: call number, first copy, ISBN."""
    details = titles.attach_call_number_and_first_item(
        titles.get_printable_titles(catalog), catalog
    )
    return titles.attach_isbn(details, catalog)


def build_system_wide_rows(
    targets: DataFrame,
    catalog: Catalog,
    *extra_cols: str,
    described: DataFrame | None = None,
) -> DataFrame:
    """Return targets with too many holds per copy, one row per distinct volume statement.

    Rows with a null material name are dropped. Identical rows are deduplicated across targets too.
    """
    report_rows = _with_title_and_volumes(targets, SYSTEM_WIDE, catalog, described)
    ratio = holds_ratio(F.col("count_active_holds"), total_copies())
    return (
        join_material(report_rows, catalog)
        .filter(F.isnotnull("material_name"))
        .select(
            "bib_num",
            "vol",
            F.col("publish_year").alias("pub_year"),
            "cat_date",
            F.col("material_name").alias("media_type"),
            F.col("best_title").alias("title"),
            F.col("best_title_norm").alias("title_norm"),
            F.col("bib_call_number").alias("call_number"),
            *COUNT_COLUMNS,
            *extra_cols,
        )
        .distinct()
        .withColumn("ratio_holds_to_copies", ratio)
        .withColumn("ratio", display_ratio(ratio))
    )


def system_wide_order(collation: str | None = None) -> list[Column]:
    """Return the sort keys for shelf order within each material name."""
    return nulls_last(
        "media_type", "call_number", "title_norm", "vol", collation=collation
    )


def build_ninety_day_rows(
    targets: DataFrame,
    catalog: Catalog,
    *extra_cols: str,
    described: DataFrame | None = None,
) -> DataFrame:
    """Return targets with copies and an aged hold, one row per volume statement.

    Duplicate volume statements are kept.
    """
    return _with_title_and_volumes(targets, NINETY_DAY, catalog, described).select(
        "bib_num",
        "vol",
        F.col("publish_year").alias("pub_year"),
        "cat_date",
        F.col("bcode2").alias("media_type"),
        F.col("best_title").alias("title"),
        F.col("best_title_norm").alias("title_norm"),
        F.col("bib_call_number").alias("call_number"),
        "over_90_not_os",
        "over_90_os",
        *COUNT_COLUMNS,
        *extra_cols,
    )


def ninety_day_order(collation: str | None = None) -> list[Column]:
    """Return the sort keys for title order within each material code."""
    return nulls_last("media_type", "title_norm", collation=collation)


def build_no_copies_rows(
    targets: DataFrame,
    catalog: Catalog,
    policy: Policy,
    *extra_cols: str,
    described: DataFrame | None = None,
) -> DataFrame:
    """Return one row per no-copies target, with its purchasing details and department."""
    return _with_purchasing_details(targets, catalog, policy, described).select(
        "record_id",
        "sort_to_sheet",
        F.col("bcode2").alias("mat_type_code"),
        F.col("material_name").alias("mat_type"),
        "first_item_itype",
        "call_number",
        "isbn",
        F.col("bib_num").alias("bib_record_num"),
        "bib_record_id",
        "publish_year",
        F.col("cat_date").alias("cataloging_date"),
        "best_title",
        "best_title_norm",
        "volume_statement",
        "oldest_hold_date",
        "newest_hold_date",
        "bib_locations",
        "abbv_bib_locations",
        *COUNT_COLUMNS,
        *extra_cols,
    )


def no_copies_order(collation: str | None = None) -> list[Column]:
    """Return the sort keys for descending active hold count within each department."""
    return [collated("sort_to_sheet", collation), -F.col("count_active_holds")]


def build_report_stages(
    targets: DataFrame, catalog: Catalog, policy: Policy
) -> dict[str, DataFrame]:
    """Return enriched targets keyed by report name, with consistent names for shared columns."""

    def select_stage_columns(
        df: DataFrame, volume_col: str, call_number_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        return df.select(
            "record_id",
            "bib_record_id",
            "bib_num",
            F.col(volume_col).alias("vol"),
            F.col("publish_year").alias("pub_year"),
            "cat_date",
            "bcode2",
            "material_name",
            F.col("best_title").alias("title"),
            F.col("best_title_norm").alias("title_norm"),
            F.col("best_author").alias("author"),
            F.col("best_author_norm").alias("author_norm"),
            F.col(call_number_col).alias("call_number"),
            *COUNT_COLUMNS,
            *extra_cols,
        )

    def build_volume_stage(report: str, *extra_cols: Column | str) -> DataFrame:
        df = join_material(_with_title_and_volumes(targets, report, catalog), catalog)
        return select_stage_columns(df, "vol", "bib_call_number", *extra_cols)

    ratio = holds_ratio(F.col("count_active_holds"), total_copies())
    ratio_cols = ratio.alias("ratio_holds_to_copies"), display_ratio(ratio).alias(
        "ratio"
    )
    purchasing_cols = (
        "sort_to_sheet",
        "first_item_itype",
        "isbn",
        "bib_locations",
        "abbv_bib_locations",
    )
    hold_date_cols = ("oldest_hold_date", "newest_hold_date")
    no_copies_targets = _with_purchasing_details(targets, catalog, policy)
    return {
        SYSTEM_WIDE: build_volume_stage(SYSTEM_WIDE, *ratio_cols),
        NINETY_DAY: build_volume_stage(NINETY_DAY, "over_90_os", "over_90_not_os"),
        NO_COPIES: select_stage_columns(
            no_copies_targets,
            "volume_statement",
            "call_number",
            *purchasing_cols,
            *hold_date_cols,
        ),
    }


def _with_purchasing_details(
    targets: DataFrame,
    catalog: Catalog,
    policy: Policy,
    described: DataFrame | None = None,
) -> DataFrame:
    """Return printable no-copies targets with shelving, ISBN, department and material name."""
    if described is None:
        described = get_title_details(catalog)
    no_copies_targets = targets.filter(F.col("report") == NO_COPIES).join(
        titles.get_first_volume_statements(catalog),
        ["record_id", "record_type_code"],
        "left",
    )
    report_rows = join_bib(no_copies_targets, described.drop("bcode2"), catalog)
    with_department = titles.attach_department(
        titles.attach_shelving_details(report_rows), policy
    )
    return join_material(with_department, catalog)


def _with_title_and_volumes(
    targets: DataFrame,
    report: str,
    catalog: Catalog,
    described: DataFrame | None = None,
) -> DataFrame:
    """Return printable targets on ``report`` with title details, one row per volume statement."""
    if described is None:
        described = titles.get_printable_titles(catalog).join(
            titles.get_bib_call_numbers(catalog), "bib_record_id", "left"
        )
    report_rows = join_bib(
        targets.filter(F.col("report") == report), described.drop("bcode2"), catalog
    )
    return titles.attach_volume_statements(report_rows, catalog)
