"""Extract the subset of a snapshot needed to reproduce the reports."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.operators.triage import triage
from shelfwait.plans.ingest import dated_snapshots
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.session import run_concurrently
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_validated_catalog,
    get_table_filename,
)
from shelfwait.sources.schemas import SCHEMAS
from shelfwait.storage.publication import Draft
from shelfwait.storage.scratch import materialize, create_scratch_dir

# The record id column used to filter each table. The two code lookup tables are copied in full.
OWNER_KEY_COLUMNS = {
    "holds": "record_id",
    "record_metadata": "id",
    "patron_record": "record_id",
    "bib_record": "record_id",
    "item_record": "record_id",
    "record_link": "parent_record_id",
    "checkout": "item_record_id",
    "order_record": "record_id",
    "varfield": "record_id",
    "phrase_entry": "record_id",
}
# Tables that can have any number of rows per owner key.
MULTI_ROW_TABLES = ("holds", "record_link", "checkout", "varfield", "phrase_entry")


def listed_title_extract(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a reduced snapshot with only the data needed to reproduce the reports exactly.

    Includes the reported targets and their titles, with their fields, links, copies, loans and
    orders, plus the targets' holds and patrons. Keep it as an audit record of a day's reports, or
    use it as the source for other jobs; ``stored_snapshot`` locates it. Each table is filtered at
    scan time by previously selected ids. Returns the ``row_count`` per table and owner key.
    """
    catalog = open_validated_catalog(spark, source, *SCHEMAS)
    reported = triage(catalog, report_date, policy).filter(F.isnotnull("report"))
    reported = materialize(reported.select("record_id", "bib_record_id"), "targets")
    target_ids = reported.select("record_id")
    target_and_bib_ids = target_ids.union(reported.select("bib_record_id"))

    store = dated_snapshots(
        spark, output_dir or create_scratch_dir(spark, "extracts"), report_date
    )
    with store.publish() as draft:
        title_filter = KeyFilter(target_and_bib_ids)
        extracts = _write_extracts(
            catalog,
            draft,
            holds=KeyFilter(target_ids),
            record_link=title_filter,
            bib_record=title_filter,
            varfield=title_filter,
            phrase_entry=title_filter,
            material_property=None,
            branch_location=None,
        )
        child_ids = extracts["record_link"].select("child_record_id")
        patron_ids = materialize(
            extracts["holds"].select("patron_record_id").distinct(), "patrons"
        )
        child_filter = KeyFilter(child_ids)
        extracts |= _write_extracts(
            catalog,
            draft,
            item_record=child_filter,
            checkout=child_filter,
            order_record=child_filter,
            patron_record=KeyFilter(patron_ids),
            record_metadata=KeyFilter(
                target_and_bib_ids.union(child_ids).union(patron_ids)
            ),
        )
    key_dfs = (
        extracts[table].select(F.lit(table), key)
        for table, key in OWNER_KEY_COLUMNS.items()
    )
    owner_keys = reduce(DataFrame.union, key_dfs).toDF("table_name", "record_id")
    return owner_keys.groupBy(*owner_keys.columns).agg(F.count("*").alias("row_count"))


def _write_extracts(
    catalog: Catalog, draft: Draft, **filters: KeyFilter | None
) -> dict[str, DataFrame]:
    def write_extract(table: str) -> DataFrame:
        df = catalog[table]
        if key_filter := filters[table]:
            df = key_filter.select(
                df,
                OWNER_KEY_COLUMNS[table],
                df.columns if table in MULTI_ROW_TABLES else (),
            )
        return draft.write_table(get_table_filename(table), df)

    return dict(
        zip(
            filters,
            run_concurrently(catalog.spark, write_extract, filters),
            strict=True,
        )
    )
