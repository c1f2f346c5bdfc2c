"""Title-level jobs: shelving details, department routing, call numbers and ISBNs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.operators import titles
from shelfwait.operators.joins import join_child
from shelfwait.operators.supply import get_weighted_links
from shelfwait.policy import BIB_ITEM, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Source, open_catalog


def bib_shelf_details(spark: SparkSession, source: Source) -> DataFrame:
    """Reduce each title's repeating fields to one call number, item type, location list and ISBN.

    When there are multiple candidates, the first row is used even if its value is null.
    """
    catalog = open_catalog(spark, source)
    shelving_df = titles.attach_shelving_details(
        titles.attach_call_number_and_first_item(titles.bibs(catalog), catalog)
    )
    return titles.attach_isbn(shelving_df, catalog).select(
        "bib_record_id",
        "bib_call_number",
        "first_item_itype",
        "call_number",
        "bib_locations",
        "abbv_bib_locations",
        "isbn",
    )


def department_routing(
    spark: SparkSession, source: Source, *, policy: Policy = RUNNING_POLICY
) -> DataFrame:
    """Assign each title to a department and record whether it was routed by location or material."""
    routed_df = titles.route_titles_to_departments(open_catalog(spark, source), policy)
    return routed_df.select("bib_record_id", "sort_to_sheet", "routed_by")


def item_call_number_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct call numbers of each title's copies."""
    catalog = open_catalog(spark, source)
    items = catalog["item_record"].select(
        F.col("record_id").alias("child_record_id"), "item_property.call_number_norm"
    )
    items_with_call_number = items.filter(F.isnotnull("call_number_norm"))
    # Deduplicate before aggregating so each row only collects values that appear in the output.
    call_numbers = F.sort_array(F.collect_list("call_number_norm"))
    return (
        join_child(
            get_weighted_links(catalog, BIB_ITEM), items_with_call_number, catalog
        )
        .select(F.col("parent_record_id").alias("bib_record_id"), "call_number_norm")
        .distinct()
        .groupBy("bib_record_id")
        .agg(
            F.array_join(call_numbers, ",").alias("call_numbers"),
            F.count("*").alias("call_number_count"),
        )
    )


def longest_isbn(spark: SparkSession, source: Source) -> DataFrame:
    """Select each title's ISBN, preferring the longest on ties, and compare it to the reported one."""
    candidates = titles.get_isbn_candidates(open_catalog(spark, source))
    return candidates.withColumn("differs", ~F.equal_null("first_isbn", "longest_isbn"))


def isbn_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every ISBN entry and normalize valid ones to ISBN-13 for reordering copies.

    Unlike the ISBNs in the reports, these are not truncated at a hyphen or a trailing X.
    """
    return titles.validate_isbns(open_catalog(spark, source))
