"""Usable copies and open orders per title and volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.functions.rules import (
    active_copy_count,
    is_open_order,
    is_real_location,
    is_stale,
)
from shelfwait.operators.joins import join_child
from shelfwait.policy import BIB, BIB_ITEM, BIB_ORDER, IN_TRANSIT, VOLUME_ITEM, Policy
from shelfwait.sources.catalog import Catalog

LINK_KEY = ("link_type", "parent_record_id", "child_record_id")


def copy_link_type(record_type: Column) -> Column:
    """Return the link type that connects a title or volume to its copies."""
    return F.when(record_type == BIB, BIB_ITEM).otherwise(VOLUME_ITEM)


def deduplicate_links(catalog: Catalog, *link_types: str) -> DataFrame:
    """Deduplicate links, keeping the occurrence count (``times``) and minimum ``display_order``."""
    grouped_links = catalog.links(*link_types).groupBy(*LINK_KEY)
    return grouped_links.agg(
        F.count("*").alias("times"), F.min("display_order").alias("display_order")
    )


def get_weighted_links(catalog: Catalog, *link_types: str) -> DataFrame:
    """Return links weighted by ``times``, for callers that tolerate duplicate rows.

    :func:`deduplicate_links` costs a shuffle, so it is applied only when there are hot child keys:
    salting cannot spread identical rows across partitions.
    """
    if catalog.hot_keys("record_link", "child_record_id"):
        return deduplicate_links(catalog, *link_types)
    return catalog.links(*link_types).withColumn("times", F.lit(1))


def get_item_loans(catalog: Catalog, *extra_aggs: Column) -> DataFrame:
    """Return every item with its ``loans`` count and latest ``due_gmt``, both null if not on loan."""
    loans = (
        catalog["checkout"]
        .groupBy(F.col("item_record_id").alias("record_id"))
        .agg(
            F.count("*").alias("loans"), F.max("due_gmt").alias("due_gmt"), *extra_aggs
        )
    )
    return catalog["item_record"].join(loans, "record_id", "left")


def get_last_updates(catalog: Catalog) -> DataFrame:
    """Return ``record_last_updated_gmt`` per ``record_id``."""
    return catalog["record_metadata"].select(
        F.col("id").alias("record_id"), "record_last_updated_gmt"
    )


def get_counted_items(catalog: Catalog, report_date: date, policy: Policy) -> DataFrame:
    """Return the items (``child_record_id``) that have metadata, with their active ``copies`` count.

    Loans are pre-aggregated per item to avoid join fan-out.
    """
    stale_loans = F.count_if(is_stale(F.col("due_gmt"), report_date, policy)).alias(
        "stale_loans"
    )
    copies = active_copy_count(
        F.col("loans"), F.col("stale_loans"), report_date, policy
    )
    return (
        get_item_loans(catalog, stale_loans)
        .join(get_last_updates(catalog), "record_id")
        .withColumn("copies", copies)
        .withColumnRenamed("record_id", "child_record_id")
    )


def get_usable_items(catalog: Catalog, report_date: date, policy: Policy) -> DataFrame:
    """Filter :func:`get_counted_items` to the usable items."""
    # Implied by the copy count, but only a separate predicate can be pushed down to the item scan.
    has_eligible_status = F.col("item_status_code").isin(
        *policy.usable_statuses, IN_TRANSIT
    )
    return (
        get_counted_items(catalog, report_date, policy)
        .filter(has_eligible_status & (F.col("copies") > 0))
        .select("child_record_id", "is_suppressed", "copies")
    )


def count_copies(condition: Column | None = None) -> Column:
    """Sum the copies over weighted links joined to :func:`get_usable_items`."""
    copies = F.col("times") * F.col("copies")
    return F.coalesce(
        F.sum(copies if condition is None else F.when(condition, copies)), F.lit(0)
    )


def count_usable_copies(
    catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    """Return title-level and volume-level copy counts for each ``record_id`` with a usable copy.

    ``as_bib`` and ``as_volume`` each have the fields ``usable`` and ``unsuppressed``. A volume's
    copies are normally linked to its title as well, and count for both.
    """
    links = get_weighted_links(catalog, BIB_ITEM, VOLUME_ITEM)
    usable_links = join_child(
        links, get_usable_items(catalog, report_date, policy), catalog
    )

    def count_for_link_type(link_type: str) -> Column:
        matches_type = F.col("link_type") == link_type
        return F.struct(
            count_copies(matches_type).alias("usable"),
            count_copies(matches_type & ~F.col("is_suppressed")).alias("unsuppressed"),
        )

    return usable_links.groupBy(F.col("parent_record_id").alias("record_id")).agg(
        count_for_link_type(BIB_ITEM).alias("as_bib"),
        count_for_link_type(VOLUME_ITEM).alias("as_volume"),
    )


def count_copies_by_parent(
    catalog: Catalog, report_date: date, policy: Policy
) -> DataFrame:
    """Count active, unsuppressed, distinct usable and linked copies per link type and parent."""
    links = deduplicate_links(catalog, BIB_ITEM, VOLUME_ITEM)
    return (
        join_child(
            links, get_usable_items(catalog, report_date, policy), catalog, "left"
        )
        .groupBy("link_type", "parent_record_id")
        .agg(
            count_copies().alias("active_copies"),
            count_copies(~F.col("is_suppressed")).alias("unsuppressed_copies"),
            F.count("copies").alias("distinct_copies"),
            F.count("*").alias("linked_items"),
        )
    )


def ordered_copies() -> Column:
    """Sum the copies on the order lines that have a real location."""
    lines = F.filter("cmf_lines", lambda line: is_real_location(line["location_code"]))
    return F.aggregate(
        lines,
        F.lit(0).cast("long"),
        lambda total, line: total + F.zeroifnull(line["copies"]),
    )


def get_open_orders(catalog: Catalog) -> DataFrame:
    """Return the open orders (``child_record_id``) with their ``copies`` count."""
    orders = catalog["order_record"].filter(is_open_order())
    return orders.select("record_id", ordered_copies()).toDF(
        "child_record_id", "copies"
    )


def count_copies_on_order(catalog: Catalog) -> DataFrame:
    """Count the copies on order and the distinct ``open_orders`` per ``bib_record_id``."""
    orders = join_child(
        deduplicate_links(catalog, BIB_ORDER), get_open_orders(catalog), catalog
    )
    return orders.groupBy(F.col("parent_record_id").alias("bib_record_id")).agg(
        count_copies().alias("count_copies_on_order"), F.count("*").alias("open_orders")
    )
