"""Many-to-one joins for the data model, each salted on the source column prone to skew.

Bestsellers skew the holds and links, and bulk requesters skew the holds. Hot keys are detected
in the source tables, so a derived input is never recomputed to find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import (
    NULL_KEY_HASH,
    is_broadcastable,
    max_salt_buckets,
    salted_join,
)
from shelfwait.sources.catalog import Catalog


def join_record(
    holds: DataFrame,
    records: DataFrame,
    catalog: Catalog,
    how: str = "inner",
    spread_by: str = "id",
) -> DataFrame:
    """Join holds, or aggregates that vary by ``spread_by``, to one row per ``record_id``."""
    hot_keys = catalog.hot_keys("holds", "record_id")
    return salted_join(
        holds, records, "record_id", how, spread_by=spread_by, hot=hot_keys
    )


def join_patron(
    holds: DataFrame, patrons: DataFrame, catalog: Catalog, how: str = "inner"
) -> DataFrame:
    """Join holds to one row per ``patron_record_id``."""
    hot_keys = catalog.hot_keys("holds", "patron_record_id")
    return salted_join(
        holds, patrons, "patron_record_id", how, spread_by="id", hot=hot_keys
    )


def join_bib(
    records: DataFrame, bibs: DataFrame, catalog: Catalog, how: str = "inner"
) -> DataFrame:
    """Join titles, volumes or copies, keyed by ``record_id``, to one row per ``bib_record_id``."""
    hot_keys = catalog.hot_keys("record_link", "parent_record_id")
    if how != "inner":
        # Salt null keys: records without a bib are kept and would all land in one partition.
        hot_keys = {**hot_keys, NULL_KEY_HASH: max_salt_buckets(catalog.spark)}
    return salted_join(
        records, bibs, "bib_record_id", how, spread_by="record_id", hot=hot_keys
    )


def join_parent(
    links: DataFrame, parents: DataFrame, catalog: Catalog, how: str = "inner"
) -> DataFrame:
    """Join links to one row per ``parent_record_id``."""
    hot_keys = catalog.hot_keys("record_link", "parent_record_id")
    return salted_join(
        links,
        parents,
        "parent_record_id",
        how,
        spread_by="child_record_id",
        hot=hot_keys,
    )


def join_child(
    links: DataFrame, children: DataFrame, catalog: Catalog, how: str = "inner"
) -> DataFrame:
    """Join links to one row per ``child_record_id``."""
    hot_keys = catalog.hot_keys("record_link", "child_record_id")
    return salted_join(
        links,
        children,
        "child_record_id",
        how,
        spread_by="parent_record_id",
        hot=hot_keys,
    )


def join_pickup(holds: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join holds to their pickup ``branch_location``; ``code`` is null when unmatched."""
    join_key = "pickup_location_code"
    locations = catalog["branch_location"].withColumn(join_key, F.col("code"))
    hot_keys = (
        {} if is_broadcastable(locations) else catalog.hot_keys("holds", join_key)
    )
    return salted_join(holds, locations, join_key, "left", spread_by="id", hot=hot_keys)


def join_material(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``material_name`` and ``user_label`` to records; null when ``bcode2`` has no match."""
    labels = catalog["material_property"].withColumnRenamed("code", "bcode2")
    hot_keys = (
        {} if is_broadcastable(labels) else catalog.hot_keys("bib_record", "bcode2")
    )
    return salted_join(
        records, labels, "bcode2", "left", spread_by="record_id", hot=hot_keys
    )
