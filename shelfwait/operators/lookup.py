"""Filter a catalog to the rows relevant to a single title."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.operators.titles import record_display_key
from shelfwait.policy import BIB_VOLUME
from shelfwait.sources.catalog import Catalog

# Maximum length of an id list pushed down as a scan filter. A longer list disables the filter.
MAX_FILTER_IDS = 5_000

Ids = list[int] | None


def filter_catalog_by_title(catalog: Catalog, bib_num: str) -> Catalog:
    """Filter out the catalog rows that are unrelated to a title or its volumes."""
    metadata = catalog["record_metadata"]
    links = catalog["record_link"]
    # For any type code, the record number is a numeric suffix of the key, which allows pushdown.
    record_nums = [
        int(suffix) for suffix in re.findall(r"(?=(-?[0-9]{1,19})a$)", bib_num)
    ]
    candidates = metadata.filter(
        F.col("record_num").isin([n for n in record_nums if abs(n) < 2**63])
    )
    bib_ids = _collect_filter_ids(
        candidates.filter(record_display_key() == bib_num), "id"
    )

    volume_links = catalog.links(BIB_VOLUME).filter(
        _is_in_id_lists("parent_record_id", bib_ids)
    )
    volume_ids = _collect_filter_ids(volume_links, "child_record_id")
    parent_matches = _is_in_id_lists("parent_record_id", bib_ids, volume_ids)
    child_ids = _collect_filter_ids(links.filter(parent_matches), "child_record_id")
    holds = catalog["holds"].filter(_is_in_id_lists("record_id", bib_ids, volume_ids))
    patron_ids = _collect_filter_ids(holds, "patron_record_id")
    return catalog.replace(
        holds=holds,
        # A volume belongs to the parent with the lowest id, so keep the links to all its parents.
        record_link=links.filter(
            parent_matches | _is_in_id_lists("child_record_id", bib_ids, volume_ids)
        ),
        record_metadata=metadata.filter(_is_in_id_lists("id", bib_ids, child_ids)),
        bib_record=catalog["bib_record"].filter(_is_in_id_lists("record_id", bib_ids)),
        patron_record=catalog["patron_record"].filter(
            _is_in_id_lists("record_id", patron_ids)
        ),
        item_record=catalog["item_record"].filter(
            _is_in_id_lists("record_id", child_ids)
        ),
        order_record=catalog["order_record"].filter(
            _is_in_id_lists("record_id", child_ids)
        ),
        checkout=catalog["checkout"].filter(
            _is_in_id_lists("item_record_id", child_ids)
        ),
    )


def _collect_filter_ids(df: DataFrame, column: str) -> Ids:
    rows = df.select(column).dropna().distinct().take(MAX_FILTER_IDS + 1)
    return [row[0] for row in rows] if len(rows) <= MAX_FILTER_IDS else None


def _is_in_id_lists(column: str, *id_lists: Ids) -> Column:
    if None in id_lists:
        return F.lit(True)
    return F.col(column).isin([record_id for ids in id_lists for record_id in ids])
