"""Sort keys as plain expressions, usable in sorts, range partitioning and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort order for display: the Unicode root collation, case- and accent-insensitive.
# Spark also has language-specific collations, such as "sv_CI_AI".
DISPLAY_COLLATION = "UNICODE_CI_AI"


def collated(name: str, collation: str | None) -> Column:
    """Apply ``collation`` to the named column. Without one, strings sort by code point."""
    return F.collate(name, collation) if collation else F.col(name)


def nulls_last(*names: str, collation: str | None = None) -> list[Column]:
    """Return keys that sort the named columns in ascending order with nulls last."""
    return [
        key for name in names for key in (F.isnull(name), collated(name, collation))
    ]


def first_by(
    value: Column | str, *keys: Column | str, where: Column | None = None
) -> Column:
    """Return ``value`` from the group's first row ordered by ``keys``, even if that value is null.

    Unlike a window, this is partially aggregated before the shuffle, so groups can be any size.
    """
    sort_key = F.struct(*keys)
    return F.min_by(value, sort_key if where is None else F.when(where, sort_key))
