"""String expressions for record keys, call numbers, location lists and other report text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwait.policy import MULTI_LOCATION

# A catalogue subfield marker, such as "|a".
SUBFIELD_MARKER = r"\|[A-Za-z]"


def record_key(record_type: Column, record_num: Column) -> Column:
    """Build the key that staff search by, such as ``b1234567a``; null if either part is null."""
    return F.concat(record_type, record_num.cast("string"), F.lit("a"))


def strip_subfields(text: Column) -> Column:
    """Trim surrounding spaces, then remove subfield markers. A space after a marker is preserved."""
    return F.regexp_replace(F.trim(text), SUBFIELD_MARKER, "")


def resolve_call_number(item_call_number: Column, bib_call_number: Column) -> Column:
    """Return the item's normalised call number, falling back to the lowercased bib call number."""
    return F.coalesce(item_call_number, F.lower(bib_call_number))


def call_number_contains(call_number: Column, word: str) -> Column:
    """Return whether the call number contains ``word``, ignoring ASCII case; null for null input."""
    return call_number.rlike(f"(?i){re.escape(word)}")


def first_digit_run(text: Column) -> Column:
    """Extract the first run of ASCII digits as a string, or null if there is none."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def location_prefix(code: Column) -> Column:
    """Return the location code prefix that identifies the branch or central department."""
    return F.substring(code, 1, 2)


def shelving_codes(locations: Column) -> Column:
    """Return a title's real location codes sorted by display order (nulls last), keeping duplicates."""
    real_locations = F.filter(
        locations, lambda location: location["location_code"] != MULTI_LOCATION
    )
    with_sort_key = F.transform(
        real_locations,
        lambda location: F.struct(
            location["display_order"].isNull(), location.alias("place")
        ),
    )
    return F.sort_array(with_sort_key)["place"]["location_code"]


def join_with_commas(values: Column) -> Column:
    """Join an array with commas, returning null if it is empty."""
    return F.when(F.size(values) > 0, F.array_join(values, ","))


def word_set(*texts: Column) -> Column:
    """Return the sorted, distinct space-separated words in ``texts``. Null inputs are ignored."""
    words = F.array_remove(F.split(F.concat_ws(" ", *texts), " "), "")
    return F.sort_array(F.array_distinct(words))
