"""Ratios and exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds_ratio(holds: Column, copies: Column) -> Column:
    """Return holds per copy, or null if there are no copies."""
    return F.try_divide(holds, copies)


def display_ratio(ratio: Column) -> Column:
    """Round the double's exact binary value to two decimal places, with ties to even.

    ``F.round`` and ``F.bround`` round the shortest decimal representation instead, so they disagree
    with a formatted ratio for values such as 129/40.
    """
    return F.call_function("format_number", ratio, F.lit("0.00")).cast("double")


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding down without casting to double."""
    return F.call_function("div", dividend, divisor)


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def multiply_exact(left: Column, right: Column) -> Column:
    """Multiply two counts exactly, using decimals to avoid 64-bit overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(18,0)")
