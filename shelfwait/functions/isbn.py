"""ISBN parsing, validation and normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"

# The ISBN-13 form of 0000000000, which cataloguers enter when a title has no ISBN.
PLACEHOLDER_ISBN = "9780000000002"

# Patterns and checksum weights for ISBN-10 and ISBN-13.
ISBN10_PATTERN = "^[0-9]{9}[0-9Xx]$"
ISBN10_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
ISBN13_PATTERN = "^97[89][0-9]{10}$"
ISBN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)


def extract_isbn(text: Column) -> Column:
    """Extract the first number from free text, keeping a trailing X and removing hyphens."""
    return F.replace(
        F.regexp_extract(text, "[0-9][0-9-]*[Xx]?", 0), F.lit("-"), F.lit("")
    )


def classify_isbn(characters: Column) -> Column:
    """Classify the result of :func:`extract_isbn` as ``valid``, ``bad_check`` or ``malformed``."""

    def validate_checksum(weights: Sequence[int], modulus: int) -> Column:
        is_valid = _weighted_sum(characters, weights) % modulus == 0
        return F.when(is_valid, VALID).otherwise("bad_check")

    return (
        F.when(characters.rlike(ISBN13_PATTERN), validate_checksum(ISBN13_WEIGHTS, 10))
        .when(characters.rlike(ISBN10_PATTERN), validate_checksum(ISBN10_WEIGHTS, 11))
        .otherwise("malformed")
    )


def to_isbn13(characters: Column) -> Column:
    """Normalise a valid ISBN-10 or ISBN-13 to ISBN-13."""
    stem = F.concat(F.lit("978"), F.substring(characters, 1, 9))
    check_digit = F.pmod(-_weighted_sum(stem, ISBN13_WEIGHTS[:-1]), F.lit(10))
    converted = F.concat(stem, check_digit.cast("string"))
    return F.when(F.length(characters) == 13, characters).otherwise(converted)


def _weighted_sum(characters: Column, weights: Sequence[int]) -> Column:
    """Compute the weighted digit sum. X and x follow the digits in ASCII, so they clamp to 10."""
    products = F.zip_with(
        F.split(characters, ""),
        F.lit(list(weights)),
        lambda character, weight: F.least(F.ascii(character) - ord("0"), F.lit(10))
        * weight,
    )
    return F.aggregate(products, F.lit(0), lambda total, product: total + product)
