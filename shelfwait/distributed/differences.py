"""Diff two versions of a table without shuffling unchanged key ranges."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.distributed.skew import is_broadcastable
from shelfwait.storage.scratch import Materializer

COUNT_DELTA_COL = "times"

# Ids that differ only in this many low-order bits share a checksum.
RANGE_BITS = 6
# Row hashes are summed in chunks of this many bits to prevent overflow.
SPLIT_BITS = 22


def signed_difference(
    old_df: DataFrame, new_df: DataFrame, key: str, store: Materializer
) -> DataFrame:
    """Return the rows whose counts differ, with ``times`` as the new count minus the old count.

    Deleted rows have a negative delta, and an update appears as a delete and an insert. The
    comparison is null-safe. ``key`` is an integer column and need not be unique.

    A checksum of ``new_df`` minus ``old_df`` is first computed per key range, using map-side
    aggregation. Only rows in ranges with a nonzero checksum are then compared.
    """
    combined = old_df.withColumn(COUNT_DELTA_COL, F.lit(-1)).unionByName(
        new_df.withColumn(COUNT_DELTA_COL, F.lit(1))
    )
    if not is_broadcastable(combined):
        key_range = F.coalesce(F.shiftright(key, RANGE_BITS), F.lit(0))
        hash_chunks = (
            F.shiftright("_hash", offset) for offset in range(0, 64, SPLIT_BITS)
        )
        checksums = (
            F.sum(F.col(COUNT_DELTA_COL) * chunk.bitwiseAND(2**SPLIT_BITS - 1))
            for chunk in hash_chunks
        )
        ranges = (
            combined.withColumn("_hash", _row_hash(old_df))
            .groupBy(key_range.alias("range"))
            .agg(
                reduce(or_, (checksum != 0 for checksum in checksums)).alias("differs")
            )
        )
        combined = KeyFilter(store(ranges.filter("differs").select("range"))).sift(
            combined, key_range
        )
    deltas = combined.groupBy(*old_df.columns).agg(
        F.sum(COUNT_DELTA_COL).alias(COUNT_DELTA_COL)
    )
    return store(deltas.filter(F.col(COUNT_DELTA_COL) != 0))


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's values together with their null flags.

    Spark's hash functions skip nulls, so without the flags they would miss a value moving into a
    previously null column.
    """
    values = [
        (
            F.col(field.name)
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name)
        )
        for field in df.schema
    ]
    return F.xxhash64(*values, *map(F.isnull, df.columns))
