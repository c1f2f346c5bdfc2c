"""Filter rows by a set of ids at scan time, before any shuffle.

Small id sets are broadcast directly. Larger ones are encoded as a blocked Bloom filter, in which an
id sets one bit in each word of one block (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter is a table with one row per block, built by one
aggregation and probed by a broadcast join, so all tasks on an executor share a single copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import find_hot_keys, is_broadcastable, salted_join
from shelfwait.storage.scratch import materialize

ID_COL = "_id"
BLOCK_COL = "_block"
WORD_COLS = [f"_word_{n}" for n in range(8)]

# 16 bits per id gives a false positive rate of about 0.1%.
IDS_PER_BLOCK = 32
# Caps the broadcast bitset at 128 MB. Beyond 67 million ids, each block holds more ids instead.
MAX_BLOCKS = 1 << 21
# Above this load, most non-members are false positives, so no filter is built.
SATURATED_IDS_PER_BLOCK = 192


class KeyFilter:
    """Membership filter over the integers in the single-column DataFrame ``ids``.

    ``ids`` should be materialized or cheap to recompute, and may contain duplicates and nulls. Its
    size affects the query plan, never correctness.
    """

    def __init__(self, ids: DataFrame) -> None:
        self._ids = ids.toDF(ID_COL).select(F.col(ID_COL).cast("long"))
        self._is_exact = is_broadcastable(ids)

    def sift(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return all rows whose ``key`` is in the set, possibly with false positives.

        The same keys pass in every table, each with all of its rows.
        """
        return self._probe(df, key, "left_semi")

    def remainder(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return exactly the rows that :meth:`sift` drops."""
        return self._probe(df, key, "left_anti")

    def select(
        self, df: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return exactly the rows whose ``key`` is in the set, prefiltering before the shuffle.

        Args:
            spread_by: salting columns that vary within a key, if ``df`` is a scan with hot keys.
        """
        candidates = self.sift(df, key)
        if self._is_exact:
            return candidates
        hot = find_hot_keys(df, key) if spread_by else {}
        ids = self._ids.toDF(key)
        matched = salted_join(
            candidates, ids, key, "left_semi", spread_by=spread_by, hot=hot
        )
        return matched.select(*df.columns)

    def without(self, df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
        """Anti-join ``df`` with ``excluded`` on ``key``. All excluded keys must be in the set.

        Rows that :meth:`sift` drops cannot match ``excluded``, so they bypass the shuffle.
        """
        candidates = df if self._is_exact else self.sift(df, key)
        unmatched = candidates.join(excluded, key, "left_anti").select(*df.columns)
        return unmatched if self._is_exact else unmatched.union(self.remainder(df, key))

    def _probe(self, df: DataFrame, key: Column | str, how: str) -> DataFrame:
        key = (F.col(key) if isinstance(key, str) else key).cast("long")
        if self._is_exact:
            return df.join(F.broadcast(self._ids), key == F.col(ID_COL), how)
        if self._size > MAX_BLOCKS * SATURATED_IDS_PER_BLOCK:
            return df.filter(F.lit(how == "left_semi"))
        all_bits_set = reduce(
            and_,
            (
                F.getbit(word, bit) == 1
                for word, bit in zip(WORD_COLS, _key_bit_masks(key))
            ),
        )
        join_condition = (
            key.isNotNull() & (self._block_of(key) == F.col(BLOCK_COL)) & all_bits_set
        )
        return df.join(F.broadcast(self._blocks), join_condition, how)

    @cached_property
    def _size(self) -> int:
        return self._ids.count()

    @cached_property
    def _blocks(self) -> DataFrame:
        """The non-empty Bloom filter blocks, materialized for reuse across queries."""
        one, key = F.lit(1).cast("long"), F.col(ID_COL)
        words = [
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
            for word, bit in zip(WORD_COLS, _key_bit_masks(key))
        ]
        blocks = (
            self._ids.dropna().groupBy(self._block_of(key).alias(BLOCK_COL)).agg(*words)
        )
        return materialize(blocks, "bloom-filter")

    def _block_of(self, key: Column) -> Column:
        return F.pmod(
            F.xxhash64(key), F.lit(min(self._size // IDS_PER_BLOCK + 1, MAX_BLOCKS))
        )


def _key_bit_masks(key: Column) -> list[Column]:
    """Return the key's bit position in each word, using a hash independent of the block hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    return [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(WORD_COLS))
    ]
