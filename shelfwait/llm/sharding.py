"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

A bucket holds the rows that share a hash prefix and is named after that prefix. A bucket over the
byte limit splits on the next bit; all other buckets are unchanged. When a corpus grows, rows
therefore move only within the shards that overflow.

The directory is built in pages of ``PAGE_BITS`` bits, and only slots that are still too large get a
child page. Its size scales with the number of shards, not exponentially with the maximum depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import MAX_BROADCAST_KEYS
from shelfwait.storage.scratch import materialize

HASH_BITS = 60
PAGE_BITS = 12

SHARD_COLUMNS = ("shard", "depth", "shard_bytes", "oversized")


@dataclass(frozen=True)
class DirectoryLevel:
    """Directory entries that map a ``slot`` (the first ``bits`` bits of a hash) to its ``bucket``.

    The bucket is null if the slot is resolved at a deeper level.
    """

    bits: int
    entries: DataFrame

    def look_up(self, df: DataFrame, how: str) -> DataFrame:
        with_slot = df.withColumn(
            "slot", _bit_prefix(F.col("hash"), HASH_BITS, self.bits)
        )
        return with_slot.join(self.entries, "slot", how).drop("slot")


def assign_shards(
    df: DataFrame,
    max_bytes: int,
    key: Sequence[str] = ("doc_id", "text"),
    size: Column | None = None,
) -> DataFrame:
    """Assign each row a ``shard``, adding ``n_bytes``, ``depth``, ``shard_bytes``, ``oversized``.

    A shard's name is ``s`` followed by its ``depth``-bit hash prefix. It holds at most
    ``max_bytes`` unless it cannot be split, as with one very long text or rows that share a
    ``key``. Such a shard holds no other rows and is marked ``oversized``. If the key includes the
    text, only exact duplicates cannot be split.

    All rows are kept. Nulls in the key are hashed like any other value, and a null size counts as
    0. Existing columns with the added names are replaced, and all others pass through. Empty input
    yields no shards.

    Args:
        size: row size in bytes. Defaults to the UTF-8 byte length of ``text``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = F.octet_length("text") if size is None else size
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("n_bytes", *SHARD_COLUMNS)
    ]
    hashed = df.select(
        F.struct(*[df[f"`{name}`"] for name in passthrough_columns]).alias("row"),
        F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS).alias("hash"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("n_bytes"),
    )
    levels = build_directory(materialize(hashed.drop("row"), "hashes"), max_bytes)
    for index, level in enumerate(levels):
        hashed = level.look_up(hashed, "left").withColumnRenamed(
            "bucket", f"bucket_{index}"
        )
    bucket = F.coalesce(*[f"bucket_{index}" for index in range(len(levels))])
    return hashed.withColumn("bucket", bucket).select("row.*", "n_bytes", "bucket.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``path`` and read the result back."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def build_directory(row_sizes: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the directory levels, root first, from rows of ``hash`` and ``n_bytes``."""
    levels = []
    for parent_bits in range(0, HASH_BITS, PAGE_BITS):
        bits = parent_bits + PAGE_BITS
        slots = materialize(
            _split_pages(row_sizes, parent_bits, max_bytes), "directory"
        )
        max_depth = F.max(F.coalesce("bucket.depth", F.lit(bits)))
        depth, slot_count, resolved_count = slots.agg(
            max_depth, F.count("*"), F.count("bucket")
        ).first()
        depth = depth or 0
        entries = slots.withColumn(
            "slot", _bit_prefix(F.col("slot"), bits, depth)
        ).distinct()
        can_broadcast = min(slot_count, 2**depth) <= MAX_BROADCAST_KEYS
        levels.append(
            DirectoryLevel(depth, F.broadcast(entries) if can_broadcast else entries)
        )
        if resolved_count == slot_count:
            break
        row_sizes = (
            levels[-1]
            .look_up(row_sizes, "inner")
            .filter("bucket IS NULL")
            .drop("bucket")
        )
    return levels


def _split_pages(row_sizes: DataFrame, parent_bits: int, max_bytes: int) -> DataFrame:
    """Map each occupied slot of the next level to the shallowest bucket that needs no split."""
    bits = parent_bits + PAGE_BITS
    slots = row_sizes.groupBy(
        _bit_prefix(F.col("hash"), HASH_BITS, bits).alias("slot")
    ).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    # A bucket spans at most one page of slots, so window partitions stay small.
    bucket_window = Window.partitionBy("depth", "prefix")
    candidates = (
        slots.withColumn(
            "depth", F.explode(F.sequence(F.lit(parent_bits), F.lit(bits)))
        )
        .withColumn("prefix", _bit_prefix(F.col("slot"), bits, F.col("depth")))
        .withColumn("shard_bytes", F.sum("n_bytes").over(bucket_window))
        .withColumn(
            "inseparable",
            F.min("low").over(bucket_window) == F.max("high").over(bucket_window),
        )
        .withColumn("oversized", F.col("shard_bytes") > max_bytes)
        .withColumn(
            "shard", F.concat(F.lit("s"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
        )
    )
    valid_depth = F.when(~F.col("oversized") | F.col("inseparable"), F.col("depth"))
    shallowest_bucket = F.min_by(F.struct(*SHARD_COLUMNS), valid_depth)
    return candidates.groupBy("slot").agg(shallowest_bucket.alias("bucket"))


def _bit_prefix(value: Column, total_bits: int, prefix_bits: Column | int) -> Column:
    """Return the leading ``prefix_bits`` bits of ``value``, which is ``total_bits`` wide."""
    return F.call_function("shiftright", value, F.lit(total_bits - prefix_bits))
