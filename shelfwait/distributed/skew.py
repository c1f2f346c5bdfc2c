"""Salted joins that distribute the rows of skewed keys across many tasks.

Adaptive query execution splits a skewed join only when both sides come straight from a shuffle.
Most lookups here are against an aggregate or another join, which it does not optimize, so hot keys
are salted explicitly. The choice of salted keys affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SALT_COL = "_salt"

# Salt buckets are smaller than an average task by this factor, because they are hash-partitioned
# and several can land in the same task.
SALT_BUCKETS_PER_TASK = 4

# Fraction of rows sampled to estimate key frequencies.
SKEW_SAMPLE_FRACTION = 0.01
# Minimum target size of a salt bucket, in sampled rows.
MIN_SAMPLE_HITS = 5

# Maps each hot key to its salt bucket count. Keys are identified by their 64-bit hash, so they can
# have any type and number of columns.
HotKeys = Mapping[int, int]

# The hash of a null key, which is the seed of ``xxhash64``.
NULL_KEY_HASH = 42

# This many rows of a few numeric columns make a hash table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# A task can group or sort this many narrow rows in a few hundred MB, without spilling.
ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, num_rows: float) -> int:
    """Estimate the task count for ``num_rows`` narrow rows, keeping task size bounded."""
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, ceil(num_rows / ROWS_PER_TASK))


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread one key over all shuffle partitions."""
    return SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def broadcast_if_few(keys: DataFrame, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``most`` rows."""
    return F.broadcast(keys) if keys.count() <= most else keys


def find_hot_keys(
    df: DataFrame,
    *key_cols: str,
    many_to_many: bool = False,
    fraction: float = SKEW_SAMPLE_FRACTION,
) -> HotKeys:
    """Find the keys, including null, that would skew a shuffle of ``df``.

    Returns at most :func:`max_salt_buckets` keys, regardless of the size of ``df``. For a plain
    lookup, data that is small enough to broadcast needs no salting and is not scanned.

    Args:
        many_to_many: the cost of a key is quadratic in its row count, so salt it even if the data
            is small or the key is only a tiny fraction of it.
        fraction: the fraction of rows to sample. A larger sample allows smaller salt buckets.
    """
    if not many_to_many and is_broadcastable(df):
        return {}
    return _probe(df, [key_cols], many_to_many, fraction)[0]


def find_hot_keys_of(df: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Find hot keys for each of ``columns`` separately, in one pass. See :func:`find_hot_keys`."""
    if is_broadcastable(df):
        return dict.fromkeys(columns, {})
    return dict(
        zip(columns, _probe(df, [[name] for name in columns], False), strict=True)
    )


def is_hot_key(key_cols: str | Sequence[str], hot: HotKeys) -> Column:
    """Return whether a row's key is in ``hot``."""
    return F.xxhash64(*_to_column_names(key_cols)).isin(list(hot))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    hot: HotKeys | None = None,
    any_match: bool = False,
) -> DataFrame:
    """Return ``df.join(lookup, on, how)``, salting hot keys to avoid skewed partitions.

    The salt is derived from a hash of ``spread_by``, so it is deterministic across task retries.
    Only the ``lookup`` rows of hot keys are replicated for every salt value.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: columns of ``df`` that vary within a join key.
        hot: the result of :func:`find_hot_keys` on columns of the same types as ``on``. By default
            ``df`` is sampled, which is cheap only if it is a plain scan.
        any_match: deduplicate ``lookup`` to one arbitrary match per key, reusing the join's shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of hot keys"
        )
    key_cols = _to_column_names(on)
    hot = find_hot_keys(df, *key_cols) if hot is None else hot
    if hot:
        _check_key_types(df, lookup, key_cols)
        num_buckets = _salt_bucket_count(key_cols, hot)
        df = _add_salt(df, num_buckets, _to_column_names(spread_by))
        lookup = _replicate_per_salt(lookup, num_buckets)
        key_cols = [*key_cols, SALT_COL]
    return df.join(
        lookup.dropDuplicates(key_cols) if any_match else lookup, key_cols, how
    ).drop(SALT_COL)


def expanding_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str | Sequence[str],
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join like :func:`salted_join` when the output can be far larger than both inputs.

    Spark sizes tasks by their input, and would broadcast small inputs or coalesce them into one
    task. Both sides are therefore repartitioned regardless of size, into ``tasks`` partitions or,
    by default, the session's number of shuffle partitions.
    """
    key_cols = _to_column_names(on)
    _check_key_types(df, other, key_cols)
    num_buckets = _salt_bucket_count(
        key_cols,
        find_hot_keys(df, *key_cols, many_to_many=True) if hot is None else hot,
    )
    left, right = (
        side.repartition(
            tasks or get_shuffle_partitions(df.sparkSession), *key_cols, SALT_COL
        )
        for side in (
            _add_salt(df, num_buckets, _to_column_names(spread_by)),
            _replicate_per_salt(other, num_buckets),
        )
    )
    return left.join(right.hint("merge"), [*key_cols, SALT_COL]).drop(SALT_COL)


def add_group_aggregates(
    df: DataFrame,
    key_cols: str | Sequence[str],
    *aggs: Column,
    spread_by: str | Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window over ``key_cols``.

    ``df`` is read twice and sampled, so it should be close to a plain scan. Null keys are dropped.
    """
    return salted_join(
        df,
        df.groupBy(*_to_column_names(key_cols)).agg(*aggs),
        key_cols,
        spread_by=spread_by,
    )


def join_children(
    parents: DataFrame, children: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return ``parents.join(children, on, "left")``, salting keys that are skewed in ``children``."""
    key_cols = _to_column_names(on)
    hot = find_hot_keys(children.dropna(subset=key_cols), *key_cols)
    if not hot:
        return parents.join(children, key_cols, "left")
    _check_key_types(parents, children, key_cols)
    num_buckets = _salt_bucket_count(key_cols, hot)
    salted_children = _add_salt(children, num_buckets, children.columns).withColumn(
        "_matched", F.lit(True)
    )
    joined = _replicate_per_salt(parents, num_buckets).join(
        salted_children, [*key_cols, SALT_COL], "left"
    )
    # A hot parent is known to have children, so an empty salt bucket is not an unmatched parent.
    return joined.filter(F.col("_matched") | (num_buckets == 1)).drop(
        SALT_COL, "_matched"
    )


def _probe(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    many_to_many: bool,
    fraction: float = SKEW_SAMPLE_FRACTION,
) -> list[HotKeys]:
    max_buckets = max_salt_buckets(df.sparkSession)
    hashes = F.posexplode(F.array(*[F.xxhash64(*key_cols) for key_cols in keys])).alias(
        "which", "key"
    )
    frequency_window = Window.partitionBy("which").orderBy(F.desc("hits"), "key")
    # PySpark ignores the seed keyword unless the fraction is also passed by keyword.
    counts = (
        df.sample(fraction=fraction, seed=0)
        .select(hashes)
        .groupingSets([["which", "key"], ["which"]], "which", "key")
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") > MIN_SAMPLE_HITS)
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= max_buckets + 1)
        .collect()
    )
    sample_size = max((row.hits for row in counts), default=0)
    bucket_size = (
        MIN_SAMPLE_HITS
        if many_to_many
        else max(MIN_SAMPLE_HITS, sample_size / max_buckets)
    )
    hot = [{} for _ in keys]
    for key_index, key_hash, hits, _ in counts:
        if key_hash is not None and hits > bucket_size:
            # Round up to a power of two to limit the number of CASE branches in the plan.
            hot[key_index][key_hash] = min(
                max_buckets, 2 ** ceil(log2(hits / bucket_size))
            )
    return hot


def _to_column_names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _check_key_types(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> None:
    """Reject mismatched join key types, which hash differently and would silently lose matches."""
    for name in key_cols:
        types = [side.schema[name].dataType.simpleString() for side in (left, right)]
        if types[0] != types[1]:
            raise TypeError(f"cannot salt a join of {types[0]} to {types[1]} on {name}")


def _salt_bucket_count(key_cols: Sequence[str], hot: HotKeys) -> Column:
    key_hash = F.xxhash64(*key_cols)
    num_buckets = F.when(~key_hash.isin(list(hot)), 1)
    for count in sorted(set(hot.values()), reverse=True):
        num_buckets = num_buckets.when(
            key_hash.isin([key for key in hot if hot[key] == count]), count
        )
    return num_buckets.otherwise(1)


def _add_salt(
    df: DataFrame, num_buckets: Column, hash_cols: Sequence[str]
) -> DataFrame:
    # A non-nullable salt keeps the optimizer from recomputing it in an inferred null filter.
    salt = F.coalesce(F.pmod(F.xxhash64(*hash_cols), num_buckets).cast("int"), F.lit(0))
    return df.withColumn(SALT_COL, salt)


def _replicate_per_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn(SALT_COL, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
