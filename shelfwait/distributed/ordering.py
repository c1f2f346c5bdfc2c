"""Row numbers and ranks over groups of any size.

A standard window sorts an entire group in one task. Here rows are range-partitioned into slices of
roughly equal size, regardless of group boundaries. Window functions run within each slice, and the
few groups that span slices are corrected using per-slice counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import (
    is_broadcastable,
    max_salt_buckets,
    get_shuffle_partitions,
)
from shelfwait.storage.scratch import materialize

SLICE_COL = "_slice"


def slice_in_order(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``SLICE_COL``.

    Slice ids are non-decreasing in sort order, and rows with equal sort keys share a slice. Range
    boundaries are randomly sampled, so the result is materialized to give every reader and retried
    task the same slices.
    """
    if is_broadcastable(df):
        partitioned = df.repartitionByRange(*order_by)
    else:
        # Set the partition count explicitly. Otherwise AQE coalesces partitions by compressed size,
        # and hot groups compress best.
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_by
        )
    return materialize(
        partitioned.withColumn(SLICE_COL, F.spark_partition_id()), "slices"
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    subgroup: Sequence[str] = (),
    lag: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Args:
        order_by: sort expressions, without asc/desc, that order each group with no ties.
        subgroup: also add ``subgroup_position``, the row number by group and these columns.
        lag: also add ``previous``, the value of this column in the preceding row.
    """
    sliced = slice_in_order(df, *group_cols, *order_by)
    slice_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy(*order_by)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "position": F.row_number().over(slice_window) + F.col("_before"),
        "group_size": F.count("*").over(unbounded_window) + F.col("_elsewhere"),
    }
    last_value = F.lit(None)
    if lag:
        last_value = F.max_by(lag, F.struct(*order_by))
        is_first_row = F.row_number().over(slice_window) == 1
        columns["previous"] = F.when(is_first_row, F.col("_last")).otherwise(
            F.lag(lag).over(slice_window)
        )
    # A slice boundary splits at most one group, so there are at most two carry rows per slice.
    numbered = _apply_slice_carry(
        sliced,
        F.broadcast(_compute_slice_carry(sliced, group_cols, last_value)),
        group_cols,
        columns,
    )
    if subgroup:
        subgroup_keys = [*group_cols, *subgroup]
        local_position = F.row_number().over(
            Window.partitionBy(*subgroup_keys, SLICE_COL).orderBy(*order_by)
        )
        columns = {"subgroup_position": F.col("subgroup_position") + F.col("_before")}
        numbered = numbered.withColumn("subgroup_position", local_position)
        numbered = _apply_slice_carry(
            numbered,
            _compute_slice_carry(sliced, subgroup_keys, F.lit(None)),
            subgroup_keys,
            columns,
        )
    return numbered.drop(SLICE_COL)


def add_cumulative_offsets(
    df: DataFrame, group_col: str, id_col: str, amount_col: str
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``amount_col`` within each group.

    ``id_col`` must be unique within a group, and rows are ordered by its ``xxhash64``. Slices are
    ranges of that hash, so their number does not affect the result. Rows with a null group key are
    dropped.
    """
    id_hash = F.xxhash64(id_col)
    slice_bits = max_salt_buckets(df.sparkSession).bit_length()
    sliced = df.withColumn(SLICE_COL, F.shiftright(id_hash, 64 - slice_bits))
    slice_window = Window.partitionBy(group_col, SLICE_COL).orderBy(id_hash, id_col)
    slice_totals = sliced.groupBy(group_col, SLICE_COL).agg(
        F.sum(amount_col).alias(amount_col)
    )
    slice_offset = F.sum(amount_col).over(
        Window.partitionBy(group_col).orderBy(SLICE_COL)
    ) - F.col(amount_col)
    local_offset = F.sum(amount_col).over(slice_window) - F.col(amount_col)
    with_offsets = sliced.join(
        slice_totals.select(group_col, SLICE_COL, slice_offset.alias("start")),
        [group_col, SLICE_COL],
    )
    return with_offsets.withColumn("start", F.col("start") + local_offset).drop(
        SLICE_COL
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the global rank: one plus the number of rows that sort strictly earlier.

    ``order_by`` holds sort expressions without asc/desc. Large groups of ties are also spread
    across slices. Inputs small enough to broadcast are ranked in one task, without materializing.
    """
    if is_broadcastable(df):
        return _rank_in_single_partition(df, order_by, rank_col)
    return rank_slices(
        slice_in_order(df, *order_by, F.xxhash64(*df.columns)), order_by, rank_col
    )


def rank_slices(
    sliced: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Like :func:`rank_rows`, for rows already sliced on ``order_by`` by :func:`slice_in_order`."""
    if is_broadcastable(sliced):
        return _rank_in_single_partition(sliced.drop(SLICE_COL), order_by, rank_col)
    sort_key = F.struct(
        *[_to_column(expr).alias(f"key_{n}") for n, expr in enumerate(order_by)]
    )
    sliced = sliced.withColumn("_tie", sort_key)
    # One count per slice is collected, and at most two carry rows per slice are broadcast.
    sizes = dict(sliced.groupBy(SLICE_COL).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[F.col(SLICE_COL)]
    rank = (
        offset
        + F.rank().over(Window.partitionBy(SLICE_COL).orderBy(*order_by))
        - F.col("_before")
    )
    carry = F.broadcast(_compute_slice_carry(sliced, ["_tie"], F.lit(None)))
    return _apply_slice_carry(sliced, carry, ["_tie"], {rank_col: rank}).drop(
        SLICE_COL, "_tie"
    )


def _rank_in_single_partition(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    return df.withColumn(
        rank_col, F.rank().over(Window.orderBy(*order_by)).cast("long")
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _compute_slice_carry(
    sliced: DataFrame, group_cols: Sequence[str], last_value: Column
) -> DataFrame:
    """Compute per-slice corrections for groups that span multiple slices.

    Each row holds the group's row count in earlier slices (``_before``) and in all other slices
    (``_elsewhere``), and its last value in the previous slice (``_last``).
    """
    slice_stats = sliced.groupBy(*group_cols, SLICE_COL).agg(
        F.count("*").alias("size"), last_value.alias("last")
    )
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COL)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_stats.select(
        F.struct(*group_cols, SLICE_COL).alias("_piece"),
        (F.sum("size").over(group_window) - F.col("size")).alias("_before"),
        (F.sum("size").over(unbounded_window) - F.col("size")).alias("_elsewhere"),
        F.lag("last").over(group_window).alias("_last"),
    ).filter("_elsewhere > 0")


def _apply_slice_carry(
    sliced: DataFrame,
    carry: DataFrame,
    group_cols: Sequence[str],
    columns: dict[str, Column],
) -> DataFrame:
    return (
        sliced.withColumn("_piece", F.struct(*group_cols, SLICE_COL))
        .join(carry, "_piece", "left")
        .fillna(0, ["_before", "_elsewhere"])
        .withColumns(columns)
        .drop(*carry.columns)
    )
