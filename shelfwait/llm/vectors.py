"""Helpers to process vector columns as matrices within tasks and sum small arrays across tasks.

A vector is *valid* if it has the table's number of dimensions and every element is finite.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import Batches, map_batches, ship_package


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN elements."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def as_doubles(column: str) -> Column:
    """Cast a vector column to the ``array<double>`` that tasks expect, even if it is all null."""
    return F.col(column).cast("array<double>")


def infer_dimensions(rows: DataFrame, column: str) -> int:
    """Return the most common length of finite, non-empty vectors (largest on a tie, 0 if none)."""
    finite_vectors = rows.select(as_doubles(column).alias("vector")).filter(
        is_finite("vector")
    )
    length_counts = (
        finite_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .filter("length > 0")
    )
    return (
        length_counts.select(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 0
    )


def to_valid_matrix(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (
        dimensions or -1
    )
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(is_valid.sum(), dimensions)
    finite_mask = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = finite_mask
    return is_valid, matrix[finite_mask]


def make_vector_udf(
    spark: SparkSession,
    function: Callable[[np.ndarray], pa.Array],
    dimensions: int,
    return_type: str,
) -> Callable[[str], Column]:
    """Build a UDF that applies ``function`` to matrices of valid vectors; others map to null."""

    def apply(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = to_valid_matrix(vectors, dimensions)
        return function(matrix).take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    ship_package(spark)
    return lambda column: F.arrow_udf(apply, return_type)(as_doubles(column))


def sum_over_vectors(
    rows: DataFrame,
    column: str,
    dimensions: int,
    term: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    kind: str = "double",
) -> np.ndarray:
    """Sum the ``double`` or ``long`` arrays that ``term`` returns for each batch of valid vectors.

    Each task computes a partial sum, and the partial sums are combined element-wise in a shuffle.
    The driver therefore collects only one array of ``shape``, regardless of the number of tasks.
    """

    def sum_partition(batches: Batches) -> Batches:
        matrices = (to_valid_matrix(batch[0], dimensions)[1] for batch in batches)
        total = np.ravel(sum(map(term, filter(len, matrices))))
        indices = np.flatnonzero(total)
        if len(indices):
            yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = map_batches(
        rows.select(as_doubles(column)), sum_partition, f"cell long, value {kind}"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow()
    indices, values = (col.to_numpy() for col in sums.columns)
    total = np.zeros(shape, values.dtype)
    total.flat[indices] = values
    return total
