"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfwait.storage.folder import OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that Python deletes on exit."""
    return tempfile.TemporaryDirectory(prefix="shelfwait-", ignore_cleanup_errors=True)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_checkpoint_root(spark), f"shelfwait-{label}")
    folder.discard_on_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch table, and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning
    for each reader, and gives the optimizer accurate size statistics.
    """
    return _store(rows, create_scratch_dir(rows.sparkSession, label))


def materialize_partitioned(
    rows: DataFrame, label: str, column: str, parts: int
) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``column`` to allow partition pruning.

    The column is expected to have at most ``parts`` distinct values. Each task keeps one file
    writer open per value, which avoids buffering and sorting all its rows first.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, label)
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(MAX_FILE_WRITERS_KEY, parts + 1)
    try:
        rows.write.parquet(path, "append", column)
    finally:
        spark.conf.set(MAX_FILE_WRITERS_KEY, original_limit)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits.

    The tables are read back with ``spark``, regardless of the input DataFrame's session.
    """
    folder = OwnedFolder(spark, get_checkpoint_root(spark), f"shelfwait-{label}")
    table_ids = count()

    def materialize_temp(rows: DataFrame) -> DataFrame:
        path = folder / f"table-{next(table_ids)}"
        materialized_df = _store(rows, path)
        if rows.sparkSession is spark:
            return materialized_df
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize_temp
    finally:
        folder.discard()


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
