"""State store settings for larger-than-memory state, and per-batch key lookups."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwait.storage.scratch import workspace

# State is stored on executor disks behind a bounded cache. Each batch writes only its changelog to
# the checkpoint, which is used to rebuild the state after executor loss.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, using ``STATE_STORE_SETTINGS`` as defaults for unset session configs.

    A query copies the configuration on start, so the session's is restored afterwards.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def lookup_by_batch_keys(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``lookup_df`` for the keys in each batch of ``keys_df``.

    A stream-static join would scan the table on every batch. Instead, ``lookup_df`` is a stream
    with one row per key, loaded in full in the first batch and kept in the state. Unmatched keys
    get nulls. Keys are pre-aggregated before the shuffle, so hot keys do not cause skew.
    """
    value_aggs = [
        F.max(name).alias(name)
        for name in lookup_df.columns
        if name not in keys_df.columns
    ]
    return (
        lookup_df.unionByName(
            keys_df.dropna().withColumn("_asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*keys_df.columns)
        .agg(*value_aggs, F.max("_asked").alias("_asked"))
        .filter("_asked")
        .drop("_asked")
    )


def foreach_batch_multiplexed(
    streams: Mapping[str, DataFrame], handler: Callable[..., None]
) -> DataStreamWriter:
    """Build one writer that calls ``handler`` with the batch id and each stream's rows by name.

    For an aggregation, these are the rows updated by the batch. They are materialized for the
    duration of the call, so ``handler`` can read them repeatedly while the state is updated once.
    They are read in the caller's session, as a stateful query's session cannot split skewed joins.
    """
    struct_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )

    def demultiplex_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(union_df.sparkSession, "batch") as materialize:
            materialized_df = materialize(batch_df)
            batch_dfs = {
                name: materialized_df.filter(F.isnotnull(name)).select(f"{name}.*")
                for name in streams
            }
            handler(batch_id, **batch_dfs)

    return union_df.writeStream.outputMode("update").foreachBatch(demultiplex_batch)
