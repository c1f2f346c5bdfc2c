"""Read holds as a stream and run streaming jobs over it."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_validated_catalog,
    get_table_filename,
)
from shelfwait.sources.schemas import SCHEMAS
from shelfwait.storage.folder import Folder, OwnedFolder
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import create_scratch_dir
from shelfwait.storage.tables import BatchedTable, MergeStrategy, unchanged
from shelfwait.streaming.state import foreach_batch_multiplexed, start_query

# By default Spark ignores files over a week older than the newest. Late files must be processed.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FeedConfig:
    """Input location and trigger settings for the holds stream.

    Attributes:
        folder: landing directory for Parquet files of new holds. Defaults to the source's holds
            table.
        bytes_per_batch: maximum input size per batch, unless a single file is larger.
        interval: processing-time trigger interval, such as ``"1 minute"``, to keep the job running.
            By default the job processes all available data and then returns.
    """

    folder: str | None = None
    bytes_per_batch: int = 256 * 1024**3
    interval: str | None = None


DEFAULT_FEED_CONFIG = FeedConfig()


class HoldStream:
    """Manages one job's ``holds`` stream, its queries, and its checkpoint and output directory.

    Args:
        settings: parameters that the results depend on. A restart with different values fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        feed: FeedConfig,
        output_dir: str | None,
        job: str,
        **settings: object,
    ) -> None:
        if feed.folder is None and isinstance(source, Catalog):
            raise ValueError("a source given as a catalog needs a feed folder")
        if feed.folder is None:
            open_validated_catalog(spark, source, "holds")
        self._spark = spark
        self._feed = feed
        self._root = Folder(
            spark, f"{output_dir or create_scratch_dir(spark, 'stream')}/{job}"
        )
        self._root.pin_settings(job=job, **settings)
        self._writers: dict[str, DataStreamWriter] = {}
        # Use a glob pattern so that the table can be either a single file or a directory.
        location = feed.folder or f"{source}/{{{get_table_filename('holds')}}}"
        self.holds = self._arrivals(location, SCHEMAS["holds"])

    def table(
        self, name: str, schema: str, merge_strategy: MergeStrategy = unchanged
    ) -> BatchedTable:
        """Open a sink table for this job that tracks writes by streaming batch id."""
        return BatchedTable(
            self._spark, self._root / name, schema, merge_strategy, numbered=True
        )

    def preloaded(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        """Stream a static table in full in the first batch. The table is not rebuilt on restart."""
        snapshot = Publication(self._spark, self._root / name)
        if not snapshot.current():
            with snapshot.publish() as draft:
                draft.notes = {
                    "schema": draft.write_table(name, build_table()).schema.toDDL()
                }
        return self._spark.readStream.schema(snapshot.notes()["schema"]).parquet(
            snapshot.path_of(name)
        )

    def relayed(
        self,
        name: str,
        schema: str,
        transform: Callable[..., DataFrame],
        **streams: DataFrame,
    ) -> DataFrame:
        """Apply ``transform`` to each batch of ``streams``, passed by name, and stream the result.

        Without a watermark a query supports only one aggregation, so the transform runs as a
        separate query. Exactly-once delivery relies on a directory rename, which must be atomic.
        """
        folder = Folder(self._spark, self._root / name)

        def write_batch(batch_id: int, **batch_dfs: DataFrame) -> None:
            if (batch_dir := f"batch-{batch_id}") not in folder:
                staging_dir = OwnedFolder(self._spark, folder.path, "staged")
                transform(**batch_dfs).write.mode("append").parquet(staging_dir.path)
                staging_dir.rename(folder / batch_dir)

        self._writers[f"{name}_checkpoint"] = foreach_batch_multiplexed(
            streams, write_batch
        )
        return self._arrivals(folder / "batch-*/*.parquet", schema)

    def fill(
        self, table: BatchedTable, df: DataFrame, transform: MergeStrategy = unchanged
    ) -> None:
        """Run the job, applying ``transform`` to each batch of ``df`` and writing it to ``table``.

        For an aggregation, each batch contains the updated rows. ``transform`` must read its input
        exactly once.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in table:
                # A replayed batch must still be computed, so that its state is committed.
                batch_df.write.format("noop").mode("append").save()
            table.add(transform(batch_df), batch_id)

        self.run(df.writeStream.outputMode("update").foreachBatch(write_batch))

    def append(self, df: DataFrame, name: str, partition_by: str) -> DataFrame:
        """Run the job, appending ``df`` exactly once to a Parquet sink, and read the result."""
        path = self._root / name
        self.run(
            df.writeStream.format("parquet")
            .partitionBy(partition_by)
            .option("path", path)
        )
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def run(self, final_writer: DataStreamWriter) -> None:
        """Run the queries sequentially or, with a trigger interval, concurrently until one ends."""
        with ExitStack() as stack:
            queries = []
            for checkpoint, writer in (
                self._writers | {"checkpoint": final_writer}
            ).items():
                writer = writer.option("checkpointLocation", self._root / checkpoint)
                if self._feed.interval:
                    writer = writer.trigger(processingTime=self._feed.interval)
                else:
                    writer = writer.trigger(availableNow=True)
                queries.append(start_query(self._spark, writer))
                stack.callback(queries[-1].stop)
                if not self._feed.interval:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass

    def _arrivals(self, location: str, schema: StructType | str) -> DataFrame:
        options = {
            "maxBytesPerTrigger": self._feed.bytes_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        return (
            self._spark.readStream.schema(schema).options(**options).parquet(location)
        )
