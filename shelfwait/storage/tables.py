"""Merge-on-read Parquet tables where each batch is written independently and exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.storage.folder import Folder
from shelfwait.storage.publication import Publication

VERSION_COLUMN = "_version"

# Merges rows from multiple batches into the current rows. Must also accept its own output.
MergeStrategy = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is. This is the merge strategy for append-only tables."""
    return rows


def upsert_by_key(*key_cols: str) -> MergeStrategy:
    """Return an upsert strategy: a batch replaces all earlier rows for the keys it contains."""

    def get_latest_records(rows: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*key_cols).orderBy(F.desc(VERSION_COLUMN))
        )
        return (
            rows.withColumn("_recency", version_rank)
            .filter("_recency = 1")
            .drop("_recency")
        )

    return get_latest_records


@dataclass
class _TableMetadata:
    """Table metadata stored with each commit. ``part_bytes`` lists the oldest part first."""

    version: int = 0
    batches: list[str] = field(default_factory=list)
    part_bytes: dict[str, int] = field(default_factory=dict)


class BatchedTable:
    """A table where each batch adds one part, committed atomically with the batch id.

    Parts are merged on read with ``merge_strategy``. To limit their number, the most recent parts
    are compacted once their total size reaches ``fold_ratio`` times the largest among them. This
    avoids rewriting a large part for a few small batches.

    Args:
        numbered: whether batch ids are increasing numbers, as in a stream. If so, only the latest
            id is tracked.
    """

    fold_ratio = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_strategy: MergeStrategy = unchanged,
        numbered: bool = False,
    ) -> None:
        self._spark = spark
        self._publication = Publication(spark, path)
        self._combine = merge_strategy
        self._numbered = numbered
        # A relation that the optimizer recognizes as empty, so it can eliminate joins with it.
        null_struct = (
            F.lit(None).cast(f"struct<{schema}, {VERSION_COLUMN} int>").alias("row")
        )
        self._empty = (
            spark.range(1).select(null_struct).select("row.*").filter(F.lit(False))
        )

    def batches(self) -> list[str]:
        """Return the tracked ids of committed batches, oldest first."""
        return self._layout().batches

    def __contains__(self, batch_id: object) -> bool:
        if self._numbered:
            return any(batch_id <= int(latest_id) for latest_id in self.batches())
        return str(batch_id) in self.batches()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally filtered by ``keys``, a materialized one-column table."""
        part_paths = list(self._publication.current().values())
        df = self._scan(part_paths)
        if keys is not None and part_paths:
            df = KeyFilter(keys).select(df, *keys.columns)
        return (self._combine(df) if len(part_paths) > 1 else df).drop(VERSION_COLUMN)

    def add(self, rows: DataFrame, batch_id: object) -> None:
        """Write one batch of already merged ``rows``. Previously committed batches are skipped."""
        if batch_id in self:
            return
        metadata = self._layout()
        paths = self._publication.current()
        with self._publication.publish() as draft:

            def write_part(prefix: str, part_df: DataFrame) -> None:
                name = f"{prefix}-{metadata.version}"
                paths[name] = draft.path_for(name)
                versioned_df = part_df.withColumn(
                    VERSION_COLUMN, F.lit(metadata.version)
                ).to(self._empty.schema)
                versioned_df.write.parquet(paths[name])
                metadata.part_bytes[name] = Folder(self._spark, paths[name]).size()

            write_part("part", rows)
            if parts_to_compact := self._outgrown(metadata.part_bytes):
                write_part(
                    "fold",
                    self._combine(
                        self._scan([paths[name] for name in parts_to_compact])
                    ),
                )
            for name in parts_to_compact:
                draft.withdrawn.add(name)
                del metadata.part_bytes[name]
            metadata.batches = [
                *([] if self._numbered else metadata.batches),
                str(batch_id),
            ]
            metadata.version += 1
            draft.notes = asdict(metadata)

    def _outgrown(self, part_bytes: dict[str, int]) -> list[str]:
        names, sizes = zip(*part_bytes.items(), strict=True)
        for start in range(len(sizes) - 1):
            if sum(sizes[start:]) >= self.fold_ratio * max(sizes[start:]):
                return list(names[start:])
        return []

    def _layout(self) -> _TableMetadata:
        notes = self._publication.notes()
        outputs = self._publication.current()
        if outputs and "part_bytes" not in notes:
            raise ValueError(
                f"{min(outputs.values())} has another layout; rebuild it elsewhere"
            )
        return _TableMetadata(**notes)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(*paths) if paths else self._empty
