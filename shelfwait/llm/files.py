"""Stream raw file bytes through Spark's text reader, so any path that Spark supports works.

Spark's binary reader loads a whole file into one row. The text reader splits large files,
decompresses on the fly and preserves bytes, so a file can be rebuilt by joining its "lines" with the
separator. A task holds one Arrow batch in memory, or the longest run of bytes without a separator.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import Batches, find_run_starts

# The text reader silently strips the UTF-8 BOM from the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_fragments(
    spark: SparkSession,
    path: str,
    separator: bytes,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory or glob as ``fragment`` rows delimited by an ASCII ``separator``.

    Each row also has the ``file`` URI, its stored size ``n_bytes``, and the input ``split`` offset,
    which orders splits within the file. ``split_id`` is a hash of ``file`` and ``split``.
    """
    lines = spark.read.options(**options or {}).text(
        path, lineSep=separator.decode("ascii")
    )
    file_path = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    return lines.select(
        F.xxhash64(file_path, split_start).alias("split_id"),
        file_path.alias("file"),
        F.col("_metadata.file_size").alias("n_bytes"),
        split_start.alias("split"),
        F.col("value").cast("binary").alias("fragment"),
    )


def iter_file_splits(
    batches: Batches, separator: bytes
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each split's metadata and byte blocks. The separator between blocks is omitted."""

    def iter_blocks() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            for start, stop in pairwise(
                [*find_run_starts(batch, ["split_id"]).tolist(), len(batch)]
            ):
                (metadata,) = batch.drop_columns("fragment")[
                    start : start + 1
                ].to_pylist()
                fragments = pa.ListArray.from_arrays([start, stop], batch["fragment"])
                yield metadata, pc.binary_join(fragments, separator)[0].as_py()

    for metadata, split_blocks in groupby(iter_blocks(), key=lambda block: block[0]):
        yield metadata, (content for _, content in split_blocks)
