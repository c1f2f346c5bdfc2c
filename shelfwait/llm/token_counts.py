"""Count tokens per document in flat token files that have no index.

Each file contains only little-endian token ids, with an end-of-document id after every document.
Files are read in blocks, and each block is searched independently for that id at every byte
offset. Prefix scans over one summary row per block then compute each block's file offset, which
determines the matches that are token-aligned, and resolve documents that start in an earlier
block. Each scan runs first within each file split, then across splits.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import Batches
from shelfwait.functions.numbers import floor_div
from shelfwait.llm.batches import to_list_array, map_text_batches
from shelfwait.llm.files import BYTE_ORDER_MARK, read_fragments, iter_file_splits
from shelfwait.storage.scratch import materialize

MATCHES_SCHEMA = (
    "file string, n_bytes long, split long, block long, next long, matches array<long>"
)


def count_tokens(
    spark: SparkSession, path: str, end_id: int, token_bytes: int = 2
) -> DataFrame:
    """Return ``file``, ``doc_index``, ``start``, ``n_tokens`` and ``terminated`` per document.

    ``doc_index`` is zero-based within each file, ``start`` is a token offset, and ``n_tokens``
    excludes the ``end_id``. Two consecutive end ids delimit an empty document, and a document may
    span any number of blocks. Data after a file's last end id forms a document with ``terminated``
    set to false; a partial token at the end of the file is not counted. Identical files are counted
    separately, and empty files or an empty directory produce no rows.

    Args:
        path: directory or glob of uncompressed files. Spark splits them like any other input.
        token_bytes: token width in bytes: 1, 2, 4 or 8.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= end_id < 256**token_bytes:
        raise ValueError(f"cannot search {token_bytes}-byte tokens for id {end_id}")
    # Split on a byte that is not part of the end id, so an end id never spans a block boundary.
    separator = bytes([min(set(range(10, 128)) - set(end_id.to_bytes(token_bytes)))])
    token_type = np.dtype(f"<u{token_bytes}")
    search = partial(
        _find_end_tokens, separator=separator, end_id=end_id, token_type=token_type
    )
    matches = map_text_batches(
        read_fragments(spark, path, separator), search, MATCHES_SCHEMA
    )
    blocks = materialize(
        _add_block_offsets(materialize(matches, "matches"), token_bytes), "separators"
    )
    return _extract_document_spans(
        blocks.join(_compute_block_carryover(blocks), ["file", "block"]), token_bytes
    )


def _find_end_tokens(
    batches: Batches, separator: bytes, end_id: int, token_type: np.dtype
) -> Batches:
    """Yield split-relative byte offsets of each ``block``, the ``next`` one, and end id matches."""
    for split_info, blocks in iter_file_splits(batches, separator):
        start, metadata = 0, split_info | {"file": unquote(split_info["file"])}
        for block in blocks:
            # Restore a possibly stripped BOM. If there was none, its matches get negative offsets.
            bom = b"" if start or split_info["split"] else BYTE_ORDER_MARK
            n_positions = max(len(bom) + len(block) - token_type.itemsize + 1, 0)
            candidate_ids = np.ndarray(n_positions, token_type, bom + block, strides=1)
            matches = np.flatnonzero(candidate_ids == end_id) + start - len(bom)
            row = {name: [metadata[name]] for name in ("file", "n_bytes", "split")}
            row |= {
                "block": [start],
                "next": [start := start + len(block) + len(separator)],
            }
            yield pa.record_batch(
                row | {"matches": to_list_array(matches, [0, len(matches)])}
            )


def _add_block_offsets(matches: DataFrame, token_bytes: int) -> DataFrame:
    """Compute each block's file offset, and the token indices of its end ids as ``ends``."""
    split_window = Window.partitionBy("file").orderBy("split")
    total_bytes = F.sum("length").over(Window.partitionBy("file"))
    # A file without a trailing separator is one byte shorter than the sum of its block lengths.
    unread_bytes = F.col("n_bytes") - total_bytes
    bom_bytes = (
        F.when(unread_bytes.between(-1, 0), 0)
        .when(
            (unread_bytes - len(BYTE_ORDER_MARK)).between(-1, 0), len(BYTE_ORDER_MARK)
        )
        .otherwise(
            F.raise_error(F.concat("file", F.lit(" is compressed or has changed")))
        )
    )
    offset = bom_bytes + F.sum("length").over(split_window) - F.col("length")
    splits = (
        matches.groupBy("file", "n_bytes", "split")
        .agg(F.max("next").alias("length"))
        .select(
            "file",
            "split",
            offset.alias("offset"),
            (bom_bytes + total_bytes).alias("last_next"),
        )
    )

    match_offsets = F.transform("matches", lambda match: match + F.col("offset"))
    aligned_offsets = F.filter(
        match_offsets, lambda pos: (pos >= 0) & (pos % token_bytes == 0)
    )
    return matches.join(splits, ["file", "split"]).select(
        "file",
        "n_bytes",
        "split",
        (F.col("offset") + F.col("block")).alias("block"),
        floor_div(F.col("n_bytes"), F.lit(token_bytes)).alias("stop"),
        F.expr("offset + next = last_next").alias("is_last"),
        F.transform(
            aligned_offsets, lambda pos: floor_div(pos, F.lit(token_bytes))
        ).alias("ends"),
    )


def _compute_block_carryover(blocks: DataFrame) -> DataFrame:
    """For each block, count the file's earlier documents and find where the current one starts."""
    summaries = blocks.select(
        "file",
        "block",
        "split",
        F.size("ends").alias("documents"),
        (F.array_max("ends") + 1).alias("next_start"),
    )
    splits = summaries.groupBy("file", "split").agg(
        F.sum("documents").alias("documents"), F.max("next_start").alias("next_start")
    )
    block_scan = _scan(summaries, ["file", "split"], "block", "near")
    split_scan = _scan(splits, ["file"], "split", "far")
    return block_scan.join(split_scan, ["file", "split"]).select(
        "file",
        "block",
        (F.col("near.documents") + F.col("far.documents")).alias("earlier"),
        F.greatest("near.next_start", "far.next_start", F.lit(0)).alias("open_start"),
    )


def _scan(
    summaries: DataFrame, partition_cols: list[str], order_col: str, output_col: str
) -> DataFrame:
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        F.coalesce(F.sum("documents").over(preceding), F.lit(0)).alias("documents"),
        F.max("next_start").over(preceding).alias("next_start"),
    )
    return summaries.select(*partition_cols, order_col, carry.alias(output_col))


def _extract_document_spans(blocks: DataFrame, token_bytes: int) -> DataFrame:
    tail_start = F.coalesce(F.array_max("ends") + 1, "open_start")
    has_tail = F.col("is_last") & (tail_start * token_bytes < F.col("n_bytes"))
    ends = F.when(has_tail, F.array_append("ends", F.col("stop"))).otherwise(
        F.col("ends")
    )
    spans = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("earlier") + index).alias("doc_index"),
            F.coalesce(F.get("ends", index - 1) + 1, "open_start").alias("start"),
            end.alias("end"),
        ),
    )
    return (
        blocks.withColumn("ends", ends)
        .select("file", "stop", F.inline(spans))
        .select(
            "file",
            "doc_index",
            "start",
            (F.col("end") - F.col("start")).alias("n_tokens"),
            (F.col("end") < F.col("stop")).alias("terminated"),
        )
    )
