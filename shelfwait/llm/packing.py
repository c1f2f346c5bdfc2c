"""Best-fit bin packing of documents into training sequences, in bulk-synchronous supersteps.

Each superstep range-sorts the pending pieces and the gaps (free space in open sequences) by size,
descending. Assignment then reduces to bracket matching: with gaps as opening brackets and pieces
as closing ones, each piece, longest first, is matched to the smallest free gap that fits it. A
bracket's nesting *level* is computed from its rank and a prefix scan over the range partitions, so
the sweep does not have to run in a single task. Rank breaks ties between equal-length pieces
competing for equal-size gaps. The gaps are then reduced by the space used, and unmatched pieces
carry over to the next superstep.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import Batches
from shelfwait.llm.batches import (
    to_binary_array,
    chunks,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from shelfwait.llm.corpus import deduplicate_by_id, select_texts
from shelfwait.llm.word_encoder import worker_encoder
from shelfwait.session import create_literal_df
from shelfwait.storage.scratch import Materializer, materialize, workspace

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Identifies a run: the gaps or the pieces of one size within one range partition.
RUN_KEY = ("size", "is_piece", "range")
# When at most this many pieces fit in a sequence, the leftover gaps justify a separate superstep.
FEW_PER_SEQUENCE = 4


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every piece except a document's last has full length.

    A null or empty ``text`` yields one piece containing only ``end_id``. Texts are never truncated.
    Rows with a null id are dropped, and rows are deduplicated by id, keeping the maximum text.
    Other columns are ignored. Empty input produces empty output.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            encoder = worker_encoder(broadcast_tokenizer.value)
            for rows in chunks(batch["text"]):
                token_ids, offsets = encoder.encode_with_end(
                    batch["text"][rows], end_id
                )
                yield _build_piece_batch(
                    batch["doc_id"][rows], token_ids, offsets, capacity
                )

    return map_text_batches(
        deduplicate_by_id(select_texts(documents), "doc_id"),
        tokenize_and_split,
        PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` based on its ``length``.

    Sequences are filled contiguously from offset 0 and never exceed ``capacity``. Ties on length
    are broken by row order, and duplicate rows are separate pieces. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all others pass through. Rows whose length is null or outside
    1 to ``capacity`` cannot be placed and get nulls. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    indexed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
    )
    indexed = materialize(indexed, "pieces")
    sizes = indexed.select("id", F.col("row.length").cast("long").alias("size"))
    with workspace(spark, "packing") as store:
        assignments = _assign_sequences(
            sizes.filter(F.col("size").between(1, capacity)), capacity, store
        )
        sequence_window = Window.partitionBy("sequence").orderBy(F.desc("size"), "id")
        placements = assignments.select(
            "id",
            F.first("id").over(sequence_window).alias("sequence_id"),
            (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
        )
        placements = materialize(placements, "places")
    return indexed.join(placements, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its total ``length`` and ``ids`` in offset order."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


@dataclass(frozen=True)
class Sweep:
    """A superstep's runs in sweep order: at most two per size, plus one per range partition."""

    size: np.ndarray
    is_piece: np.ndarray
    range: np.ndarray
    first_place: np.ndarray
    count: np.ndarray

    @classmethod
    def over(cls, ranked: DataFrame) -> Sweep:
        runs = ranked.groupBy(*RUN_KEY).agg(F.min("place"), F.count("*")).toArrow()
        sort_keys = [
            (name, "descending" if name == "size" else "ascending") for name in RUN_KEY
        ]
        return cls(*(column.to_numpy() for column in runs.sort_by(sort_keys).columns))

    def sequences_wanted(self, capacity: int) -> int:
        """Return the number of sequences to open now, a lower bound on the number still needed.

        While long pieces lack space, sequences are opened for only one size class (lengths with the
        same number of pieces per sequence). Opening more would spread those pieces over too many
        sequences and fragment the free space.
        """
        lower_bounds = self._sequences_needed(capacity)
        if not len(overflow_lengths := np.flatnonzero(lower_bounds[1:] > 0) + 1):
            return 0
        per_sequence = capacity // overflow_lengths[-1]
        length_cutoff = (
            capacity // (per_sequence + 1) if per_sequence <= FEW_PER_SEQUENCE else 0
        )
        return int(lower_bounds[length_cutoff + 1 :].max())

    def _sequences_needed(self, capacity: int) -> np.ndarray:
        """Return, per length, a lower bound on new sequences for pending pieces at least that long.

        Only gaps at least that long can hold them. The bound considers both token and piece counts.
        """
        piece_counts, gap_counts = (
            np.bincount(self.size[mask], self.count[mask], self.size.max() + 1).astype(
                np.int64
            )
            for mask in (self.is_piece, ~self.is_piece)
        )
        lower_bounds = -(
            -_suffix_sums((piece_counts - gap_counts) * np.arange(len(gap_counts)))
            // capacity
        )
        pieces_at_least = _suffix_sums(piece_counts)
        gaps_at_least = _suffix_sums(gap_counts)
        for length in np.flatnonzero(piece_counts):
            overflow = pieces_at_least[length] - gaps_at_least[length::length].sum()
            lower_bounds[length] = max(
                lower_bounds[length], -(-overflow // (capacity // length))
            )
        return lower_bounds

    def opening(self, num_sequences: int, capacity: int) -> Sweep:
        """Return a copy with a run of empty sequences prepended, under the sentinel range -1."""
        run = (capacity, False, -1, 0, num_sequences)
        return Sweep(
            *(np.r_[head, rest] for head, rest in zip(run, vars(self).values()))
        )

    def levels(self) -> dict[str, np.ndarray]:
        """Return each run's brackets per row, starting level and lowest matched level.

        A gap opens one bracket for each time the longest pending piece fits into it, so that short
        pieces do not need one superstep each.
        """
        max_piece_size = self.size[self.is_piece].max()
        brackets = np.where(
            self.is_piece, 1, np.maximum(self.size // max_piece_size, 1)
        )
        depth = lengths_to_offsets(np.where(self.is_piece, -1, brackets) * self.count)
        prefix_min = np.minimum.accumulate(depth)[:-1]
        suffix_min = np.minimum.accumulate(depth[::-1])[::-1][1:]
        return {
            **{name: getattr(self, name) for name in (*RUN_KEY, "first_place")},
            "turn": np.arange(len(brackets)),
            "brackets": brackets,
            "depth": depth[:-1],
            "lowest": np.where(self.is_piece, prefix_min, suffix_min),
        }


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _assign_sequences(
    sizes: DataFrame, capacity: int, store: Materializer
) -> DataFrame:
    """Return the ``id``, ``size`` and assigned ``sequence`` of every piece.

    Each superstep assigns at least the longest pending piece.
    """
    # No two pieces over half the capacity can share a sequence, so each opens one.
    is_large = 2 * F.col("size") > capacity
    assignments = [sizes.filter(is_large).withColumn("sequence", F.col("id"))]
    state = sizes.select(
        "id",
        F.when(is_large, capacity - F.col("size"))
        .otherwise(F.col("size"))
        .alias("size"),
        (~is_large).alias("is_piece"),
    ).filter("size > 0")
    while state is not None:
        ranked = store(_range_sort(state))
        sweep = Sweep.over(ranked)
        if not sweep.is_piece.any():
            break
        matched, state = _run_superstep(
            ranked, sweep, capacity, len(assignments), store
        )
        assignments.append(matched)
    return reduce(DataFrame.unionByName, assignments)


def _range_sort(state: DataFrame) -> DataFrame:
    sort_keys = (F.desc("size"), "is_piece", "id")
    return (
        state.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )


def _run_superstep(
    ranked: DataFrame, sweep: Sweep, capacity: int, step: int, store: Materializer
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pieces assigned in this superstep and the next state (None if no pieces remain)."""
    spark = ranked.sparkSession
    num_new_sequences = sweep.sequences_wanted(capacity)
    # Use a separate block of negative ids per superstep so they cannot collide with piece ids.
    new_sequences = spark.range(num_new_sequences).select(
        (F.col("id") - (step << 40)).alias("id"),
        F.lit(capacity).alias("size"),
        F.lit(False).alias("is_piece"),
        F.lit(-1).alias("range"),
        F.col("id").alias("place"),
    )
    sweep = sweep.opening(num_new_sequences, capacity)
    levels = sweep.levels()
    rank = F.col("place") - F.col("first_place")
    level_offset = F.when(F.col("is_piece"), -rank - 1).otherwise(
        rank * F.col("brackets")
    )
    with_levels = (
        ranked.unionByName(new_sequences)
        .join(F.broadcast(create_literal_df(spark, **levels)), list(RUN_KEY))
        .withColumn("level", F.col("depth") + level_offset)
    )
    matched = store(_match_pieces_to_gaps(with_levels))

    has_unmatched = sweep.is_piece & (levels["depth"] - sweep.count < levels["lowest"])
    if not has_unmatched.any():
        return matched, None
    unmatched = with_levels.filter("is_piece AND level < lowest").select(
        "id", "size", "is_piece"
    )
    gap_deltas = matched.select(
        F.col("sequence").alias("id"), (-F.col("size")).alias("size")
    )
    gaps = (
        ranked.unionByName(new_sequences)
        .filter("NOT is_piece")
        .select("id", "size")
        .unionByName(gap_deltas)
        .groupBy("id")
        .agg(F.sum("size").alias("size"), F.lit(False).alias("is_piece"))
        .filter(F.col("size") >= int(sweep.size[has_unmatched].min()))
    )
    return matched, unmatched.unionByName(gaps)


def _match_pieces_to_gaps(df: DataFrame) -> DataFrame:
    """Match each piece to the preceding gap on its level. A run has at most one row per level."""
    max_level = F.col("level") + F.col("brackets") - 1
    matched_levels = F.sequence(F.greatest("level", "lowest"), max_level)
    return (
        df.filter(max_level >= F.col("lowest"))
        .select(
            "id", "size", "is_piece", "turn", F.explode(matched_levels).alias("level")
        )
        .withColumn(
            "sequence", F.lag("id").over(Window.partitionBy("level").orderBy("turn"))
        )
        .filter("is_piece")
        .select("id", "size", "sequence")
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    boundaries = np.r_[offsets[doc_indices] + piece_indices * capacity, len(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(boundaries),
            "ids": to_binary_array(token_ids.astype("<u4"), boundaries),
        }
    )
