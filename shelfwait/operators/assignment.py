"""Assign copies to holds, oldest hold first, when several queues compete for a copy.

The result matches a sequential greedy assignment in which each hold takes the available eligible
copy with the lowest ID. Equivalently, copies can be processed in ID order, each going to the oldest
eligible unassigned hold. The only state this requires is each queue's current offset.

* A queue with no shared copies is handled by a join: its n-th hold gets its n-th copy.
* Queues linked by shared copies form a connected component. Its candidates (``offers``), one per
  queue and copy, are processed in copy order, in a single pass if they fit in one slice of
  ``OFFERS_PER_SLICE`` rows.
* A larger component is split into slices. Each slice is processed independently from estimated
  queue offsets, and reprocessed if those offsets were wrong. The first slice is always correct and
  each iteration finalizes at least the next one, so a component of any size converges to the exact
  result. The iterations depend only on its rows, not on the session's partitioning.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.components import connected_components, build_star_edges
from shelfwait.distributed.ordering import add_row_numbers
from shelfwait.distributed.skew import add_group_aggregates, salted_join
from shelfwait.distributed.tasks import (
    Batches,
    map_batches,
    find_run_starts,
    rebatch_by_group,
)
from shelfwait.functions.numbers import floor_div
from shelfwait.functions.sorting import first_by
from shelfwait.operators.queues import queue_order
from shelfwait.session import run_steps_concurrently
from shelfwait.storage.scratch import materialize

# Maximum number of candidates a task must keep in memory at once.
OFFERS_PER_SLICE = 1_000_000

POSITION_KEY = ["record_id", "position"]
SLICE_KEY = ["component", "slice"]
CANDIDATE_COLUMNS = [*SLICE_KEY, "item_record_id", *POSITION_KEY]
CLAIMS_SCHEMA = (
    "component long, slice long, item_record_id long, record_id long, position long, "
    "placed_gmt timestamp_ntz, id long"
)


def assign_copies(holds: DataFrame, eligible_copies: DataFrame) -> DataFrame:
    """Return the ``holds`` that are assigned a copy, with that copy's ``item_record_id``.

    Args:
        holds: ``id``, ``record_id``, ``placed_gmt`` and any other columns.
        eligible_copies: distinct pairs of ``record_id`` and an available ``item_record_id`` that
            can fill its holds.
    """
    copies, queues = run_steps_concurrently(
        holds.sparkSession,
        lambda: _add_copy_positions(eligible_copies),
        lambda: add_row_numbers(holds, ["record_id"], queue_order()),
    )
    # A queue with n copies can fill at most its first n holds, so the rest can be pruned.
    paired = materialize(
        copies.join(queues, POSITION_KEY, "left").drop("group_size"), "paired"
    )
    candidate_holds = paired.filter(F.isnotnull("id"))

    has_shared_copies = F.isnotnull("component")
    competing_holds = candidate_holds.filter(has_shared_copies).drop("item_record_id")
    component_size = F.count("*").alias("offers")
    offers = add_group_aggregates(
        paired.filter(has_shared_copies),
        "component",
        component_size,
        spread_by=POSITION_KEY,
    )
    fits_one_slice = F.col("offers") <= OFFERS_PER_SLICE
    matches = _serve(
        offers.filter(fits_one_slice).withColumn("slice", F.lit(0).cast("long"))
    )
    matches = matches.select("id", "item_record_id")
    if not offers.filter(~fits_one_slice).isEmpty():
        matches = matches.union(
            _assign_until_converged(
                _slice_candidates(offers.filter(~fits_one_slice)), competing_holds
            )
        )
    assigned = candidate_holds.filter(~has_shared_copies).unionByName(
        matches.join(competing_holds, "id")
    )
    return assigned.select(*holds.columns, "item_record_id")


def _add_copy_positions(eligible_copies: DataFrame) -> DataFrame:
    """Add each copy's ``position`` in its queue, and a ``component`` if the queue shares copies."""
    eligible_copies = materialize(
        eligible_copies.select("record_id", "item_record_id"), "fits"
    )
    components = connected_components(
        build_star_edges(eligible_copies, ["item_record_id"], "record_id")
    )
    components = components.withColumnRenamed("node", "record_id")
    with_components = salted_join(
        eligible_copies, components, "record_id", "left", spread_by="item_record_id"
    )
    return add_row_numbers(with_components, ["record_id"], ["item_record_id"])


def _slice_candidates(offers: DataFrame) -> DataFrame:
    """Split the candidates into slices, allowing one copy's candidates to span several slices.

    Such a copy can be assigned only after all its slices are processed, so it must be the last copy
    in each of them. The first copy after each slice boundary therefore gets its own slice.
    """
    numbered = add_row_numbers(
        offers.select(
            "component", "item_record_id", F.struct(*POSITION_KEY).alias("place")
        ),
        ["component"],
        ["item_record_id", "place"],
    )
    slice_id = floor_div(F.col("position") - 1, F.lit(OFFERS_PER_SLICE)).alias("slice")
    sliced = numbered.select("component", slice_id, "item_record_id", "place.*")
    sliced = materialize(sliced, "offers")
    first_copies = sliced.groupBy(*SLICE_KEY).agg(
        F.min("item_record_id").alias("first_copy")
    )
    may_span_slices = (F.col("slice") > 0) & (
        F.col("item_record_id") == F.col("first_copy")
    )
    new_slice_id = 2 * F.col("slice") - may_span_slices.cast("int")
    return sliced.join(first_copies, SLICE_KEY).withColumn("slice", new_slice_id)


def _assign_until_converged(offers: DataFrame, holds: DataFrame) -> DataFrame:
    """Reprocess slices until their queue offsets converge, then return the hold-copy matches."""

    def compute_claims(df: DataFrame) -> DataFrame:
        hold_positions = holds.select(*POSITION_KEY, "placed_gmt", "id")
        return _serve(
            df.select(*CANDIDATE_COLUMNS).join(hold_positions, POSITION_KEY, "left")
        )

    claims = compute_claims(offers)
    while True:
        claims = materialize(claims, "claims")
        oldest_claim = first_by(F.struct("id", "record_id", *SLICE_KEY), *queue_order())
        matches = (
            claims.filter(F.isnotnull("id"))
            .groupBy("item_record_id")
            .agg(oldest_claim.alias("claim"))
            .select("item_record_id", "claim.*")
        )
        corrections = materialize(
            _compute_offset_corrections(claims, matches).filter("shift != 0"), "shifts"
        )
        if corrections.isEmpty():
            return matches.select("id", "item_record_id")
        stale_slices = corrections.select(*SLICE_KEY).distinct()
        to_reprocess = claims.join(stale_slices, SLICE_KEY).join(
            corrections, ["record_id", *SLICE_KEY], "left"
        )
        to_reprocess = to_reprocess.withColumn(
            "position", F.col("position") + F.zeroifnull("shift")
        )
        claims = claims.join(stale_slices, SLICE_KEY, "left_anti").unionByName(
            compute_claims(to_reprocess)
        )


def _compute_offset_corrections(offers: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each queue's start offset correction per slice from its matches in earlier slices."""
    cumulative_window = Window.partitionBy("record_id").orderBy("slice")
    expected_start = F.sum("advance").over(cumulative_window) - F.col("advance") + 1
    return (
        offers.select(*CANDIDATE_COLUMNS)
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("record_id", *SLICE_KEY)
        .agg(F.min("position").alias("start"), F.count("id").alias("advance"))
        .select(
            "record_id", *SLICE_KEY, (expected_start - F.col("start")).alias("shift")
        )
    )


def _serve(offers: DataFrame) -> DataFrame:
    """Replace the hold at each candidate's position with its matched hold, or null if unmatched."""
    sorted_offers = (
        offers.select(*CANDIDATE_COLUMNS, "placed_gmt", "id")
        .repartition(*SLICE_KEY)
        .sortWithinPartitions(*SLICE_KEY, "item_record_id")
    )
    return map_batches(sorted_offers, _assign_slices, CLAIMS_SCHEMA)


def _assign_slices(batches: Batches) -> Batches:
    for offers in rebatch_by_group(batches, SLICE_KEY):
        matched_holds = offers.select(["placed_gmt", "id"]).take(
            _match_hold_indices(offers)
        )
        columns = [*offers.select(CANDIDATE_COLUMNS).columns, *matched_holds.columns]
        yield from pa.table(columns, names=offers.column_names).to_batches()


def _match_hold_indices(offers: pa.Table) -> pa.Array:
    """Return the row index of each candidate's matched hold, or null if unmatched."""
    by_age, by_queue = (
        pc.sort_indices(offers, [(name, "ascending") for name in sort_keys]).to_numpy()
        for sort_keys in (["placed_gmt", "id"], [*SLICE_KEY, *POSITION_KEY])
    )
    queue_starts = find_run_starts(offers.take(by_queue), [*SLICE_KEY, "record_id"])
    row_to_queue = (queue_starts.searchsorted(by_queue.argsort(), "right") - 1).tolist()
    # Positions without a hold rank after all holds. A queue has one position per candidate.
    age_ranks = by_age.argsort()[by_queue].tolist()
    hold_count = len(offers) - offers["id"].null_count

    queue_heads = queue_starts.tolist()
    hold_indices = np.full(len(offers), -1)
    copy_bounds = [
        *find_run_starts(offers, [*SLICE_KEY, "item_record_id"]).tolist(),
        len(offers),
    ]
    # Each assignment depends on the previous ones, so this loop cannot be vectorized.
    for start, end in pairwise(copy_bounds):
        best_rank, best_row = min(
            (age_ranks[queue_heads[row_to_queue[i]]], i) for i in range(start, end)
        )
        if best_rank < hold_count:
            hold_indices[best_row] = by_queue[queue_heads[row_to_queue[best_row]]]
            queue_heads[row_to_queue[best_row]] += 1
    return pa.array(hold_indices, mask=hold_indices < 0)
