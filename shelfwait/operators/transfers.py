"""Assign copies to holds while minimising transfers between branches.

Once copies are allocated to a queue, it is optimal to fill each hold from its pickup branch until
that branch runs out. The remaining problem is allocating copies that can serve multiple queues.

* A queue that needs all of its candidates, such as a hold on a specific copy, reserves them first.
* A queue that shares none of the remaining copies may use them all.
* The other queues are solved by min-cost flow on aggregated counts. Copies at one branch that can
  serve the same queues form a *lot*, so a popular title adds only a few arcs per branch regardless
  of its copy count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.components import connected_components, build_star_edges
from shelfwait.distributed.flows import SINK, SOURCE, cheapest_flows
from shelfwait.distributed.ordering import add_row_numbers, add_cumulative_offsets
from shelfwait.distributed.skew import salted_join, get_shuffle_partitions
from shelfwait.operators.queues import queue_order
from shelfwait.storage.scratch import materialize

# Chunk size for exploding a queue's share of a lot into one row per copy.
COPIES_PER_STRETCH = 10_000

CANDIDATE_COLUMNS = ["record_id", "item_record_id", "from_branch"]
PAIR_COLUMNS = ["id", "placed_gmt", "to_branch", "item_record_id", "from_branch"]


def assign_nearest_copies(holds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign a distinct copy to every hold, minimising the number of transfers.

    Adds ``item_record_id``, ``from_branch`` and ``needs_trip`` to the holds. A transfer is needed
    unless both branches are non-null and equal. Within a queue, the oldest holds get local copies.

    Args:
        holds: a materialized table of ``id``, ``record_id``, ``placed_gmt`` and ``to_branch``. It
            must be possible to fill all of the holds at once.
        candidates: a materialized table of distinct pairs of ``record_id`` and an available
            ``item_record_id`` that can serve it, with the copy's ``from_branch``.
    """
    demand = holds.groupBy("record_id").agg(F.count("*").alias("holds"))
    supply = candidates.groupBy("record_id").agg(F.count("*").alias("copies"))
    queues = demand.join(supply, "record_id").selectExpr(
        "record_id", "holds = copies as forced"
    )
    candidates = salted_join(
        candidates.select(*CANDIDATE_COLUMNS),
        queues,
        "record_id",
        spread_by="item_record_id",
    )
    candidates = materialize(candidates, "offers")
    forced, optional = (
        candidates.filter(condition).select(*CANDIDATE_COLUMNS)
        for condition in ("forced", "not forced")
    )
    reserved_items = forced.select("item_record_id")
    remaining = salted_join(
        optional, reserved_items, "item_record_id", "left_anti", spread_by="record_id"
    )
    remaining = materialize(remaining, "open-offers")

    components = connected_components(
        build_star_edges(remaining, ["item_record_id"], "record_id")
    )
    components = components.toDF("record_id", "network")
    remaining = salted_join(
        remaining, components, "record_id", "left", spread_by="item_record_id"
    )
    remaining = materialize(remaining, "contests")
    pickups = holds.groupBy("record_id", "to_branch").agg(F.count("*").alias("holds"))
    allocated = _allocate_by_min_cost_flow(
        remaining.filter(F.isnotnull("network")), pickups.join(components, "record_id")
    )
    unshared = remaining.filter(F.isnull("network")).select(*CANDIDATE_COLUMNS)

    is_local = F.coalesce(F.col("from_branch") == F.col("to_branch"), F.lit(False))
    assignments = _pair_within_queues(holds, forced.union(unshared).union(allocated))
    return assignments.withColumn("needs_trip", ~is_local)


def _allocate_by_min_cost_flow(candidates: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return the candidates selected by a min-cost flow from ``pickups`` to the lots."""
    # A copy can serve an unbounded number of queues, so identify the set by a 128-bit digest.
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "record_id")) for seed in range(2)]
    lot_key = F.concat_ws(":", F.lit("lot"), *digest, "from_branch").alias("lot")
    copies = candidates.groupBy("network", "item_record_id", "from_branch").agg(lot_key)
    copies = materialize(add_row_numbers(copies, ["lot"], ["item_record_id"]), "lots")
    lots = copies.filter("position = 1").withColumnRenamed("group_size", "copies")
    first_copies = lots.select("item_record_id", "lot", "copies")
    choices = salted_join(
        candidates, first_copies, "item_record_id", spread_by="record_id"
    )

    flows = cheapest_flows(_build_flow_arcs(pickups, choices, lots))
    allocations = (
        flows.filter("record_id is not null and flow > 0")
        .groupBy("record_id", F.col("head").alias("lot"))
        .agg(F.sum("flow").alias("share"))
    )
    positions = _explode_lot_positions(materialize(allocations, "shares"))
    return positions.join(copies, ["lot", "position"]).select(*CANDIDATE_COLUMNS)


def _build_flow_arcs(
    pickups: DataFrame, choices: DataFrame, lots: DataFrame
) -> DataFrame:
    """Build arcs from holds to their queue's lots: cost 0 at the pickup branch, 1 for any branch.

    Only the arcs into a lot have a ``record_id``.
    """

    def build_arc(
        tail: Column, head: Column, capacity: str, cost: int = 0
    ) -> list[Column]:
        fields = {
            "tail": tail,
            "head": head,
            "capacity": F.col(capacity),
            "cost": F.lit(cost),
        }
        return [
            F.col("network"),
            *(value.alias(name) for name, value in fields.items()),
        ]

    def pickup_node(branch_col: str) -> Column:
        return F.concat_ws(":", F.lit("pickup"), "record_id", branch_col)

    queue_node = F.concat_ws(":", F.lit("queue"), "record_id")
    lot_node = F.col("lot")
    with_branch = choices.filter(F.isnotnull("from_branch"))
    local_arcs = with_branch.select(
        *build_arc(pickup_node("from_branch"), lot_node, "copies"), "record_id"
    )
    transfer_arcs = choices.select(
        *build_arc(queue_node, lot_node, "copies"), "record_id"
    )
    return (
        pickups.select(*build_arc(F.lit(SOURCE), pickup_node("to_branch"), "holds"))
        .union(
            pickups.select(
                *build_arc(pickup_node("to_branch"), queue_node, "holds", cost=1)
            )
        )
        .union(lots.select(*build_arc(lot_node, F.lit(SINK), "copies")))
        .unionByName(local_arcs.union(transfer_arcs), allowMissingColumns=True)
    )


def _explode_lot_positions(allocations: DataFrame) -> DataFrame:
    """Return one row for each lot ``position`` allocated to a queue."""
    first_position = F.col("start") + 1
    last_position = F.col("start") + F.col("share")
    chunk_end = F.least(F.col("stretch") + COPIES_PER_STRETCH - 1, last_position)
    return (
        add_cumulative_offsets(allocations, "lot", "record_id", "share")
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(first_position, last_position, F.lit(COPIES_PER_STRETCH))
            ),
        )
        .repartition(get_shuffle_partitions(allocations.sparkSession), "lot", "stretch")
        .select(
            "record_id",
            "lot",
            F.explode(F.sequence("stretch", chunk_end)).alias("position"),
        )
    )


def _pair_within_queues(holds: DataFrame, copies: DataFrame) -> DataFrame:
    """Pair holds with their queue's copies within each branch, then pair the rest across branches."""
    combined = holds.unionByName(copies, allowMissingColumns=True)
    combined = combined.withColumn("branch", F.coalesce("to_branch", "from_branch"))
    local_pairs = materialize(
        _pair_by_row_number(combined, "record_id", "branch"), "local-pairs"
    )
    is_matched = F.isnotnull("id") & F.isnotnull("item_record_id")
    cross_branch_pairs = _pair_by_row_number(
        local_pairs.filter(~is_matched), "record_id"
    )
    return local_pairs.filter(is_matched).union(
        cross_branch_pairs.filter(F.isnotnull("id"))
    )


def _pair_by_row_number(df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the n-th hold and the n-th copy of each group into one row."""
    flagged = df.withColumn("is_hold", F.isnotnull("id"))
    numbered = add_row_numbers(
        flagged, [*group_cols, "is_hold"], [*queue_order(), "item_record_id"]
    )
    merged = numbered.groupBy(*group_cols, "position").agg(
        *[F.max(name).alias(name) for name in PAIR_COLUMNS]
    )
    return merged.select("record_id", *PAIR_COLUMNS)
