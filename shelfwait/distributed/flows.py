"""Minimum-cost flow over many networks at once, each of any size.

Two steps alternate until all supply reaches the sink. First, each node's distance to the sink is
computed in the residual graph, by cost and then by hop count. Excess flow is then pushed as far as
possible along shortest paths. Each arc has a reverse arc with negated cost that cancels its flow.
Because flow only follows shortest paths, the final flow is optimal (Goldberg and Tarjan, "Finding
minimum-cost circulations by successive approximation", 1990, here with exact distances).

Networks that fit in one task are solved in batches on arrays. Larger ones run the same steps as
joins, with a few Spark jobs per hop. Both solvers saturate a node's outgoing arcs in order of head
node hash, so they return the same solution when several flows are optimal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import add_cumulative_offsets
from shelfwait.distributed.skew import (
    HotKeys,
    add_group_aggregates,
    find_hot_keys,
    salted_join,
)
from shelfwait.distributed.tasks import Batches, map_batches, rebatch_by_group
from shelfwait.storage.scratch import Materializer, materialize, workspace

SOURCE, SINK = "source", "sink"

# Maximum number of arcs in a network that is solved within a single task.
ARCS_PER_TASK = 1_000_000
# Arc length is cost times this factor plus one hop, so hop count only breaks ties.
HOPS_PER_COST = 1 << 32
INFINITE_DISTANCE = 1 << 62
INFEASIBLE_FLOW_MESSAGE = "some of the supply has no way to the sink"


def cheapest_flows(arcs: DataFrame) -> DataFrame:
    """Add a ``flow`` column with a minimum-cost flow that saturates all arcs out of ``SOURCE``.

    Args:
        arcs: ``network`` (numeric id), ``tail`` and ``head`` (node names), ``capacity`` and
            ``cost`` (small non-negative integers) and any other columns. Networks share no nodes
            except ``SOURCE`` and ``SINK``, and any two nodes have at most one arc between them.

    The job fails if a network cannot route all of its supply to ``SINK``.
    """
    initial_flow = F.when(F.col("tail") == SOURCE, F.col("capacity")).otherwise(0)
    arcs = materialize(arcs.withColumn("flow", initial_flow.cast("long")), "arcs")
    fits_in_task = (F.count("*") <= ARCS_PER_TASK).alias("_fits")
    flagged = add_group_aggregates(
        arcs, "network", fits_in_task, spread_by=["tail", "head"]
    )
    small, large = (
        flagged.filter(condition).select(*arcs.columns)
        for condition in ("_fits", "not _fits")
    )
    partitioned = small.repartition("network").sortWithinPartitions("network")
    hashes = {"_head_hash": F.xxhash64("head"), "_tail_hash": F.xxhash64("tail")}
    solved = map_batches(partitioned.withColumns(hashes), _solve_batches, arcs.schema)
    return solved if large.isEmpty() else solved.unionByName(_solve_by_joins(large))


def _solve_batches(batches: Batches) -> Batches:
    for arcs in rebatch_by_group(batches, ["network"]):
        flows = pa.array(_ResidualGraph(arcs).drain())
        arcs = arcs.drop_columns(["_head_hash", "_tail_hash"])
        yield from arcs.set_column(
            arcs.column_names.index("flow"), "flow", flows
        ).to_batches()


class _ResidualGraph:
    """Residual graph of one or more entire networks.

    Forward arcs are stored first, followed by reverse arcs. Node 0 is the sink, node 1 the source.
    """

    def __init__(self, arcs: pa.Table) -> None:
        names = [pa.array([SINK, SOURCE], arcs["tail"].type), *arcs["tail"].chunks]
        nodes = pa.concat_arrays([*names, *arcs["head"].chunks]).dictionary_encode()
        cost, capacity, flow = (
            arcs[name].to_numpy().astype(np.int64)
            for name in ("cost", "capacity", "flow")
        )
        self.arc_count = len(arcs)
        self.tail = nodes.indices.to_numpy()[2:]
        self.head = np.roll(self.tail, self.arc_count)
        self.length = np.r_[cost, -cost] * HOPS_PER_COST + 1
        self.room = np.r_[capacity - flow, flow]
        self.surplus = np.zeros(len(nodes.dictionary), np.int64)
        np.add.at(self.surplus, self.head[: self.arc_count], flow)
        head_hash = np.r_[arcs["_head_hash"].to_numpy(), arcs["_tail_hash"].to_numpy()]
        head_name_rank = pc.rank(nodes.dictionary).to_numpy()[self.head]
        self.leaving = _build_adjacency_index(
            self.tail, len(self.surplus), head_hash, head_name_rank
        )
        self.entering = _build_adjacency_index(self.head, len(self.surplus))

    def drain(self) -> np.ndarray:
        """Push all excess to the sink and return the flow on each arc."""
        while len(active_nodes := np.flatnonzero(self.surplus[1:]) + 1):
            distance = self._distances()
            if (distance[active_nodes] == INFINITE_DISTANCE).any():
                raise ValueError(INFEASIBLE_FLOW_MESSAGE)
            while len(active_nodes):
                active_nodes = self._push(active_nodes, distance)
        return self.room[self.arc_count :]

    def _distances(self) -> np.ndarray:
        distance = np.full(len(self.surplus), INFINITE_DISTANCE)
        distance[0], frontier = 0, np.array([0])
        while len(frontier):
            arc_ids = self.entering(frontier)
            tails = self.tail[arc_ids]
            new_distance = distance[self.head[arc_ids]] + self.length[arc_ids]
            is_shorter = (self.room[arc_ids] > 0) & (new_distance < distance[tails])
            np.minimum.at(distance, tails[is_shorter], new_distance[is_shorter])
            frontier = np.unique(tails[is_shorter])
        return distance

    def _push(self, active_nodes: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Push excess one hop from the sorted ``active_nodes`` and return the next active nodes."""
        arc_ids = self.leaving(active_nodes)
        arc_ids = arc_ids[
            distance[self.tail[arc_ids]]
            == distance[self.head[arc_ids]] + self.length[arc_ids]
        ]
        tails = self.tail[arc_ids]
        heads = self.head[arc_ids]
        residual = self.room[arc_ids]
        offsets = residual.cumsum() - residual
        pushed = np.clip(
            self.surplus[tails] - offsets + offsets[tails.searchsorted(tails)],
            0,
            residual,
        )
        self.room[arc_ids] -= pushed
        self.room[(arc_ids + self.arc_count) % len(self.room)] += pushed
        np.subtract.at(self.surplus, tails, pushed)
        np.add.at(self.surplus, heads, pushed)
        return np.unique(heads[(pushed > 0) & (heads > 0)])


def _build_adjacency_index(
    endpoints: np.ndarray, node_count: int, *turn: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that looks up arcs by endpoint, sorted by node and the ``turn`` keys."""
    order = np.lexsort([*turn[::-1], endpoints])
    counts = np.bincount(endpoints, minlength=node_count)
    end_offsets = counts.cumsum()

    def get_arc_ids(nodes: np.ndarray) -> np.ndarray:
        shifts = np.repeat(end_offsets[nodes] - counts[nodes].cumsum(), counts[nodes])
        return order[shifts + np.arange(len(shifts))]

    return get_arc_ids


def _solve_by_joins(arcs: DataFrame) -> DataFrame:
    length = F.col("cost").cast("long") * HOPS_PER_COST
    forward = arcs.select(
        "tail", "head", 1 + length, "capacity", F.col("capacity") - F.col("flow")
    )
    reverse = arcs.select("head", "tail", 1 - length, F.lit(0), "flow")
    residual_arcs = materialize(
        forward.union(reverse).toDF("tail", "head", "length", "capacity", "room"),
        "ways",
    )
    hot = find_hot_keys(residual_arcs, "tail")
    excess = materialize(_aggregate_excess(arcs.select("head", "flow")), "surpluses")
    while not excess.isEmpty():
        with workspace(arcs.sparkSession, "flows") as store:
            admissible_arcs = store(
                _find_shortest_path_arcs(residual_arcs.filter("room > 0"), hot, store)
            )
            with_offsets = store(
                add_cumulative_offsets(admissible_arcs, "tail", "head", "room")
            )
            pushes = _push_flow(with_offsets, excess, hot, store)
            if pushes.isEmpty():
                raise ValueError(INFEASIBLE_FLOW_MESSAGE)
            flow_deltas = pushes.union(pushes.select("head", "tail", -F.col("sent")))
            residual_arcs = materialize(
                _update_residual_capacities(flow_deltas, residual_arcs), "ways"
            )
            remaining_excess = _aggregate_excess(
                excess.union(flow_deltas.select("head", "sent"))
            )
            excess = materialize(remaining_excess, "surpluses")
    flows = residual_arcs.select("head", "tail", "room").toDF("tail", "head", "flow")
    return arcs.drop("flow").join(flows, ["tail", "head"])


def _aggregate_excess(amounts: DataFrame) -> DataFrame:
    """Sum (node, amount) rows into the positive excess (``surplus``) of each non-sink ``tail``."""
    amounts = amounts.toDF("tail", "amount").filter(F.col("tail") != SINK)
    return (
        amounts.groupBy("tail")
        .agg(F.sum("amount").alias("surplus"))
        .filter("surplus > 0")
    )


def _find_shortest_path_arcs(
    residual_arcs: DataFrame, hot: HotKeys, store: Materializer
) -> DataFrame:
    """Return ``tail``, ``head`` and ``room`` for the arcs on a shortest path to the sink."""
    sink = F.lit(SINK).alias("head"), F.lit(0).cast("long").alias("distance")
    distances = frontier = residual_arcs.sparkSession.range(1, numPartitions=1).select(
        *sink
    )
    while not frontier.isEmpty():
        incoming_arcs = salted_join(
            residual_arcs, frontier, "head", spread_by="tail", hot=hot
        )
        candidates = incoming_arcs.select(
            "tail", F.col("distance") + F.col("length"), F.lit(INFINITE_DISTANCE)
        )
        relaxed = store(
            distances.withColumn("before", F.col("distance"))
            .union(candidates)
            .groupBy("head")
            .agg(F.min("distance").alias("distance"), F.min("before").alias("before"))
        )
        distances = relaxed.drop("before")
        frontier = relaxed.filter("distance < before").drop("before")
    with_distances = salted_join(
        residual_arcs, distances, "head", spread_by="tail", hot=hot
    )
    tail_distances = distances.toDF("tail", "from_tail")
    with_distances = salted_join(
        with_distances, tail_distances, "tail", spread_by="head", hot=hot
    )
    return with_distances.filter("from_tail = distance + length").select(
        "tail", "head", "room"
    )


def _push_flow(
    admissible_arcs: DataFrame, excess: DataFrame, hot: HotKeys, store: Materializer
) -> DataFrame:
    """Push excess along ``admissible_arcs`` until convergence and return the flow ``sent`` per arc.

    A node saturates its arcs in order of their ``start`` offsets, so its total inflow determines
    the flow on each. Only that total changes between hops, and it never decreases, so the arcs are
    not rewritten.
    """
    pushed = F.least("room", F.col("surplus") - F.col("start")).alias("sent")
    inflow, total = excess, None
    while True:
        active_arcs = salted_join(
            admissible_arcs, inflow, "tail", spread_by="head", hot=hot
        )
        pushes = store(active_arcs.select("tail", "head", pushed).filter("sent > 0"))
        previous_total, (total,) = total, pushes.agg(F.sum("sent")).first()
        if total == previous_total:
            return pushes
        inflow = _aggregate_excess(excess.union(pushes.select("head", "sent")))


def _update_residual_capacities(
    flow_deltas: DataFrame, residual_arcs: DataFrame
) -> DataFrame:
    joined = residual_arcs.join(flow_deltas, ["tail", "head"], "left")
    return joined.withColumn("room", F.col("room") - F.zeroifnull("sent")).drop("sent")
