"""Connected components by iterative graph contraction.

In each iteration, every task contracts the edges in its partition into stars. Stars that share a
node are linked by their centres, producing a smaller graph for the next iteration. Centres are
chosen by a hash that is reseeded each time, so a long path shrinks by a constant factor regardless
of id order (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). No task
needs to hold an entire component or all the edges of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import salted_join
from shelfwait.distributed.tasks import Batches, map_batches
from shelfwait.storage.scratch import materialize

# Arrow batches that a task contracts at a time: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges (``a``, ``b``) linking each member to its group's minimum, instead of all pairs.

    ``members`` is scanned twice and checked for hot keys, so it should be materialized.
    """
    centres = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("greatest")
    )
    non_singletons = centres.filter("a < greatest")
    return salted_join(members, non_singletons, group_cols, spread_by=node_col).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    The label is the id of an arbitrary node in the component.
    """
    levels = []
    while not levels or not edges.isEmpty():
        stars = materialize(_contract_graph(edges, seed=len(levels)), "stars")
        levels.append(
            stars.filter("centre = parent").select("node", "parent").distinct()
        )
        edges = (
            stars.filter("centre != parent").select("parent", "centre").toDF("a", "b")
        )

    labels = levels.pop().toDF("node", "component")
    for parents in reversed(levels):
        parent_labels = labels.withColumnRenamed("node", "parent")
        joined = salted_join(parents, parent_labels, "parent", "left", spread_by="node")
        labels = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
        labels = materialize(labels, "components")
    return labels


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``node`` and star, with the star's ``centre`` and the node's ``parent``."""
    partitioned_edges = (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .withColumns(
            {f"{endpoint}_draw": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
        )
    )
    make_stars = partial(_make_stars, batches_per_chunk=BATCHES_PER_CHUNK)
    stars = map_batches(partitioned_edges, make_stars, "node long, centre long")
    # A node has at most one row per edge chunk, so this window is small even for high-degree nodes.
    return stars.withColumn("parent", F.min("centre").over(Window.partitionBy("node")))


def _make_stars(batches: Batches, batches_per_chunk: int) -> Batches:
    while chunk := list(islice(batches, batches_per_chunk)):
        columns = pa.Table.from_batches(chunk).columns
        a, b, a_hash, b_hash = (column.to_numpy() for column in columns)
        nodes, first_index, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[a_hash, b_hash][first_index])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        centres = local_connected_components(endpoints, len(nodes))
        yield pa.record_batch({"node": nodes, "centre": nodes[centres]})


def local_connected_components(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node in each node's component, given an in-memory 2 x E edge array."""
    labels = np.arange(node_count)
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
