"""Compute components and link counts from candidate tile pairs without materializing the links.

Both similarity joins first deduplicate identical rows into *groups*, then block similar groups into
*tiles* of bounded size. A tile is a row keyed by ``tile`` with array columns: the group ``ids``,
their row counts (``copies``), and any features needed to compare them. Each group belongs to one
tile, so comparing each tile with itself and each candidate pair once finds every link exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.components import (
    connected_components,
    local_connected_components,
)
from shelfwait.distributed.skew import (
    add_group_aggregates,
    expanding_join,
    find_hot_keys,
    salted_join,
)
from shelfwait.distributed.tasks import Batches, map_batches
from shelfwait.llm.batches import list_values
from shelfwait.storage.scratch import Materializer

# Maximum groups per tile. Bounds the rows and columns of the matrix used to compare two tiles.
TILE_SIZE = 512

Tile = Mapping[str, np.ndarray]
# Returns the adjacency matrix between the groups of one tile (rows) and another (columns).
LinkPredicate = Callable[[Tile, Tile], np.ndarray]
# Must have no false negatives: false only if no link between the two tiles is possible.
PairPrefilter = Callable[[Column, Column], Column]

# Fraction of pairs sampled for hot key detection. Set high because each pair is costly to compare.
PAIR_SAMPLE_FRACTION = 0.1


def group_exact_duplicates(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Return the minimum ``id``, ``copies`` count and ``shared_cols`` per non-null ``digest``."""
    return (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", *shared_cols)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def tile_key() -> Column:
    """Build a tile key that sorts by size, so a pair's smaller tile is shuffled to the larger."""
    return F.struct(F.size("ids").alias("members"), F.col("ids")[0].alias("first"))


def screen_pairs(
    candidates: DataFrame,
    sketches: DataFrame,
    prefilter: PairPrefilter,
    store: Materializer,
) -> DataFrame:
    """Return the distinct (``small``, ``large``) tile pairs whose sketches pass ``prefilter``.

    Most candidates do not match, so they are pruned in the JVM before full tiles are shuffled.

    Args:
        candidates: ``tile`` and ``other`` pairs, in any order and possibly with duplicates.
        sketches: each ``tile`` with the few columns passed to ``prefilter`` as a struct.
    """
    pairs = store(
        candidates.filter("tile != other")
        .select(
            F.least("tile", "other").alias("small"),
            F.greatest("tile", "other").alias("large"),
        )
        .distinct()
    )
    filtered = _join_pair_tiles(pairs, sketches).filter(
        prefilter(F.col("left"), F.col("right"))
    )
    return store(filtered.select("small", "large"))


def link_tiles(
    tiles: DataFrame, pairs: DataFrame, test: LinkPredicate, store: Materializer
) -> DataFrame:
    """Return ``id``, ``component_id`` and ``links`` for each linked group.

    ``links`` counts the linked rows in other groups.

    Args:
        tiles: a materialized table, without the columns used only for candidate generation.
        pairs: the output of :func:`screen_pairs`.
    """
    cross_pairs = _join_pair_tiles(pairs, tiles).select("left", "right")
    self_pairs = tiles.filter("tile.members > 1").select(
        _tile_payload(tiles).alias("left")
    )
    all_pairs = self_pairs.unionByName(cross_pairs, allowMissingColumns=True)
    compare = partial(_compare_tiles, test=test)
    matches = store(map_batches(all_pairs, compare, "id long, root long, links long"))

    components = connected_components(matches.select("id", "root").toDF("a", "b"))
    min_node = F.min("node").alias("component_id")
    labelled = add_group_aggregates(components, "component", min_node, spread_by="node")
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    return link_counts.join(
        labelled.select(F.col("node").alias("id"), "component_id"), "id"
    )


def add_component_labels(
    df: DataFrame, groups: DataFrame, linked_groups: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to a materialized ``df`` with ``id`` and ``digest``."""
    labels_by_digest = groups.join(linked_groups, "id", "left").select(
        "digest",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return salted_join(
        df, labels_by_digest, "digest", "left", spread_by="id"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _tile_payload(tiles: DataFrame) -> Column:
    return F.struct(*[name for name in tiles.columns if name != "tile"])


def _join_pair_tiles(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join the ``left`` and ``right`` tile payloads onto the materialized ``pairs``."""
    joined = pairs
    for join_key, spread_by, side in (
        ("small", "large", "left"),
        ("large", "small", "right"),
    ):
        lookup = tiles.select(
            F.col("tile").alias(join_key), _tile_payload(tiles).alias(side)
        )
        hot_keys = find_hot_keys(
            pairs, join_key, many_to_many=True, fraction=PAIR_SAMPLE_FRACTION
        )
        joined = expanding_join(
            joined, lookup, join_key, spread_by=spread_by, hot=hot_keys
        )
    return joined


def _compare_tiles(batches: Batches, test: LinkPredicate) -> Batches:
    """Yield the local component ``root`` and link count of each linked group, per batch."""
    for batch in batches:
        summaries = [
            summary
            for left, right in zip(
                _iter_tiles(batch["left"]), _iter_tiles(batch["right"])
            )
            if (summary := _links_between(left, right, test)) is not None
        ]
        if summaries:
            ids, roots, link_counts = map(np.concatenate, zip(*summaries))
            nodes, edges = np.unique(np.r_[ids, roots], return_inverse=True)
            edges = edges.reshape(2, -1)
            totals = np.bincount(edges[0], link_counts, len(nodes)).astype(np.int64)
            roots = nodes[local_connected_components(edges, len(nodes))]
            yield pa.record_batch({"id": nodes, "root": roots, "links": totals})


def _links_between(
    left: Tile, right: Tile, test: LinkPredicate
) -> tuple[np.ndarray, ...] | None:
    """Return the ids, roots and link counts of the groups linked across two tiles.

    If ``right`` is empty, ``left`` is compared with itself.
    """
    if len(right["ids"]):
        adjacency = test(left, right)
        if not adjacency.any():
            return None
        ids = np.r_[left["ids"], right["ids"]]
        link_counts = np.r_[adjacency @ right["copies"], left["copies"] @ adjacency]
        edges = np.array(adjacency.nonzero()) + [[0], [len(adjacency)]]
    else:
        adjacency = np.triu(test(left, left), 1)
        ids = left["ids"]
        link_counts = (adjacency | adjacency.T) @ left["copies"]
        edges = np.array(adjacency.nonzero())
    roots = ids[local_connected_components(edges, len(ids))]
    return ids[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]


def _iter_tiles(column: pa.StructArray) -> Iterator[Tile]:
    """Yield each tile as views into the column's arrays. A null tile has empty arrays."""
    fields = dict(zip(column.type.names, map(list_values, column.flatten())))
    for i in range(len(column)):
        yield {
            name: values[offsets[i] : offsets[i + 1]]
            for name, (values, offsets) in fields.items()
        }
