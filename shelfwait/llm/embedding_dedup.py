"""Near-duplicate vectors: list-decode to spherical-cap filters, join on filters, verify exactly.

Learned embeddings often share a dominant direction and would all match the same filters, so vectors
are centred on their label's centroid before decoding. This preserves distances and spreads vectors
over all directions. It also widens the angle between close pairs, which extra codes compensate for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import acos, sin, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import (
    expanding_join,
    salted_join,
    get_shuffle_partitions,
)
from shelfwait.distributed.tasks import Batches, map_batches
from shelfwait.llm.batches import (
    to_list_array,
    list_values,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from shelfwait.llm.cap_filters import (
    MAX_ANGLE,
    CapFilters,
    design_filters,
    subcode_size,
    normalize_rows,
)
from shelfwait.llm.corpus import deduplicate_by_id
from shelfwait.llm.links import (
    TILE_SIZE,
    Tile,
    group_exact_duplicates,
    add_component_labels,
    link_tiles,
    screen_pairs,
    tile_key,
)
from shelfwait.storage.scratch import materialize, workspace

# Builds the filters for a given vector length.
FilterFactory = Callable[[int], CapFilters]

# Blocking key: only vectors that match on these columns can be linked.
GROUP_COLS = ["label", "length"]
# Pseudo-count that shrinks centroids toward the origin, so that vectors in a small group do not
# coincide with their own centroid.
CENTRE_DAMPING = 32
# Upper bound on the error of angles computed in single precision.
ANGLE_MARGIN = 0.01


def find_near_duplicate_vectors(
    embeddings: DataFrame, cosine: float = 0.98, miss_rate: float = 1e-4
) -> DataFrame:
    """Link vectors with the same ``label`` whose float64 cosine similarity is at least ``cosine``.

    Returns one row per ``vec_id``: ``n_links`` (number of directly linked vectors), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that smallest id).
    There are no false positives. A pair exactly at the threshold is missed with a probability of
    about ``miss_rate``, closer pairs less often, and exact duplicates never.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite component or a null
    label, is never linked, nor are vectors of different lengths. Rows with a null id are dropped,
    and the greatest row is kept for duplicate ids. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not (0 < cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("cosine and miss_rate must lie between 0 and 1")
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), "embedding", "label"
    )
    vectors = _with_digest(deduplicate_by_id(vectors, "id"))
    with workspace(embeddings.sparkSession, "vectors") as store:
        digests = store(vectors.select("id", "digest"))
        distinct_vectors = store(group_exact_duplicates(vectors, "label", "embedding"))
        size = subcode_size(distinct_vectors.count())
        design = partial(design_filters, size=size, cosine=cosine, miss_rate=miss_rate)
        tiles = store(build_tiles(distinct_vectors, design, cosine))
        candidates = find_candidate_tile_pairs(
            store(assign_tile_filters(tiles, design, cosine))
        )
        sketches = tiles.select("tile", "leader", "spread")
        links = link_tiles(
            tiles.select("tile", "ids", "copies", "vectors"),
            screen_pairs(
                candidates, sketches, partial(_may_be_close, cosine=cosine), store
            ),
            partial(close_members, cosine=cosine),
            store,
        )
        result_df = add_component_labels(digests, distinct_vectors, links).select(
            F.col("id").alias("vec_id"),
            "n_links",
            "component_id",
            (F.col("id") == F.col("component_id")).alias("kept"),
        )
        return materialize(result_df, "near-vectors")


def build_tiles(
    distinct_vectors: DataFrame, design: FilterFactory, cosine: float
) -> DataFrame:
    """Sort vectors by their nearest direction and group close neighbours into tiles.

    A large cluster of near-duplicates is then joined as a few tiles instead of pairwise. A tile's
    vectors lie within the angle ``spread`` of the unit vector ``leader``.
    """
    vectors = distinct_vectors.select(
        "id", "copies", "label", "embedding", F.size("embedding").alias("length")
    )
    with_direction = map_batches(
        vectors.sortWithinPartitions("length"),
        partial(_assign_nearest_direction, design=design),
        vectors.withColumn("direction", F.lit(None).cast("long")).schema,
    )
    sort_cols = ("length", "label", "direction", "id")
    types = dict(vectors.dtypes)
    tiles = map_batches(
        with_direction.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        # Two neighbours of the same vector are at most twice the threshold angle apart.
        partial(_split_into_tiles, tile_cosine=2 * cosine**2 - 1),
        f"label {types['label']}, length int, ids array<long>, copies array<long>, "
        f"vectors {types['embedding']}, leader array<float>, spread float",
    )
    return tiles.withColumn("tile", tile_key())


def assign_tile_filters(
    tiles: DataFrame, design: FilterFactory, cosine: float
) -> DataFrame:
    """Return the ``filters`` that match any vector in each materialized tile.

    Centroids are averaged over tile leaders, so near-duplicate clusters barely bias them. A
    centroid's position affects the number of candidates, but not the miss rate.
    """
    centroids = (
        tiles.select(*GROUP_COLS, F.posexplode("leader"))
        .groupBy(*GROUP_COLS, "pos")
        .agg(
            (F.sum("col") / (F.count("*") + CENTRE_DAMPING)).cast("float").alias("mean")
        )
        .groupBy(*GROUP_COLS)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    tile_vectors = tiles.select(*GROUP_COLS, "tile", "vectors")
    with_centroid = salted_join(tile_vectors, centroids, GROUP_COLS, spread_by="tile")
    # Decoding is CPU-heavy for its input size, so repartition for full parallelism.
    repartitioned = with_centroid.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return map_batches(
        repartitioned.sortWithinPartitions("length"),
        partial(_decode_tiles, design=design, distance=sqrt(2 - 2 * cosine)),
        tiles.select(
            *GROUP_COLS, "tile", F.lit(None).cast("array<long>").alias("filters")
        ).schema,
    )


def find_candidate_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return the (``tile``, ``other``) pairs that share a label, vector length and filter."""
    join_keys = [*GROUP_COLS, "filter"]
    left_df = tiles.select(*GROUP_COLS, F.explode("filters").alias("filter"), "tile")
    right_df = left_df.withColumnRenamed("tile", "other")
    return expanding_join(left_df, right_df, join_keys, spread_by="tile").filter(
        "tile < other"
    )


def close_members(left: Tile, right: Tile, cosine: float) -> np.ndarray:
    a, b = (
        _rescale_vectors(tile["vectors"].reshape(len(tile["ids"]), -1))
        for tile in (left, right)
    )
    return (
        a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        >= cosine
    )


def _may_be_close(left: Column, right: Column, cosine: float) -> Column:
    products = F.zip_with(
        left["leader"], right["leader"], lambda a, b: a.cast("double") * b
    )
    leader_angle = F.acos(
        F.least(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x), F.lit(1.0))
    )
    return (
        leader_angle - left["spread"] - right["spread"] <= acos(cosine) + ANGLE_MARGIN
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the label and embedding, or null if the vector cannot be linked."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hashes = [
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    return vectors.withColumn("digest", F.when(is_valid, F.struct(*hashes)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale as float64 so norms cannot overflow or underflow. Power-of-two scaling is exact."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _iter_normalized_slices(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of up to ``TILE_SIZE`` rows of equal vector length, with their unit vectors."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["length"].to_numpy())) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            for offset in range(start, end, TILE_SIZE):
                rows = batch[offset : min(offset + TILE_SIZE, end)]
                vectors = list_values(rows["embedding"])[0].reshape(len(rows), -1)
                yield rows, normalize_rows(_rescale_vectors(vectors)).astype(np.float32)


def _assign_nearest_direction(batches: Batches, design: FilterFactory) -> Batches:
    for rows, unit_vectors in _iter_normalized_slices(batches):
        directions = design(unit_vectors.shape[1]).nearest_direction(unit_vectors)
        yield rows.append_column("direction", pa.array(directions))


def _split_into_tiles(batches: Batches, tile_cosine: float) -> Batches:
    for rows, unit_vectors in _iter_normalized_slices(batches):
        # Assign each vector to the first close vector in its slice, which may be itself.
        labels = rows["label"].dictionary_encode().indices.to_numpy()
        is_close = (labels[:, None] == labels) & (
            unit_vectors @ unit_vectors.T >= tile_cosine
        )
        assignments = (is_close | np.eye(len(rows), dtype=bool)).argmax(axis=1)
        order = np.argsort(assignments, kind="stable")
        rows = rows.take(order)
        unit_vectors = unit_vectors[order]
        offsets = lengths_to_offsets(np.unique(assignments, return_counts=True)[1])

        leaders = unit_vectors[offsets[:-1]]
        min_cosines = np.minimum.reduceat(
            np.vecdot(unit_vectors, leaders[offsets_to_row_indices(offsets)]),
            offsets[:-1],
        )
        yield pa.record_batch(
            {
                "label": rows["label"].take(offsets[:-1]),
                "length": rows["length"].take(offsets[:-1]),
                "ids": to_list_array(rows["id"], offsets),
                "copies": to_list_array(rows["copies"], offsets),
                "vectors": to_list_array(
                    rows["embedding"].flatten(), offsets * unit_vectors.shape[1]
                ),
                "leader": to_list_array(
                    leaders.ravel(), np.arange(len(offsets)) * unit_vectors.shape[1]
                ),
                "spread": np.arccos(min_cosines.clip(-1, 1)),
            }
        )


def _decode_tiles(batches: Batches, design: FilterFactory, distance: float) -> Batches:
    for batch in filter(len, batches):
        lengths, sizes = (
            batch["length"].to_numpy(),
            batch["tile"].field("members").to_numpy(),
        )
        boundary_flags = np.diff(lengths) | np.diff(
            lengths_to_offsets(sizes)[:-1] // TILE_SIZE
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(boundary_flags) + 1).tolist(), len(batch)]
        ):
            tiles, tile_indices = batch[start:end], offsets_to_row_indices(
                lengths_to_offsets(sizes[start:end])
            )
            vectors, centroids = (
                list_values(tiles[name])[0].reshape(-1, lengths[start])
                for name in ("vectors", "centre")
            )
            unit_vectors = normalize_rows(_rescale_vectors(vectors))
            filters = design(int(lengths[start]))
            member_indices, filter_ids = _decode_centred(
                unit_vectors, centroids[tile_indices], filters, distance
            )
            rows, filter_ids = _distinct_pairs(tile_indices[member_indices], filter_ids)
            filter_lists = to_list_array(
                filter_ids, lengths_to_offsets(np.bincount(rows, minlength=len(tiles)))
            )
            yield tiles.select([*GROUP_COLS, "tile"]).append_column(
                "filters", filter_lists
            )


def _decode_centred(
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    filters: CapFilters,
    distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and filter ids such that rows within ``distance`` share a filter.

    After centring, such a pair is at most ``arcsin(distance / r)`` apart, where r is the radius of
    either. Pairs too near the centroid for this bound to be useful fall back to uncentred filters,
    which have negative ids. If the threshold is so low that this is typical, centring is skipped.
    """
    min_radius = distance / sin(MAX_ANGLE)
    if min_radius > 0.5:
        return filters.decode(unit_vectors)
    residuals = unit_vectors - centroids
    radii = np.linalg.norm(residuals, axis=1).clip(np.finfo(float).tiny)
    angles = np.arcsin(distance / radii.clip(min_radius))
    rows, filter_ids = filters.decode(residuals / radii[:, None], angles)
    near_centroid = np.flatnonzero(radii < min_radius)
    fallback_rows, fallback_ids = filters.decode(unit_vectors[near_centroid])
    return np.r_[rows, near_centroid[fallback_rows]], np.r_[filter_ids, ~fallback_ids]


def _distinct_pairs(tile_indices: np.ndarray, filter_ids: np.ndarray) -> np.ndarray:
    pairs = np.array([tile_indices, filter_ids])[
        :, np.lexsort([filter_ids, tile_indices])
    ]
    return pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
