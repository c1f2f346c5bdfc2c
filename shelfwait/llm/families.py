"""Cluster highly similar sets into families, delta-encoded against a leader set.

Each member is stored as the few shingles in which it differs from its family's leader. If sets ``a``
and ``b`` are their leaders ``P`` and ``Q`` plus the signed deltas ``da`` and ``db``, then

    |a & b| = P.Q + da.Q + P.db + da.db

so two leaders are intersected once, and every other overlap is computed from the deltas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwait.distributed.tasks import Batches
from shelfwait.llm.batches import (
    to_list_array,
    list_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from shelfwait.llm.links import TILE_SIZE, Tile

TILE_FIELDS = ("ids", "copies", "sizes", "leader", "changes", "change_counts")
INDEX_FIELDS = ("shingle", "size", "position")
SKETCH_FIELDS = ("bitmaps", "sketch_size", "sketch_error")
FIELDS = TILE_FIELDS + INDEX_FIELDS + SKETCH_FIELDS
FAMILY_SCHEMA = ", ".join(f"{name} array<long>" for name in FIELDS)

# Maximum number of shingles per 64-bit bitmap word.
SHINGLES_PER_WORD = 64
# Families larger than this use the leader's bitmap for all members.
MAX_SKETCHED_MEMBERS = 8

# Clustering only affects performance: an unmatched set starts a new family, so no link is lost.
OPEN_FAMILIES = 4
MIN_FAMILY_SIMILARITY = 0.5
MAX_FAMILY_CHANGES = 1 << 18

# Number of shingles a task buffers before flushing its completed families.
BATCH_SHINGLES = 1 << 19
# Number of difference matrix columns to densify at a time.
DENSE_COLUMNS = 2048


@dataclass(frozen=True)
class RankedSet:
    """A set of ``size`` shingles that stores only those shared with another set."""

    id: int
    copies: int
    size: int
    shingles: np.ndarray
    prefix: np.ndarray


class Family:
    def __init__(self, leader: RankedSet) -> None:
        self.leader = leader.shingles
        self.members: list[tuple[int, int, int]] = []
        self.changes: list[np.ndarray] = []
        self.change_count = 0
        self.entries = np.empty((3, 0), np.int64)
        self.add(leader)

    def accepts(self, candidate: RankedSet) -> bool:
        """Return whether there is capacity and the set resembles the leader beyond boilerplate."""
        if len(self.members) >= TILE_SIZE or self.change_count >= MAX_FAMILY_CHANGES:
            return False
        if not contains(self.leader, candidate.prefix).any():
            return False
        overlap = np.count_nonzero(contains(self.leader, candidate.shingles))
        union = len(self.leader) + len(candidate.shingles) - overlap
        return overlap >= MIN_FAMILY_SIMILARITY * union

    def add(self, member: RankedSet) -> None:
        self.members.append((member.id, member.copies, member.size))
        self.changes.append(
            np.setxor1d(self.leader, member.shingles, assume_unique=True)
        )
        self.change_count += len(self.changes[-1])
        self._index(member)

    def _index(self, member: RankedSet) -> None:
        """Track the minimum set size and maximum suffix length for each prefix shingle.

        The merged entry passes the position filter whenever any member's entry would.
        """
        suffix_lengths = len(member.shingles) - np.arange(len(member.prefix))
        new_entries = np.array(
            [member.prefix, np.full_like(suffix_lengths, member.size), suffix_lengths]
        )
        entries = np.hstack([self.entries, new_entries])
        shingles, sizes, suffix_lengths = entries[
            :, np.argsort(entries[0], kind="stable")
        ]
        starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
        sizes = np.minimum.reduceat(sizes, starts)
        suffix_lengths = np.maximum.reduceat(suffix_lengths, starts)
        self.entries = np.array([shingles[starts], sizes, suffix_lengths])

    def row(self) -> tuple[np.ndarray, ...]:
        """Return the family as one array per field in ``FIELDS``."""
        change_counts = np.array([len(delta) for delta in self.changes])
        shingles, sizes, suffix_lengths = self.entries
        tile = (
            *np.array(self.members).T,
            self.leader,
            np.concatenate(self.changes),
            change_counts,
        )
        return (*tile, shingles, sizes, sizes - suffix_lengths, *self._sketches())

    def _sketches(self) -> tuple[np.ndarray, ...]:
        """Return the concatenated bitmaps, with each one's set size and overestimation bound.

        Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on their
        sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Shingles unique
        to a set are not in its bitmap and always differ, which gives a negative error.
        """
        sizes = np.array([size for *_, size in self.members])
        if len(sizes) > MAX_SKETCHED_MEMBERS:
            sets, sizes = [self.leader], sizes.max(keepdims=True)
            errors = np.array([max(map(len, self.changes))])
        else:
            sets = [
                np.setxor1d(self.leader, delta, assume_unique=True)
                for delta in self.changes
            ]
            errors = np.array([len(shingles) for shingles in sets]) - sizes
        n_bits = 64 << (len(self.leader) // SHINGLES_PER_WORD).bit_length()
        flips = np.concatenate(
            [np.bincount(shingles % n_bits, minlength=n_bits) for shingles in sets]
        )
        return np.packbits(flips % 2).view(np.int64), sizes, errors


def form_families(batches: Batches) -> Batches:
    """Cluster a stream of sets into families, assuming similar sets are sorted close together."""
    rows, buffered_size = [], 0
    for family in _iter_families(batches):
        rows.append(family.row())
        buffered_size += sum(map(len, rows[-1]))
        if buffered_size >= BATCH_SHINGLES:
            yield _build_family_batch(rows)
            rows, buffered_size = [], 0
    if rows:
        yield _build_family_batch(rows)


def similar_members(left: Tile, right: Tile, percent: int) -> np.ndarray:
    """Return a mask of the member pairs with a Jaccard similarity of at least ``percent``."""
    overlap = count_member_overlaps(left, right)
    union = left["sizes"][:, None] + right["sizes"] - overlap
    return 100 * overlap >= percent * union


def count_member_overlaps(left: Tile, right: Tile) -> np.ndarray:
    """Count the shingles that each member of ``left`` shares with each member of ``right``."""
    leader_overlap = np.count_nonzero(contains(left["leader"], right["leader"]))
    overlap = (
        leader_overlap
        + _overlap_deltas(left, right)[:, None]
        + _overlap_deltas(right, left)
    )
    shared_changes = np.intersect1d(left["changes"], right["changes"])
    for start in range(0, len(shared_changes), DENSE_COLUMNS):
        columns = shared_changes[start : start + DENSE_COLUMNS]
        overlap += (
            _difference_matrix(left, columns) @ _difference_matrix(right, columns).T
        ).astype(np.int64)
    return overlap


def contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``sorted_array``, which must be non-empty."""
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values


def _change_signs(family: Tile, shingles: np.ndarray) -> np.ndarray:
    """Return -1 for shingles in the leader (removals) and 1 for all others (additions)."""
    return np.where(contains(family["leader"], shingles), -1, 1)


def _overlap_deltas(family: Tile, other: Tile) -> np.ndarray:
    """Return each member's overlap with the other family's leader, minus the leaders' overlap."""
    deltas = _change_signs(family, family["changes"]) * contains(
        other["leader"], family["changes"]
    )
    return row_sums(deltas, lengths_to_offsets(family["change_counts"]))


def _difference_matrix(family: Tile, columns: np.ndarray) -> np.ndarray:
    mask = contains(columns, family["changes"])
    member_indices = offsets_to_row_indices(
        lengths_to_offsets(family["change_counts"])
    )[mask]
    changes = family["changes"][mask]
    matrix = np.zeros((len(family["ids"]), len(columns)), np.float32)
    matrix[member_indices, columns.searchsorted(changes)] = _change_signs(
        family, changes
    )
    return matrix


def _iter_families(batches: Batches) -> Iterator[Family]:
    open_families: list[Family] = []
    for ranked_set in _iter_ranked_sets(batches):
        matched_family = next(
            (
                family
                for family in reversed(open_families)
                if family.accepts(ranked_set)
            ),
            None,
        )
        if matched_family:
            matched_family.add(ranked_set)
            open_families.remove(matched_family)
        open_families.append(matched_family or Family(ranked_set))
        if len(open_families) > OPEN_FAMILIES:
            yield open_families.pop(0)
    yield from open_families


def _iter_ranked_sets(batches: Batches) -> Iterator[RankedSet]:
    for batch in batches:
        shingles, offsets = list_values(batch["shingles"])
        columns = (
            batch[name].to_pylist()
            for name in ("id", "copies", "size", "prefix_length")
        )
        for row, (*metadata, prefix_length) in enumerate(zip(*columns)):
            rarest_first = shingles[offsets[row] : offsets[row + 1]]
            yield RankedSet(
                *metadata, np.sort(rarest_first), rarest_first[:prefix_length]
            )


def _build_family_batch(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [
        to_list_array(
            np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
        )
        for arrays in zip(*rows)
    ]
    return pa.record_batch(columns, names=FIELDS)
