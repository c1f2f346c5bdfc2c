"""Locality-sensitive spherical-cap filters built from random product codes.

A filter is a direction that matches unit vectors whose dot product with it reaches a fixed cap
height. There are too many directions for a brute-force scan, but each is a concatenation of
codewords from a few small subcodes, so a vector's matching filters can be listed in time proportional
to their number (Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching
with applications to lattice sieving", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache
from math import acos, ceil, log, pi, sqrt

import numpy as np

# Number of subcodes per code. With more, a few vectors would match a very large number of filters.
BLOCKS = 4
# Minimum dimensions per block; shorter vectors are embedded in a larger space.
MIN_BLOCK_DIMENSIONS = 64
# Minimum directions per input vector in a code, so that unrelated vectors rarely collide.
DIRECTIONS_PER_VECTOR = 1024
# Fraction of vectors that match at least one filter of a code; determines the cap height.
# A smaller fraction needs more codes, but fewer filters overall.
COVERAGE_FRACTION = 0.08
# Number of random vectors used to calibrate the cap height and code counts.
TRIAL_VECTORS = 16_384
# Code counts are calibrated at ANGLE_STEPS angles, from the threshold angle up to MAX_ANGLE.
MAX_ANGLE = pi / 4
ANGLE_STEPS = 14
# First calibrated angle as a multiple of the threshold angle, allowing for slight distortion.
FIRST_STEP = 1.03


@dataclass(frozen=True)
class CapFilters:
    """Product codes that share ``subcodes`` but each split the space into different blocks.

    Attributes:
        rotation: maps a column vector into a space of ``BLOCKS`` equal-sized blocks.
        subcodes: the codewords of each block, as rows.
        shuffles: an axis permutation per code. Indices in the upper half negate the axis.
        codes: the number of codes needed to find a pair at each angle in ``angles``.
    """

    rotation: np.ndarray
    subcodes: np.ndarray
    shuffles: np.ndarray
    height: float
    angles: np.ndarray
    codes: np.ndarray

    def decode(
        self, unit_vectors: np.ndarray, angles: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches between ``unit_vectors`` and filters, as row indices and filter ids.

        ``angles`` is each row's search radius. Radii above the threshold angle use more codes.
        """
        angle_indices = self.angles.searchsorted(
            np.broadcast_to(angles, len(unit_vectors))
        )
        code_counts = self.codes.take(angle_indices, mode="clip")
        matches = [np.zeros((2, 0), np.int64)]
        next_code = 0
        for count in np.unique(code_counts):
            rows = np.flatnonzero(code_counts >= count)
            axes = self._axes(unit_vectors[rows])
            for code in range(next_code, count):
                matched_rows, filter_ids = self._decode(self._scores(axes, code), code)
                matches.append(np.array([rows[matched_rows], filter_ids]))
            next_code = count
        return tuple(np.hstack(matches))

    def nearest_direction(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest direction in the first code."""
        codeword_ids = self._scores(self._axes(unit_vectors), 0).argmax(axis=1)
        return self.subcodes.shape[1] ** np.arange(BLOCKS)[::-1] @ codeword_ids

    def _axes(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = self.rotation @ unit_vectors.T.astype(np.float32)
        return np.r_[rotated, -rotated]

    def _scores(self, axes: np.ndarray, code: int) -> np.ndarray:
        """Return dot products indexed by block, codeword and row."""
        return self.subcodes @ axes[self.shuffles[code]].reshape(
            BLOCKS, -1, axes.shape[1]
        )

    def _decode(self, scores: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate directions block by block, pruning those that cannot reach the cap height."""
        max_scores = scores.max(axis=1)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        filter_ids = np.full(len(rows), code)
        slack = slack[rows]
        for block_scores, block_max in zip(scores, max_scores):
            remaining_slack = (slack - block_max[rows])[:, None] + block_scores.T[rows]
            feasible, codeword_ids = np.nonzero(remaining_slack >= 0)
            rows = rows[feasible]
            slack = remaining_slack[feasible, codeword_ids]
            filter_ids = filter_ids[feasible] * self.subcodes.shape[1] + codeword_ids
        return rows, filter_ids


def subcode_size(vector_count: int) -> int:
    """Return the number of codewords per subcode needed to separate ``vector_count`` vectors."""
    return ceil((max(vector_count, 1) * DIRECTIONS_PER_VECTOR) ** (1 / BLOCKS))


@lru_cache(maxsize=4)
def design_filters(
    dimensions: int, size: int, cosine: float, miss_rate: float
) -> CapFilters:
    """Build filters that miss a pair at exactly ``cosine`` with probability ``miss_rate``.

    The space is randomly rotated and permuted, so the probability is independent of where the
    vectors lie. The result is deterministic in its arguments, so every task builds the same filters.
    """
    rng = np.random.default_rng([dimensions, size])
    block_dim = max(MIN_BLOCK_DIMENSIONS, ceil(dimensions / BLOCKS))
    total_dim = BLOCKS * block_dim
    subcodes = normalize_rows(
        rng.standard_normal((BLOCKS, size, block_dim), np.float32)
    ) / sqrt(BLOCKS)
    samples = normalize_rows(
        rng.standard_normal((TRIAL_VECTORS, total_dim), np.float32)
    )
    max_scores = (
        (subcodes @ samples.T.reshape(BLOCKS, block_dim, -1)).max(axis=1).sum(axis=0)
    )
    height = float(np.quantile(max_scores, 1 - COVERAGE_FRACTION))

    min_angle = FIRST_STEP * acos(cosine)
    angles = np.linspace(min_angle, max(min_angle, MAX_ANGLE), ANGLE_STEPS)
    identity = np.eye(total_dim, dtype=np.float32)
    identity_perm = np.arange(total_dim)[None]
    base_code = CapFilters(
        identity, subcodes, identity_perm, height, angles, np.ones(1, int)
    )
    hit_rates = COVERAGE_FRACTION * _estimate_collision_rates(
        base_code, samples[max_scores >= height], rng
    )
    code_counts = np.maximum.accumulate(
        np.ceil(log(miss_rate) / np.log1p(-hit_rates))
    ).astype(int)

    rotation = np.linalg.qr(rng.standard_normal((total_dim, dimensions), np.float32)).Q
    perms = rng.permuted(
        np.tile(np.arange(total_dim, dtype=np.int32), (code_counts[-1], 1)), axis=1
    )
    perms += total_dim * rng.integers(2, size=perms.shape, dtype=np.int32)
    return replace(base_code, rotation=rotation, shuffles=perms, codes=code_counts)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _estimate_collision_rates(
    code: CapFilters, covered: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Estimate how often a ``covered`` vector shares a filter with a neighbour at each angle."""
    tangents = rng.standard_normal(covered.shape, np.float32)
    tangents = normalize_rows(
        tangents - covered * (covered * tangents).sum(axis=1, keepdims=True)
    )
    matches = set(zip(*code.decode(covered)))
    neighbours = (
        np.cos(angle) * covered + np.sin(angle) * tangents for angle in code.angles
    )
    collisions = (
        {row for row, _ in matches.intersection(zip(*code.decode(vectors)))}
        for vectors in neighbours
    )
    return np.maximum([*map(len, collisions)], 1) / len(covered)
