"""Compress vectors to one byte per subvector using integer product quantisation.

Each vector is scaled, floored and split into equal-length subvectors, and each subvector is replaced
by the index of the nearest centroid in its subspace's codebook (Jégou, Douze and Schmid, "Product
quantization for nearest neighbor search", 2011). Tasks find the nearest centroids using a trie of
their distinct subvectors. Vectors are never shuffled, and because all sums are exact, results do
not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.tasks import ship_package
from shelfwait.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    byte_values,
)
from shelfwait.llm.part_trie import PartTrie
from shelfwait.llm.vectors import (
    as_doubles,
    infer_dimensions,
    is_finite,
    sum_over_vectors,
    to_valid_matrix,
    make_vector_udf,
)

MAX_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Centroids, as ``entries[part, entry]``, for vectors of ``dimensions`` scaled by ``scale``."""

    entries: np.ndarray
    dimensions: int
    scale: int

    def sha256(self) -> str:
        """Fingerprint the codebooks by hashing all components as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, matrix: np.ndarray) -> np.ndarray:
        """Quantise rows into zero-padded integer subvectors, indexed by part, row and position.

        Values are clipped so that a vector's squared error fits in 64 bits. With 64 dimensions
        and a scale of 256, this limits components to a magnitude of about 740,000.
        """
        parts, _, width = self.entries.shape
        limit = isqrt((2**63 - 1) // (parts * width)) // 2
        quantised = np.zeros((len(matrix), parts * width), np.int64)
        clipped = matrix.clip(-limit / self.scale, limit / self.scale)
        quantised[:, : self.dimensions] = np.floor(clipped * self.scale)
        return quantised.reshape(len(matrix), parts, width).swapaxes(0, 1)

    def tally(self, matrix: np.ndarray) -> np.ndarray:
        """Return, per part and centroid, the count of assigned subvectors followed by their sum."""
        tries = map(PartTrie.of, self.cut(matrix))
        return np.array(
            [trie.tally(centroids) for trie, centroids in zip(tries, self.entries)]
        )

    def encode(self, matrix: np.ndarray) -> pa.StructArray:
        """Return each row's ``code`` and squared quantisation ``error``."""
        codes = np.zeros((len(matrix), len(self.entries)), np.uint8)
        total_error = np.zeros(len(matrix), np.int64)
        for part, trie in enumerate(map(PartTrie.of, self.cut(matrix))):
            centroid_ids, errors = trie.nearest(self.entries[part])
            codes[:, part] = centroid_ids[trie.leaf_of]
            total_error += errors[trie.leaf_of]
        offsets = np.arange(len(matrix) + 1) * len(self.entries)
        return to_struct_array(
            code=to_binary_array(codes.ravel(), offsets), error=total_error
        )

    def decode(self, codes: pa.Array) -> pa.ListArray:
        """Reconstruct vectors at the midpoints of their quantisation bins. Null codes stay null."""
        parts, _, width = self.entries.shape
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        centroid_ids = byte_values(codes.drop_null())[0].reshape(-1, parts)
        quantised = self.entries[np.arange(parts), centroid_ids].reshape(
            -1, parts * width
        )
        vectors = (quantised[:, : self.dimensions] + 0.5) / self.scale
        lists = to_list_array(
            vectors.ravel(), np.arange(len(vectors) + 1) * self.dimensions
        )
        return lists.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    iterations: int = 2,
    scale: int = 256,
    dimensions: int | None = None,
) -> Codebooks:
    """Fit a k-means codebook per subspace on every valid ``embedding``, in one scan per iteration.

    Centroids are initialised from the vectors with the smallest ``vec_id``; null ids sort last, and
    ties are broken by the vector. Each iteration updates a centroid to the floored mean of its
    assigned subvectors. Distance ties go to the lower index, and unused centroids are unchanged.

    Vectors are skipped if they are null, contain a null or non-finite component, or have a length
    other than ``dimensions``, which defaults to the most common length. Duplicate rows each count.
    There is at most one centroid per valid vector, so an empty table produces empty codebooks.
    """
    if not (parts >= 1 and scale >= 1 and 1 <= entries <= MAX_ENTRIES):
        raise ValueError(
            f"parts and scale must be positive, and entries from 1 to {MAX_ENTRIES}"
        )
    if dimensions is None:
        dimensions = infer_dimensions(embeddings, "embedding")
    width = max(1, -(-dimensions // parts))
    codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), dimensions, scale)

    seed_rows = (
        embeddings.select("vec_id", as_doubles("embedding"))
        .filter((F.size("embedding") == dimensions) & is_finite("embedding"))
        .orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    _, seeds = to_valid_matrix(seed_rows["embedding"].combine_chunks(), dimensions)
    codebooks = replace(codebooks, entries=codebooks.cut(seeds))
    aggregate = partial(sum_over_vectors, embeddings, "embedding", dimensions)
    for _ in range(iterations):
        cluster_stats = aggregate(
            codebooks.tally, (parts, len(seeds), 1 + width), "long"
        )
        counts = cluster_stats[..., :1]
        sums = cluster_stats[..., 1:]
        new_centroids = np.where(counts > 0, sums // counts.clip(1), codebooks.entries)
        codebooks = replace(codebooks, entries=new_centroids)
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each ``embedding``'s ``code`` (one byte per subvector) and squared ``error``.

    The error is measured in quantisation steps. Both columns are null for invalid vectors and
    overwrite existing columns of the same name. All rows and other columns are preserved.
    """
    dimensions = codebooks.dimensions if codebooks.entries.size else 0
    return_type = "code binary, error long"
    encode_udf = make_vector_udf(
        embeddings.sparkSession, codebooks.encode, dimensions, return_type
    )
    encoded = encode_udf("embedding")
    return embeddings.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``embedding`` with the vector decoded from ``code``; null for a null code."""

    def decode(codes: pa.Array) -> pa.Array:
        return codebooks.decode(codes)

    ship_package(encoded.sparkSession)
    return encoded.withColumn("embedding", F.arrow_udf(decode, "array<double>")("code"))
