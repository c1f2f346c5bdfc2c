"""A k-nearest-neighbours (kNN) quality classifier in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.llm.batches import make_text_udf
from shelfwait.llm.corpus import sample_labelled_documents
from shelfwait.llm.latent_space import LatentSpace, term_counts

# Cosine similarities computed per block: texts in the block times training examples.
COSINES_PER_BLOCK = 1 << 20
# Similarities within this tolerance count as ties, to allow for float32 rounding error.
TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class KnnQualityModel:
    """Training texts embedded as unit ``vectors`` in ``space``, with ``labels`` of 0 or 1."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's ``k`` nearest neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - k, 0)
        block_size = max(COSINES_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            threshold = (
                np.partition(similarities, kth, axis=1)[:, kth, None] - TIE_TOLERANCE
            )
            rows, neighbours = np.nonzero(
                similarities >= np.maximum(threshold, TIE_TOLERANCE)
            )
            weights = similarities[rows, neighbours]
            total_weight = np.bincount(rows, weights)
            positive_weight = np.bincount(rows, weights * self.labels[neighbours])
            matched = np.flatnonzero(total_weight)
            scores[start + matched] = positive_weight[matched] / total_weight[matched]
        return scores


def fit_knn_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 8192,
    dimensions: int = 64,
) -> KnnQualityModel:
    """Fit the model on at most ``sample_size`` documents that have a ``quality`` in ``labels``.

    Only the sample's term counts are collected to the driver, at most 32 KB per text. Null labels
    and labels with no matching document are ignored.
    """
    term_counts_udf = make_text_udf(
        documents.sparkSession, term_counts, "terms array<short>, counts array<int>"
    )
    sample = sample_labelled_documents(documents, labels, sample_size)
    table = sample.select(
        "doc_id", "label", term_counts_udf("text").alias("counts")
    ).toArrow()
    table = table.sort_by("doc_id")
    counts = table["counts"].combine_chunks()
    space = LatentSpace.fit(counts, dimensions)
    return KnnQualityModel(space, space.embed(counts), table["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: KnnQualityModel, k: int = 7
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) per input row.

    The model is broadcast, and each full ``text`` is scored by exact search over all training
    examples. Ties with the ``k``-th neighbour are included, and neighbours with non-positive cosine
    similarity are excluded. A text with no neighbours, such as a null or empty one, gets the mean
    training label, or 0.5 if the training set is empty. Duplicate rows and null ids are scored
    normally, and other columns are ignored. Empty input produces empty output.
    """
    if k < 1:
        raise ValueError("at least one neighbour must vote")
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        vectors = broadcast_model.value.space.embed(term_counts(texts))
        return pa.array(broadcast_model.value.vote(vectors, k))

    scored = documents.select(
        "doc_id", make_text_udf(spark, score_texts, "double")("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
