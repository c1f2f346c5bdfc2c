"""Whiten embeddings using a shifted CholeskyQR factorisation of the centred rows.

Forming the covariance matrix squares the condition number, which loses the small components.
Instead, the centred rows are factored as ``Q @ R``, and only the small ``R`` is decomposed. Each
pass solves the rows against the previous triangular factors, aggregates the Gram matrix of the
result, and appends its Cholesky factor. A diagonal shift prevents numerical breakdown on nearly
dependent dimensions (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, "Shifted Cholesky QR for
computing the QR factorization of ill-conditioned matrices", 2020).

``Q`` is never stored and no row is shuffled: each pass is one scan, so failed tasks simply retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwait.llm.batches import to_list_array
from shelfwait.llm.vectors import infer_dimensions, sum_over_vectors, make_vector_udf

# Diagonal shift as a fraction of the Gram matrix's trace, well above its summation rounding error.
SHIFT = 1e-10
# Each shifted pass scales the condition number by the square root of the shift, so this many passes
# cover any condition number that double precision can resolve.
MAX_SHIFTED_PASSES = 4
# A Gram matrix with a condition number below this can be factored without losing a digit.
MAX_CONDITION_NUMBER = 10.0
# Standard deviations below this fraction of the vectors' magnitude are dropped as rounding noise.
NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors whose element-wise sum is ``totals``.

    Attributes:
        components: unit eigenvectors of the population covariance as rows, in descending
            eigenvalue order. The largest-magnitude element of each is positive.
        variances: the corresponding eigenvalues.
        total_variance: the trace of the covariance.
    """

    count: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Centre the rows, project them onto the components, and scale to unit variance."""
        centred = matrix - self.totals / max(self.count, 1)
        return centred @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit the leading ``components`` (all by default) on the valid vectors in ``column``.

    Vectors are skipped if they are null, contain a null or non-finite element, or have a length
    other than ``dimensions``, which defaults to the most common length. Duplicate rows each count.
    Zero-variance directions cannot be whitened and are dropped, so n vectors yield at most n - 1
    components, and identical vectors or an empty table yield none. Repeated eigenvalues get an
    arbitrary orthogonal basis of their eigenspace. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("ask for at least one component")
    dimensions = infer_dimensions(rows, column) if dimensions is None else dimensions
    aggregate = partial(sum_over_vectors, rows, column, dimensions)
    sums = aggregate(
        lambda matrix: np.r_[len(matrix), matrix.sum(axis=0)], (dimensions + 1,)
    )
    count, totals = int(sums[0]), sums[1:]
    if not count:
        return WhiteningModel(0, totals, np.zeros((0, dimensions)), np.zeros(0), 0.0)

    mean, factors = totals / count, []
    while True:
        gram = aggregate(
            partial(_compute_gram_matrix, mean=mean, factors=factors),
            (dimensions, dimensions),
        )
        if not np.isfinite(gram).all():
            raise OverflowError(
                f"the squares of {column} do not fit a double; scale it down"
            )
        if (
            not gram.any()
            or len(factors) == MAX_SHIFTED_PASSES
            or (factors and _is_well_conditioned(gram))
        ):
            break
        shifted = gram + SHIFT * gram.trace() * np.eye(dimensions)
        factors = [*factors, np.linalg.cholesky(shifted, upper=True)]

    _, singular_values, directions = np.linalg.svd(
        reduce(np.matmul, factors[::-1], _compute_unshifted_factor(gram))
    )
    stddevs = singular_values / np.sqrt(count)
    selected = np.flatnonzero(
        stddevs > NOISE_TOLERANCE * (stddevs[0] + np.linalg.norm(mean))
    )[:components]
    signs = np.sign(directions[selected, np.abs(directions[selected]).argmax(axis=1)])
    principal_axes = directions[selected] * signs[:, None]
    return WhiteningModel(
        count, totals, principal_axes, stddevs[selected] ** 2, float(stddevs @ stddevs)
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with each vector's component scores, or null if it is invalid.

    All rows and other columns are preserved. An existing ``whitened`` column is overwritten.
    """

    def whiten_batch(matrix: np.ndarray) -> pa.ListArray:
        whitened = model.apply(matrix)
        return to_list_array(
            whitened.ravel(), np.arange(len(matrix) + 1) * whitened.shape[1]
        )

    dimensions = len(model.totals)
    whiten_udf = make_vector_udf(
        rows.sparkSession, whiten_batch, dimensions, "array<double>"
    )
    return rows.withColumn("whitened", whiten_udf(column))


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures the precision of the fit on the training rows, and drift on other data. Returns 0
    if there are no valid vectors or no components.
    """

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.c_[np.ones(len(matrix)), model.apply(matrix)]
        return augmented.T @ augmented

    n_components = len(model.components)
    sums = sum_over_vectors(
        rows,
        column,
        len(model.totals),
        compute_moments,
        (n_components + 1, n_components + 1),
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``x @ factor = rows`` for ``x`` by recursive block substitution."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = solve_triangular(rows[:, :half], factor[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
    )
    return np.hstack([left, right])


def _compute_gram_matrix(
    matrix: np.ndarray, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    orthogonalised = reduce(solve_triangular, factors, matrix - mean)
    return orthogonalised.T @ orthogonalised


def _is_well_conditioned(gram: np.ndarray) -> bool:
    eigenvalues = np.linalg.eigvalsh(gram)
    return eigenvalues[-1] < MAX_CONDITION_NUMBER * eigenvalues[0]


def _compute_unshifted_factor(gram: np.ndarray) -> np.ndarray:
    """Factor ``gram`` without a shift. The result may be singular, as no solve uses it."""
    if _is_well_conditioned(gram):
        return np.linalg.cholesky(gram, upper=True)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T
