"""Generalised linear models, fitted with MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDs divisible by this value are held out from training.
HOLDOUT_MODULUS = 5

# Just enough ridge penalty to keep nearly collinear features and tiny inputs solvable.
RIDGE_PENALTY = 1e-3


def is_held_out(id_col: str) -> Column:
    """Return whether a record is scored but excluded from training. The split is deterministic."""
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def log_count(count: Column | str) -> Column:
    """Log-transform a count for use in a model: ``ln(1 + count)``, or 0 if null or negative."""
    return F.log1p(F.greatest(count, F.lit(0)))


def fit_linear(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction of ``label``, or 0 without training data."""
    return _fit(training, features, label, "gaussian")


def fit_logistic(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return P(``label`` is true), or 0 without training data."""
    return _fit(training, features, label, "binomial")


def _fit(
    training: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM and return its prediction as a column expression.

    Linear regression takes two passes over the data; logistic regression takes a few more.
    """
    label, *features = (column.cast("double") for column in (label, *features))
    label_mean, label_varies, *feature_varies = training.agg(
        F.avg(label), *[F.min(column) < F.max(column) for column in (label, *features)]
    ).first()
    # Drop constant features: the solver would scale them by rounding noise and corrupt the fit.
    features = list(compress(features, feature_varies))
    if not (label_varies and features):
        return F.lit(label_mean or 0.0)

    examples = training.select(array_to_vector(F.array(*features)), label).toDF(
        "features", "label"
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(examples)
    terms = zip(features, model.coefficients.tolist(), strict=True)
    linear_predictor = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
