"""Suggest a department for titles that match no routing rule."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.skew import salted_join
from shelfwait.functions.text import word_set
from shelfwait.models.regression import is_held_out
from shelfwait.operators.titles import route_titles_to_departments
from shelfwait.policy import OTHER_DEPARTMENT, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize

# Additive smoothing applied to every token's count in every department.
SMOOTHING = 0.3

# Call number features: its words, and the leading digit of a decimal class.
CALL_NUMBER_PARTS = r"\p{L}+|^[0-9]"


def department_suggestions(
    spark: SparkSession, source: Source, *, policy: Policy = RUNNING_POLICY
) -> DataFrame:
    """Suggest a department for titles routed to ``other``, training on those routed by location.

    The naive Bayes model uses material, item type, call number, author and title as features, but
    never locations. ``data_split`` is ``train``, ``test`` or ``unrouted``. Without training data,
    every suggestion is ``other`` with zero confidence.
    """
    is_routed_by_location = F.col("routed_by") == "location"
    data_split = (
        F.when(~is_routed_by_location, "unrouted")
        .when(is_held_out("bib_record_id"), "test")
        .otherwise("train")
    )
    titles = materialize(
        route_titles_to_departments(open_catalog(spark, source), policy)
        .filter(F.col("routed_by") != "material")
        .select(
            "bib_record_id",
            data_split.alias("data_split"),
            F.when(is_routed_by_location, F.col("sort_to_sheet")).alias(
                "known_department"
            ),
            _feature_tokens().alias("tokens"),
        ),
        "examples",
    )
    return _predict_departments(
        titles, titles.filter(F.col("data_split") == "train")
    ).select(
        "bib_record_id",
        "data_split",
        "known_department",
        "suggested_department",
        "confidence",
    )


def _predict_departments(titles: DataFrame, training: DataFrame) -> DataFrame:
    """Fit a table of per-token weights on ``training`` and score ``titles`` by joining to it."""
    class_counts = dict(sorted(training.groupBy("known_department").count().collect()))
    if not class_counts:
        return titles.withColumns(
            {"suggested_department": F.lit(OTHER_DEPARTMENT), "confidence": F.lit(0.0)}
        )
    departments = list(class_counts)
    title_tokens = titles.select("bib_record_id", F.explode("tokens").alias("token"))
    log_likelihoods = (
        salted_join(
            title_tokens,
            _compute_token_weights(training, departments),
            "token",
            spread_by="bib_record_id",
        )
        .groupBy("bib_record_id")
        .agg(
            F.array(
                *[F.sum(F.col("weights")[i]) for i in range(len(departments))]
            ).alias("evidence")
        )
    )
    log_priors = map(log, class_counts.values())
    scores = [
        log_prior + F.zeroifnull(F.col("evidence")[i])
        for i, log_prior in enumerate(log_priors)
    ]
    max_score = F.array_max("scores")
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        titles.join(log_likelihoods, "bib_record_id", "left")
        .withColumn("scores", F.array(*scores))
        .withColumn(
            "suggested_department",
            F.lit(departments)[F.array_position("scores", max_score) - 1],
        )
        .withColumn("confidence", 1 / softmax_denominator)
    )


def _compute_token_weights(training: DataFrame, departments: list[str]) -> DataFrame:
    """Compute the log-likelihood of each training ``token`` in each of the ``departments``."""
    count_exprs = [
        F.count_if(F.col("known_department") == department)
        for department in departments
    ]
    token_counts = materialize(
        training.select("known_department", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.array(*count_exprs).alias("uses")),
        "token-counts",
    )
    smoothed_counts = [F.col("uses")[i] + SMOOTHING for i in range(len(departments))]
    totals = token_counts.agg(*map(F.sum, smoothed_counts)).first()
    weights = [
        F.log(count / total)
        for count, total in zip(smoothed_counts, totals, strict=True)
    ]
    return token_counts.select("token", F.array(*weights).alias("weights"))


def _feature_tokens() -> Column:
    """Return a title's distinct feature tokens, each prefixed with its source field."""
    fields = {
        "kind": F.array(
            F.concat_ws("/", "bcode2", F.col("first_item_itype").cast("string"))
        ),
        "call": F.regexp_extract_all("call_number", F.lit(CALL_NUMBER_PARTS), 0),
        "author": F.array("best_author_norm"),
        "title": word_set(F.col("best_title_norm")),
    }

    def prefix_tokens(field: str) -> Column:
        values = F.coalesce(F.array_compact(fields[field]), F.array())
        return F.transform(values, lambda value: F.concat(F.lit(f"{field}:"), value))

    return F.array_distinct(F.concat(*map(prefix_tokens, fields)))
