"""Predict which hold queues are at risk of long waits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.rules import ratio_limit
from shelfwait.models.regression import fit_logistic, is_held_out, log_count
from shelfwait.operators.triage import (
    COUNT_COLUMNS,
    compute_target_metrics,
    total_copies,
)
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, VOLUME, Policy
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize

# Columns available to the model. None reveals when holds were placed, which would leak the label.
TARGET_COLUMNS = (
    "record_id",
    "record_type_code",
    "bcode2",
    "waiting_holds",
    *COUNT_COLUMNS,
)


def long_wait_risk(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Predict each target's risk of a 90-day wait from demand, supply and material.

    ``risk`` is the probability of ``is_aged`` from a logistic regression. Staff can still intervene
    on high-risk targets that have no aged holds yet.
    """
    targets = compute_target_metrics(
        open_catalog(spark, source), report_date, policy
    ).select(
        *TARGET_COLUMNS,
        is_held_out("record_id").alias("held_out"),
        (F.col("aged_holds") > 0).alias("is_aged"),
    )
    examples = materialize(targets, "examples")
    risk = fit_logistic(
        examples.filter("NOT held_out"), _queue_features(policy), F.col("is_aged")
    )
    return examples.select("record_id", "held_out", "is_aged", risk.alias("risk"))


def _queue_features(policy: Policy) -> list[Column]:
    record_type = F.col("record_type_code")
    return [
        *map(log_count, ("waiting_holds", *COUNT_COLUMNS)),
        log_count(F.try_divide("waiting_holds", total_copies() + 1)),
        F.col("count_active_copies") == 0,
        F.col("count_copies_on_order") > 0,
        record_type == VOLUME,
        # Materials that circulate faster are allowed more holds per copy.
        F.log(ratio_limit(record_type, F.col("bcode2"), policy)),
    ]
