"""Forecast one week of new holds per record."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.models.regression import fit_linear, log_count
from shelfwait.policy import DEFAULT_REPORT_DATE
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize

DAYS_PER_WEEK = 7
LAST_FULL_WEEK = DEFAULT_REPORT_DATE - timedelta(days=DAYS_PER_WEEK)

# Lookback windows for the hold count features, as inclusive ranges of days before the week starts.
LOOKBACKS = {
    "last_week": (1, 7),
    "week_before": (8, 14),
    "rest_of_month": (15, 28),
    "month_before": (29, 56),
}


def target_demand_forecast(
    spark: SparkSession, source: Source, *, week_start: date = LAST_FULL_WEEK
) -> DataFrame:
    """Forecast each record's new holds in the week from ``week_start``, to order copies in time.

    The model regresses the previous week on earlier weeks, so holds placed on or after
    ``week_start`` do not leak into training. ``actual`` is the observed hold count for the week.
    The default is the snapshot's last full week, so the forecast can be evaluated against it.
    """
    days_before = F.datediff(F.lit(week_start), F.col("placed_gmt").cast("date"))
    history = materialize(
        open_catalog(spark, source)["holds"]
        .dropna(subset=["record_id", "placed_gmt"])
        .withColumn("days_before", days_before)
        .groupBy("record_id")
        .agg(
            _aggregate_as_of(0).alias("now"),
            _aggregate_as_of(DAYS_PER_WEEK).alias("week_ago"),
        ),
        "history",
    )
    training = history.select("week_ago.*").filter("ever > 0")
    features = [log_count(name) for name in (*LOOKBACKS, "ever", "quiet_days")]
    log_prediction = fit_linear(training, features, log_count("actual"))
    forecast = F.expm1(F.greatest(log_prediction, F.lit(0.0)))
    return (
        history.select("record_id", "now.*")
        .filter("ever > 0")
        .select("record_id", "last_week", "actual", forecast.alias("forecast"))
    )


def _aggregate_as_of(offset_days: int) -> Column:
    """Aggregate features as of ``offset_days`` before the week starts, with the next week's label."""
    age = F.col("days_before") - offset_days
    return F.struct(
        *[
            F.count_if(age.between(*bounds)).alias(name)
            for name, bounds in LOOKBACKS.items()
        ],
        F.count_if(age > 0).alias("ever"),
        F.min(F.when(age > 0, age)).alias("quiet_days"),
        F.count_if(age.between(1 - DAYS_PER_WEEK, 0)).alias("actual"),
    )
