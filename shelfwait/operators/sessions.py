"""Sessionize each patron's holds into visits separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.functions.times import period_number


def aggregate_partial_sessions(holds: DataFrame, gap: timedelta) -> DataFrame:
    """Return ``first_placed``, ``last_placed`` and ``hold_count`` per patron and time bucket.

    Buckets have length ``gap``, so a patron's holds in one bucket always belong to one session.
    This pre-aggregation leaves at most one row per patron and bucket, regardless of hold volume.
    """
    return (
        holds.dropna(subset=["patron_record_id", "placed_gmt"])
        .groupBy(
            "patron_record_id", period_number(F.col("placed_gmt"), gap).alias("period")
        )
        .agg(
            F.min("placed_gmt").alias("first_placed"),
            F.max("placed_gmt").alias("last_placed"),
            F.count("*").alias("hold_count"),
        )
        .drop("period")
    )


def merge_visits(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a patron's partial or existing sessions that overlap or are at most ``gap`` apart."""
    patron_window = Window.partitionBy("patron_record_id").orderBy("first_placed")
    max_previous_end = F.max("last_placed").over(
        patron_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "after_pause", F.col("first_placed") > max_previous_end + F.lit(gap)
        )
        .withColumn("visit", F.count_if("after_pause").over(patron_window))
        .groupBy("patron_record_id", "visit")
        .agg(
            F.min("first_placed").alias("first_placed"),
            F.max("last_placed").alias("last_placed"),
            F.sum("hold_count").alias("hold_count"),
        )
        .drop("visit")
    )
