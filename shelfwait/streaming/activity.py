"""Streaming jobs that use only holds: hourly counts, deduplication, sessions and demand surges."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.times import EPOCH, hour_start
from shelfwait.operators.sessions import merge_visits, aggregate_partial_sessions
from shelfwait.sources.catalog import Source
from shelfwait.storage.tables import upsert_by_key
from shelfwait.streaming.feed import DEFAULT_FEED_CONFIG, FeedConfig, HoldStream

HOURLY_COUNTS_SCHEMA = "pickup_location_code string, hour_start timestamp_ntz, hold_count bigint, inter_library bigint"
REQUESTS_SCHEMA = (
    "patron_record_id bigint, record_id bigint, id bigint, placed_gmt timestamp_ntz"
)
SESSIONS_SCHEMA = (
    "patron_record_id bigint, first_placed timestamp_ntz, last_placed timestamp_ntz, "
    "hold_count bigint"
)
DAILY_COUNTS_SCHEMA = (
    "record_id bigint, surge_day date, day_holds bigint, prior_week_holds bigint"
)

DAYS_PER_WEEK = 7


def stream_pickup_hourly(
    spark: SparkSession,
    source: Source,
    *,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Count incoming holds per pickup location and clock hour, for delivery planning.

    The state has one row per location and hour, regardless of the number of holds.
    """
    key_cols = ["pickup_location_code", "hour_start"]
    stream = HoldStream(spark, source, feed, output_dir, "pickup_hourly")
    hourly_table = stream.table("hours", HOURLY_COUNTS_SCHEMA, upsert_by_key(*key_cols))
    counts_df = (
        stream.holds.filter(F.isnotnull("placed_gmt"))
        .withColumn("hour_start", hour_start(F.col("placed_gmt")))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("hold_count"),
            F.count_if(F.col("is_ir") | F.col("is_ill")).alias("inter_library"),
        )
    )
    stream.fill(hourly_table, counts_df)
    return hourly_table.read()


def stream_request_dedup(
    spark: SparkSession,
    source: Source,
    *,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate requests by patron and record, so that duplicates do not inflate queues.

    A duplicate may arrive at any later time, so every request stays in the state. Each batch is
    pre-aggregated to one hold per request before the shuffle, so heavy duplication is cheap.
    """
    key_cols = ["patron_record_id", "record_id"]
    stream = HoldStream(spark, source, feed, output_dir, "request_dedup")
    requests_table = stream.table("requests", REQUESTS_SCHEMA)
    # In a streaming query, current_timestamp() is the batch timestamp, even on replay.
    new_requests_df = (
        stream.holds.dropna(subset=key_cols)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min("id").alias("id"),
            F.min_by("placed_gmt", "id").alias("placed_gmt"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
    )
    stream.fill(requests_table, new_requests_df)
    return requests_table.read()


def stream_patron_sessions(
    spark: SparkSession,
    source: Source,
    *,
    gap_minutes: int = 30,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each patron's holds, to detect bulk requests and bundle pickups.

    A gap of more than ``gap_minutes`` ends a session. A late hold may merge two sessions into one.
    Sessions can be merged in any order, so this job is stateless: each batch writes its own
    sessions, and the table merges those that overlap or fall within the gap.
    """
    gap = timedelta(minutes=gap_minutes)
    stream = HoldStream(spark, source, feed, output_dir, "patron_sessions", gap=gap)
    sessions_table = stream.table(
        "sessions", SESSIONS_SCHEMA, partial(merge_visits, gap=gap)
    )
    stream.fill(
        sessions_table,
        stream.holds,
        lambda df: merge_visits(aggregate_partial_sessions(df, gap), gap),
    )
    return sessions_table.read()


def stream_demand_surges(
    spark: SparkSession,
    source: Source,
    *,
    min_holds: int = 3,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag days when a record's hold count reaches ``min_holds`` and exceeds its prior 7-day total.

    A late hold may create or cancel a surge. The state has one row per record and calendar week,
    with daily counts for that week and the previous one. Each hold therefore updates two rows,
    which are enough to re-evaluate every day it affects.
    """
    stream = HoldStream(
        spark, source, feed, output_dir, "demand_surges", min_holds=min_holds
    )
    candidates_table = stream.table(
        "days", DAILY_COUNTS_SCHEMA, upsert_by_key("record_id", "surge_day")
    )
    epoch_day = F.unix_date(F.col("placed_gmt").cast("date"))
    week_start = F.col("week_start")
    placed_week = epoch_day - F.pmod(epoch_day, F.lit(DAYS_PER_WEEK))
    daily_counts = F.array(
        *[
            F.count_if(F.col("offset") == n)
            for n in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
        ]
    )

    def build_day_stats(day_offset: int) -> Column:
        *prior_counts, day_count = (
            F.col("daily")[day_offset + n] for n in range(DAYS_PER_WEEK + 1)
        )
        surge_day = F.date_add(F.lit(EPOCH), week_start + day_offset).alias("surge_day")
        return F.struct(
            surge_day,
            day_count.alias("day_holds"),
            sum(prior_counts).alias("prior_week_holds"),
        )

    daily_stats_df = (
        stream.holds.dropna(subset=["record_id", "placed_gmt"])
        .withColumn(
            "week_start", F.explode(F.array(placed_week, placed_week + DAYS_PER_WEEK))
        )
        .withColumn("offset", epoch_day - week_start)
        .groupBy("record_id", "week_start")
        .agg(daily_counts.alias("daily"))
        .select(
            "record_id", F.inline(F.array(*map(build_day_stats, range(DAYS_PER_WEEK))))
        )
    )
    # Counts only increase, so a stored day still passes this filter and is upserted on each change.
    stream.fill(
        candidates_table, daily_stats_df.filter(F.col("day_holds") >= max(min_holds, 1))
    )
    return candidates_table.read().filter("day_holds > prior_week_holds")
