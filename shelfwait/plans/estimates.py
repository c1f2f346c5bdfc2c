"""Jobs that compute single-pass approximations with bounded error using mergeable sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.rules import is_unflagged
from shelfwait.functions.times import seconds_between, timestamp_ntz_literal
from shelfwait.policy import DEFAULT_REPORT_DATE
from shelfwait.sources.catalog import Source, open_catalog, open_validated_catalog
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import create_scratch_dir

PATRON_SKETCHES_OUTPUT = "patron_sketches"

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5_000
WAIT_PERCENTILES = (50, 90, 99)

# Pre-merge the per-partition sketches into this many groups so no single task merges them all.
MERGE_GROUPS = 256


def approx_distinct_patrons(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct requesting patrons per pickup location and month, with all subtotals.

    Stores one sketch per location and month, and computes subtotals from those sketches alone.
    """
    month = F.trunc(F.col("placed_gmt").cast("date"), "month")
    sketches = (
        open_validated_catalog(spark, source, "holds")["holds"]
        .dropna(subset=["patron_record_id", "pickup_location_code", "placed_gmt"])
        .groupBy("pickup_location_code", month.alias("month_start"))
        .agg(
            F.count("*").alias("hold_count"),
            F.hll_sketch_agg("patron_record_id", SKETCH_BITS).alias("patron_sketch"),
        )
    )
    store = Publication(spark, output_dir or create_scratch_dir(spark, "sketches"))
    return combine_patron_sketches(
        store.replace_table(PATRON_SKETCHES_OUTPUT, sketches)
    )


def combine_patron_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into hold counts and patron estimates by location, month, both and overall."""
    aggs = (
        F.zeroifnull(F.sum("hold_count")).alias("hold_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patron_sketch", True)).alias("patrons"),
    )
    location = "pickup_location_code"
    month = "month_start"
    grouped = sketches.groupingSets(
        [[location, month], [location], [month]], location, month
    )
    return grouped.agg(*aggs).unionByName(sketches.agg(*aggs), allowMissingColumns=True)


def approx_wait_quantiles(
    spark: SparkSession, source: Source, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Estimate the median and tail wait times, in seconds, of open holds per pickup location."""
    wait_seconds = seconds_between(
        F.col("placed_gmt"), timestamp_ntz_literal(report_date)
    )
    probabilities = [percent / 100 for percent in WAIT_PERCENTILES]
    quantiles = F.map_from_arrays(F.lit(list(WAIT_PERCENTILES)), "waits")
    return (
        open_catalog(spark, source)["holds"]
        .filter(is_unflagged() & F.isnotnull("placed_gmt"))
        .groupBy("pickup_location_code")
        .agg(
            F.count("*").alias("hold_count"),
            F.percentile_approx(wait_seconds, probabilities, QUANTILE_ACCURACY).alias(
                "waits"
            ),
        )
        .select("*", F.explode(quantiles).alias("pct", "wait_seconds"))
        .select("pickup_location_code", "pct", "hold_count", "wait_seconds")
    )


def approx_longest_queues(
    spark: SparkSession, source: Source, *, one_in: int = 1_000
) -> DataFrame:
    """Find records with at least ``1 / one_in`` of all holds, without exact per-record counts.

    The frequent-items sketch overestimates by less than half that threshold and never
    underestimates, so there are no false negatives and no results below half the threshold.
    """
    max_items_tracked = F.lit(10 * one_in)
    sketch = F.call_function("approx_top_k_accumulate", "record_id", max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(2 * one_in))
    return (
        open_catalog(spark, source)["holds"]
        .filter(F.isnotnull("record_id"))
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("holds"))
        .groupBy(F.lit(True))
        .agg(top_k.alias("leaders"), F.sum("holds").alias("total_holds"))
        .select(
            F.inline("leaders").alias("record_id", "estimated_holds"), "total_holds"
        )
        .filter(F.col("estimated_holds") * one_in >= F.col("total_holds"))
    )
