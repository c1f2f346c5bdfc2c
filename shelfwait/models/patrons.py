"""Patron segmentation by requested format, and anomaly detection on request patterns."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import salted_join
from shelfwait.functions.rules import is_local_request
from shelfwait.operators.demand import attach_patron, count_active_holds
from shelfwait.operators.joins import join_record
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize

# Material codes for each format. Unlisted and null codes map to "other".
FORMATS = {
    "print": ("a", "l"),
    "film": ("g", "r", "h"),
    "spoken": ("i", "q", "5"),
    "music": ("j", "7", "c"),
}

# Metrics for which high values suggest automated or abusive requests.
SIGNALS = (
    "hold_count",
    "repeated_holds",
    "peak_hour_holds",
    "pickup_locations",
    "hours_of_day",
)


def patron_segments(
    spark: SparkSession, source: Source, *, segments: int = 8, min_holds: int = 3
) -> DataFrame:
    """Cluster patrons by the shares of print, film, spoken word and music among their title holds.

    ``segment`` is a k-means cluster label; the numbering is arbitrary.
    """
    catalog = open_catalog(spark, source)
    material = F.col("bcode2")
    format_cases = (
        F.when(material.isin(*codes), name) for name, codes in FORMATS.items()
    )
    shares = {
        f"{name}_share": F.count_if(F.col("format") == name) / F.count("*")
        for name in (*FORMATS, "other")
    }
    holds = catalog["holds"].filter(F.isnotnull("patron_record_id"))
    patron_shares = materialize(
        join_record(holds, catalog["bib_record"], catalog)
        .withColumn("format", F.coalesce(*format_cases, F.lit("other")))
        .groupBy("patron_record_id")
        .agg(
            *[share.alias(name) for name, share in shares.items()],
            F.count("*").alias("holds"),
        )
        .filter(F.col("holds") >= min_holds)
        .drop("holds"),
        "mixes",
    )
    if len(patron_shares.select(*shares).distinct().take(2)) < 2:
        return patron_shares.withColumn("segment", F.lit(0))
    patron_features = patron_shares.withColumn(
        "features", array_to_vector(F.array(*shares))
    )
    model = KMeans(k=segments, seed=0, predictionCol="segment").fit(patron_features)
    return model.transform(patron_features).drop("features")


def unusual_request_patterns(
    spark: SparkSession,
    source: Source,
    *,
    flag_score: float = 2.5,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Score each patron with holds for signs of automated or abusive requests.

    The signals are hold count, duplicate requests, peak-hour holds, distinct pickup locations and
    distinct hours of the day. Each is scored by rarity: 2 if one patron in a hundred has a value at
    least as high, 3 if one in a thousand. ``score`` is the mean rarity and ``main_signal`` is the
    rarest signal. ``active_holds`` is the number of the patron's holds included in the hold ratios.
    A flag marks a patron for review and does not prove abuse.
    """
    catalog = open_catalog(spark, source)
    holds = catalog["holds"].filter(F.isnotnull("patron_record_id"))
    patron_signals = materialize(_compute_patron_signals(holds), "signals")
    signal_values = patron_signals.unpivot(
        "patron_record_id", SIGNALS, "signal", "value"
    )

    # Window partitions stay small: one row per distinct count, at most about sqrt(2n) for n holds.
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("value")))
    rarities = (
        signal_values.groupBy("signal", "value")
        .count()
        .withColumn("rarity", F.log10(F.sum("count").over(signal_window) / tail_count))
    )
    scores = (
        salted_join(
            signal_values, rarities, ["signal", "value"], spread_by="patron_record_id"
        )
        .groupBy("patron_record_id")
        .agg(
            F.round(F.avg("rarity"), 6).alias("score"),
            F.max_by("signal", F.struct("rarity", "signal")).alias("main_signal"),
        )
    )
    active_hold_counts = (
        attach_patron(holds.filter(is_local_request()), catalog)
        .groupBy("patron_record_id")
        .agg(count_active_holds(report_date, policy).alias("active_holds"))
    )
    return (
        patron_signals.join(active_hold_counts, "patron_record_id", "left")
        .fillna(0, "active_holds")
        .join(scores, "patron_record_id")
        .withColumn("flagged", F.col("score") >= flag_score)
    )


def _compute_patron_signals(holds: DataFrame) -> DataFrame:
    """Compute each patron's signals from hold counts by record, hour and pickup location."""
    pickup = F.col("pickup_location_code")
    facets = F.array(
        "record_id",
        F.unix_date(F.col("placed_gmt").cast("date")).cast("long") * 24
        + F.hour("placed_gmt"),
        F.when(pickup.isNotNull(), F.xxhash64(pickup)),
    )
    is_record, is_hour, is_pickup = (
        (F.col("facet") == n) & F.isnotnull("value") for n in range(3)
    )
    count = F.col("count")
    hour_bit = F.expr("shiftleft(1, int(pmod(value, 24)))")
    return (
        holds.select("patron_record_id", F.posexplode(facets).alias("facet", "value"))
        .groupBy("patron_record_id", "facet", "value")
        .count()
        .groupBy("patron_record_id")
        .agg(
            F.sum(F.when(F.col("facet") == 0, count)).alias("hold_count"),
            F.sum(F.when(is_record, count - 1).otherwise(0)).alias("repeated_holds"),
            F.max(F.when(is_hour, count).otherwise(0)).alias("peak_hour_holds"),
            F.count_if(is_pickup).alias("pickup_locations"),
            F.bit_count(F.bit_or(F.when(is_hour, hour_bit).otherwise(0))).alias(
                "hours_of_day"
            ),
        )
    )
