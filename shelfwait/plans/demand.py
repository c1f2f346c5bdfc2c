"""Jobs that profile demand by branch, material, day, patron and author."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.skew import estimate_task_count
from shelfwait.functions.rules import is_unflagged
from shelfwait.functions.times import timestamp_ntz_literal
from shelfwait.operators import titles
from shelfwait.operators.demand import (
    attach_patron,
    get_eligible_records,
    filter_waiting_holds,
)
from shelfwait.operators.joins import join_bib, join_pickup, join_record
from shelfwait.policy import DEFAULT_REPORT_DATE
from shelfwait.session import create_literal_df
from shelfwait.sources.catalog import Source, open_catalog


def branch_demand_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count holds, patrons and held records by pickup branch and patron type, with all subtotals.

    ``grain`` distinguishes subtotal rows from groups whose branch or patron type is null.
    """
    catalog = open_catalog(spark, source)
    num_exploded_rows = 2 * catalog["holds"].count()
    # Pre-aggregate in evenly sized hash buckets so a popular title's holds don't skew one task.
    num_buckets = estimate_task_count(spark, num_exploded_rows)
    holds = (
        catalog["holds"]
        .filter(is_unflagged())
        .withColumn("lot", F.pmod(F.hash("id"), num_buckets))
    )
    holds = join_pickup(attach_patron(holds, catalog), catalog)
    branch, ptype = "branch_code_num", "ptype_code"
    grains = {
        "branch_ptype": [branch, ptype],
        "branch": [branch],
        "ptype": [ptype],
        "total": [],
    }
    cube_cells = [
        F.struct(
            F.lit(grain).alias("grain"),
            *[
                F.when(F.lit(name in keys), F.col(name)).alias(name)
                for name in (branch, ptype)
            ],
        )
        for grain, keys in grains.items()
    ]
    # Unpivot patron and record ids into one column and pre-aggregate before the cube expands rows.
    entity = F.posexplode(F.array("patron_record_id", "record_id")).alias(
        "kind", "member"
    )
    is_patron = F.col("kind") == 0
    has_id = F.isnotnull("member")
    partial_counts = (
        holds.withColumnRenamed("patron_ptype_code", ptype)
        .repartitionById(num_buckets, "lot")
        .select("lot", branch, ptype, entity)
        .groupBy("lot", branch, ptype, "kind", "member")
        .count()
    )
    # Partition by patron or record id to count each once per cell without shuffling the cube.
    cell_counts = (
        partial_counts.repartition(
            estimate_task_count(spark, len(grains) * num_exploded_rows),
            "kind",
            "member",
        )
        .select("kind", "member", "count", F.inline(F.array(*cube_cells)))
        .groupBy("kind", "member", "grain", branch, ptype)
        .agg(F.sum("count").alias("holds"))
    )
    grand_total_placeholder = create_literal_df(spark, grain=["total"])
    return (
        cell_counts.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("grain", branch, ptype)
        .agg(
            F.zeroifnull(F.sum(F.when(is_patron, F.col("holds")))).alias("hold_count"),
            F.count_if(has_id & is_patron).alias("patrons"),
            F.count_if(has_id & ~is_patron).alias("held_records"),
        )
    )


def top_titles_per_branch(
    spark: SparkSession, source: Source, *, places: int = 20
) -> DataFrame:
    """Rank the most requested titles per pickup branch, rolling volume holds up to their title."""
    catalog = open_catalog(spark, source)
    title_counts = (
        join_pickup(filter_waiting_holds(catalog["holds"]), catalog)
        .filter(F.isnotnull("branch_code_num"))
        .groupBy("record_id", "branch_code_num")
        .count()
        .join(
            get_eligible_records(catalog).filter(F.isnotnull("bib_record_id")),
            "record_id",
        )
        .groupBy("branch_code_num", "bib_record_id")
        .agg(F.sum("count").alias("hold_count"))
    )
    # Aggregate the totals separately so each task can apply the top-N limit locally
    # before the window shuffles rows by branch.
    totals = title_counts.groupBy("branch_code_num").agg(
        F.sum("hold_count").alias("branch_holds")
    )
    rank_window = Window.partitionBy("branch_code_num").orderBy(
        F.desc("hold_count"), "bib_record_id"
    )
    return (
        title_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(totals, "branch_code_num")
        .join(titles.get_best_titles(catalog), "bib_record_id", "left")
        .select(
            "branch_code_num",
            "place",
            "bib_record_id",
            "best_title",
            "hold_count",
            (F.col("hold_count") / F.col("branch_holds")).alias("branch_share"),
        )
    )


def wait_profile_by_material(
    spark: SparkSession, source: Source, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute age bands and exact wait-time percentiles of eligible holds by material.

    Percentiles come from a histogram of days waited, whose size is bounded by the date range.
    """
    catalog = open_catalog(spark, source)
    materials = join_bib(get_eligible_records(catalog), titles.bibs(catalog), catalog)
    dated_holds = filter_waiting_holds(catalog["holds"]).filter(
        F.isnotnull("placed_gmt")
    )
    wait_days = F.datediff(F.lit(report_date), F.col("placed_gmt").cast("date"))
    material_window = Window.partitionBy("bcode2")
    histogram = (
        join_record(dated_holds, materials, catalog)
        .groupBy("bcode2", wait_days.alias("days"))
        .agg(F.count("*").alias("holds"))
        .withColumn("up_to", F.sum("holds").over(material_window.orderBy("days")))
        .withColumn("total", F.sum("holds").over(material_window))
    )
    days, holds = F.col("days"), F.col("holds")
    age_bands = {
        "under_30": days < 30,
        "from_30": days.between(30, 89),
        "from_90": days.between(90, 364),
        "from_365": days >= 365,
    }

    def compute_percentile(percent: int) -> Column:
        meets_threshold = 100 * F.col("up_to") >= percent * F.col("total")
        return F.min(F.when(meets_threshold, days)).alias(f"p{percent}_days")

    return histogram.groupBy("bcode2").agg(
        F.sum(holds).alias("hold_count"),
        *[
            F.sum(F.when(band, holds).otherwise(0)).alias(name)
            for name, band in age_bands.items()
        ],
        (F.sum(days * holds) / F.sum(holds)).alias("mean_days"),
        *map(compute_percentile, (50, 90, 99)),
    )


def daily_pickup_trend(
    spark: SparkSession, source: Source, *, time_zone: str = "America/New_York"
) -> DataFrame:
    """Compute daily holds and cumulative backlog per pickup location, zero-filling date gaps.

    This job interprets placement times as UTC and groups them by their date in ``time_zone``.
    """
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "placed_gmt")
    day_window = Window.partitionBy("pickup_location_code").orderBy("local_day")
    local_day = F.col("local_day")
    day_range = F.sequence(
        local_day, F.coalesce(F.lead(local_day).over(day_window) - 1, local_day)
    )
    return (
        open_catalog(spark, source)["holds"]
        .dropna(subset=["placed_gmt", "pickup_location_code"])
        .groupBy("pickup_location_code", local_time.cast("date").alias("local_day"))
        .count()
        .withColumn("days", day_range)
        .select(
            "pickup_location_code",
            "count",
            F.posexplode("days").alias("gap", "local_day"),
        )
        .select(
            "pickup_location_code",
            "local_day",
            F.when(F.col("gap") == 0, F.col("count")).otherwise(0).alias("placed"),
        )
        .withColumn("placed_7d", F.sum("placed").over(day_window.rowsBetween(-6, 0)))
        .withColumn("backlog", F.sum("placed").over(day_window))
    )


def patron_standing(
    spark: SparkSession,
    source: Source,
    *,
    fee_limit: int = 10,
    report_date: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Count holds by home library and patron standing: expired, blocked, owing, dormant or good.

    A patron is owing when their fees exceed ``fee_limit``, and dormant after a year of inactivity.
    """
    catalog = open_catalog(spark, source)
    report_timestamp = timestamp_ntz_literal(report_date)
    standing = (
        F.when(F.col("expiration_date_gmt") < report_timestamp, "expired")
        .when(F.col("block_until_date_gmt") > report_timestamp, "blocked")
        .when(F.col("owed_amt") > fee_limit, "owing")
        .when(
            F.col("activity_gmt") < report_timestamp - F.expr("INTERVAL 1 YEAR"),
            "dormant",
        )
        .otherwise("good")
    )
    return (
        catalog["holds"]
        .filter(is_unflagged())
        .groupBy(F.col("patron_record_id").alias("record_id"))
        .count()
        .join(catalog["patron_record"], "record_id")
        .groupBy("home_library_code", standing.alias("standing"))
        .agg(
            F.sum("count").alias("hold_count"),
            F.count("*").alias("patrons"),
            F.sum(F.zeroifnull("owed_amt")).alias("owed_total"),
        )
    )


def advance_holds_by_author(spark: SparkSession, source: Source) -> DataFrame:
    """Find the authors whose titles receive holds before they are catalogued.

    Long waits on these titles are expected and need no action.
    """
    catalog = open_catalog(spark, source)
    bibs_with_author = (
        titles.bibs(catalog)
        .filter(F.col("best_author_norm") != "")
        .withColumnRenamed("bib_record_id", "record_id")
    )
    catalogued_at = F.col("cataloging_date_gmt")
    placed_at = F.col("placed_gmt")
    is_advance_hold = catalogued_at.isNull() | (catalogued_at > placed_at)
    lead_days = F.datediff(catalogued_at.cast("date"), placed_at.cast("date"))
    return (
        join_record(
            catalog["holds"].filter(placed_at.isNotNull()), bibs_with_author, catalog
        )
        .groupBy("best_author_norm")
        .agg(
            F.count("*").alias("hold_count"),
            F.count_if(is_advance_hold).alias("advance_holds"),
            F.count_distinct(F.when(is_advance_hold, F.col("record_id"))).alias(
                "advance_titles"
            ),
            F.max(F.when(is_advance_hold, lead_days)).alias("max_lead_days"),
        )
        .filter("advance_holds > 0")
    )
