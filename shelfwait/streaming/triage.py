"""Streaming hold reports, updated as holds arrive against a snapshot of copies and orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.rules import (
    exceeds_ratio,
    has_no_supply,
    ratio_limit,
    assign_report,
)
from shelfwait.operators.demand import (
    DEMAND_COLUMNS,
    record_demand,
    filter_waiting_holds,
)
from shelfwait.operators.joins import join_bib
from shelfwait.operators.titles import route_titles_to_departments
from shelfwait.operators.triage import (
    COUNT_COLUMNS,
    TRIAGE_TABLES,
    compute_target_supply,
    total_copies,
)
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.sources.catalog import Catalog, Source, open_validated_catalog
from shelfwait.storage.tables import upsert_by_key
from shelfwait.streaming.feed import DEFAULT_FEED_CONFIG, FeedConfig, HoldStream
from shelfwait.streaming.state import foreach_batch_multiplexed, lookup_by_batch_keys

SUPPLY_COLUMNS = (
    "bib_record_id",
    "ratio_limit",
    "count_active_copies",
    "count_copies_on_order",
)

DEMAND_SCHEMA = "record_id bigint, waiting_holds bigint, count_active_holds bigint, aged_holds bigint"
TARGETS_SCHEMA = (
    "record_id bigint, count_active_holds bigint, aged_holds bigint, report string"
)
ALERTS_SCHEMA = "record_id bigint, bib_record_id bigint, threshold_holds bigint, holds_at_alert bigint"
ROUTED_SCHEMA = (
    "id bigint, record_id bigint, bib_record_id bigint, sort_to_sheet string,"
    " placed_gmt timestamp_ntz"
)


def stream_hold_triage(
    spark: SparkSession,
    source: Source,
    *,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each target's demand and report instead of rebuilding them nightly.

    The snapshot is read once, on the first run. After that, micro-batches read no tables: each
    looks up its patrons and targets in the state store and upserts those targets.
    """
    catalog = open_validated_catalog(spark, source, *TRIAGE_TABLES)
    report_options = {"report_date": report_date, "policy": policy}
    stream = HoldStream(
        spark, source, feed, output_dir, "hold_triage", **report_options
    )
    targets_table = stream.table("targets", TARGETS_SCHEMA, upsert_by_key("record_id"))
    _, targets = _build_demand_and_target_streams(stream, catalog, **report_options)
    report = assign_report(*map(F.col, (*COUNT_COLUMNS, "aged_holds", "ratio_limit")))
    stream.fill(targets_table, targets.withColumn("report", report))
    return targets_table.read()


def stream_ratio_alerts(
    spark: SparkSession,
    source: Source,
    *,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert buyers once per target, in the batch that takes it over its holds-per-copy limit."""
    catalog = open_validated_catalog(spark, source, *TRIAGE_TABLES)
    report_options = {"report_date": report_date, "policy": policy}
    stream = HoldStream(
        spark, source, feed, output_dir, "ratio_alerts", **report_options
    )
    alerts_table = stream.table("alerts", ALERTS_SCHEMA)
    demand, targets = _build_demand_and_target_streams(
        stream, catalog, **report_options
    )
    over_limit = (
        targets.filter(exceeds_ratio(*map(F.col, (*COUNT_COLUMNS, "ratio_limit"))))
        .withColumn("threshold_holds", F.col("ratio_limit") * total_copies() + 1)
        .withColumnRenamed("count_active_holds", "holds_at_alert")
    )

    def write_alerts(batch_id: int, demand: DataFrame, over_limit: DataFrame) -> None:
        batch_demand = demand.groupBy("record_id").agg(
            F.sum("waiting_holds").alias("new_waiting"),
            F.sum("count_active_holds").alias("new_active"),
        )
        # Alert only on records that were not targets, or were within the limit, before this batch.
        crossed_threshold = "waiting_holds = new_waiting OR holds_at_alert - new_active < threshold_holds"
        alerts_table.add(
            over_limit.join(batch_demand, "record_id").filter(crossed_threshold),
            batch_id,
        )

    stream.run(
        foreach_batch_multiplexed(
            {"demand": demand, "over_limit": over_limit}, write_alerts
        )
    )
    return alerts_table.read()


def stream_no_copy_routing(
    spark: SparkSession,
    source: Source,
    *,
    feed: FeedConfig = DEFAULT_FEED_CONFIG,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each incoming hold that no copy or order can fill to its department's partition.

    Routes are computed once, on the first run. Each micro-batch looks them up in the state store.
    """
    catalog = open_validated_catalog(spark, source, *TRIAGE_TABLES, "varfield")
    report_options = {"report_date": report_date, "policy": policy}
    stream = HoldStream(
        spark, source, feed, output_dir, "no_copy_routing", **report_options
    )

    def build_routes() -> DataFrame:
        unfillable = (
            compute_target_supply(catalog, report_date, policy)
            .filter(
                has_no_supply(
                    F.col("count_active_copies"), F.col("count_copies_on_order")
                )
            )
            .select("record_id", "bib_record_id")
        )
        departments = route_titles_to_departments(catalog, policy).select(
            "bib_record_id", "sort_to_sheet"
        )
        return join_bib(unfillable, departments, catalog)

    def route_holds(holds: DataFrame, routes: DataFrame) -> DataFrame:
        # Any title can become a hot key in the feed. Both join inputs are plain scans, so adaptive
        # query execution can split the skewed partitions in each micro-batch.
        routed = holds.join(routes.filter("bib_record_id IS NOT NULL"), "record_id")
        return routed.select(
            "id", "record_id", "bib_record_id", "sort_to_sheet", "placed_gmt"
        )

    holds = filter_waiting_holds(stream.holds).select("id", "record_id", "placed_gmt")
    routes = lookup_by_batch_keys(
        stream.preloaded("routes", build_routes), holds.select("record_id")
    )
    routed = stream.relayed(
        "routed", ROUTED_SCHEMA, route_holds, holds=holds, routes=routes
    )
    return stream.append(routed, "routed_holds", partition_by="sort_to_sheet")


def _build_demand_and_target_streams(
    stream: HoldStream, catalog: Catalog, report_date: date, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return two streams: per-batch demand, and running totals with supply for updated targets."""

    def load_patron_types() -> DataFrame:
        return catalog["patron_record"].select("record_id", "ptype_code")

    def load_supply() -> DataFrame:
        limit = ratio_limit(F.col("record_type_code"), F.col("bcode2"), policy)
        supply = compute_target_supply(catalog, report_date, policy).withColumn(
            "ratio_limit", limit
        )
        return supply.select("record_id", *SUPPLY_COLUMNS)

    def compute_batch_demand(**batch_tables: DataFrame) -> DataFrame:
        batch_demand = record_demand(
            catalog.replace(**batch_tables), report_date, policy
        )
        return batch_demand.select("record_id", *DEMAND_COLUMNS)

    patron_keys = stream.holds.select(F.col("patron_record_id").alias("record_id"))
    patrons = lookup_by_batch_keys(
        stream.preloaded("patrons", load_patron_types), patron_keys
    )
    demand = stream.relayed(
        "demand",
        DEMAND_SCHEMA,
        compute_batch_demand,
        holds=stream.holds,
        patron_record=patrons,
    )
    running_totals = (
        demand.unionByName(
            stream.preloaded("supply", load_supply), allowMissingColumns=True
        )
        .groupBy("record_id")
        .agg(
            *[F.sum(c).alias(c) for c in DEMAND_COLUMNS],
            *[F.max(c).alias(c) for c in SUPPLY_COLUMNS],
        )
    )
    # Frozen holds may count as demand, but a record needs an unfrozen hold to become a target.
    return demand, running_totals.filter(
        "waiting_holds > 0 AND bib_record_id IS NOT NULL"
    )
