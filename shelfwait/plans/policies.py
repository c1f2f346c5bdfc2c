"""What-if jobs: how the reports would change under alternative policies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.rules import (
    exceeds_ratio,
    is_active_hold,
    ratio_limit,
    assign_report,
)
from shelfwait.operators.demand import count_active_holds, record_demand
from shelfwait.operators.purchasing import copy_shortfall
from shelfwait.operators.supply import count_copies_by_parent, copy_link_type
from shelfwait.operators.triage import (
    COUNT_COLUMNS,
    active_copies,
    assign_reports,
    compute_target_metrics,
)
from shelfwait.policy import (
    BIB,
    DEFAULT_REPORT_DATE,
    DOCUMENTED_POLICY,
    RUNNING_POLICY,
    VOLUME,
    Policy,
)
from shelfwait.sources.catalog import Source, open_catalog


def documented_active_holds(
    spark: SparkSession, source: Source, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count active holds per title and volume under the documented and running policies.

    The documented policy excludes one patron type and holds that are still delayed, and includes
    frozen holds for another patron type.
    """
    catalog = open_catalog(spark, source)
    bibs_and_volumes = catalog["record_metadata"].filter(
        F.col("record_type_code").isin(BIB, VOLUME)
    )
    return (
        record_demand(
            catalog,
            report_date,
            DOCUMENTED_POLICY,
            _count_running_policy_holds(report_date),
        )
        .join(
            bibs_and_volumes.withColumnRenamed("id", "record_id"),
            "record_id",
            "left_semi",
        )
        .select(
            "record_id",
            F.col("count_active_holds").alias("documented_holds"),
            "running_holds",
        )
    )


def policy_comparison(
    spark: SparkSession, source: Source, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the targets whose report differs between the documented and running policies.

    Both sets of counts are computed in a single pass over the holds and copies.
    """

    def assign_policy_report(policy: Policy, holds_col: str) -> Column:
        limit = ratio_limit(F.col("record_type_code"), F.col("bcode2"), policy)
        on_order = F.col("count_copies_on_order")
        aged_holds = F.col("aged_holds")
        return assign_report(
            F.col(holds_col), active_copies(policy), on_order, aged_holds, limit
        )

    catalog = open_catalog(spark, source)
    return (
        compute_target_metrics(
            catalog,
            report_date,
            DOCUMENTED_POLICY,
            _count_running_policy_holds(report_date),
        )
        .select(
            "record_id",
            "bcode2",
            assign_policy_report(RUNNING_POLICY, "running_holds").alias(
                "running_report"
            ),
            assign_policy_report(DOCUMENTED_POLICY, "count_active_holds").alias(
                "documented_report"
            ),
        )
        .filter(~F.equal_null("running_report", "documented_report"))
    )


def double_counting_impact(
    spark: SparkSession, source: Source, *, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the targets whose report would change if patrons and copies were deduplicated.

    The reports count a patron's duplicate requests, and count a copy once per link and loan.
    Targets where this affects the report assignment should be reviewed before purchasing copies.
    """
    catalog = open_catalog(spark, source)
    policy = RUNNING_POLICY
    is_active = is_active_hold(F.col("patron_ptype_code"), report_date, policy)
    patron_count = F.count_distinct(F.when(is_active, F.col("patron_record_id"))).alias(
        "distinct_patrons"
    )
    copy_counts = count_copies_by_parent(catalog, report_date, policy).select(
        F.col("parent_record_id").alias("record_id"), "link_type", "distinct_copies"
    )
    deduped_cols = (
        "distinct_patrons",
        "distinct_copies",
        "count_copies_on_order",
        "aged_holds",
    )
    return (
        assign_reports(
            compute_target_metrics(catalog, report_date, policy, patron_count), policy
        )
        .withColumn("link_type", copy_link_type(F.col("record_type_code")))
        .join(copy_counts, ["record_id", "link_type"], "left")
        .fillna(0, "distinct_copies")
        .select(
            "record_id",
            "count_active_holds",
            "distinct_patrons",
            "count_active_copies",
            "distinct_copies",
            "report",
            assign_report(*map(F.col, (*deduped_cols, "ratio_limit"))).alias(
                "report_counted_once"
            ),
        )
        .filter(~F.equal_null("report", "report_counted_once"))
    )


def ratio_limit_sweep(
    spark: SparkSession,
    source: Source,
    *,
    highest_limit: int = 12,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Count the targets exceeding each ratio limit, and their copy shortfall, by material type."""
    limit = F.col("ratio_limit")
    is_over_limit = exceeds_ratio(*map(F.col, COUNT_COLUMNS), limit)

    def sum_if_over_limit(value: Column) -> Column:
        return F.sum(F.when(is_over_limit, value).otherwise(0))

    return (
        compute_target_metrics(open_catalog(spark, source), report_date, policy)
        .withColumn(
            "ratio_limit",
            F.explode(F.sequence(F.lit(1), F.lit(highest_limit), F.lit(1))),
        )
        .groupBy("bcode2", "ratio_limit")
        .agg(
            F.count_if(is_over_limit).alias("targets_over"),
            sum_if_over_limit(F.col("count_active_holds")).alias("holds_over"),
            sum_if_over_limit(copy_shortfall(limit)).alias("copies_needed"),
        )
    )


def _count_running_policy_holds(report_date: date) -> Column:
    return count_active_holds(report_date, RUNNING_POLICY).alias("running_holds")
