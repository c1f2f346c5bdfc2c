"""Jobs that build the reports' staging tables and run staff-written SQL against them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from importlib.resources import files
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.operators.demand import attach_patron, select_eligible_holds
from shelfwait.operators.report_rows import filter_detail_tables, build_report_stages
from shelfwait.operators.triage import (
    COUNT_COLUMNS,
    TRIAGE_TABLES,
    compute_target_metrics,
    triage,
)
from shelfwait.plans.reports import ALL_REPORT_TABLES
from shelfwait.policy import DEFAULT_REPORT_DATE, RUNNING_POLICY, Policy
from shelfwait.scripts.runner import register_sql_functions, run_script
from shelfwait.scripts.splitting import split_statements
from shelfwait.session import run_concurrently
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_catalog,
    open_validated_catalog,
)
from shelfwait.sources.schemas import DECLARED_SCHEMAS
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import materialize, create_scratch_dir

STAFF_REPORTS = files(__package__) / "staff_reports"

# Source tables required to build the eligible_holds stage.
ELIGIBLE_TABLES = (
    "holds",
    "record_metadata",
    "patron_record",
    "bib_record",
    "record_link",
)


def replace_stages(
    spark: SparkSession, output_dir: str | None, **stages: DataFrame
) -> list[DataFrame]:
    """Write the stages in one commit, register them as temp views, and return the stored tables."""
    with Publication(
        spark, output_dir or create_scratch_dir(spark, "stages")
    ).publish() as draft:
        staged_dfs = run_concurrently(
            spark, lambda name: draft.write_table(name, stages[name]), stages
        )
    for name, df in zip(stages, staged_dfs, strict=True):
        df.createOrReplaceTempView(name)
    return staged_dfs


def eligible_holds(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Stage the title and volume holds eligible for reporting, with title and patron details.

    A hold is eligible if it is local, not frozen, and on a catalogued title.
    """
    holds = _build_eligible_stage(
        open_validated_catalog(spark, source, *ELIGIBLE_TABLES)
    )
    (staged_df,) = replace_stages(spark, output_dir, eligible_holds=holds)
    return staged_df


def target_counts(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Count active holds, usable copies and copies on order per held title or volume."""
    targets = compute_target_metrics(open_catalog(spark, source), report_date, policy)
    return targets.select(
        "record_id", "bib_record_id", "record_type_code", "bcode2", *COUNT_COLUMNS
    )


def hold_triage(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Assign each held title or volume to at most one report: system-wide, 90-day, or no copies."""
    return triage(open_catalog(spark, source), report_date, policy).select(
        "record_id",
        "bib_record_id",
        "record_type_code",
        "ratio_limit",
        "aged_holds",
        "report",
    )


def staged_sql_report(
    spark: SparkSession,
    source: Source,
    *,
    sql_path: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the views ``eligible_holds`` and ``target_counts`` and run a SQL file against them.

    The file must contain one Spark SQL query in UTF-8, with or without a byte order mark; invalid
    SQL raises an error. The query can use ``:report_date`` and the functions listed in
    :func:`staff_sql_script`. The default query sums demand and supply by material and hold level.
    """
    sql_text = _read_staff_sql(sql_path, "demand_by_material.sql")
    catalog = open_validated_catalog(spark, source, *TRIAGE_TABLES)
    replace_stages(
        spark,
        output_dir,
        eligible_holds=_build_eligible_stage(catalog),
        target_counts=target_counts(
            spark, catalog, report_date=report_date, policy=policy
        ),
    )
    return _run_query(spark, sql_text, report_date)


def report_stages_sql(
    spark: SparkSession,
    source: Source,
    *,
    sql_path: str | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the views ``system_wide``, ``ninety_day`` and ``no_copies`` and run a SQL file.

    This lets staff write their own variant of any report. The stages are built from the same counts
    and replaced atomically. Each has its report's published columns plus IDs, material code and
    author, and retains rows that the report merges or drops because the material name is missing.
    The file is read as in :func:`staged_sql_report`. The default query lists all rows of all three
    views.
    """
    sql_text = _read_staff_sql(sql_path, "listed_targets.sql")
    catalog = open_validated_catalog(spark, source, *ALL_REPORT_TABLES)
    triaged_df = triage(catalog, report_date, policy).filter(F.isnotnull("report"))
    targets = materialize(triaged_df, "targets")
    stages = build_report_stages(
        targets, filter_detail_tables(targets, catalog), policy
    )
    replace_stages(spark, output_dir, **stages)
    return _run_query(spark, sql_text, report_date)


def staff_sql_script(
    spark: SparkSession,
    source: Source,
    *,
    sql_path: str | None = None,
    parameters: Mapping[str, object] | None = None,
    report_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a SQL script that builds its own stages, and return the result of its last statement.

    The script can query the source tables, ``eligible_holds``, ``target_counts`` and ``hold_triage``
    by name, and use ``:report_date`` and any additional ``parameters``. It can call ``record_key``,
    ``record_number``, ``strip_subfields``, ``calendar_age``, ``age_months`` and ``age_days``. See
    :func:`run_script` for how to create stages. Stages that remain when the script ends replace
    those of the previous run in ``output_dir`` and are registered as views in this session. If a
    statement fails, nothing is committed.

    The file is read as in :func:`staged_sql_report`. The default script finds the longest wait for
    each record that is not on any of the three reports.
    """
    statements = split_statements(
        _read_staff_sql(sql_path, "longest_unlisted_waits.sql")
    )
    job_kwargs = {"report_date": report_date, "policy": policy}
    derived_specs = {
        "eligible_holds": (ELIGIBLE_TABLES, _build_eligible_stage),
        "target_counts": (TRIAGE_TABLES, partial(target_counts, spark, **job_kwargs)),
        "hold_triage": (TRIAGE_TABLES, partial(hold_triage, spark, **job_kwargs)),
    }
    input_specs = {
        table: ((table,), itemgetter(table)) for table in DECLARED_SCHEMAS
    } | derived_specs
    referenced_names = input_specs.keys() & {
        token for statement in statements for token in statement.words
    }
    required_tables = sorted(
        {table for name in referenced_names for table in input_specs[name][0]}
    )
    catalog = open_validated_catalog(spark, source, *required_tables)
    inputs = {name: input_specs[name][1](catalog) for name in referenced_names}
    publication = Publication(
        spark, f"{output_dir or create_scratch_dir(spark, 'stages')}/script"
    )
    return run_script(
        spark,
        statements,
        inputs,
        {**(parameters or {}), "report_date": report_date},
        publication,
    )


def _run_query(spark: SparkSession, sql_text: str, report_date: date) -> DataFrame:
    register_sql_functions(spark)
    return spark.sql(sql_text, {"report_date": report_date})


def _read_staff_sql(path: str | None, default_filename: str) -> str:
    file = STAFF_REPORTS / default_filename if path is None else Path(path)
    return file.read_text(encoding="utf-8-sig")


def _build_eligible_stage(catalog: Catalog) -> DataFrame:
    return attach_patron(select_eligible_holds(catalog), catalog).select(
        "id",
        "record_id",
        "patron_record_id",
        "placed_gmt",
        "delay_days",
        "pickup_location_code",
        "record_type_code",
        "record_num",
        "bib_record_id",
        "patron_ptype_code",
        "patron_home_library_code",
        "patron_expiration_date_gmt",
        "patron_block_until_date_gmt",
        "patron_owed_amt",
        "patron_activity_gmt",
    )
