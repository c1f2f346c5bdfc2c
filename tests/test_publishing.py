"""Tests for published report output, including rerun and failure behavior."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfwait.jobs import JOBS
from shelfwait.plans import quality, reports, stages
from shelfwait.plans.nightly import nightly_holds_run
from shelfwait.plans.workbooks import get_report_publication
from shelfwait.session import create_literal_df
from shelfwait.sources.schemas import SchemaMismatchError
from shelfwait.storage.publication import Publication
from shelfwait.storage.sheets import Workbook
from tests.support.compare import (
    assert_same_rows,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
)
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder

REPORT_DAY = date(2025, 3, 1)
DEPARTMENT_SHEETS = {"all", "other", "OUT", "POP", "IRF", "TEE", "CLC", "GEN", "MAG"}


def read_published_sheets(spark, output_dir, name, report_date=REPORT_DAY):
    """Return each published sheet's header and rows in file order, read without Spark."""
    sheets = {}
    for sheet_dir in Path(
        get_report_publication(spark, str(output_dir), report_date).path_of(name)
    ).glob("sheet=*"):
        rows = []
        for part_file in sorted(sheet_dir.glob("*.csv")):
            with part_file.open(encoding="utf-8", newline="") as file:
                header, *data_rows = csv.reader(file)
            rows += data_rows
        sheets[sheet_dir.name.removeprefix("sheet=")] = header, rows
    return sheets


def build_small_library():
    library = LibraryBuilder()
    library.add("material_property", "a", "Book")
    library.title(4, 1)
    library.title(1, 1, OLD_TIMESTAMP)
    library.title(2, 0, locations=("1paf",))
    return library


def test_system_wide_sheet_header_and_sort_order(cluster, sample, tmp_path):
    report_df = reports.system_wide_report(cluster, sample, output_dir=str(tmp_path))
    header, rows = read_published_sheets(cluster, tmp_path, "system_wide_holds")[
        "2025-03-01"
    ]

    assert ", ".join(header) == (
        "bib number, year published, date cataloged, media type(s), title, call number, volume, "
        "active holds, active copies, copies on order, ratio"
    )
    expected = collect_tuples(
        report_df.orderBy("sort_rank").select("media_type", "call_number").fillna("")
    )
    assert [(row[3], row[5]) for row in rows] == expected


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_ninety_day_sheet_header_and_sort_order(request, session, sample, tmp_path):
    spark = request.getfixturevalue(session)
    report_df = reports.ninety_day_report(spark, sample, output_dir=str(tmp_path))
    header, rows = read_published_sheets(spark, tmp_path, "90_day_holds")[
        "90_day_holds"
    ]

    assert header == [name.removeprefix("count_") for name in report_df.columns[:-1]]
    rank_by_bib = dict(collect_tuples(report_df.select("bib_num", "sort_rank")))
    assert [rank_by_bib[row[0]] for row in rows] == sorted(
        report_df.toArrow()["sort_rank"].to_pylist()
    )


def test_department_sheets_partition_report_and_preserve_order(
    cluster, sample, tmp_path
):
    reports.no_copies_department_sheets(cluster, sample, output_dir=str(tmp_path))
    sheets = read_published_sheets(cluster, tmp_path, "holds_no_copies")
    hold_counts = {
        name: [int(row[7]) for row in rows] for name, (_, rows) in sheets.items()
    }

    assert set(sheets) == DEPARTMENT_SHEETS
    departments = sorted(DEPARTMENT_SHEETS - {"all"}, key=str.lower)
    assert hold_counts["all"] == [
        count for name in departments for count in hold_counts[name]
    ]
    assert all(
        hold_counts[name] == sorted(hold_counts[name], reverse=True)
        for name in departments
    )


def test_sheet_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic random strings of characters that commonly break CSV parsing.
    rng, alphabet = Random(1), "\",\\\n\r\t #'\x00\x1a﻿  é𠀖0a"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(20_000)]
    df = create_literal_df(spark, first=texts, id=range(len(texts)), last=texts[::-1])
    labels = {name: name for name in df.columns}
    workbook = Workbook(
        "texts", ["1"], df.withColumn("sheet", F.lit("1")), ["id"], labels
    )

    workbook.write(str(tmp_path / "texts"))
    assert_same_rows(
        workbook.read(str(tmp_path / "texts")).drop("sheet"), df.replace("", None)
    )


def test_empty_rerun_overwrites_only_its_report_date(spark, empty, tmp_path):
    source = build_small_library().write(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    previous_date = date(2025, 2, 28)
    nightly_holds_run(spark, source, report_date=previous_date, output_dir=output_dir)
    nightly_holds_run(spark, source, output_dir=output_dir)
    manifest_df = nightly_holds_run(
        spark, empty, deliver="ninety-day", output_dir=output_dir
    )

    assert set(collect_tuples(manifest_df.select("row_count", "active_holds"))) == {
        (0, 0)
    }
    assert collect_tuples(manifest_df.filter("to_deliver").select("sheet")) == [
        ("90_day_holds",)
    ]
    assert (
        set(read_published_sheets(spark, output_dir, "holds_no_copies"))
        == DEPARTMENT_SHEETS
    )
    for name in ("system_wide_holds", "90_day_holds", "holds_no_copies"):
        assert all(
            header and not rows
            for header, rows in read_published_sheets(spark, output_dir, name).values()
        )
        assert any(
            rows
            for _, rows in read_published_sheets(
                spark, output_dir, name, previous_date
            ).values()
        )


def test_single_report_rerun_preserves_other_reports(spark, empty, tmp_path):
    output_dir = str(tmp_path / "out")
    nightly_holds_run(
        spark, build_small_library().write(tmp_path / "in"), output_dir=output_dir
    )
    reports.system_wide_report(spark, empty, output_dir=output_dir)

    assert (
        read_published_sheets(spark, output_dir, "system_wide_holds")["2025-03-01"][1]
        == []
    )
    assert (
        len(read_published_sheets(spark, output_dir, "holds_no_copies")["POP"][1]) == 1
    )


def test_failed_run_publishes_nothing_and_retry_succeeds(spark, tmp_path, monkeypatch):
    source = build_small_library().write(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    original_write = Workbook.write

    def fail_ninety_day_write(workbook, path, file_format):
        original_write(workbook, path, file_format)
        if workbook.name == "90_day_holds":
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Workbook, "write", fail_ninety_day_write)
        nightly_holds_run(spark, source, output_dir=output_dir)
    assert get_report_publication(spark, output_dir, REPORT_DAY).current() == {}
    assert list(Path(output_dir).rglob("*.csv")) == []

    manifest_df = nightly_holds_run(spark, source, output_dir=output_dir)
    assert_same_rows(manifest_df, run_reference_query(source, "nightly_holds_run"))


@pytest.mark.parametrize("deliver", [None, "everything"])
def test_unknown_delivery_option_is_logged_and_flags_no_sheets(
    spark, empty, caplog, deliver
):
    manifest_df = nightly_holds_run(spark, empty, deliver=deliver)
    assert collect_tuples(manifest_df.select("to_deliver")) == [(False,)] * 11
    assert "nothing to deliver" in caplog.text


def test_every_hold_is_accepted_or_quarantined_unchanged(
    spark, sample, messy, tmp_path
):
    quality.hold_quarantine(spark, sample, output_dir=str(tmp_path))
    faults_df = quality.hold_quarantine(spark, messy, output_dir=str(tmp_path))

    table_paths = Publication(spark, str(tmp_path)).current()
    accepted_df = spark.read.parquet(table_paths["accepted_holds"])
    quarantined_df = spark.read.parquet(table_paths["quarantined_holds"])
    assert_same_rows(quarantined_df.select(*faults_df.columns), faults_df)
    combined_df = accepted_df.union(quarantined_df.drop("faults", "fault_count"))
    assert_same_rows(combined_df, run_duckdb_query(messy, "FROM holds"))


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_staged_sql_report_rebuilds_stale_stages(spark, messy, tmp_path, encoding):
    output_dir = str(tmp_path / "stages")
    sql_path = tmp_path / "report.sql"
    sql_path.write_text(
        "SELECT 'é', count(*) FROM eligible_holds;\n", encoding=encoding
    )
    stages.eligible_holds(spark, messy, output_dir=output_dir)

    source = build_small_library().write(tmp_path / "in")
    report_df = stages.staged_sql_report(
        spark, source, sql_path=str(sql_path), output_dir=output_dir
    )
    assert collect_tuples(report_df) == [("é", 7)]


@pytest.mark.parametrize("text", ["", "SELECT no_such_column FROM target_counts"])
def test_invalid_sql_raises_analysis_exception(spark, empty, tmp_path, text):
    sql_path = tmp_path / "report.sql"
    sql_path.write_text(text)
    with pytest.raises(AnalysisException):
        stages.staged_sql_report(spark, empty, sql_path=str(sql_path))


def test_staff_sql_can_query_ninety_day_report_with_authors(spark, tmp_path):
    source = build_small_library().write(tmp_path / "in")
    sql_path = tmp_path / "report.sql"
    sql_path.write_text(
        "SELECT title, author_norm, over_90_not_os FROM ninety_day", "utf-8-sig"
    )
    report_df = stages.report_stages_sql(spark, source, sql_path=str(sql_path))
    assert collect_tuples(report_df) == [("a title", "an author", 1)]


def test_missing_column_fails_publishing_jobs_and_preserves_existing_stage(
    spark, tmp_path
):
    source = build_small_library().write(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    stages.eligible_holds(spark, source, output_dir=output_dir)
    files_before = sorted(Path(output_dir).rglob("*"))
    invalid_holds = run_duckdb_query(source, "SELECT * EXCLUDE is_frozen FROM holds")
    pq.write_table(invalid_holds, f"{source}/holds.parquet")

    for name in (
        "eligible_holds",
        "staged_sql_report",
        "report_stages_sql",
        "title_count_ledger",
        "duplicate_title_merge",
        "copy_transfers",
        "approx_distinct_patrons",
        *(name for name in JOBS if name.startswith("stream_")),
    ):
        with pytest.raises(SchemaMismatchError, match="holds.is_frozen is missing"):
            JOBS[name](spark, source, output_dir=output_dir)
    assert sorted(Path(output_dir).rglob("*")) == files_before
    assert spark.table("eligible_holds").count() == 7
