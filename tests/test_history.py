"""Tests for history tables under reruns, restarts and late or duplicate batches."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwait.plans import history
from shelfwait.session import create_literal_df
from shelfwait.sources.catalog import open_catalog
from shelfwait.storage.publication import Publication
from tests.support.bulk import generate_holds
from tests.support.compare import assert_same_rows, run_reference_query, collect_tuples
from tests.support.files import unreadable
from tests.support.library import LibraryBuilder

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def test_backfill_resumes_and_redo_rewrites_only_requested_date(
    spark, messy, tmp_path, monkeypatch
):
    def backfill(**options):
        return history.report_history_backfill(
            spark, messy, output_dir=str(tmp_path), **options
        )

    def get_partition_outputs():
        partition_dirs = (
            f"{tmp_path}/history/report_date={day}"
            for day in (JANUARY, FEBRUARY, MARCH)
        )
        return [
            Publication(spark, partition_dir).current()
            for partition_dir in partition_dirs
        ]

    replace_table = Publication.replace_table

    def fail_in_february(publication, name, df):
        if df.first().report_date == FEBRUARY:
            raise OSError("stopped")
        return replace_table(publication, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Publication, "replace_table", fail_in_february)
        backfill()
    january, february, march = get_partition_outputs()
    assert january and march and not february

    assert_same_rows(backfill(), run_reference_query(messy, "report_history_backfill"))
    resumed = get_partition_outputs()
    assert (resumed[0], resumed[2]) == (january, march)

    backfill(report_dates=[MARCH], redo=True)
    assert [
        after == before
        for after, before in zip(get_partition_outputs(), resumed, strict=True)
    ] == [True, True, False]


def test_intervals_open_extend_change_close_and_reopen(spark, tmp_path):
    def merge(day, *rows):
        ids, reports, hold_counts = zip(*rows, strict=True)
        snapshot_df = create_literal_df(
            spark, record_id=ids, report=reports, count_active_holds=hold_counts
        )
        history.IntervalHistory(spark, str(tmp_path)).merge(snapshot_df, day)

    merge(JANUARY, (1, "ninety_day", 2), (2, "no_copies", 1))
    merge(FEBRUARY, (1, "ninety_day", 3))
    merge(MARCH, (1, "system_wide", 9), (2, "no_copies", 4))
    with unreadable(tmp_path, "*/closed-*/*.parquet"):
        merge(APRIL, (1, "system_wide", 7), (2, "no_copies", 5))
    merge(APRIL, (1, "no_copies", 0))
    with pytest.raises(ValueError, match="cannot merge 2025-02-15 after 2025-04-01"):
        merge(date(2025, 2, 15), (1, "no_copies", 0))

    assert sorted(
        collect_tuples(history.IntervalHistory(spark, str(tmp_path)).read())
    ) == [
        (1, JANUARY, "ninety_day", MARCH, 2, 3, "system_wide"),
        (1, MARCH, "system_wide", None, 2, 9, None),
        (2, JANUARY, "no_copies", FEBRUARY, 1, 1, None),
        (2, MARCH, "no_copies", None, 2, 5, None),
    ]


def test_hold_batches_are_merged_exactly_once_in_any_order(spark, tmp_path):
    library = LibraryBuilder()
    hold_rows = ((1, 5, 1), (1, 3, 2), (1, 9, 2), (2, 4, 2), (1, None, 3), (3, None, 3))
    for record_id, placed_day, batch in hold_rows:
        library.holds(
            record_id, 1, placed_day and datetime(2025, 1, placed_day), delay_days=batch
        )
    library.holds(1, is_frozen=True, delay_days=1)
    holds_df = open_catalog(spark, library.write(tmp_path / "in"))["holds"]

    def merge_batches(*batch_numbers):
        batches = [
            (f"batch {n}", holds_df.filter(F.col("delay_days") == n))
            for n in batch_numbers
        ]
        return history.merge_hold_batches(spark, batches, str(tmp_path / "out"))

    merge_batches(3, 1)
    assert sorted(collect_tuples(merge_batches(1, 2, 3, 2))) == [
        (1, 4, datetime(2025, 1, 3), datetime(2025, 1, 9), 3),
        (2, 1, datetime(2025, 1, 4), datetime(2025, 1, 4), 1),
        (3, 1, None, None, 1),
    ]


def test_small_batch_is_merged_without_reading_stored_records(spark, tmp_path):
    def merge_batch(batch_id, count):
        holds_df = generate_holds(spark, count)
        return history.merge_hold_batches(spark, [(batch_id, holds_df)], str(tmp_path))

    merge_batch("backlog", 1_000_000)
    with unreadable(tmp_path):
        merged_df = merge_batch("today", 1_000)
    totals_df = merged_df.groupBy("hold_count", "batches").count()
    assert sorted(collect_tuples(totals_df)) == [(1, 1, 999_000), (2, 2, 1_000)]
