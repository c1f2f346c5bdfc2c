"""Compare the single-pass triage timeline with running triage separately for each date."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwait import DOCUMENTED_POLICY, RUNNING_POLICY
from shelfwait.functions.times import timestamp_ntz_literal
from shelfwait.operators.timeline import build_triage_timeline
from shelfwait.operators.triage import triage
from shelfwait.plans.history import daily_list_turnover
from shelfwait.session import run_concurrently
from shelfwait.sources.catalog import open_catalog
from shelfwait.storage.scratch import materialize
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.library import LibraryBuilder

YEAR_DATES = [date(2024, 3, 2) + timedelta(days=n) for n in range(365)]


@pytest.mark.parametrize("policy", [RUNNING_POLICY, DOCUMENTED_POLICY])
def test_timeline_matches_single_date_triage(spark, messy, policy):
    catalog = open_catalog(spark, messy)
    timeline_df = materialize(
        build_triage_timeline(catalog, YEAR_DATES, policy), "timeline"
    )

    def assert_matches(day):
        holds_df = catalog["holds"].filter(
            F.col("placed_gmt") < timestamp_ntz_literal(day)
        )
        actual_df = timeline_df.filter(
            f"{YEAR_DATES.index(day)} BETWEEN step AND until - 1"
        )
        actual_df = actual_df.drop("step", "until")
        expected_df = triage(catalog.replace(holds=holds_df), day, policy)
        assert_same_rows(actual_df, expected_df.select(*actual_df.columns))

    run_concurrently(
        spark, assert_matches, [date(2024, 12, 2), date(2025, 1, 31), YEAR_DATES[-1]]
    )


def test_full_year_timeline_scans_holds_and_checkouts_once(cluster, messy, capsys):
    build_triage_timeline(
        open_catalog(cluster, messy), YEAR_DATES, RUNNING_POLICY
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("/holds.parquet]") == plan.count("/checkout.parquet]") == 1
    assert (
        re.findall("Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)
        == []
    )


def test_hold_can_lose_aged_status_at_end_of_31_day_month(spark, tmp_path):
    library = LibraryBuilder()
    library.title(1, 1, placed=datetime(2025, 2, 16))
    days = [date(2025, 3, 30) + timedelta(days=n) for n in range(6)]
    policy = replace(RUNNING_POLICY, aged_after_days=45)
    timeline_df = build_triage_timeline(
        open_catalog(spark, library.write(tmp_path)), days, policy
    )
    assert sorted(collect_tuples(timeline_df.select("step", "until", "report"))) == [
        (0, 1, None),
        (1, 2, "ninety_day"),
        (2, 4, None),
        (4, 6, "ninety_day"),
    ]


def test_turnover_tracks_title_across_all_three_reports(spark, tmp_path):
    library = LibraryBuilder()
    bib = library.title(3, 0, placed=datetime(2024, 6, 1))
    library.copy(bib, due=(datetime(2024, 11, 13),))
    library.holds(bib, placed=datetime(2025, 1, 10))
    library.title(1, 0, placed=None, material="g")
    date_range = {"first_date": date(2025, 1, 10), "last_date": date(2025, 1, 13)}

    rows = collect_tuples(
        daily_list_turnover(spark, library.write(tmp_path), **date_range)
    )
    assert len(rows) == 4 * 2 * 3
    assert sorted((row[0].day, *row[2:]) for row in rows if any(row[3:])) == [
        (10, "ninety_day", 1, 0, 0, 3, 1, 3),
        (11, "ninety_day", 0, 0, 1, 0, 0, 0),
        (11, "system_wide", 1, 1, 0, 4, 1, 3),
        (12, "system_wide", 1, 0, 0, 4, 1, 3),
        (13, "no_copies", 1, 1, 0, 4, 0, 3),
        (13, "system_wide", 0, 0, 1, 0, 0, 0),
    ]


def test_empty_date_range_raises(spark, empty):
    with pytest.raises(ValueError, match="after the last"):
        daily_list_turnover(spark, empty, first_date=date(2025, 3, 2))
