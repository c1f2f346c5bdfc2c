"""Test the purchasing, branch and outreach jobs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shelfwait import DOCUMENTED_POLICY
from shelfwait.jobs import JOBS
from tests.support.compare import collect_tuples
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder


@pytest.fixture
def library():
    return LibraryBuilder()


@pytest.fixture
def run(spark, library, tmp_path):
    def run_job(name, **options):
        return sorted(
            collect_tuples(JOBS[name](spark, library.write(tmp_path), **options)),
            key=str,
        )

    return run_job


def test_duplicate_requests_and_checkouts_can_change_report_assignment(library, run):
    duplicate_holds_bib = library.title(0, 1)
    duplicate_checkouts_bib = library.title(4, 0)
    library.holds(duplicate_holds_bib, 4, patron_record_id=library.patron())
    library.copy(duplicate_checkouts_bib, due=[None, None])
    library.title(4, 1)
    assert run("double_counting_impact") == [
        (duplicate_holds_bib, 4, 1, 1, 1, "system_wide", None),
        (duplicate_checkouts_bib, 4, 4, 2, 1, None, "system_wide"),
    ]


def test_order_surplus_is_excess_over_max_of_title_and_volume_shortfall(library, run):
    bib = library.title(7, 1)
    no_surplus_bib = library.title(6, 0)
    for hold_count in (4, 1):
        library.holds(library.volume(bib), hold_count)
    library.order(bib, an=5)
    library.order(no_surplus_bib, an=2)
    # The title needs two more copies; its volumes need two and one respectively.
    assert run("surplus_orders") == [(bib, 12, 1, 5, 3, 2)]


def test_new_copies_are_allocated_to_pickup_locations_by_largest_remainder(
    library, run
):
    bib = library.title(0, 1)
    for pickup, hold_count in (("an", 6), ("ba", 3), ("ch", 1)):
        library.holds(bib, hold_count, pickup_location_code=pickup)
    # Ten holds need four copies. Proportional shares of the three new ones are 1.8, 0.9 and 0.3.
    assert run("purchase_recommendations") == [
        (bib, "an", 3, 6, 2),
        (bib, "ba", 3, 3, 1),
    ]


def test_substitute_ranking_prefers_same_material_over_copy_count(library, run):
    requested_bib = library.title(1, 0)
    same_material_bib = library.title(0, 1)
    library.title(0, 5, material="l")
    library.title(0, 9, author="someone else")
    assert run("substitute_editions") == [
        (requested_bib, 2, same_material_bib, 1, True)
    ]


def test_title_with_only_suppressed_copy_is_not_its_own_substitute(library, run):
    bib = library.title(1, 0)
    library.copy(bib, is_suppressed=True)
    assert run("substitute_editions", policy=DOCUMENTED_POLICY) == [
        (bib, 0, None, None, None)
    ]


def test_pickup_trend_uses_local_dates_and_zero_fills_gaps(library, run):
    library.holds(1, 2, datetime(2025, 1, 2, 4, 59))
    library.holds(1, 1, datetime(2025, 1, 8, 5))
    gap_rows = [("an", date(2025, 1, day), 0, 2, 2) for day in range(2, 8)]
    first_row = ("an", date(2025, 1, 1), 2, 2, 2)
    last_row = ("an", date(2025, 1, 8), 1, 1, 3)
    assert run("daily_pickup_trend") == [first_row, *gap_rows, last_row]


def test_wait_notices_report_longest_wait_per_patron_and_team(library, run):
    patron = library.patron()
    september = datetime(2024, 9, 1)
    old_bib = library.title(0, 1, title="Old")
    older_bib = library.title(0, 1, title="Older")
    library.holds(library.title(0, 0), 1, september, patron_record_id=patron)
    library.holds(old_bib, 1, OLD_TIMESTAMP, patron_record_id=patron)
    library.holds(older_bib, 1, september, patron_record_id=patron, id=-1)
    library.holds(
        old_bib,
        1,
        OLD_TIMESTAMP,
        patron_record_id=patron,
        id=-2,
        pickup_location_code="os",
    )
    assert run("patron_wait_notices") == [
        (patron, "general", 2, 2, september, -1, "Older"),
        (patron, "outreach", 1, 1, OLD_TIMESTAMP, -2, "Old"),
    ]


def test_branch_fair_share_is_proportional_to_holds(library, run):
    library.add("branch_location", "an", 1)
    library.add("branch_location", "ba", 2)
    bib = library.title(3, 1)
    library.holds(bib, pickup_location_code="ba")
    library.add("item_location", library.copy(bib, due=[None, None]), "ba")
    library.add("item_location", library.copy(bib, status="m"), "an")
    assert run("branch_supply_balance") == [
        (1, "a", 3, 0, 3, 1.5),
        (2, "a", 1, 1, 0, 0.5),
        (None, "a", 0, 1, 0, 0.0),
    ]
