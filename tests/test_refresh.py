"""Tests comparing incremental target refresh with a full triage of each snapshot."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from random import Random

import pytest

from shelfwait import DOCUMENTED_POLICY, RUNNING_POLICY
from shelfwait.cli import main
from shelfwait.distributed.differences import signed_difference
from shelfwait.distributed.skew import find_hot_keys_of
from shelfwait.operators import deltas
from shelfwait.operators.demand import DEMAND_COLUMNS
from shelfwait.operators.triage import TRIAGE_TABLES, triage
from shelfwait.plans.refresh import Snapshot, TargetTable, refresh_targets
from shelfwait.session import create_literal_df
from shelfwait.sources.catalog import open_catalog
from shelfwait.storage.folder import Folder
from shelfwait.storage.scratch import materialize
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.files import unreadable
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder
from tests.support.messy import build_messy_library

FRIDAY = date(2025, 2, 28)
SATURDAY = date(2025, 3, 1)
SUNDAY = date(2025, 3, 2)


def mutate_tables(library, rng):
    """Randomly update and delete rows in each triage table, and add duplicates to keyless tables."""
    for table in TRIAGE_TABLES:
        rows, has_key = library.tables[table], table not in ("record_link", "checkout")
        for row in rng.sample(rows, len(rows) // 8):
            column = rng.choice(list(row)[has_key:])
            row[column] = rng.choice(rows)[column]
        duplicates = [] if has_key else [*map(dict, rng.sample(rows, 20))]
        library.tables[table] = [
            row for row in rows if rng.random() < 0.97
        ] + duplicates


@pytest.mark.parametrize(
    ("session", "policy"), [("spark", DOCUMENTED_POLICY), ("cluster", RUNNING_POLICY)]
)
def test_refresh_matches_full_rebuild_after_changes_and_revert(
    request, tmp_path, session, policy
):
    session = request.getfixturevalue(session)
    library = build_messy_library(seed=11)
    original = Snapshot(library.write(tmp_path / "first"), FRIDAY)
    mutate_tables(library, Random(1))
    mutated = Snapshot(library.write(tmp_path / "second"), SATURDAY)

    table = TargetTable(session, str(tmp_path / "out"), policy)
    table.build(original)
    for old, new in (
        (original, mutated),
        (mutated, replace(original, report_date=date(2025, 2, 1))),
    ):
        table.refresh(old, new)
        rebuilt_df = triage(open_catalog(session, new.source), new.report_date, policy)
        assert_same_rows(table.read(), rebuilt_df.select(*table.read().columns))


def test_refresh_processes_only_affected_holds_and_targets(
    spark, tmp_path, monkeypatch
):
    library = LibraryBuilder()
    bestseller = library.title(500, 1)
    filled = library.title(1, 0)
    returned = library.title(1, 0)
    received = library.title(0, 0)
    pending = library.title(1, 0)
    ageing = library.title(1, 1, placed=datetime(2024, 12, 1))
    unchanged = [library.title(1, 1) for _ in range(50)]
    library.copy(returned, due=(OLD_TIMESTAMP,))
    library.order(received, an=2)
    library.holds(volume := library.volume(received))
    (pending_row,) = (
        row for row in library.tables["bib_record"] if row["record_id"] == pending
    )
    pending_row["cataloging_date_gmt"] = None
    old = Snapshot(library.write(tmp_path / "old"), FRIDAY)

    library.holds(bestseller)
    library.tables["holds"] = [
        row for row in library.tables["holds"] if row["record_id"] != filled
    ]
    library.tables["checkout"].clear()
    library.tables["order_record"][0]["received_ids"] = [1]
    pending_row["cataloging_date_gmt"] = OLD_TIMESTAMP
    new = Snapshot(library.write(tmp_path / "new"), SATURDAY)

    hold_counts = []
    original_record_demand = deltas.record_demand

    def record_demand_spy(catalog, *args):
        hold_counts.append(catalog["holds"].count())
        return original_record_demand(catalog, *args)

    monkeypatch.setattr(deltas, "record_demand", record_demand_spy)
    changes = collect_tuples(refresh_targets(spark, old, new, output_dir=str(tmp_path)))
    assert {row[0]: row[1:] for row in changes} == {
        bestseller: ("changed", 501, 1, 0, 0, "system_wide", "system_wide"),
        filled: ("removed", None, None, None, None, None, "no_copies"),
        returned: ("changed", 1, 1, 0, 0, None, "no_copies"),
        volume: ("changed", 1, 0, 0, 0, "no_copies", None),
        pending: ("added", 1, 0, 0, 0, "no_copies", None),
        ageing: ("changed", 1, 1, 0, 1, "ninety_day", None),
    } | dict.fromkeys(unchanged, ("unchanged", 1, 1, 0, 0, None, None))
    assert hold_counts == [555, 2, 2]
    (part_path,) = tmp_path.glob("targets/run-*/part-1")
    rewritten_ids = {
        row.record_id for row in spark.read.parquet(str(part_path)).collect()
    }
    assert rewritten_ids == {
        bestseller,
        filled,
        returned,
        received,
        volume,
        pending,
        ageing,
    }

    files_before = sorted(tmp_path.glob("targets/**/*"))
    rerun_df = refresh_targets(spark, old, new, output_dir=str(tmp_path))
    assert set(collect_tuples(rerun_df)) == set(changes)
    assert sorted(tmp_path.glob("targets/**/*")) == files_before


def test_hold_deltas_are_computed_from_diff_with_duplicates_and_nulls(spark, tmp_path):
    library = LibraryBuilder()
    increased_bib, decreased_bib, backdated_bib = (
        library.title(1, 1) for _ in range(3)
    )
    added_hold, removed_hold, changed_hold = library.tables["holds"]
    library.tables["holds"] += [removed_hold] * 2
    old = deltas.DatedCatalog(
        open_catalog(spark, library.write(tmp_path / "old")), FRIDAY
    )
    library.tables["holds"] = [
        *[added_hold] * 3,
        added_hold
        | {"id": -1, "patron_record_id": None, "placed_gmt": None, "delay_days": None},
        added_hold | {"id": -2, "record_id": None},
        removed_hold,
        changed_hold | {"placed_gmt": OLD_TIMESTAMP},
    ]
    new = deltas.DatedCatalog(
        open_catalog(spark, library.write(tmp_path / "new")), SATURDAY
    )

    materialize_fn = partial(materialize, label="refresh")
    diffs = deltas.diff_snapshots(old, new, RUNNING_POLICY, materialize_fn)
    # No patrons changed, so neither snapshot's holds table needs to be read again.
    with unreadable(tmp_path, "*/holds.parquet"):
        deltas_df = deltas.compute_sum_deltas(
            old, new, diffs, RUNNING_POLICY, materialize_fn
        )
    assert set(collect_tuples(deltas_df.select("record_id", *DEMAND_COLUMNS))) == {
        (increased_bib, 3, 2, 0),
        (decreased_bib, -2, -2, 0),
        (backdated_bib, 0, 0, 1),
    }


def test_refresh_does_not_scan_snapshot_links_for_hot_keys(
    spark, tmp_path, monkeypatch
):
    library = LibraryBuilder()
    bib = library.title(1, 0)
    library.holds(library.volume(bib))
    old = Snapshot(library.write(tmp_path / "source" / "old"), FRIDAY)
    library.copy(bib)
    new = Snapshot(library.write(tmp_path / "source" / "new"), SATURDAY)
    table = TargetTable(spark, str(tmp_path / "targets"))
    table.build(old)
    scanned_files = []

    def find_hot_keys_spy(df, *columns):
        scanned_files.extend(df.inputFiles())
        return find_hot_keys_of(df, *columns)

    monkeypatch.setattr("shelfwait.sources.catalog.find_hot_keys_of", find_hot_keys_spy)
    table.refresh(old, new)
    assert scanned_files
    assert not [file for file in scanned_files if "/source/" in file]
    assert collect_tuples(
        table.changes().filter("change = 'changed'").select("record_id")
    ) == [(bib,)]


def test_interrupt_preserves_table_and_invalid_refresh_is_rejected(
    spark, empty, tmp_path, monkeypatch, capsys
):
    library = LibraryBuilder()
    bib = library.title(1, 0)
    old = Snapshot(library.write(tmp_path / "old"), FRIDAY)
    new = Snapshot(empty, SATURDAY)
    table = TargetTable(spark, str(tmp_path / "targets"))
    table.build(old)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "add_text", raise_interrupt)
        table.refresh(old, new)
    assert collect_tuples(table.read()) == [
        (bib, bib, "b", "a", 1, 0, 0, 0, "no_copies")
    ]

    with pytest.raises(
        ValueError, match="stands at snapshot 2025-02-28, not 2025-03-01"
    ):
        table.refresh(new, Snapshot(empty, SUNDAY))
    with pytest.raises(ValueError, match="another label"):
        table.refresh(old, Snapshot(empty, FRIDAY))
    with pytest.raises(ValueError, match="other settings"):
        TargetTable(spark, str(tmp_path / "targets"), DOCUMENTED_POLICY)

    cli_args = [
        "--previous",
        old.source,
        "--previous-date",
        f"{FRIDAY}",
        "--output",
        str(tmp_path),
    ]
    assert (
        main(["refresh", *cli_args, "--source", empty, "--date", f"{SATURDAY}"], spark)
        == 0
    )
    assert "removed" in capsys.readouterr().out
    assert collect_tuples(table.read()) == []


def test_signed_difference_handles_duplicates_and_nulls_and_skips_equal_ranges(cluster):
    common_rows = [(key, 1, 1, [1]) for key in range(10_000)]
    old_rows = [
        (None, 1, 1, []),
        (100, None, 5, None),
        (200, 1, 1, [None, 2]),
        *[(300, 0, 0, [])] * 3,
    ]
    new_rows = [
        (None, 1, 1, None),
        (100, 5, None, None),
        (200, 1, 1, [2, None]),
        (300, 0, 0, []),
    ]
    old_df, new_df = (
        create_literal_df(cluster, **dict(zip("kabc", zip(*common_rows + rows))))
        for rows in (old_rows, new_rows)
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df, "differences"))
        return materialized_dfs[-1]

    actual = {
        str(row[:-1]): row[-1]
        for row in collect_tuples(
            signed_difference(old_df, new_df, "k", materialize_spy)
        )
    }
    expected = Counter(map(str, new_rows))
    expected.subtract(map(str, old_rows))
    assert actual == expected
    assert sorted(collect_tuples(materialized_dfs[0])) == [
        (key // 64,) for key in (0, 100, 200, 300)
    ]
