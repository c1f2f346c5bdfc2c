"""Tests for patron data erasure: stored files are anonymised and report counts are preserved."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwait.plans import erasure
from shelfwait.plans.erasure import (
    PATRON_TABLES,
    IncompleteErasureError,
    patron_data_erasure,
)
from shelfwait.plans.stages import target_counts
from shelfwait.sources.catalog import open_catalog, get_table_filename
from shelfwait.storage.publication import Publication
from tests.support.compare import assert_same_rows, run_reference_query, collect_tuples
from tests.support.library import LibraryBuilder


@pytest.fixture
def erase(spark, tmp_path):
    """Return a job runner for synthetic patrons with one hold each, plus one orphaned hold."""
    library = LibraryBuilder()
    before_cutoff = datetime(2024, 12, 31, 23, 59, 59)
    patrons = {
        901: (0, before_cutoff),
        902: (0, before_cutoff),
        903: (None, before_cutoff),
        904: (0, datetime(2025, 1, 1)),
    }
    for patron, (patron_type, expires_at) in (patrons | {905: (7, None)}).items():
        library.add("record_metadata", patron, "p")
        library.add("patron_record", patron, patron_type, "home", expires_at)
        library.holds(1, patron_record_id=patron, is_frozen=None)
    library.holds(1, patron_record_id=-2 * erasure.ANONYMOUS_ID_COUNT)
    source = library.write(tmp_path / "in")
    return lambda **options: patron_data_erasure(
        spark, source, output_dir=str(tmp_path), **options
    )


def read_all_parquet_values(output_dir):
    files = (
        file
        for file in output_dir.glob("patron_snapshot/**/*.parquet")
        if file.is_file()
    )
    return {
        value
        for file in files
        for row in collect_tuples(pq.read_table(file))
        for value in row
    }


def read_stored_table(spark, output_dir, table):
    path = Publication(spark, f"{output_dir}/patron_snapshot").path_of(
        get_table_filename(table)
    )
    return spark.read.parquet(path)


def test_erasure_preserves_target_counts(spark, messy, tmp_path):
    cutoff = date(2025, 3, 1)
    result_df = patron_data_erasure(
        spark, messy, expired_before=cutoff, output_dir=str(tmp_path)
    )
    assert not result_df.filter("anonymised").isEmpty()
    tables = {
        table: read_stored_table(spark, tmp_path, table) for table in PATRON_TABLES
    }
    counts_df = target_counts(spark, open_catalog(spark, messy).replace(**tables))
    assert_same_rows(counts_df, run_reference_query(messy, "target_counts"))


def test_erasure_removes_patron_ids_from_all_files_and_is_idempotent(
    spark, erase, tmp_path
):
    rows = collect_tuples(erase())
    assert [row[2:] for row in sorted(rows) if row[0] == "holds"] == [
        (None, True, 0),
        (None, True, 0),
        (None, True, None),
        (904, False, 0),
        (905, False, 7),
        (-2 * erasure.ANONYMOUS_ID_COUNT, False, None),
    ]
    assert read_all_parquet_values(tmp_path) & {*range(901, 906)} == {904, 905}
    anonymous_df = (
        read_stored_table(spark, tmp_path, "patron_record")
        .filter("record_id < 0")
        .orderBy("record_id")
    )
    assert [row[1:] for row in collect_tuples(anonymous_df)] == [
        (None,) * 6,
        (0, *[None] * 5),
    ]

    files = sorted(tmp_path.glob("**/*"))
    assert sorted(collect_tuples(erase())) == sorted(rows)
    assert sorted(tmp_path.glob("**/*")) == files


def test_later_cutoff_reports_stale_version_pending_deletion(spark, erase, tmp_path):
    erase()
    (previous_run_dir,) = tmp_path.glob("patron_snapshot/run-*")
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase(expired_before=date(2026, 1, 1))
    assert [*map(Path, exc_info.value.folders)] == [previous_run_dir]
    assert (
        read_stored_table(spark, tmp_path, "holds")
        .filter("patron_record_id = 904")
        .isEmpty()
    )
    assert read_stored_table(spark, tmp_path, "patron_record").count() == 3


def test_failed_validation_leaves_stored_tables_unchanged(
    spark, erase, tmp_path, monkeypatch
):
    join_patron = erasure.join_patron
    monkeypatch.setattr(
        erasure, "join_patron", lambda *args: join_patron(*args[:3], "inner")
    )
    with pytest.raises(RuntimeError, match="3 of 6 are left"):
        erase()
    assert [
        read_stored_table(spark, tmp_path, table).count() for table in PATRON_TABLES
    ] == [6, 5, 5]
