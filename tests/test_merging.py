"""Tests for the tables published by the duplicate title merge."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfwait.plans import merging
from shelfwait.plans.merging import duplicate_title_merge
from shelfwait.sources.catalog import open_catalog
from shelfwait.storage.publication import Publication
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder


def read_published_tables(spark, output_dir):
    outputs = Publication(spark, str(output_dir)).current()
    return {
        name.partition(".")[0]: spark.read.parquet(path)
        for name, path in outputs.items()
    }


def test_holds_and_links_move_to_earliest_catalogued_record(spark, tmp_path):
    library = LibraryBuilder()
    newer = library.bib()
    older = library.bib(cataloging_date_gmt=datetime(2001, 1, 1))
    film, patron = library.bib("g"), library.patron()
    library.holds(newer, 1, OLD_TIMESTAMP, id=101, patron_record_id=patron)
    library.holds(older, id=102, patron_record_id=patron)
    library.holds(older, id=103)
    library.holds(newer, id=104, patron_record_id=patron, is_frozen=True)
    library.holds(film, id=105, patron_record_id=patron)
    for parent, position in (
        (newer, 3),
        (older, None),
        (older, 7),
        (film, 1),
        (film, 1),
    ):
        library.add("record_link", parent, 900, "bib_item", position)

    output_dir = tmp_path / "out"
    moves_df = duplicate_title_merge(
        spark, library.write(tmp_path / "in"), output_dir=str(output_dir)
    )
    assert sorted(collect_tuples(moves_df)) == [
        (101, newer, older, "moved", 1, 1),
        (102, older, older, "cancelled", 1, None),
        (103, older, older, "kept", 2, 2),
        (104, newer, older, "moved", None, None),
    ]
    tables = {
        name: sorted(collect_tuples(df))
        for name, df in read_published_tables(spark, output_dir).items()
    }
    assert tables["survivors"] == [(newer, older), (older, older)]
    record_by_hold = dict(row[:2] for row in tables["holds"])
    assert record_by_hold == {101: older, 103: older, 104: older, 105: film}
    assert tables["record_link"] == [
        (older, 900, "bib_item", 3),
        *[(film, 900, "bib_item", 1)] * 2,
    ]


def test_merge_is_idempotent(cluster, messy, tmp_path):
    duplicate_title_merge(cluster, messy, output_dir=str(tmp_path))
    first_run_tables = read_published_tables(cluster, tmp_path)
    merged_catalog = open_catalog(cluster, messy).replace(**first_run_tables)
    duplicate_title_merge(cluster, merged_catalog, output_dir=str(tmp_path))
    for name, df in read_published_tables(cluster, tmp_path).items():
        assert_same_rows(df, first_run_tables[name])


def test_hold_count_mismatch_aborts_publication(spark, messy, tmp_path, monkeypatch):
    monkeypatch.setattr(merging, "_merged_holds", lambda _, holds_df: holds_df.limit(5))
    with pytest.raises(ValueError, match="holds, 5 were written"):
        duplicate_title_merge(spark, messy, output_dir=str(tmp_path))
    assert read_published_tables(spark, tmp_path) == {}
