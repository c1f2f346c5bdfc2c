"""Tests for the typed report archive, Parquet sheets and display collation."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import SLICE_COL, rank_slices, slice_in_order
from shelfwait.functions.sorting import DISPLAY_COLLATION, nulls_last
from shelfwait.plans import reports, workbooks
from shelfwait.plans.archive import COLUMN_RENAMES, archive_reports
from shelfwait.plans.nightly import nightly_holds_run
from shelfwait.policy import DEFAULT_REPORT_DATE, REPORTS
from shelfwait.session import create_literal_df
from shelfwait.storage.archive import DatePartitionedArchive
from shelfwait.storage.folder import Folder
from tests.support.compare import assert_same_rows, run_reference_query, collect_tuples
from tests.support.files import unreadable
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder
from tests.support.messy import build_messy_library

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)

# Synthetic titles in display collation order. Titles in the same group compare equal.
SHELF_ORDER_GROUPS = [
    [""],
    ["a b"],
    ["a-b"],
    ["ab", "AB", "àb"],
    ["apple"],
    ["Échelle", "echelle"],
    ["v.10"],
    ["v.2"],
    ["Zebra"],
    ["丁"],
    ["𠀖"],
    ["龍"],
    [None],
]


@pytest.fixture
def open_notes(spark, tmp_path):
    """Return a factory for notes archives partitioned by day and desk.

    The default directory name deliberately contains special characters.
    """

    def open_archive(name=f"notes_{uuid4().hex}", folder="it's 100%"):
        schema = "day date, desk string, note string"
        return DatePartitionedArchive(
            spark, str(tmp_path / folder), name, schema, ["day", "desk"]
        )

    return open_archive


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, desk string, note string")


def test_date_partition_contains_all_three_reports_with_types_preserved(
    cluster, tmp_path
):
    library = build_messy_library(seed=7)
    cutoff = datetime(2025, 3, 1)
    source = library.write(tmp_path / "all")
    holds = library.tables["holds"]
    holds[:] = [hold for hold in holds if (hold["placed_gmt"] or cutoff) < cutoff]
    pre_cutoff_source = library.write(tmp_path / "until_march")

    archived = archive_reports(cluster, source, collation="UTF8_BINARY").toArrow()
    assert len(archived["report_date"].unique()) == 3
    march_partition = archived.filter(pc.field("report_date") == DEFAULT_REPORT_DATE)
    for report in REPORTS:
        expected = run_reference_query(pre_cutoff_source, f"{report}_report")
        renames = COLUMN_RENAMES | {"sort_rank": "reading_rank"}
        expected = expected.rename_columns(
            [renames.get(name, name) for name in expected.column_names]
        )
        actual = march_partition.filter(pc.field("report") == report).drop_columns(
            ["report_date", "report"]
        )
        common_cols = [
            name for name in actual.column_names if name in expected.column_names
        ]
        assert_same_rows(actual.select(common_cols), expected.select(common_cols))
        assert all(
            column.null_count == len(actual) > 0
            for column in actual.drop_columns(common_cols)
        )


def test_archive_ranks_each_date_by_display_collation_without_merging_ties(
    spark, tmp_path
):
    library, expected = LibraryBuilder(), set()
    library.add("material_property", "a", "Book")
    for group in SHELF_ORDER_GROUPS:
        expected |= {(text, len(expected) + 1) for text in group}
        for text in group:
            library.add(
                "varfield", library.title(4, 1, placed=OLD_TIMESTAMP), "c", 0, text
            )
    archived_df = archive_reports(spark, library.write(tmp_path))
    rank_counts_df = archived_df.groupBy("call_number", "reading_rank").count()
    assert set(collect_tuples(rank_counts_df)) == {(*row, 3) for row in expected}


def test_archived_reports_share_one_detail_lookup(spark, tmp_path, monkeypatch):
    library = LibraryBuilder()
    library.add("material_property", "a", "Book")
    bib = library.title(4, 1, placed=OLD_TIMESTAMP)
    library.add("varfield", bib, "c", 0, "007")
    volume_with_copy = library.volume(bib)
    volume_without_copy = library.volume(bib)
    library.add(
        "record_link",
        volume_with_copy,
        library.copy(library.title(0, 0)),
        "volume_item",
    )
    for volume in (volume_with_copy, volume_without_copy):
        library.holds(volume, placed=OLD_TIMESTAMP)
        for statement in ("v.1", "v.1", "", None):
            library.add("varfield", volume, "v", 0, statement)
    library.title(1, 0, placed=OLD_TIMESTAMP)
    library.tables["bib_record"][-1]["bib_property"] = None
    source = library.write(tmp_path)
    scanned_tables = set()

    def slice_in_order_spy(df, *sort_keys):
        scanned_tables.update(
            Path(file).stem for file in df.inputFiles() if source in file
        )
        return slice_in_order(df, *sort_keys)

    monkeypatch.setattr("shelfwait.plans.archive.slice_in_order", slice_in_order_spy)
    archived_df = archive_reports(spark, source, report_dates=[FEBRUARY])
    assert Counter(
        collect_tuples(archived_df.select("report", "vol", "call_number"))
    ) == {
        ("system_wide", None, "007"): 1,
        ("ninety_day", "v.1", "007"): 2,
        ("ninety_day", "", "007"): 1,
        ("ninety_day", None, "007"): 1,
        ("no_copies", "", "007"): 1,
    }
    assert scanned_tables == {"material_property"}


def test_collation_ties_share_rank_across_slices(cluster):
    titles = [
        text
        for group in SHELF_ORDER_GROUPS
        for text in group * (200 if len(group) > 1 else 2)
    ]
    df = create_literal_df(cluster, id=range(len(titles)), title=titles)
    sort_keys = nulls_last("title", collation=DISPLAY_COLLATION)
    sliced_df = slice_in_order(df, *sort_keys, "id")
    assert sliced_df.filter("title = 'AB'").select(SLICE_COL).distinct().count() > 1
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.orderBy(*sort_keys)).cast("long")
    )
    assert_same_rows(rank_slices(sliced_df, sort_keys, "rank"), expected_df)


def test_parquet_sheets_preserve_types_and_display_order(cluster, tmp_path):
    library = LibraryBuilder()
    output_dir = str(tmp_path / "out")
    library.add("material_property", "a", "Book")
    expected_order = ["", "007", "apple", "Échelle", "Zebra", None]
    for text in reversed(expected_order):
        library.add("varfield", library.title(4, 1), "c", 0, text)
    options = {
        "collation": DISPLAY_COLLATION,
        "file_format": "parquet",
        "output_dir": output_dir,
    }

    report_df = reports.system_wide_report(
        cluster, library.write(tmp_path / "in"), **options
    )
    assert [
        row.call_number for row in report_df.orderBy("sort_rank").collect()
    ] == expected_order
    publication = workbooks.get_report_publication(
        cluster, output_dir, DEFAULT_REPORT_DATE
    )
    sheet = pq.read_table(Path(publication.path_of(workbooks.SYSTEM_WIDE_OUTPUT)))
    assert sheet["call number"].to_pylist() == expected_order
    assert collect_tuples(sheet.select(["date cataloged", "ratio"]))[0] == (
        date(2020, 1, 1),
        4.0,
    )


def test_parquet_nightly_run_manifest_matches_reference(spark, messy):
    manifest_df = nightly_holds_run(
        spark, messy, collation=DISPLAY_COLLATION, file_format="parquet"
    )
    assert_same_rows(manifest_df, run_reference_query(messy, "nightly_holds_run"))


def test_rerun_overwrites_only_its_date_partition_even_with_empty_input(
    spark, open_notes
):
    archive = open_notes()
    february_rows = {(FEBRUARY, None, ""), (FEBRUARY, "a/b='c'", "007")}
    archive.replace(
        notes(spark, (JANUARY, "pop", "old"), *february_rows), [JANUARY, FEBRUARY]
    )
    original_df = spark.table(archive.name)
    archive.replace(
        notes(spark, (JANUARY, "irf", "new"), (FEBRUARY, "irf", "stray")), [JANUARY]
    )
    assert set(collect_tuples(spark.table(archive.name))) == february_rows | {
        (JANUARY, "irf", "new")
    }

    open_notes().replace(notes(spark), [JANUARY])
    assert set(collect_tuples(spark.table(archive.name))) == february_rows
    assert set(collect_tuples(original_df)) == february_rows | {(JANUARY, "pop", "old")}
    assert (
        set(collect_tuples(spark.table(open_notes(f"{archive.name}_elsewhere").name)))
        == february_rows
    )


def test_date_and_desk_filters_prune_partitions(spark, open_notes, tmp_path):
    archive = open_notes()
    rows = [
        (day, desk, "") for day in (JANUARY, FEBRUARY) for desk in ("irf", "pop", None)
    ]
    archive.replace(notes(spark, *rows), [JANUARY, FEBRUARY])
    with unreadable(tmp_path, f"**/day={JANUARY}/*/*.parquet"):
        assert (
            len(
                collect_tuples(
                    spark.sql(f"FROM {archive.name} SELECT * WHERE day > '{JANUARY}'")
                )
            )
            == 3
        )
    with unreadable(tmp_path, "**/desk=[!p]*/*.parquet"):
        assert (
            len(
                collect_tuples(
                    spark.sql(f"FROM {archive.name} SELECT * WHERE desk = 'pop'")
                )
            )
            == 2
        )


def test_uncommitted_write_is_not_visible(spark, open_notes, tmp_path, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    open_notes().replace(notes(spark, (JANUARY, "pop", "old")), [JANUARY])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "add_text", interrupt)
        open_notes().replace(notes(spark, (JANUARY, "irf", "new")), [JANUARY])
    assert any(tmp_path.glob("**/desk=irf"))
    assert collect_tuples(spark.table(open_notes().name)) == [(JANUARY, "pop", "old")]


def test_archive_rejects_table_name_already_in_use(open_notes):
    with pytest.raises(ValueError, match="is in use"):
        open_notes(open_notes().name, folder="another")
