"""Tests for filtering by a set of keys before a shuffle, and for the jobs that rely on it."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfwait import RUNNING_POLICY
from shelfwait.distributed import key_filter
from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.operators.report_rows import filter_detail_tables, build_no_copies_rows
from shelfwait.operators.triage import triage
from shelfwait.plans.extracts import listed_title_extract
from shelfwait.plans.stages import report_stages_sql
from shelfwait.policy import DEFAULT_REPORT_DATE
from shelfwait.session import create_literal_df
from shelfwait.sources.catalog import open_catalog
from shelfwait.storage.scratch import materialize
from tests.support.compare import assert_same_rows, run_reference_query, collect_tuples


def test_filter_has_no_false_negatives_and_few_false_positives(cluster):
    id_filter = KeyFilter(cluster.range(0, 1_000_000, 10))
    counts_df = (
        id_filter.sift(cluster.range(1_000_000), "id")
        .groupBy(F.col("id") % 10 == 0)
        .count()
    )
    assert dict(collect_tuples(counts_df)) == {
        True: 100_000,
        False: pytest.approx(900, abs=300),
    }


@pytest.mark.parametrize(
    ("session", "max_blocks"),
    [("spark", 99), ("cluster", 99), ("cluster", 3), ("cluster", 1)],
)
def test_select_is_exact_regardless_of_filter_strategy_and_size(
    request, monkeypatch, session, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    session = request.getfixturevalue(session)
    members = [*range(-500, 500, 2), 0, 0, None, 2**63 - 1]
    keys = [*range(-1_000, 1_000), None, 2**63 - 1, *[4] * 2_000]
    df = create_literal_df(session, row=range(len(keys)), key=keys)
    id_filter = KeyFilter(create_literal_df(session, member=members))

    expected = [
        (n, key) for n, key in enumerate(keys) if key is not None and key in members
    ]
    assert sorted(collect_tuples(id_filter.select(df, "key", ["row"]))) == expected
    candidates = collect_tuples(id_filter.sift(df, "key"))
    excluded = collect_tuples(id_filter.remainder(df, "key"))
    assert set(expected) <= set(candidates)
    assert sorted(candidates + excluded) == list(enumerate(keys))


def test_detail_tables_are_filtered_before_shuffle_without_auto_broadcast(
    cluster, sample, capsys
):
    catalog = open_catalog(cluster, sample)
    no_copies_df = triage(catalog, DEFAULT_REPORT_DATE, RUNNING_POLICY).filter(
        "report = 'no_copies'"
    )
    targets_df = materialize(no_copies_df, "targets")
    detail_tables = filter_detail_tables(targets_df, catalog)
    report_df = build_no_copies_rows(targets_df, detail_tables, RUNNING_POLICY)

    report_df.explain()
    # The plan prints each scan stage contiguously, from its Exchange down to its FileScan.
    stages = re.split("Exchange hashpartitioning", capsys.readouterr().out)
    for column in ("varfield_type_code", "index_tag", "link_type"):
        scans = [stage.partition("FileScan") for stage in stages]
        pre_shuffle_plans = [
            operators
            for operators, _, scan in scans
            if column in scan.partition("]")[0]
        ]
        assert pre_shuffle_plans
        assert all(
            re.search(r"BroadcastHashJoin .*_block.*LeftSemi", operators)
            for operators in pre_shuffle_plans
        )
    for table in ("varfield", "phrase_entry", "record_link"):
        assert detail_tables[table].count() < catalog[table].count() / 5
    assert_same_rows(
        report_df,
        run_reference_query(sample, "no_copies_report").drop_columns("sort_rank"),
    )
