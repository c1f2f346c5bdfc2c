"""Tests for reconciling the ledger with target counts and looking up a single title."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfwait import DOCUMENTED_POLICY, RUNNING_POLICY
from shelfwait.plans.ledger import look_up_title, title_count_ledger
from shelfwait.plans.stages import target_counts
from tests.support.compare import collect_tuples
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder


@pytest.mark.parametrize("policy", [RUNNING_POLICY, DOCUMENTED_POLICY])
def test_ledger_entries_sum_to_target_counts(spark, messy, policy):
    totals = Counter()
    for record_id, _, entry_type, _, count, _ in collect_tuples(
        title_count_ledger(spark, messy, policy=policy)
    ):
        totals[record_id, entry_type] += count
    for record_id, *_, holds, copies, copies_on_order in collect_tuples(
        target_counts(spark, messy, policy=policy)
    ):
        actual = [
            totals.pop((record_id, entry_type), 0)
            for entry_type in ("hold", "copy", "order")
        ]
        assert actual == [holds, copies, copies_on_order]
    assert not totals


def test_lookup_reads_one_partition_of_latest_ledger(spark, sample, tmp_path):
    output_dir = str(tmp_path / "out")
    library = LibraryBuilder()
    ledger_df = title_count_ledger(spark, sample, output_dir=output_dir)
    old_bib_num = ledger_df.dropna().first().bib_num
    files = look_up_title(spark, output_dir, old_bib_num).inputFiles()
    assert 0 < len(files) <= len(ledger_df.inputFiles()) / 16

    bib = library.bib()
    library.holds(bib, id=-1)
    double_counted_copy = library.copy(bib, due=[None, None])
    overdue_copy = library.copy(bib, due=[OLD_TIMESTAMP])
    received_order = library.order(bib, received=True, an=3)
    title_count_ledger(spark, library.write(tmp_path / "in"), output_dir=output_dir)
    assert sorted(
        row[2:] for row in collect_tuples(look_up_title(spark, output_dir, f"b{bib}a"))
    ) == [
        ("copy", double_counted_copy, 2, None),
        ("copy", overdue_copy, 0, "long_overdue"),
        ("hold", -1, 1, None),
        ("order", received_order, 0, "received"),
    ]
    assert collect_tuples(look_up_title(spark, output_dir, old_bib_num)) == []
