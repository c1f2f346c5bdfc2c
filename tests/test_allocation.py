"""Tests for copy and budget allocation against sequential reference implementations."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwait.operators import assignment
from shelfwait.operators.purchasing import allocate_budget
from shelfwait.plans.queues import hold_fill_estimates, shelf_pull_list
from shelfwait.session import create_literal_df
from tests.support.compare import collect_tuples
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder
from tests.support.shelves import allocate_copies_sequentially


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_pull_list_matches_sequential_allocation(cluster, request, data):
    source = request.getfixturevalue(data)
    assert sorted(
        collect_tuples(shelf_pull_list(cluster, source))
    ) == allocate_copies_sequentially(source)


def build_competing_holds(output_dir, copy_count, hold_count):
    """Write a snapshot where bib, volume and item holds compete for a four-volume title's copies."""
    rng, library = Random(8), LibraryBuilder()
    bib = library.bib()
    volumes = [library.volume(bib) for _ in range(4)]
    copies = [
        library.copy(bib, rng.choice([None, *volumes])) for _ in range(copy_count)
    ]
    hold_targets = [bib] * (copy_count // 3) + volumes * (copy_count // 6) + copies
    for record_id in rng.choices(hold_targets, k=hold_count):
        library.holds(record_id, 1, OLD_TIMESTAMP + timedelta(hours=rng.randrange(300)))
    return library.write(output_dir)


def test_competing_holds_across_slices_are_allocated_exactly(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(assignment, "OFFERS_PER_SLICE", 300)
    source = build_competing_holds(tmp_path, 600, 1_000)
    assert sorted(
        collect_tuples(shelf_pull_list(cluster, source))
    ) == allocate_copies_sequentially(source)


@pytest.mark.parametrize("partitions", [4, 200])
def test_single_slice_allocation_takes_one_pass(
    spark, tmp_path, monkeypatch, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)
    serve_spy = Mock(wraps=assignment._serve)
    monkeypatch.setattr(assignment, "_serve", serve_spy)
    source = build_competing_holds(tmp_path, 3_000, 5_000)
    assert sorted(
        collect_tuples(shelf_pull_list(session, source))
    ) == allocate_copies_sequentially(source)
    assert serve_spy.call_count == 1


def test_hot_copy_spanning_multiple_slices_is_allocated_once(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(assignment, "OFFERS_PER_SLICE", 130)
    rng, library = Random(9), LibraryBuilder()
    bibs = [library.bib() for _ in range(400)]
    for bib in bibs[:40]:
        library.copy(bib)
    shared_copy = library.copy(bibs[0])
    for bib in bibs:
        library.add("record_link", bib, shared_copy, "bib_item")
        library.holds(
            bib, rng.randint(1, 2), OLD_TIMESTAMP + timedelta(hours=rng.randrange(300))
        )
    for bib in rng.sample(bibs, 200):
        library.copy(bib)
    source = library.write(tmp_path)
    assert sorted(
        collect_tuples(shelf_pull_list(cluster, source))
    ) == allocate_copies_sequentially(source)


def test_fill_estimates_reuse_copies_round_robin_for_long_queue(cluster, tmp_path):
    library = LibraryBuilder()
    bib = library.title(5_000, 0)
    checked_out = library.copy(bib, due=[datetime(2025, 3, 6, 4)])
    available = library.copy(bib)
    library.copy(bib, due=[OLD_TIMESTAMP])

    estimates = sorted(
        collect_tuples(hold_fill_estimates(cluster, library.write(tmp_path)))
    )
    loan_cycles = [
        [(available, 21 * i), (checked_out, 5 + 21 * i)] for i in range(2_500)
    ]
    assert [row[2:] for row in estimates] == [
        loan for cycle in loan_cycles for loan in cycle
    ]


def run_budget_allocation(spark, demand, budget):
    holds, stock, copies_to_buy = zip(*demand, strict=True)
    demand_df = create_literal_df(
        spark,
        record_id=range(len(demand)),
        holds=holds,
        stock=stock,
        copies_to_buy=copies_to_buy,
    )
    return [
        row[-1] for row in sorted(collect_tuples(allocate_budget(demand_df, budget)))
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    targets=st.lists(
        st.tuples(st.integers(1, 600), st.integers(0, 5)), min_size=1, max_size=12
    ),
    share=st.fractions(0, Fraction(5, 4), max_denominator=20),
)
def test_budget_is_allocated_to_highest_priority_copies(spark, targets, share):
    demand = [
        (copies_to_buy + stock, stock, copies_to_buy)
        for copies_to_buy, stock in targets * 2
    ]
    ranked_copies = sorted(
        (Fraction(stock + copy_index + 1, holds), record_id)
        for record_id, (holds, stock, copies_to_buy) in enumerate(demand)
        for copy_index in range(copies_to_buy)
    )
    budget = int(share * len(ranked_copies))
    purchases = [record_id for _, record_id in ranked_copies[:budget]]
    assert run_budget_allocation(spark, demand, budget) == [
        purchases.count(record_id) for record_id in range(len(demand))
    ]


def test_large_budget_is_allocated_without_enumerating_copies(spark):
    demand = [(3 * 10**11, 0, 10**11), (10**11, 0, 10**11 // 3), (2, 0, 1)]
    assert run_budget_allocation(spark, demand, 4 * 10**9 + 1) == [
        3 * 10**9 + 1,
        10**9,
        0,
    ]
