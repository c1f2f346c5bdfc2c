"""Verify that copy transfers minimize trips, using brute force and exchange optimality checks."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from shelfwait.distributed import flows
from shelfwait.distributed.flows import (
    SINK,
    SOURCE,
    INFEASIBLE_FLOW_MESSAGE,
    cheapest_flows,
)
from shelfwait.distributed.ordering import add_cumulative_offsets
from shelfwait.operators import transfers
from shelfwait.plans.branches import SENDING_LISTS, copy_transfers
from shelfwait.storage.publication import Publication
from tests.support.compare import run_duckdb_query, collect_tuples
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder
from tests.support.shelves import find_eligible_copies, allocate_copies_sequentially

ARCS_SCHEMA = "network long, tail string, head string, capacity long, cost int"
LOCATION_CODES = ["b1", "b2", "b3", "nowhere", None]


def build_library_with_branches():
    library = LibraryBuilder()
    for branch in (1, 2, 3):
        library.add("branch_location", f"b{branch}", branch)
    return library


def add_shelved_copy(library, location_code, bib, *other_bibs, volume=None):
    item = library.copy(bib, volume)
    library.add("item_location", item, location_code)
    for other_bib in other_bibs:
        library.add("record_link", other_bib, item, "bib_item")
    return item


def validate_plan_and_get_trip_costs(source, rows):
    """Assert that ``rows`` form a valid plan and return each row's trip cost per eligible copy."""
    branch_by_code = dict(
        collect_tuples(
            run_duckdb_query(
                source, "SELECT code, branch_code_num FROM branch_location"
            )
        )
    )
    location_by_item = dict(
        collect_tuples(run_duckdb_query(source, "FROM item_location"))
    )
    expected_holds = [
        (hold, record, branch_by_code.get(pickup))
        for hold, record, pickup, _ in allocate_copies_sequentially(source)
    ]
    assert sorted((row[0], row[1], row[4]) for row in rows) == expected_holds
    assert len({row[2] for row in rows}) == len(rows)

    eligible = find_eligible_copies(source)
    trip_costs = []
    for _, record, item, from_branch, to_branch, needs_trip in rows:
        origins = {
            copy: branch_by_code.get(location_by_item.get(copy))
            for copy in eligible[record]
        }
        costs = {
            copy: int(origin is None or origin != to_branch)
            for copy, origin in origins.items()
        }
        assert (from_branch, needs_trip) == (origins[item], costs[item])
        trip_costs.append(costs)
    return trip_costs


def assert_plan_is_optimal(source, rows):
    """Use Bellman-Ford to assert that no reassignment cycle or path to a free copy lowers cost."""
    arcs = [
        (row[2], candidate, costs[candidate] - costs[row[2]])
        for row, costs in zip(
            rows, validate_plan_and_get_trip_costs(source, rows), strict=True
        )
        for candidate in costs
    ]
    tails, heads, cost_deltas = np.array(arcs).T
    items, node_indices = np.unique(np.r_[tails, heads], return_inverse=True)
    tails, heads = node_indices.reshape(2, -1)
    distances = np.zeros(len(items), int)
    for _ in items:
        if (distances[tails] + cost_deltas >= distances[heads]).all():
            break
        np.minimum.at(distances, heads, distances[tails] + cost_deltas)
    assert (distances[tails] + cost_deltas >= distances[heads]).all()
    assert not np.delete(distances, tails).any()


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "sample"), ("cluster", "messy")]
)
def test_transfer_plan_minimizes_trips(request, session, data):
    source = request.getfixturevalue(data)
    rows = collect_tuples(copy_transfers(request.getfixturevalue(session), source))
    assert_plan_is_optimal(source, rows)


def test_small_groups_with_shared_copies_match_brute_force_optimum(spark, tmp_path):
    rng = Random(3)
    library = build_library_with_branches()
    group_by_record = {}
    for group in range(300):
        bibs = [library.bib() for _ in range(3)]
        items = [
            add_shelved_copy(
                library,
                rng.choice(LOCATION_CODES),
                *rng.choices(bibs, k=rng.randint(1, 3)),
            )
            for _ in range(6)
        ]
        for record in rng.choices(bibs * 6 + items, k=5):
            library.holds(record, pickup_location_code=rng.choice(LOCATION_CODES))
            group_by_record[record] = group
    source = library.write(tmp_path)

    rows = collect_tuples(copy_transfers(spark, source))
    actual_trips = Counter()
    costs_by_group = defaultdict(list)
    for row, costs in zip(
        rows, validate_plan_and_get_trip_costs(source, rows), strict=True
    ):
        actual_trips[group_by_record[row[1]]] += row[5]
        costs_by_group[group_by_record[row[1]]].append(costs)
    for group, hold_costs in costs_by_group.items():
        plans = (plan for plan in product(*hold_costs) if len(set(plan)) == len(plan))
        assert actual_trips[group] == min(
            sum(map(dict.get, hold_costs, plan)) for plan in plans
        )


def test_high_demand_title_is_allocated_deterministically_from_aggregated_counts(
    spark, cluster, tmp_path, monkeypatch
):
    solver_spy = Mock(wraps=cheapest_flows)
    monkeypatch.setattr(transfers, "cheapest_flows", solver_spy)
    monkeypatch.setattr(transfers, "COPIES_PER_STRETCH", 7)
    rng = Random(4)
    library = build_library_with_branches()
    bib = library.bib()
    volumes = [library.volume(bib) for _ in range(2)]
    for code in rng.choices(LOCATION_CODES, [6, 3, 1, 1, 1], k=1_500):
        item = add_shelved_copy(library, code, bib, volume=rng.choice([None, *volumes]))
        if rng.random() < 0.8:
            record = rng.choice([bib, item, *volumes])
            library.holds(record, pickup_location_code=rng.choice(LOCATION_CODES))
    source = library.write(tmp_path)

    rows = collect_tuples(copy_transfers(cluster, source))
    assert_plan_is_optimal(source, rows)
    assert set(collect_tuples(copy_transfers(spark, source))) == set(rows)
    assert 0 < solver_spy.call_args.args[0].count() < 100


def test_publishes_list_per_branch_with_no_stale_lists_after_rerun(spark, tmp_path):
    def publish_and_read(library, name):
        output = str(tmp_path / "output")
        copy_transfers(spark, library.write(tmp_path / name), output_dir=output)
        lists_dir = (
            Publication(spark, output).path_of(SENDING_LISTS).removeprefix("file:")
        )
        return {
            sheet.name: [
                row for part in sheet.glob("*.csv") for row in read_data_lines(part)
            ]
            for sheet in Path(lists_dir).glob("sheet=*")
        }

    def read_data_lines(part):
        return part.read_text().splitlines()[1:]

    library = build_library_with_branches()
    bib, other_bib = library.bib(), library.bib()
    remote_item = add_shelved_copy(library, "b1", bib)
    local_item = add_shelved_copy(library, "b2", bib)
    no_location_item = library.copy(other_bib)
    library.holds(bib, 1, OLD_TIMESTAMP, id=901, pickup_location_code="b2")
    library.holds(bib, 1, id=902, pickup_location_code="b2")
    library.holds(other_bib, 1, id=903, pickup_location_code="B2")
    assert publish_and_read(library, "first") == {
        "sheet=1": [f"902,{bib},{remote_item},1,2,true"],
        "sheet=2": [f"901,{bib},{local_item},2,2,false"],
        "sheet=unknown": [f"903,{other_bib},{no_location_item},,,true"],
    }

    del library.tables["holds"][1:]
    assert publish_and_read(library, "second") == {
        "sheet=2": [f"901,{bib},{local_item},2,2,false"],
        "sheet=unknown": [],
    }


@pytest.mark.parametrize("arcs_per_task", [100, 2])
def test_flow_is_rerouted_through_reverse_arcs_when_cheaper(
    spark, monkeypatch, arcs_per_task
):
    monkeypatch.setattr(flows, "ARCS_PER_TASK", arcs_per_task)
    expected = [
        (1, SOURCE, "a", 3, 0, 3),
        (1, SOURCE, "b", 2, 0, 2),
        (1, "a", "near", 9, 0, 1),
        (1, "b", "near", 9, 1, 2),
        (1, "a", SINK, 9, 2, 2),
        (1, "b", SINK, 9, 5, 0),
        (1, "near", SINK, 3, 0, 3),
        (2, SOURCE, "c", 4, 0, 4),
        (2, "c", SINK, 4, 1, 4),
    ]
    flows_df = cheapest_flows(
        spark.createDataFrame([arc[:5] for arc in expected], ARCS_SCHEMA)
    )
    assert sorted(collect_tuples(flows_df)) == sorted(expected)


def test_join_based_and_single_task_solvers_break_ties_identically(spark, monkeypatch):
    rng, arcs = Random(5), []
    for network in range(40):
        nodes = [f"{network}:{name}" for name in "abcd"]
        arcs += [(network, SOURCE, node, rng.randint(1, 4), 0) for node in nodes[:2]]
        arcs += [(network, node, SINK, 4, 6) for node in nodes[:2]]
        for tail, head in [*combinations(nodes, 2), *product(nodes[2:], [SINK])]:
            cost = rng.choice([0, 0, 0, 0, 1, 2, 3])
            arcs.append((network, tail, head, rng.randint(1, 3), cost))

    def solve_and_validate():
        net_inflow = Counter()
        rows = cheapest_flows(spark.createDataFrame(arcs, ARCS_SCHEMA)).collect()
        for arc in rows:
            assert 0 <= arc.flow <= arc.capacity
            net_inflow.update({arc.head: arc.flow, arc.tail: -arc.flow})
        assert +net_inflow == {SINK: sum(arc[3] for arc in arcs if arc[1] == SOURCE)}
        return sorted(rows)

    single_task_flows = solve_and_validate()
    monkeypatch.setattr(flows, "ARCS_PER_TASK", 1)
    assert solve_and_validate() == single_task_flows


@pytest.mark.parametrize("arcs_per_task", [100, 1])
def test_infeasible_flow_raises(spark, monkeypatch, arcs_per_task):
    monkeypatch.setattr(flows, "ARCS_PER_TASK", arcs_per_task)
    arcs_df = spark.createDataFrame(
        [(1, SOURCE, "a", 2, 0), (1, "a", SINK, 1, 0)], ARCS_SCHEMA
    )
    with pytest.raises(Exception, match=INFEASIBLE_FLOW_MESSAGE):
        cheapest_flows(arcs_df).collect()


def test_cumulative_offsets_are_contiguous_regardless_of_partitioning(spark, cluster):
    def compute_offsets(session):
        df = session.range(500).selectExpr(
            "id % 2 as pile", "id", "1 + id % 7 as amount"
        )
        offsets_df = add_cumulative_offsets(df, "pile", "id", "amount")
        return sorted(
            collect_tuples(offsets_df.select("pile", "start", "amount", "id"))
        )

    assert compute_offsets(spark) == compute_offsets(cluster)
    running_totals = Counter()
    for group, start, amount, _ in compute_offsets(cluster):
        assert start == running_totals[group]
        running_totals[group] += amount
    assert running_totals.total() == sum(1 + n % 7 for n in range(500))
