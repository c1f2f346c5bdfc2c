"""Tests for the physical plan properties required to scale to large inputs."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.compute as pc
import pytest

from shelfwait.jobs import JOBS
from shelfwait.plans import demand, diagnostics, networks, queues, stages
from tests.support.bulk import generate_catalog, generate_holds
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.library import LibraryBuilder
from tests.support.plans import shuffles

# Single-query jobs, whose full plan can be inspected without executing it.
SINGLE_QUERY_JOBS = [
    "hold_triage",
    "bib_shelf_details",
    "department_routing",
    "missed_report_reasons",
    "orphan_references",
    "policy_comparison",
    "ratio_limit_sweep",
    "purchase_recommendations",
    "substitute_editions",
    "patron_wait_notices",
    "branch_demand_cube",
    "top_titles_per_branch",
    "wait_profile_by_material",
    "daily_pickup_trend",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize("name", SINGLE_QUERY_JOBS)
def test_plan_has_no_python_udf_cross_join_single_partition_or_broadcast(
    cluster, messy, plan_of, name
):
    plan = plan_of(JOBS[name](cluster, messy))
    assert (
        re.findall("Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)
        == []
    )


def test_triage_scans_holds_once_and_pushes_down_flag_filters(cluster, messy, plan_of):
    (holds_scan,) = find_table_scans(
        plan_of(stages.hold_triage(cluster, messy)), "holds"
    )
    pushed_filters = re.search("PushedFilters: .*", holds_scan).group()
    assert all(
        f"EqualTo({flag},true)" in pushed_filters
        for flag in ("is_ir", "is_ill", "is_frozen")
    )


def test_item_and_order_status_filters_are_pushed_down(cluster, messy, plan_of):
    plan = plan_of(stages.target_counts(cluster, messy))
    assert "In(item_status_code" in find_table_scans(plan, "item_record")[0]
    assert "EqualTo(order_status_code,o)" in find_table_scans(plan, "order_record")[0]


def test_target_counts_prunes_unused_columns(cluster, messy, plan_of):
    plan = plan_of(stages.target_counts(cluster, messy))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    unused_columns = "placed_gmt|pickup_location_code|owed_amt|bib_property|item_property|is_suppressed"
    assert re.findall(unused_columns, read_schemas) == []


def test_patron_filter_is_pushed_down(cluster, messy, plan_of):
    (holds_scan,) = find_table_scans(
        plan_of(diagnostics.hold_delay_status(cluster, messy, patron_id=5)), "holds"
    )
    assert "EqualTo(patron_record_id,5)" in holds_scan


def test_title_filter_is_pushed_down_to_hold_and_link_scans(cluster, tmp_path, plan_of):
    library = LibraryBuilder()
    bib, _ = library.title(1, 1), library.title(1, 1)
    volume = library.volume(bib)
    source = library.write(tmp_path)
    plan = plan_of(
        diagnostics.missed_report_reasons(cluster, source, bib_num=f"b{bib}a")
    )
    assert find_table_scans(plan, "holds")
    assert all(
        f"In(record_id, [{bib},{volume}])" in scan
        for scan in find_table_scans(plan, "holds")
    )
    assert all(
        "In(parent_record_id" in scan for scan in find_table_scans(plan, "record_link")
    )


def test_title_lookup_matches_filtered_full_result(spark, messy):
    full_result = run_reference_query(messy, "missed_report_reasons")
    for bib_num, _ in Counter(
        full_result["bib_num"].drop_null().to_pylist()
    ).most_common(2):
        actual_df = diagnostics.missed_report_reasons(spark, messy, bib_num=bib_num)
        assert_same_rows(actual_df, full_result.filter(pc.field("bib_num") == bib_num))


def test_cube_shuffle_partitions_scale_with_hold_count(cluster):
    def get_partition_count(num_holds):
        catalog = generate_catalog(cluster, 10).replace(
            holds=generate_holds(cluster, num_holds)
        )
        cube_df = demand.branch_demand_cube(cluster, catalog)
        return min(
            num_partitions
            for key, num_partitions in shuffles(cube_df)
            if "member" in key
        )

    assert get_partition_count(4_000_000) == 4 * get_partition_count(1_000_000)


def test_top_titles_applies_partial_window_limit_before_shuffle(
    cluster, messy, plan_of
):
    assert "row_number(), 20, Partial" in plan_of(
        demand.top_titles_per_branch(cluster, messy)
    )


def test_queue_position_windows_are_partitioned_by_slice(cluster, messy, plan_of):
    plan = plan_of(queues.hold_queue_positions(cluster, messy))
    window_specs = re.findall(r"row_number\(\) windowspecdefinition\((.*?) ASC", plan)
    assert window_specs
    assert all("_slice" in partitioning for partitioning in window_specs)


def test_ten_pagerank_iterations_shuffle_edges_only_twice(cluster, messy, plan_of):
    ranks_df = networks.title_demand_rank(cluster, messy)
    ranks_df.collect()
    final_plan = plan_of(ranks_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("ReusedExchange") == 8
