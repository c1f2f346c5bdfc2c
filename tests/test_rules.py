"""Tests for counting, triage and routing rules, hand-calculated for the default report date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from shelfwait import DOCUMENTED_POLICY, RUNNING_POLICY
from shelfwait.operators.triage import triage
from shelfwait.plans import diagnostics, reports, stages, titles
from shelfwait.policy import LocationRoutingRule, MaterialRoutingRule, load_policy
from shelfwait.sources.catalog import open_catalog
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder

ONE_SECOND = timedelta(seconds=1)
AGED_CUTOFF = datetime(2024, 12, 2, 12)
STALE_CUTOFF = datetime(2025, 1, 2)


@pytest.fixture
def library():
    return LibraryBuilder()


@pytest.fixture
def triaged(spark, library, tmp_path):
    """Return a function that triages the current library data and returns targets by record ID."""

    def run_triage(policy=RUNNING_POLICY):
        catalog = open_catalog(spark, library.write(tmp_path))
        return collect_by_key(triage(catalog, date(2025, 3, 1), policy), "record_id")

    return run_triage


def get_reports_by_record(targets):
    return {record_id: target["report"] for record_id, target in targets.items()}


def test_ratio_limits_are_strict_and_depend_on_material_and_level(library, triaged):
    expected = {}
    for material, limit in {
        "a": 3,
        "r": 3,
        "i": 6,
        "j": 6,
        "q": 6,
        "8": 6,
        "g": 9,
    }.items():
        expected[library.title(limit, 1, material=material)] = None
        expected[library.title(limit + 1, 1, material=material)] = "system_wide"
    kit_bib = library.bib("8")
    volume = library.volume(kit_bib)
    library.copy(kit_bib, volume)
    library.holds(volume, 4)
    assert get_reports_by_record(triaged()) == expected | {volume: "system_wide"}


def test_target_is_assigned_to_first_matching_report(library, triaged):
    bib = library.bib()
    high_demand_volume = library.volume(bib)
    no_copies_volume = library.volume(bib)
    library.copy(bib, high_demand_volume)
    library.holds(high_demand_volume, 4)
    library.holds(no_copies_volume)
    no_active_holds_bib = library.bib()
    library.holds(no_active_holds_bib, patron_type=7)
    expected = {
        library.title(4, 1, OLD_TIMESTAMP): "system_wide",
        library.title(3, 1, OLD_TIMESTAMP): "ninety_day",
        library.title(3, 0, OLD_TIMESTAMP): "no_copies",
        high_demand_volume: "system_wide",
        no_copies_volume: "no_copies",
        no_active_holds_bib: "no_copies",
    }
    assert get_reports_by_record(triaged()) == expected


def test_hold_age_is_measured_from_placement_plus_delay(library, triaged):
    expected = {
        library.title(1, 1, AGED_CUTOFF): "ninety_day",
        library.title(1, 1, AGED_CUTOFF + ONE_SECOND): None,
        library.title(1, 1, None): None,
    }
    for delay, report in {90: None, 62: "ninety_day", None: "ninety_day"}.items():
        bib = library.title(0, 1)
        library.holds(bib, 1, OLD_TIMESTAMP, delay_days=delay)
        expected[bib] = report
    assert get_reports_by_record(triaged()) == expected


def test_aged_holds_include_all_patron_types_and_split_by_pickup_location(
    library, triaged
):
    bib = library.title(1, 1)
    for pickup_code in ("os", "OS", None):
        library.holds(
            bib, 1, OLD_TIMESTAMP, patron_type=7, pickup_location_code=pickup_code
        )
    target = triaged()[bib]
    columns = (
        "report",
        "count_active_holds",
        "aged_holds",
        "over_90_os",
        "over_90_not_os",
    )
    assert [target[column] for column in columns] == ["ninety_day", 1, 3, 1, 1]


def test_active_copy_count_depends_on_status_and_staleness(library, triaged):
    expected = {}
    for expected_count, copy_kwargs in (
        (0, {"due": [STALE_CUTOFF]}),
        (1, {"due": [STALE_CUTOFF + ONE_SECOND]}),
        (2, {"due": [datetime(2025, 3, 10), None, OLD_TIMESTAMP]}),
        (1, {"status": "t", "due": [OLD_TIMESTAMP], "is_suppressed": True}),
        (0, {"status": "t", "updated": STALE_CUTOFF}),
        (1, {"status": "t", "updated": None}),
        (1, {"status": "!", "updated": OLD_TIMESTAMP}),
        (0, {"status": "m"}),
        (0, {"status": None}),
    ):
        bib = library.title(1, 0)
        library.copy(bib, **copy_kwargs)
        expected[bib] = expected_count
    assert {
        bib: target["count_active_copies"] for bib, target in triaged().items()
    } == expected


def test_only_open_orders_count_and_apply_to_every_volume(library, triaged):
    ordered, received, cancelled = (library.title(6, 1) for _ in range(3))
    library.order(ordered, an=1, multi=1)
    library.order(received, received=True, an=1)
    library.order(cancelled, status="z", an=1)
    series = library.bib()
    library.order(series, an=1, ch=1, multi=2)
    volumes = library.volume(series), library.volume(series)
    for volume in volumes:
        library.holds(volume, 9, OLD_TIMESTAMP)

    actual = {
        record_id: (t["count_copies_on_order"], t["report"])
        for record_id, t in triaged().items()
    }
    assert actual == {
        ordered: (1, None),
        received: (0, "system_wide"),
        cancelled: (0, "system_wide"),
        **dict.fromkeys(volumes, (2, None)),
    }


def test_ineligible_holds_produce_no_targets(library, triaged):
    for flag in ("is_ir", "is_ill", "is_frozen"):
        for value in (True, None):
            library.holds(library.bib(), patron_type=196, **{flag: value})
    for material in ("s", "n", None):
        library.title(1, 0, material=material)
    library.title(1, 0, cataloging_date_gmt=None)
    for record_id in (library.copy(library.bib()), library.volume(None), 999_999, None):
        library.holds(record_id)
    assert triaged() == {}


def test_documented_and_running_policies_produce_different_counts(library, triaged):
    bib = library.title(1, 1)
    library.copy(bib, is_suppressed=True)
    library.holds(bib, 2, patron_type=3)
    library.holds(bib, 4, delay_days=180)
    library.holds(bib, 8, patron_type=196, is_frozen=True)

    def get_active_counts(policy):
        target = triaged(policy)[bib]
        return target["count_active_holds"], target["count_active_copies"]

    assert get_active_counts(RUNNING_POLICY) == (1 + 2 + 4, 2)
    assert get_active_counts(DOCUMENTED_POLICY) == (1 + 8, 1)


def test_report_date_and_ratio_limits_are_configurable(spark, library, tmp_path):
    blu_ray = library.title(4, 1, material="r")
    lenient_policy = replace(RUNNING_POLICY, bib_ratio_limits={"r": 9})
    result_df = stages.hold_triage(
        spark,
        library.write(tmp_path),
        report_date=date(2025, 6, 1),
        policy=lenient_policy,
    )
    assert collect_tuples(result_df) == [(blu_ray, blu_ray, "b", 9, 4, "ninety_day")]


def test_reports_handle_duplicate_volume_statements_and_missing_material_names(
    spark, library, tmp_path
):
    library.add("material_property", "a", "Book")
    for material in "az":
        for num_holds, num_copies in ((4, 1), (1, 1), (1, 0)):
            bib = library.bib(material)
            volume = library.volume(bib, "v.1", "v.1", "pt.A")
            library.holds(volume, num_holds, OLD_TIMESTAMP)
            if num_copies:
                library.copy(bib, volume)
    source = library.write(tmp_path)

    def collect_report(report_fn, *columns):
        return sorted(collect_tuples(report_fn(spark, source).select(*columns)))

    assert collect_report(
        reports.system_wide_report, "sort_rank", "media_type", "vol"
    ) == [
        (1, "Book", "pt.A"),
        (2, "Book", "v.1"),
    ]
    assert collect_report(
        reports.ninety_day_report, "sort_rank", "media_type", "vol"
    ) == [
        (rank, code, vol)
        for rank, code in ((1, "a"), (4, "z"))
        for vol in ("pt.A", "v.1", "v.1")
    ]
    assert collect_report(
        reports.no_copies_report, "mat_type_code", "mat_type", "volume_statement"
    ) == [
        ("a", "Book", "v.1"),
        ("z", None, "v.1"),
    ]


def test_shelf_details_use_first_row_even_if_value_is_null(spark, library, tmp_path):
    first_bib = library.bib(locations=("multi", "2maf", "1paf", "2maf"))
    library.copy(first_bib, itype_code_num=7)
    library.copy(first_bib, itype_code_num=8, item_property={"call_number_norm": None})
    library.copy(first_bib, item_property={"call_number_norm": "x"})
    library.add("varfield", first_bib, "c", 0, "|aABC")
    library.add("phrase_entry", first_bib, "i", 0, "080442957x")
    library.add("phrase_entry", first_bib, "i", 1, "9780804429573")
    second_bib = library.bib(locations=("multi",))
    library.add("phrase_entry", second_bib, "i", 0, "123")
    library.add("phrase_entry", second_bib, "i", 0, "pbk")

    assert sorted(
        collect_tuples(titles.bib_shelf_details(spark, library.write(tmp_path)))
    ) == [
        (first_bib, "ABC", 7, "abc", "2maf,1paf,2maf", "2m,1p,2m", "080442957"),
        (second_bib, None, None, None, None, None, None),
    ]


def test_routing_follows_rule_precedence(spark, library, tmp_path):
    expected = []
    for material, item_type, call_number, locations, *expected_routing in (
        ("l", 20, None, ("2maf", "1paf"), "pop", "location"),
        ("l", 20, None, ("1Paf",), "out", "material"),
        ("g", 100, None, (), "pop", "material"),
        ("a", 0, "Teen FICTION", (), "pop", "material"),
        ("a", 0, "641.5", (), "irf", "material"),
        ("a", 0, None, (), "other", "default"),
        ("l", 0, "fiction", (), "other", "default"),
        ("m", None, "Easy", (), "clc", "material"),
        ("m", 0, "easy", (), "irf", "material"),
        ("m", 2, "641.5", (), "pop", "material"),
        ("m", None, None, (), "other", "default"),
        (None, 2, None, (), "clc", "material"),
    ):
        bib = library.bib(material, locations=locations)
        library.copy(bib, itype_code_num=item_type, item_property=(call_number,))
        expected.append((bib, *expected_routing))
    assert (
        sorted(
            collect_tuples(titles.department_routing(spark, library.write(tmp_path)))
        )
        == expected
    )


def test_diagnostics_filter_by_title_and_patron(spark, library, tmp_path):
    patron = library.patron()
    bib = library.title(1, 1)
    volume = library.volume(bib)
    library.holds(volume, patron_record_id=patron, delay_days=7)
    library.title(1, 0)
    source = library.write(tmp_path)

    reasons_df = diagnostics.missed_report_reasons(spark, source, bib_num=f"b{bib}a")
    assert dict(collect_tuples(reasons_df.select("record_id", "reason"))) == {
        bib: "within_limits",
        volume: "reported",
    }
    delays_df = diagnostics.hold_delay_status(spark, source, patron_id=patron)
    assert collect_tuples(delays_df.drop("id")) == [
        (patron, 7, datetime(2025, 2, 27), True)
    ]


def test_policy_file_overrides_only_specified_fields(tmp_path):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("""
        excluded_materials = ["s"]
        bib_ratio_limits = { g = 9, r = 9 }
        location_rules = [{ department = "art", prefixes = ["3a"] }]
        material_rules = [{ department = "kids", item_type = 2 }]
        """)
    policy = load_policy(str(policy_path))
    assert policy == replace(
        RUNNING_POLICY,
        excluded_materials=("s",),
        bib_ratio_limits={"g": 9, "r": 9},
        location_rules=(LocationRoutingRule("art", ["3a"]),),
        material_rules=(MaterialRoutingRule("kids", item_type=2),),
    )
    assert policy.departments == ("other", "kids", "art")
    assert load_policy("documented") is DOCUMENTED_POLICY


@pytest.mark.parametrize("limit", [0, 2.5])
def test_ratio_limit_must_be_positive_integer(limit):
    with pytest.raises(ValueError, match="ratio limits"):
        replace(RUNNING_POLICY, default_ratio_limit=limit)
