"""Tests for the ML jobs: held-out accuracy against baselines, data leakage and edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, islice
from math import log2
from random import Random

import numpy as np
import pytest

from shelfwait.models.departments import department_suggestions
from shelfwait.models.fill_times import hold_fill_time_model
from shelfwait.models.forecast import target_demand_forecast
from shelfwait.models.patrons import patron_segments, unusual_request_patterns
from shelfwait.models.recommendations import title_recommendations
from shelfwait.models.waits import long_wait_risk
from shelfwait.models.works import catalog_work_matching
from shelfwait.sources.catalog import open_catalog
from shelfwait.storage import scratch
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
)
from tests.support.library import OLD_TIMESTAMP, LibraryBuilder
from tests.support.plans import shuffles


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_mse(predicted, actual):
    return float(np.mean((predicted - actual) ** 2))


def test_long_wait_risk_beats_base_rate_baseline(spark, sample):
    risks = to_pandas(long_wait_risk(spark, sample))
    train = risks[~risks.held_out]
    test = risks[risks.held_out]
    baseline = compute_mse(train.is_aged.mean(), test.is_aged)
    assert compute_mse(test.risk, test.is_aged) <= 0.95 * baseline


def test_every_target_gets_a_probability(cluster, messy):
    risks = collect_tuples(long_wait_risk(cluster, messy))
    targets = collect_tuples(
        run_reference_query(messy, "hold_triage").select(["record_id", "aged_holds"])
    )
    assert sorted(row[:3] for row in risks) == sorted(
        (r, r % 5 == 0, n > 0) for r, n in targets
    )
    assert all(0 <= row[3] <= 1 for row in risks)


def test_models_handle_single_class_training_data(spark, tmp_path):
    library = LibraryBuilder()
    patron = library.patron()
    for _ in range(3):
        library.holds(
            library.bib(locations=("1paf",)), 1, OLD_TIMESTAMP, patron_record_id=patron
        )
    library.bib(None, bib_property=None)
    source = library.write(tmp_path)

    assert to_pandas(long_wait_risk(spark, source)).risk.between(0.9, 1).all()
    assert to_pandas(hold_fill_time_model(spark, source)).outlook.eq("unfillable").all()
    assert to_pandas(target_demand_forecast(spark, source)).forecast.tolist() == [
        0,
        0,
        0,
    ]
    assert (
        to_pandas(department_suggestions(spark, source)).suggested_department.tolist()
        == ["pop"] * 4
    )
    assert collect_tuples(patron_segments(spark, source)) == [
        (patron, 1, 0, 0, 0, 0, 0)
    ]
    assert collect_tuples(title_recommendations(spark, source)) == []


def add_circulating_title(library, holds, copies, turnover_days, **title_options):
    """Add a title with due dates spread evenly over ``turnover_days``; return its ID and expected wait."""
    bib = library.title(holds, 0, **title_options)
    due_offsets = [(copy + 0.5) * turnover_days / copies for copy in range(copies)]
    for days in due_offsets:
        library.copy(bib, due=[datetime(2025, 3, 1) + timedelta(days=days)])
    return bib, due_offsets[holds % copies] + holds // copies * turnover_days


def test_fill_times_match_queues_with_known_turnover(spark, tmp_path):
    library = LibraryBuilder()
    expected_waits = dict(
        add_circulating_title(library, holds, copies, turnover_days, material=material)
        for material, turnover_days in (("a", 28), ("g", 14))
        for holds, copies in ((30, 1), (30, 3), (30, 10), (5, 1_000))
    )
    results = collect_by_key(
        hold_fill_time_model(spark, library.write(tmp_path)), "record_id"
    )
    predicted = {bib: results[bib]["predicted_days"] for bib in expected_waits}
    assert predicted == pytest.approx(expected_waits, rel=0.02, abs=0.1)
    assert list(predicted.values())[:3] == sorted(
        list(predicted.values())[:3], reverse=True
    )


def test_overdue_copies_increase_turnover_days_and_outlook_reflects_supply(
    spark, tmp_path
):
    library = LibraryBuilder()
    overdue_bib, _ = add_circulating_title(library, 1, 30, 20)
    for _ in range(15):
        library.copy(overdue_bib, due=[datetime(2025, 2, 25)])
    on_shelf_bib = library.title(1, 2)
    on_order_bib = library.title(1, 0)
    unfillable_bib = library.title(1, 0)
    library.order(on_order_bib, an=1)
    results = collect_by_key(
        hold_fill_time_model(spark, library.write(tmp_path)), "record_id"
    )
    assert results.pop(overdue_bib)["turnover_days"] == pytest.approx(30)
    assert {
        bib: (row["outlook"], row["queue_days"]) for bib, row in results.items()
    } == {
        on_shelf_bib: ("on_shelf", 0),
        on_order_bib: ("awaiting_order", pytest.approx(45 + 30)),
        unfillable_bib: ("unfillable", None),
    }


def test_fillable_queues_get_finite_fill_times_on_messy_data(cluster, messy):
    fill_times = to_pandas(hold_fill_time_model(cluster, messy))
    assert set(fill_times.record_id) == set(
        run_reference_query(messy, "hold_triage")["record_id"].to_pylist()
    )
    assert not fill_times.duplicated(["record_id", "pickup_location_code"]).any()
    is_finite = fill_times.predicted_days.between(0, np.inf, inclusive="left")
    assert (is_finite == (fill_times.outlook != "unfillable")).all()


def test_fill_time_model_learns_pickup_location_delay(spark, tmp_path):
    library = LibraryBuilder()
    for pickup, days in [("an", 10), (None, 100)] * 600:
        placed_at = datetime(2025, 3, 1) - timedelta(days=days)
        library.holds(library.title(0, 2), 1, placed_at, pickup_location_code=pickup)
    fill_times_df = hold_fill_time_model(spark, library.write(tmp_path))
    predicted = dict(
        collect_tuples(fill_times_df.select("pickup_location_code", "predicted_days"))
    )
    assert predicted == pytest.approx({"an": 10, None: 100}, rel=0.2)


def test_forecast_beats_last_week_baseline(spark, sample):
    log_counts = np.log1p(to_pandas(target_demand_forecast(spark, sample)))
    baseline = compute_mse(log_counts.last_week, log_counts.actual)
    assert compute_mse(log_counts.forecast, log_counts.actual) <= 0.9 * baseline


def test_forecast_has_exact_counts_and_no_data_leakage(cluster, messy):
    forecast_df = target_demand_forecast(cluster, messy)
    expected_counts = run_duckdb_query(
        messy,
        """SELECT record_id,
            count(*) FILTER (placed_gmt::DATE BETWEEN '2025-02-15' AND '2025-02-21') AS last_week,
            count(*) FILTER (placed_gmt::DATE BETWEEN '2025-02-22' AND '2025-02-28') AS actual
        FROM holds WHERE record_id IS NOT NULL
        GROUP BY ALL HAVING min(placed_gmt) < '2025-02-22'""",
    )
    assert_same_rows(forecast_df.drop("forecast"), expected_counts)

    catalog = open_catalog(cluster, messy)
    train_catalog = catalog.replace(
        holds=catalog["holds"].where("placed_gmt < TIMESTAMP_NTZ '2025-02-22'")
    )
    train_only_forecasts = dict(
        collect_tuples(
            target_demand_forecast(cluster, train_catalog).select(
                "record_id", "forecast"
            )
        )
    )
    assert dict(
        collect_tuples(forecast_df.select("record_id", "forecast"))
    ) == pytest.approx(train_only_forecasts)


def test_department_suggestions_beat_majority_class_baseline(spark, sample):
    titles = to_pandas(department_suggestions(spark, sample))
    train, test = (titles[titles.data_split == split] for split in ("train", "test"))
    baseline = (test.known_department == train.known_department.mode()[0]).mean()
    assert (
        test.known_department == test.suggested_department
    ).mean() >= baseline + 0.15


def test_every_unrouted_title_gets_a_department_seen_in_training(cluster, messy):
    titles = to_pandas(department_suggestions(cluster, messy))
    routed = run_reference_query(messy, "department_routing").to_pandas()
    expected = routed[routed.routed_by != "material"]
    train = titles[titles.data_split == "train"]
    assert sorted(titles.bib_record_id) == sorted(expected.bib_record_id)
    assert (titles.known_department.isna() == (titles.data_split == "unrouted")).all()
    assert set(titles.suggested_department) <= set(train.known_department)
    assert titles.confidence.between(0, 1).all()


def split_leave_last_out(source):
    """Return training titles per patron, and the held-out latest title for those with three or more."""
    patron_titles = run_duckdb_query(
        source,
        """SELECT patron_record_id, list(record_id ORDER BY latest) FROM (
            SELECT patron_record_id, record_id, max(id) AS latest
            FROM holds SEMI JOIN bib_record USING (record_id)
            WHERE patron_record_id IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL""",
    )
    train = dict(collect_tuples(patron_titles))
    return train, {
        patron: bibs.pop() for patron, bibs in train.items() if len(bibs) >= 3
    }


def collect_recommendations(spark, source):
    recommendations = defaultdict(list)
    for patron, rank, bib in sorted(
        collect_tuples(title_recommendations(spark, source))
    ):
        recommendations[patron].append(bib)
        assert rank == len(recommendations[patron])
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, sample):
    (train, held_out), recommendations = split_leave_last_out(
        sample
    ), collect_recommendations(spark, sample)
    patron_counts = Counter(bib for bibs in train.values() for bib in bibs)
    popular = sorted(patron_counts, key=lambda bib: (-patron_counts[bib], bib))
    baseline = sum(
        bib
        in islice(
            (candidate for candidate in popular if candidate not in train[patron]), 10
        )
        for patron, bib in held_out.items()
    )
    assert (
        sum(bib in recommendations[patron] for patron, bib in held_out.items())
        >= 1.1 * baseline
    )


def test_recommendations_are_complete_when_patron_holds_most_titles(cluster, messy):
    (train, _), recommendations = split_leave_last_out(messy), collect_recommendations(
        cluster, messy
    )
    all_titles = {bib for bibs in train.values() for bib in bibs}
    assert max(map(len, train.values())) > 0.9 * len(all_titles)
    for patron, seen_titles in train.items():
        unseen_titles = all_titles.difference(seen_titles)
        assert (
            len(recommendations[patron])
            == len(unseen_titles.intersection(recommendations[patron]))
            == min(10, len(unseen_titles))
        )


def test_recommendations_avoid_per_candidate_shuffle_without_skew(spark, empty):
    holds_df = spark.range(90).selectExpr(
        "id", "id % 20 AS record_id", "id div 3 AS patron_record_id"
    )
    catalog = open_catalog(spark, empty).replace(
        holds=holds_df, bib_record=spark.range(20).toDF("record_id")
    )
    recommendations_df = title_recommendations(spark, catalog, hold_out_latest=False)
    patron_shuffle_keys = [
        key for key, _ in shuffles(recommendations_df) if "patron_record_id" in key
    ]
    assert patron_shuffle_keys == [{"patron_record_id"}]
    recommended_pairs = {
        (bib, patron) for patron, _, bib in collect_tuples(recommendations_df)
    }
    assert len(recommended_pairs) == 30 * 10
    assert recommended_pairs.isdisjoint(collect_tuples(holds_df.drop("id")))


def test_skew_handling_does_not_change_recommendations(spark, cluster, empty):
    def build_recommendations(session):
        holds_df = session.range(8_000).selectExpr(
            "id",
            "pmod(xxhash64(id), 3000) AS record_id",
            "if(id % 2 = 0, -1, id div 10) AS patron_record_id",
        )
        catalog = open_catalog(session, empty).replace(
            holds=holds_df, bib_record=session.range(3_000).toDF("record_id")
        )
        return title_recommendations(session, catalog)

    cluster_df = build_recommendations(cluster)
    assert {"patron_record_id", "bib_record_id"} in [
        key for key, _ in shuffles(cluster_df)
    ]
    assert_same_rows(cluster_df, build_recommendations(spark))


def test_materialized_rows_scale_linearly_when_patrons_share_many_titles(
    spark, empty, monkeypatch
):
    stored_dfs, original_store = [], scratch._store

    def spy_store(df, path):
        stored_dfs.append(original_store(df, path))
        return stored_dfs[-1]

    monkeypatch.setattr(scratch, "_store", spy_store)
    holds_df = spark.range(60_001).selectExpr(
        "id", "id % 20000 AS record_id", "id div 20000 AS patron_record_id"
    )
    catalog = open_catalog(spark, empty).replace(
        holds=holds_df, bib_record=spark.range(20_000).toDF("record_id")
    )
    recommendations = collect_tuples(
        title_recommendations(spark, catalog, hold_out_latest=False)
    )
    assert sorted(recommendations) == [(3, rank, rank) for rank in range(1, 11)]
    assert sum(df.count() for df in stored_dfs) <= 3 * 60_001


def test_segments_have_lower_sse_than_dominant_format_baseline(spark, sample):
    patrons = to_pandas(patron_segments(spark, sample))
    shares = patrons.filter(like="_share")

    def compute_within_cluster_sse(labels):
        return ((shares - shares.groupby(labels).transform("mean")) ** 2).sum().sum()

    assert set(patrons.segment) <= set(range(8))
    assert patrons.groupby(list(shares)).segment.nunique().max() == 1
    assert compute_within_cluster_sse(
        patrons.segment
    ) <= 0.7 * compute_within_cluster_sse(shares.idxmax(axis="columns"))


def test_format_shares_are_exact(cluster, messy):
    expected = run_duckdb_query(
        messy,
        """SELECT patron_record_id,
            count(*) FILTER (bcode2 IN ('a', 'l')) / count(*) AS print_share,
            count(*) FILTER (bcode2 IN ('g', 'r', 'h')) / count(*) AS film_share,
            count(*) FILTER (bcode2 IN ('i', 'q', '5')) / count(*) AS spoken_share,
            count(*) FILTER (bcode2 IN ('j', '7', 'c')) / count(*) AS music_share,
            count(*) FILTER (NOT contains('algrhiq5j7c', coalesce(bcode2, '?'))) / count(*)
                AS other_share
        FROM holds JOIN bib_record USING (record_id)
        WHERE patron_record_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3""",
    )
    assert_same_rows(patron_segments(cluster, messy).drop("segment"), expected)


def test_injected_bot_scores_highest_and_few_patrons_are_flagged(spark, sample):
    # Inject synthetic requests from a bot that places holds at every hour of the day.
    catalog = open_catalog(spark, sample)
    bot_holds_df = spark.range(300).selectExpr(
        "-id - 1 AS id",
        "id % 40 AS record_id",
        "-1L AS patron_record_id",
        "TIMESTAMP_NTZ '2025-02-01' + make_dt_interval(0, id % 24) AS placed_gmt",
        "string(id % 30) AS pickup_location_code",
    )
    holds_df = catalog["holds"].unionByName(bot_holds_df, allowMissingColumns=True)
    scores = to_pandas(unusual_request_patterns(spark, catalog.replace(holds=holds_df)))

    top = scores.loc[scores.score.idxmax()]
    assert (top.patron_record_id, top.flagged, top.active_holds) == (-1, True, 0)
    assert scores.flagged.mean() < 0.005


def test_request_features_and_anomaly_scores_match_reference(cluster, messy):
    result_df = unusual_request_patterns(cluster, messy)
    expected_features = run_duckdb_query(
        messy,
        """SELECT patron_record_id, count(*) AS hold_count,
            count(record_id) - count(DISTINCT record_id) AS repeated_holds,
            max(in_hour) AS peak_hour_holds,
            count(DISTINCT pickup_location_code) AS pickup_locations,
            count(DISTINCT hour(placed_gmt))::INTEGER AS hours_of_day
        FROM (
            SELECT *, count(placed_gmt) OVER (
                PARTITION BY patron_record_id, date_trunc('hour', placed_gmt)
            ) AS in_hour FROM holds
        ) WHERE patron_record_id IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        result_df.select(expected_features.column_names), expected_features
    )

    tail_counts = (
        expected_features.to_pandas()
        .set_index("patron_record_id")
        .rank(ascending=False, method="max")
    )
    expected = np.log10(len(tail_counts) / tail_counts).mean(axis="columns").to_dict()
    scores = dict(collect_tuples(result_df.select("patron_record_id", "score")))
    assert scores == pytest.approx(expected, abs=1e-6)


ISBNS = ["9780804429573", "9780306406157", "9791090636071", "9780198526636"]


def add_edition(library, title, author, call_number=None, isbns=()):
    bib = library.bib(title=title, author=author)
    library.add("varfield", bib, "c", 0, call_number)
    for isbn in (*isbns, "0000000000"):
        library.add("phrase_entry", bib, "i", 0, isbn)
    return bib


def test_work_matching_groups_editions_without_false_matches(spark, tmp_path):
    herbert = "herbert frank 1920 1986"
    rome = "history of the decline and fall of a roman empire"
    works = [
        [
            ("Dune", herbert, "HER", ISBNS[:1]),
            ("Dune", herbert),
            ("Dune", None, None, ISBNS[:1]),
        ],
        [("Dune Messiah", herbert, "HER")],
        [("", herbert)],
        [("", herbert)],
        [("Home", "morrison toni", "FICTION")],
        [("Home", "robinson marilynne", "FICTION")],
        [("Home", None, "FICTION")],
        [("Poems", None, "FICTION")],
        [("Poems", None, "FICTION")],
        [("Tales", "poe", "FICTION")],
        [("Tales", None, "FICTION")],
        [
            ("Lights", "pullman", None, ISBNS[1:2]),
            ("Compass", "pullman", None, ISBNS[1:2]),
        ],
        *(
            [(part, "tolkien", None, ISBNS[2:3])]
            for part in ("Fellowship", "Towers", "Return")
        ),
        *([("Emma", author, None, ISBNS[3:])] for author in ("austen", "smith", None)),
        [(f"{rome} 1", "gibbon"), (f"{rome} 1 abridged", "gibbon")],
        [(f"{rome} 2", "gibbon")],
    ]
    library = LibraryBuilder()
    expected = [[add_edition(library, *edition) for edition in work] for work in works]
    result_df = catalog_work_matching(spark, library.write(tmp_path)).select(
        "bib_record_id", "work_id"
    )
    assert dict(collect_tuples(result_df)) == {
        bib: work[0] for work in expected for bib in work
    }


def test_work_matching_agrees_with_brute_force_pairwise_comparison(cluster, tmp_path):
    rng = Random(9)
    library = LibraryBuilder()
    editions = {}
    title_words = "one two three four five six seven eight nine".split()
    for _ in range(160):
        long_title = " ".join(rng.sample(title_words, rng.choice([7, 8])))
        title = rng.choice(
            [f"t{rng.randrange(12)}", f"t{rng.randrange(12)}", long_title]
        )
        author = f"a{rng.randrange(12)}"
        call_number = rng.randrange(70)
        isbns = rng.sample(ISBNS, rng.choice([0] * 15 + [1, 2]))
        raw_call_number = rng.choice([f"|aC {call_number}", f"c|b{call_number}"])
        editions[add_edition(library, title, author, raw_call_number, isbns)] = (
            title,
            author,
            call_number,
            set(isbns),
        )

    def compute_weight(base_weight, titles):
        return base_weight / log2(max(2, len(set(titles))))

    work_by_bib = {bib: {bib} for bib in editions}
    for (a, x), (b, y) in combinations(editions.items(), 2):
        isbn_scores = [
            compute_weight(6, (z[0] for z in editions.values() if isbn in z[3]))
            for isbn in x[3] & y[3]
        ]
        call_number_score = compute_weight(
            2, (z[0] for z in editions.values() if z[2] == x[2])
        ) * (x[2] == y[2])
        left_tokens = set(x[0].split())
        right_tokens = set(y[0].split())
        titles_similar = 5 * len(left_tokens & right_tokens) >= 4 * len(
            left_tokens | right_tokens
        )
        if x[1] == y[1] and (
            titles_similar or 3 + call_number_score + max(isbn_scores, default=0) >= 7
        ):
            merged = work_by_bib[a] | work_by_bib[b]
            work_by_bib.update(dict.fromkeys(merged, merged))

    works_df = catalog_work_matching(cluster, library.write(tmp_path))
    expected = [(bib, min(work), len(work)) for bib, work in work_by_bib.items()]
    assert 20 < len({work_id for _, work_id, _ in expected}) < 140
    assert (
        sorted(
            collect_tuples(works_df.select("bib_record_id", "work_id", "work_titles"))
        )
        == expected
    )


def test_work_aggregates_holds_and_copies_across_editions(spark, tmp_path):
    library = LibraryBuilder()
    first = library.title(2, 1)
    second = library.title(1, 0)
    other = library.title(1, 0, title="x")
    library.holds(library.volume(second), 3)
    library.add("record_link", first, library.copy(second), "bib_item")

    works_df = catalog_work_matching(spark, library.write(tmp_path)).drop("best_title")
    assert sorted(collect_tuples(works_df)) == [
        (first, 2, first, 2, 6, 2, 3.0),
        (second, 4, first, 2, 6, 2, 3.0),
        (other, 1, other, 1, 1, 0, None),
    ]
