"""Tests for streaming jobs with out-of-order holds, multiple micro-batches and crash recovery."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from shelfwait import DOCUMENTED_POLICY
from shelfwait.jobs import JOBS
from shelfwait.streaming import activity, triage
from shelfwait.streaming.feed import FeedConfig
from shelfwait.streaming.state import STATE_STORE_SETTINGS
from tests.support.bulk import generate_catalog, generate_holds
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
)
from tests.support.files import unreadable
from tests.support.library import LibraryBuilder, write_rows


class FeedSimulator:
    """Simulate a file source in which each delivered file is a separate micro-batch."""

    def __init__(self, folder):
        self.folder = folder
        self.delivered = 0

    def deliver(self, holds, days_old=0):
        self.delivered += 1
        file = self.folder / "feed" / f"_{self.delivered}"
        write_rows(file, "holds", holds)
        os.utime(file, (time.time() + self.delivered - days_old * 86_400,) * 2)
        file.rename(file.with_name(f"{self.delivered}.parquet"))

    def run(self, job, spark, source, interval=None):
        feed = FeedConfig(
            str(self.folder / "feed"), bytes_per_batch=1, interval=interval
        )
        return job(spark, source, feed=feed, output_dir=str(self.folder / "out"))

    def lose_last_commit(self):
        """Delete each checkpoint's latest commit to simulate a crash just after writing output."""
        for commits_dir in self.folder.glob("out/*/*checkpoint/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


@pytest.fixture
def arrivals(tmp_path):
    return FeedSimulator(tmp_path)


@pytest.fixture
def after_a_rough_day(cluster, messy, arrivals):
    """Run a job over out-of-order holds in three batches, replaying the second after a crash."""

    def run_with_replay(job):
        holds = run_duckdb_query(messy, "FROM holds").to_pylist()
        arrivals.deliver(holds[0::3])
        arrivals.deliver(holds[1::3])
        arrivals.run(job, cluster, messy)
        arrivals.lose_last_commit()
        arrivals.deliver(holds[2::3])
        return arrivals.run(job, cluster, messy)

    return run_with_replay


@pytest.mark.parametrize(
    "name",
    [
        "stream_hold_triage",
        "stream_no_copy_routing",
        "stream_pickup_hourly",
        "stream_patron_sessions",
        "stream_demand_surges",
    ],
)
def test_final_state_matches_batch_result(messy, after_a_rough_day, name):
    assert_same_rows(after_a_rough_day(JOBS[name]), run_reference_query(messy, name))


def test_dedup_emits_one_input_hold_per_request(messy, after_a_rough_day):
    result_df = after_a_rough_day(activity.stream_request_dedup)
    emitted, holds = collect_tuples(result_df), collect_tuples(
        run_duckdb_query(messy, "FROM holds").select(result_df.columns)
    )
    request_keys = {hold[:2] for hold in holds if None not in hold[:2]}
    assert sorted(row[:2] for row in emitted) == sorted(request_keys)
    assert set(emitted) <= set(holds)


def test_each_system_wide_target_raises_one_alert(messy, after_a_rough_day):
    alerts = collect_by_key(after_a_rough_day(triage.stream_ratio_alerts), "record_id")
    targets = collect_by_key(run_reference_query(messy, "triaged_targets"), "record_id")
    assert set(alerts) == {
        record for record, t in targets.items() if t["report"] == "system_wide"
    }
    for record, alert in alerts.items():
        target = targets[record]
        assert alert["threshold_holds"] == target["ratio_limit"] * target["supply"] + 1
        assert (
            alert["threshold_holds"]
            <= alert["holds_at_alert"]
            <= target["count_active_holds"]
        )


@pytest.mark.parametrize(
    ("name", "stored", "touched"),
    [
        (
            "stream_hold_triage",
            1_000_000,
            "report = 'system_wide' AND count_active_holds = 4",
        ),
        ("stream_ratio_alerts", 100_000, "holds_at_alert = 4"),
        ("stream_request_dedup", 100_000, "id < 1000"),
        ("stream_patron_sessions", 100_000, "hold_count = 4"),
        ("stream_demand_surges", 100_000, "day_holds = 4"),
    ],
)
def test_incremental_batch_writes_only_its_keys_without_reading_tables(
    spark, tmp_path, name, stored, touched
):
    def run_job(catalog):
        feed = FeedConfig(str(tmp_path / "feed"))
        return JOBS[name](spark, catalog, feed=feed, output_dir=str(tmp_path / "out"))

    def get_bytes_written():
        files = [
            *tmp_path.glob("out/**/*.parquet"),
            *tmp_path.glob("out/**/*.changelog"),
        ]
        return sum(file.stat().st_size for file in files)

    generate_holds(spark, stored).write.parquet(str(tmp_path / "feed"))
    run_job(generate_catalog(spark, stored))
    initial_bytes = get_bytes_written()
    with unreadable(tmp_path):
        for _ in range(3):
            generate_holds(spark, 1_000).write.mode("append").parquet(
                str(tmp_path / "feed")
            )
        result_df = run_job(generate_catalog(spark, 0))

    assert result_df.filter(touched).count() == 1_000
    assert get_bytes_written() - initial_bytes < 5 * 1_000 * initial_bytes / stored
    assert any(tmp_path.glob("out/**/2.changelog")) != (
        name == "stream_patron_sessions"
    )
    assert not any(spark.conf.get(setting, None) for setting in STATE_STORE_SETTINGS)


def test_incremental_batch_is_routed_without_reading_routes_table(spark, tmp_path):
    def run_job(num_titles):
        catalog = generate_catalog(spark, num_titles)
        no_copy_catalog = catalog.replace(item_record=catalog["item_record"].limit(0))
        feed = FeedConfig(str(tmp_path / "feed"))
        output = str(tmp_path / "out")
        return triage.stream_no_copy_routing(
            spark, no_copy_catalog, feed=feed, output_dir=output
        )

    generate_holds(spark, 10).write.parquet(str(tmp_path / "feed"))
    assert run_job(100_000).count() == 10
    with unreadable(tmp_path):
        generate_holds(spark, 1_000).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        routed_df = run_job(0)
    assert routed_df.count() == 1_010


def test_restart_with_different_settings_raises(spark, empty, arrivals):
    arrivals.deliver([{"id": 1}])
    arrivals.run(activity.stream_demand_surges, spark, empty)
    with pytest.raises(ValueError, match="begun with other settings"):
        arrivals.run(partial(activity.stream_demand_surges, min_holds=2), spark, empty)


def test_trigger_interval_runs_both_triage_queries_until_one_stops(
    spark, arrivals, tmp_path
):
    library = LibraryBuilder()
    bib = library.title(4, 1)
    source = library.write(tmp_path / "in")
    holds = library.tables["holds"]
    arrivals.deliver(holds[:2])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            arrivals.run, triage.stream_hold_triage, spark, source, "0 seconds"
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        arrivals.deliver(holds[2:])
        for query in 3 * spark.streams.active:
            query.processAllAvailable()
        spark.streams.active[0].stop()
    assert collect_tuples(future.result()) == [(bib, 4, 0, "system_wide")]
    assert not spark.streams.active


def test_alert_is_emitted_in_batch_that_crosses_threshold(spark, arrivals, tmp_path):
    library = LibraryBuilder()
    bib = library.title(9, 1)
    holds = library.tables["holds"]
    for batch in (holds[:3], holds[3:5], holds[5:]):
        arrivals.deliver(batch)
    alerts_df = arrivals.run(
        triage.stream_ratio_alerts, spark, library.write(tmp_path / "in")
    )
    assert collect_tuples(alerts_df) == [(bib, bib, 4, 5)]


def test_eligible_frozen_holds_create_no_target_until_unfrozen_hold_arrives(
    spark, arrivals, tmp_path
):
    library = LibraryBuilder()
    mixed_bib = library.title(0, 1)
    frozen_only_bib = library.title(0, 1)
    for bib in (mixed_bib, frozen_only_bib):
        library.holds(bib, 4, patron_type=196, is_frozen=True)
    library.holds(mixed_bib)
    arrivals.deliver(library.tables["holds"][:-1])
    arrivals.deliver(library.tables["holds"][-1:])
    job = partial(triage.stream_hold_triage, policy=DOCUMENTED_POLICY)
    targets_df = arrivals.run(job, spark, library.write(tmp_path / "in"))
    assert collect_tuples(targets_df) == [(mixed_bib, 5, 0, "system_wide")]


def test_late_hold_merges_two_sessions(spark, empty, arrivals):
    def build_holds(*minutes):
        timestamps = (datetime(2025, 1, 1, *divmod(minute, 60)) for minute in minutes)
        return [{"id": 1, "patron_record_id": 7, "placed_gmt": ts} for ts in timestamps]

    def get_session_sizes():
        sessions_df = arrivals.run(activity.stream_patron_sessions, spark, empty)
        return [row[-1] for row in sorted(collect_tuples(sessions_df))]

    arrivals.deliver(build_holds(0, 0, 60, 91))
    assert get_session_sizes() == [2, 1, 1]
    arrivals.deliver(build_holds(30), days_old=30)
    assert get_session_sizes() == [4, 1]


def test_late_holds_retract_one_surge_and_create_another(spark, empty, arrivals):
    def deliver_and_get_surges(day):
        arrivals.deliver(
            [{"id": 1, "record_id": 5, "placed_gmt": datetime(2025, 1, day)}] * 3
        )
        return collect_tuples(arrivals.run(activity.stream_demand_surges, spark, empty))

    assert deliver_and_get_surges(10) == [(5, date(2025, 1, 10), 3, 0)]
    assert deliver_and_get_surges(3) == [(5, date(2025, 1, 3), 3, 0)]


def test_routing_splits_feed_only_hot_key_across_tasks(spark, arrivals, tmp_path):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    library = LibraryBuilder()
    library.title(1, 0)
    (hold,) = library.tables["holds"]
    for file_index in range(4):
        arrivals.deliver([hold | {"id": 5_000 * file_index + n} for n in range(5_000)])

    feed = FeedConfig(str(tmp_path / "feed"))
    routed_df = triage.stream_no_copy_routing(
        session, library.write(tmp_path / "in"), feed=feed
    )
    assert [
        size
        for _, size in collect_tuples(routed_df.groupBy(F.input_file_name()).count())
    ] == [5_000] * 4


def test_trigger_interval_runs_routing_until_stopped(spark, arrivals, tmp_path):
    library = LibraryBuilder()
    library.title(1, 0, locations=("1paf",))
    library.title(1, 0, locations=("2maf",))
    source, (first_hold, second_hold) = (
        library.write(tmp_path / "in"),
        library.tables["holds"],
    )
    arrivals.deliver([first_hold])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            arrivals.run, triage.stream_no_copy_routing, spark, source, "1 second"
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        for query in 2 * spark.streams.active:
            query.processAllAvailable()
        arrivals.deliver([second_hold])
        for query in 3 * spark.streams.active:
            query.processAllAvailable()
        spark.streams.active[0].stop()
    assert future.result().count() == 2
    partition_dirs = (tmp_path / "out" / "no_copy_routing" / "routed_holds").glob(
        "sort_to_sheet=*"
    )
    assert {path.name for path in partition_dirs} == {
        "sort_to_sheet=pop",
        "sort_to_sheet=mag",
    }
