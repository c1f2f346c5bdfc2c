"""Tests that the approximate jobs stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from shelfwait.plans import estimates
from shelfwait.storage.publication import Publication
from tests.support.compare import run_duckdb_query, collect_tuples
from tests.support.library import LibraryBuilder


@pytest.fixture(params=["sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_patrons_from_stored_sketches(cluster, source, tmp_path):
    exact = run_duckdb_query(
        source,
        """SELECT pickup_location_code, month_start, count(*), count(DISTINCT patron_record_id)
        FROM (SELECT *, date_trunc('month', placed_gmt)::DATE AS month_start FROM holds)
        WHERE COLUMNS('patron_record_id|pickup_location_code|placed_gmt') IS NOT NULL
        GROUP BY CUBE (pickup_location_code, month_start)""",
    )
    expected = {row[:3]: row[3] for row in collect_tuples(exact)}
    estimates_df = estimates.approx_distinct_patrons(
        cluster, source, output_dir=str(tmp_path)
    )
    sketches_df = cluster.read.parquet(
        Publication(cluster, str(tmp_path)).path_of("patron_sketches")
    )

    for result_df in (estimates_df, estimates.combine_patron_sketches(sketches_df)):
        actual = {row[:3]: row[3] for row in collect_tuples(result_df)}
        assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_wait_quantiles_are_observed_values_within_rank_tolerance(cluster, source):
    exact = run_duckdb_query(
        source,
        """SELECT pickup_location_code, list(wait ORDER BY wait)
        FROM (SELECT *, floor(epoch(TIMESTAMP '2025-03-01' - placed_gmt)) AS wait FROM holds)
        WHERE wait IS NOT NULL AND NOT is_ir AND NOT is_ill AND NOT is_frozen GROUP BY ALL""",
    )
    waits = dict(collect_tuples(exact))
    actual = collect_tuples(estimates.approx_wait_quantiles(cluster, source))

    assert {row[:2] for row in actual} == {
        (code, pct) for code in waits for pct in (50, 90, 99)
    }
    for code, percentile, count, wait in actual:
        min_rank = bisect_left(waits[code], wait) + 1
        max_rank = bisect_right(waits[code], wait)
        tolerance = 0.002 * count + 1
        assert count == len(waits[code])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_longest_queues_when_cardinality_exceeds_sketch_capacity(
    cluster, tmp_path
):
    queue_sizes = {record_id: 1 + 6_000 // record_id for record_id in range(1, 60_000)}
    library = LibraryBuilder()
    for position in range(6_001):
        for record_id in range(1, 6_000 // position + 1) if position else queue_sizes:
            library.add("holds", len(library.tables["holds"]), record_id)
    library.add("holds", -1, None)
    total = sum(queue_sizes.values())

    actual = collect_tuples(
        estimates.approx_longest_queues(cluster, library.write(tmp_path))
    )
    assert {
        record_id for record_id, size in queue_sizes.items() if size >= total / 1_000
    } <= dict(row[:2] for row in actual).keys()
    for record_id, estimate, reported_total in actual:
        assert reported_total == total
        assert queue_sizes[record_id] >= total / 2_000
        assert abs(estimate - queue_sizes[record_id]) <= total / 2_000
