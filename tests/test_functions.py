"""Tests for column expressions against worked examples and independent implementations."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwait import RUNNING_POLICY
from shelfwait.functions import isbn, numbers, text, times
from shelfwait.functions.routing import route_by_location
from shelfwait.functions.sorting import first_by, nulls_last
from shelfwait.session import create_literal_df
from tests.support.compare import collect_tuples


def evaluate_expression(spark, expression, values):
    """Apply the single-column ``expression`` to ``values`` and return an input-to-result dict."""
    df = create_literal_df(spark, value=list(values))
    return dict(collect_tuples(df.select("value", expression(F.col("value")))))


def test_calendar_age_matches_known_values(cluster):
    expected = {
        datetime(2025, 3, 10): (0, -9),
        datetime(2025, 4, 1, 12): (-1, -31),
        datetime(2025, 3, 1): (0, 0),
        datetime(2025, 2, 1, 0, 0, 0, 1): (0, 28),
        datetime(2025, 2, 1): (1, 30),
        datetime(2025, 1, 2): (1, 60),
        datetime(2024, 12, 2, 12, 0, 0, 1): (2, 89),
        datetime(2024, 12, 2, 12): (2, 90),
        datetime(2024, 12, 1, 12): (2, 91),
        datetime(2024, 12, 1): (3, 90),
        datetime(2024, 3, 1): (12, 365),
        datetime(2023, 3, 1): (24, 731),
        None: (None, None),
    }
    actual = evaluate_expression(
        cluster, lambda t: F.array(*times.calendar_age(t, date(2025, 3, 1))), expected
    )
    assert {timestamp: tuple(age) for timestamp, age in actual.items()} == expected


@pytest.mark.parametrize(
    "day", [date(2024, 2, 29), date(2025, 1, 31), date(2025, 5, 15)]
)
def test_calendar_age_matches_duckdb_on_other_dates(cluster, day):
    expected = dict(
        duckdb.sql(
            f"""SELECT t, floor(epoch(age(TIMESTAMP '{day}', t)) / 86400 + 0.5)
            FROM range(DATE '{day}' - 800, DATE '{day}', INTERVAL 6 HOUR) moments(t)"""
        ).fetchall()
    )
    assert (
        evaluate_expression(
            cluster, lambda t: times.calendar_age(t, day).days, expected
        )
        == expected
    )


@pytest.mark.parametrize("limit", [60, 89.5])
def test_age_cutoff_matches_age_threshold_for_every_report_date(limit):
    days = [datetime(2023, 1, 1) + timedelta(days=n) for n in range(4 * 365 + 1)]
    cutoffs = pa.table(
        {"day": days, "cutoff": [times.age_cutoff(day, limit) for day in days]}
    )
    mismatches = duckdb.from_arrow(cutoffs).query(
        "cutoffs",
        f"""SELECT day, day - to_hours(back) + to_microseconds(nudge) AS moment
        FROM cutoffs, range(3, 24 * 120, 3) hours(back), range(-1, 2) micros(nudge)
        WHERE (epoch(age(day, moment)) >= {limit} * 86400) <> (moment <= cutoff)""",
    )
    assert mismatches.fetchall() == []


def test_effective_time_returns_null_for_out_of_range_delay(spark):
    placed_at = times.timestamp_ntz_literal(date(2025, 1, 1))
    expected = {None: datetime(2025, 1, 1), -1: datetime(2024, 12, 31), 2**31 - 1: None}
    assert (
        evaluate_expression(
            spark, lambda delay: times.effective_time(placed_at, delay), expected
        )
        == expected
    )


def test_hour_start_ignores_session_timezone_dst_transitions(cluster):
    expected = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(2024, 11, 3, 1, 59, 59, 999_999): datetime(2024, 11, 3, 1),
    }
    assert evaluate_expression(cluster, times.hour_start, expected) == expected


def test_seconds_between_floors_positive_and_negative_durations(cluster):
    midnight = times.timestamp_ntz_literal(date(2025, 3, 1))
    expected = {
        datetime(2025, 2, 28, 23, 59, 58, 1): 1,
        datetime(2025, 3, 1, 0, 0, 0, 1): -1,
    }
    assert (
        evaluate_expression(
            cluster, lambda t: times.seconds_between(t, midnight), expected
        )
        == expected
    )


def test_display_ratio_matches_python_float_formatting(spark):
    ratios = {holds / copies for holds in range(1, 600) for copies in range(1, 60)} | {
        123_456.125
    }
    expected = {ratio: float(f"{ratio:.2f}") for ratio in ratios}
    assert (expected[25 / 8], expected[127 / 40], expected[129 / 40]) == (
        3.12,
        3.17,
        3.23,
    )
    assert evaluate_expression(spark, numbers.display_ratio, ratios) == expected


def test_products_of_large_counts_stay_exact(spark):
    def square_and_divide(count):
        return numbers.floor_div(numbers.multiply_exact(count, count), count + 1)

    assert evaluate_expression(spark, square_and_divide, [10**12]) == {
        10**12: 10**12 - 1
    }


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            text.strip_subfields,
            {
                "|a 641.5|bC77": " 641.5C77",
                " |aEasy|BJones ": "EasyJones",
                "x|2y|é": "x|2y|é",
                "||ab": "|b",
                "\tx ": "\tx ",
                None: None,
            },
        ),
        (
            text.first_digit_run,
            {"080442957x": "080442957", "v 978-0": "978", "pbk ٣": None},
        ),
        (text.location_prefix, {"1paf": "1p", "1": "1", "": ""}),
        (text.word_set, {" b a  b\tc a": ["a", "b", "b\tc"], "": [], None: []}),
        (
            lambda number: text.record_key(F.lit("b"), number),
            {1234567: "b1234567a", None: None},
        ),
        (
            lambda call_number: text.call_number_contains(call_number, "easy"),
            {"x\nEASY y": True, "eaſy": False, "": False, None: None},
        ),
        (
            lambda prefixes: route_by_location(F.split(prefixes, ","), RUNNING_POLICY),
            {"an,2m,1f": "pop", "1P,1pa": None, None: None},
        ),
    ],
)
def test_text_functions(spark, function, examples):
    assert evaluate_expression(spark, function, examples) == examples


def test_isbn_classification(spark):
    expected = {
        "isbn 0-8044-2957-x (pbk)": "valid",
        "9791090636071": "valid",
        "0804429571": "bad_check",
        "9780804429574": "bad_check",
        "9770804429574": "malformed",
        "9780804429573x": "malformed",
        "2 9780804429573": "malformed",
        "pbk": "malformed",
    }
    actual = evaluate_expression(
        spark, lambda entry: isbn.classify_isbn(isbn.extract_isbn(entry)), expected
    )
    assert actual == expected


def test_isbns_are_normalised_to_isbn13(spark):
    expected = {
        "080442957X": "9780804429573",
        "0000000000": isbn.PLACEHOLDER_ISBN,
        "9791090636071": "9791090636071",
    }
    assert evaluate_expression(spark, isbn.to_isbn13, expected) == expected


def test_first_by_handles_null_values_and_null_sort_keys(spark):
    df = create_literal_df(
        spark,
        key=[1, 1, 2, 2, 3],
        order=[0, 1, None, 5, None],
        value=[None, "b", "c", "d", "e"],
    )
    result_df = df.groupBy("key").agg(first_by("value", *nulls_last("order")))
    assert dict(collect_tuples(result_df)) == {1: None, 2: "d", 3: "e"}
