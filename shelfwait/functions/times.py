"""Wall-clock timestamps and calendar ages.

The reports measure waits as calendar ages: whole months back from midnight of the report date plus
the remaining days, counting a month as 30 days and a year as 365.25. This differs from elapsed time
by up to two days, depending on the months in between.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time, timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365.25


class CalendarAge(NamedTuple):
    """An age in whole months and in total rounded days. Both are negative for a future timestamp."""

    months: Column
    days: Column


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def add_days(moment: Column, days: Column) -> Column:
    """Add 24-hour days to ``moment``; null if either input is null or the result overflows."""
    return F.try_add(moment, F.try_multiply(F.expr("INTERVAL 1 DAY"), days))


def effective_time(placed_at: Column, delay_days: Column) -> Column:
    """Return the time a hold takes effect. A null delay is treated as zero."""
    return add_days(placed_at, F.coalesce(delay_days, F.lit(0)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(19,6)")).cast("long")


def period_number(moment: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``moment``, counted from the epoch."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(EPOCH), moment) / duration.total_seconds()
    )


def hour_start(moment: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def calendar_age(moment: Column, report_date: date) -> CalendarAge:
    """Compute the calendar age of ``moment`` at midnight of ``report_date``; half a day rounds up."""
    midnight = timestamp_ntz_literal(report_date)
    start = F.least(moment, midnight)
    end = F.greatest(moment, midnight)
    start_date = start.cast("date")
    end_date = end.cast("date")

    remainder_seconds = seconds_between(
        _time_since_month_start(start), _time_since_month_start(end)
    )
    month_borrow = (remainder_seconds < 0).cast("int")
    months = _month_number(end_date) - _month_number(start_date) - month_borrow
    days = (
        F.floor(months / 12) * DAYS_PER_YEAR
        + months % 12 * DAYS_PER_MONTH
        + month_borrow * F.dayofmonth(F.last_day(start_date))
    )
    rounded_days = F.floor(
        (days * SECONDS_PER_DAY + remainder_seconds) / SECONDS_PER_DAY + 0.5
    )

    sign = F.when(moment > midnight, -1).when(moment <= midnight, 1)
    return CalendarAge(months=sign * months, days=sign * rounded_days.cast("int"))


def age_cutoff(report_date: date, days: float) -> datetime:
    """Return the latest time whose unrounded calendar age on ``report_date`` is at least ``days``.

    ``days`` must be a multiple of 0.5. Precomputing the cutoff reduces the per-row age check to
    a single comparison.
    """
    midnight = datetime.combine(report_date, time())
    # Age is continuous between noons and midnights, but jumps at the end of a short month. The
    # cutoff is therefore on one of those boundaries or one microsecond before it.
    candidates = (
        midnight - timedelta(hours=hours, microseconds=microseconds)
        for hours in count(step=12)
        for microseconds in (0, 1)
    )
    return next(
        moment for moment in candidates if _age_in_days(moment, midnight) >= days
    )


def _month_number(date_col: Column) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def _time_since_month_start(moment: Column) -> Column:
    return moment - F.trunc(moment.cast("date"), "month").cast("timestamp_ntz")


def _age_in_days(moment: datetime, midnight: datetime) -> float:
    months = 12 * (midnight.year - moment.year) + midnight.month - moment.month
    time_of_day = moment - datetime.combine(moment, time())
    remainder_days = midnight.day - moment.day - time_of_day / timedelta(days=1)
    if remainder_days < 0:
        months -= 1
        remainder_days += monthrange(moment.year, moment.month)[1]
    return months // 12 * DAYS_PER_YEAR + months % 12 * DAYS_PER_MONTH + remainder_days
