"""Date windows and wall-clock arithmetic.

Timestamps are timezone-naive. These helpers never use the session time zone, so DST transitions
cannot shift a sale to another hour or day. Window filters compare the raw column with literals to
allow predicate pushdown. A date bound on a timestamp means midnight at the start of that day.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    trunc,
    year,
)

from tillwatch.functions.columns import ColumnOrName, as_column


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike `lit`, this supports year 1, a common placeholder."""
    return lit(day.isoformat()).cast("date")


def trailing_window(time: ColumnOrName, run_date: date | Column, days: int) -> Column:
    """Match times from `days` days before the run date. There is no upper bound, so the run date is included."""
    return as_column(time) >= date_sub(lit(run_date), days)


def whole_days_window(time: ColumnOrName, run_date: date | Column, days: int) -> Column:
    """Match the `days` full days before the run date."""
    return trailing_window(time, run_date, days) & (as_column(time) < lit(run_date))


def prior_window(time: ColumnOrName, run_date: date | Column, days: int) -> Column:
    """Match the `days` full days immediately before `trailing_window` begins."""
    return whole_days_window(time, date_sub(lit(run_date), days), days)


def closed_window(time: ColumnOrName, run_date: date | Column, days: int) -> Column:
    """Match times from `days` days before the run date through the day before it, inclusive.

    For dates, this covers `days` days. For timestamps, it ends at midnight at the start of the last day.
    """
    return trailing_window(time, run_date, days) & (
        as_column(time) <= date_sub(lit(run_date), 1)
    )


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(time), "week")


def monday_of(day: date) -> date:
    """Return the Monday on or before a Python date."""
    return day - timedelta(days=day.weekday())


def at_hour(day: ColumnOrName, hour: int) -> Column:
    """Return the timezone-naive timestamp for the given day and hour."""
    return as_column(day).cast("timestamp_ntz") + lit(timedelta(hours=hour))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(time: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the fixed-length time bucket containing a timestamp, counted from 0001-01-01."""
    elapsed = seconds_between(expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), time)
    return floor(elapsed / length.total_seconds())


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years as of the given date."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")
