"""Date expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    hour,
    lit,
    minute,
    to_date,
    trunc,
)

from shelfcast.settings import Period

DAYS_PER_WEEK = 7


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(date_col), "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_label(date_col: Column | str) -> Column:
    """Return the month partition value: ``yyyy-MM``, or ``undated`` for null."""
    return coalesce(date_format(month_start(date_col), "yyyy-MM"), lit("undated"))


def minute_of_day(timestamp_col: Column | str) -> Column:
    """Return whole minutes since midnight, from 0 to 1439."""
    return hour(timestamp_col) * 60 + minute(timestamp_col)


def add_weeks(date_col: Column | str, weeks: Column | int = 1) -> Column:
    """Add the given number of weeks to a date."""
    return date_add(date_col, weeks * DAYS_PER_WEEK)


def is_in_period(timestamp_col: str, period: Period) -> Column:
    """Check whether a timestamp is in the period. Compares the raw column to allow Parquet predicate pushdown."""
    start = lit(period.first_day.isoformat()).cast("timestamp_ntz")
    end = lit((period.last_day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)
