"""Date and time arithmetic. Times of day are stored as integer seconds since midnight."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    dayofweek,
    dayofyear,
    expr,
    floor,
    lit,
    trunc,
)

ALL_MONTHS = tuple(range(1, 13))


def in_period(
    date_col: str, years: int | Iterable[int], months: Iterable[int] = ALL_MONTHS
) -> Column:
    """Return whether ``date_col`` falls in the given months of the given years.

    The filter uses date ranges to enable Parquet predicate pushdown, which does not work on
    ``year(date_col)`` or ``month(date_col)``.
    """
    years = [years] if isinstance(years, int) else list(years)
    months = set(months)
    if not months <= set(ALL_MONTHS):
        raise ValueError(f"months must lie between 1 and 12: {sorted(months)}")
    month_indices = {year * 12 + month - 1 for year in years for month in months}
    starts = sorted(index for index in month_indices if index - 1 not in month_indices)
    ends = sorted(
        index + 1 for index in month_indices if index + 1 not in month_indices
    )
    ranges = [
        f"({date_col} >= DATE '{_get_month_start(start)}' AND {date_col} < DATE '{_get_month_start(end)}')"
        for start, end in zip(starts, ends, strict=True)
    ]
    return expr(" OR ".join(ranges) or "FALSE")


def _get_month_start(month_index: int) -> date:
    year, month = divmod(month_index, 12)
    return date(year, month + 1, 1)


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date falls on a Saturday or Sunday."""
    return dayofweek(date_col).isin(1, 7)


def week_number(date_col: Column | str) -> Column:
    """Return the week of the year (1-54). Weeks start on Sunday; 1 January is always in week 1."""
    days_since_first_sunday = (
        dayofyear(date_col) + dayofweek(trunc(date_col, "year")) - 2
    )
    return (floor(days_since_first_sunday / 7) + 1).cast("int")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(date_col, "MMMM")


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name."""
    return date_format(date_col, "EEEE")


def years_between(start_col: Column | str, end_col: Column | str) -> Column:
    """Return the difference in calendar years between two dates, ignoring month and day."""
    return F.year(end_col) - F.year(start_col)


def add_years(date_col: Column | str, years: Column) -> Column:
    """Add ``years`` to a date; 29 February becomes 28 February in non-leap years."""
    return add_months(date_col, years * 12)


def exact_age(birth_date: Column | str, today: date) -> Column:
    """Return the age in completed years as of ``today``."""
    today_col = lit(today)
    years = years_between(birth_date, today_col)
    return years - (add_years(birth_date, years) > today_col).cast("int")


def seconds_of(clock_time: str) -> int:
    """Convert a time string such as ``"14:30"`` to seconds since midnight."""
    parsed = time.fromisoformat(clock_time)
    return parsed.hour * 3600 + parsed.minute * 60 + parsed.second


def hour_of(time_col: str) -> Column:
    """Extract the hour from a time column. Out-of-range values do not wrap: 86400 is hour 24."""
    return floor(col(time_col) / 3600).cast("int")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed count of minute boundaries crossed, e.g. 1 for 10:00:59 to 10:01:00."""
    return (floor(col(end_col) / 60) - floor(col(start_col) / 60)).cast("int")
