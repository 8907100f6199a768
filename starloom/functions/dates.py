"""Date arithmetic helpers. None depend on the session time zone or the current time."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    least,
    lit,
    make_date,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

# Sentinel dates for validity ranges with an unknown start or an open end.
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(2999, 12, 31)

ONE_DAY = timedelta(days=1)

# Fixed-date holidays as (month, day). Holidays that fall on a weekend are not moved to a weekday.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))

Holidays = Sequence[tuple[int, int]]


class DayRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def years(cls, first_year: int, last_year: int) -> "DayRange":
        """Return the range covering the calendar years ``first_year`` through ``last_year``."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    def holds(self, timestamp_col: str) -> Column:
        """Return whether a timestamp column is within the range, in a form that allows predicate pushdown."""
        timestamp = col(timestamp_col)
        return (timestamp >= start_of_day(self.first)) & (
            timestamp < start_of_day(self.last + ONE_DAY)
        )

    def whole_months(self) -> "DayRange":
        """Return the range expanded to full calendar months."""
        _, month_length = monthrange(self.last.year, self.last.month)
        return DayRange(self.first.replace(day=1), self.last.replace(day=month_length))

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the range."""
        first_index, last_index = (day.year * 12 + day.month - 1 for day in self)
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(first_index, last_index + 1)
        ]


def start_of_day(day: Column | date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def ceil_to_day(timestamp: Column) -> Column:
    """Round ``timestamp`` up to a date: the same day if it is exactly midnight, otherwise the next day."""
    day = timestamp.cast("date")
    return when(timestamp == start_of_day(day), day).otherwise(date_add(day, 1))


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number that increases by one each month, across years."""
    return year(day) * 12 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to its yyyymmdd integer key in the date dimension."""
    return year(day).cast("bigint") * 10000 + F.month(day) * 100 + dayofmonth(day)


def day_of_date_key(key_col: str) -> Column:
    """Extract the day of the month from a yyyymmdd key."""
    return col(key_col) % 100


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def week_of_year(day: Column | str) -> Column:
    """Return the week of the year (1-54). Unlike ISO weeks, weeks start on Sunday and week 1 contains January 1."""
    return _week_number_since(trunc(day, "year"), day)


def week_of_month(day: Column | str) -> Column:
    """Return the week of the month (1-6). Weeks start on Sunday and week 1 contains the first of the month."""
    return _week_number_since(trunc(day, "month"), day)


def _week_number_since(period_start: Column, day: Column | str) -> Column:
    return (datediff(day, week_start(period_start)) / 7).cast("int") + 1


def ordinal_suffix(day: Column | str) -> Column:
    """Return the English ordinal suffix for the day of the month, as in 1st, 2nd, 3rd, 4th, 11th, 21st."""
    day_of_month = dayofmonth(day)
    last_digit = when(~day_of_month.between(11, 13), day_of_month % 10)
    return (
        when(last_digit == 1, "st")
        .when(last_digit == 2, "nd")
        .when(last_digit == 3, "rd")
        .otherwise("th")
    )


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` is Monday through Friday."""
    return weekday(day) < 5


def is_holiday(day: Column | str, holidays: Holidays = HOLIDAYS) -> Column:
    """Return whether ``day`` is one of the fixed-date holidays."""
    return (F.month(day) * 100 + dayofmonth(day)).isin(
        [month * 100 + day_num for month, day_num in holidays]
    )


def is_business_day(day: Column | str, holidays: Holidays = HOLIDAYS) -> Column:
    """Return whether ``day`` is a weekday and not a holiday."""
    return is_weekday(day) & ~is_holiday(day, holidays)


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def count_business_days_inclusive(
    start: Column, end: Column, holidays: Holidays = HOLIDAYS
) -> Column:
    """Count business days in an inclusive range without enumerating them. Both dates must be in the same year."""
    days_since_monday = weekday(start)
    span = days_since_monday + count_days_inclusive(start, end)
    count = (
        (span / 7).cast("int") * 5
        + least(span % 7, lit(5))
        - least(days_since_monday, lit(5))
    )
    for month, day_num in holidays:
        holiday = make_date(year(start), lit(month), lit(day_num))
        count -= (holiday.between(start, end) & is_weekday(holiday)).cast("int")
    return count
