"""Calendar columns shared by the KPIs, features and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """The first day of ``date``'s month."""
    return F.trunc(date, "month")


def day_of_week(date: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(date)


def iso_week(date: Column) -> Column:
    """ISO 8601 week number: weeks start on Monday and week 1 holds the first Thursday."""
    return F.weekofyear(date)


def is_month_end(date: Column) -> Column:
    """1 on the last day of the month, else 0."""
    return (date == F.last_day(date)).cast("int")


def month_name(month_number: Column) -> Column:
    """English three-letter month name, 'Jan' to 'Dec', from a month number 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMM")


def month_index(date: Column) -> Column:
    """Months since year 0, so that calendar-month offsets become range-window offsets."""
    return F.year(date) * 12 + F.month(date) - 1


def day_index(date: Column) -> Column:
    """Days since 1970-01-01, for calendar-day range windows."""
    return F.unix_date(date)
