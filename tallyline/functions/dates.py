"""Lenient month/day/year parsing, weekdays and UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    floor,
    get,
    lit,
    make_date,
    substring,
    substring_index,
    trunc,
    unix_seconds,
    when,
)

# Weekday labels used in the reports, starting on Sunday. Note that Thursday is THR.
WEEKDAYS = ("SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT")
# Label for unparseable dates.
NO_WEEKDAY = "0"

SECONDS_PER_DAY = 86_400

_DATE_PREFIX_PATTERN = r"\A[ \t]*+[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?![0-9])"


def parse_date(text: Column) -> Column:
    """Parse the date at the start of the text, or return null if there is none.

    Accepts leading spaces and tabs, unpadded numbers and trailing text. Months and then days roll
    over, so `2/30/2022` is 2 March 2022 and `13/1/2022` is 1 January 2023.
    """
    month, day, year = _parse_date_parts(text)
    month_start = add_months(make_date(year, lit(1), lit(1)), month - 1)
    return when(text.rlike(_DATE_PREFIX_PATTERN), date_add(month_start, day - 1))


def is_rolled_over(text: Column, date: Column) -> Column:
    """Return whether the month or day of the parsed `date` differs from the one in `text`."""
    month, day, _ = _parse_date_parts(text)
    return (F.month(date) != month) | (dayofmonth(date) != day)


def _parse_date_parts(text: Column) -> tuple[Column, Column, Column]:
    month, day, rest = (
        substring_index(substring_index(text, "/", position), "/", -1)
        for position in (1, 2, 3)
    )
    return (
        month.try_cast("int"),
        day.try_cast("int"),
        substring(rest, 1, 4).try_cast("int"),
    )


def weekday_index(date: Column | str) -> Column:
    """Return the weekday index, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def weekday_label(index: Column | str) -> Column:
    """Return the label for a weekday index, or `0` for null."""
    return coalesce(get(lit(list(WEEKDAYS)), index), lit(NO_WEEKDAY))


def week_start(date: Column | str) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(date, weekday_index(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC month as a yyyyMM integer, such as 202305."""
    day = utc_date(timestamp)
    return F.year(day) * 100 + F.month(day)
