"""Date part extraction and lenient date parsing, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike, as_column, constant_array
from tallyforge.functions.numeric import quotient
from tallyforge.functions.text import extract_full_match

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SEASONS = ("Winter", "Spring", "Summer", "Fall")

SECONDS_PER_DAY = 86_400
# Start of the year 10000 in epoch seconds. Larger values imply a finer unit, such as milliseconds.
EPOCH_LIMIT = 253_402_300_800


def parse_day_first(text: ColumnLike) -> Column:
    """Parse ``day/month/year``, treating two-digit years as 20xx. Return null for invalid dates."""
    day_first = extract_full_match(
        text, "[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|(?!0000)[0-9]{4})"
    )
    year_first = F.regexp_replace(day_first, "(.+)/(.+)/(.+)", "$3-$2-$1")
    return F.regexp_replace(year_first, r"\A(?=..-)", "20").try_cast("date")


def date_of_epoch(seconds: ColumnLike) -> Column:
    """Convert Unix epoch seconds to a UTC date, or null if the value is outside ``[0, EPOCH_LIMIT)``."""
    seconds = as_column(seconds)
    days = F.when(
        (seconds >= 0) & (seconds < EPOCH_LIMIT), quotient(seconds, SECONDS_PER_DAY)
    )
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed seconds between two ``timestamp_ntz`` values, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` value to Unix epoch seconds."""
    return seconds_between(
        F.lit("1970-01-01").cast("timestamp_ntz"),
        as_column(timestamp).cast("timestamp_ntz"),
    )


def whole_years(start_date: ColumnLike, end_date: datetime.date) -> Column:
    """Return the number of full years between two dates, truncated toward zero."""
    start = (
        F.year(start_date) * 10_000
        + F.month(start_date) * 100
        + F.dayofmonth(start_date)
    )
    end = end_date.year * 10_000 + end_date.month * 100 + end_date.day
    return quotient(end - start, 10_000).cast("int")


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour. ``date_trunc`` would convert via the session time zone."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def year_month(timestamp: ColumnLike) -> Column:
    """Format the year and month as ``yyyy-MM``."""
    return F.substring_index(F.to_date(timestamp).cast("string"), "-", 2)


def weekday_name(timestamp: ColumnLike) -> Column:
    """Return the English name of the day of the week."""
    return F.get(constant_array(WEEKDAYS), F.weekday(timestamp))


def season(timestamp: ColumnLike) -> Column:
    """Return the meteorological season, where December to February is winter."""
    return F.get(
        constant_array(SEASONS), quotient(F.month(timestamp) % 12, 3).cast("int")
    )
