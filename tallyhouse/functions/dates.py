"""Calendar arithmetic and date parsers that return null for invalid input.

Timestamps are ``timestamp_ntz`` values built from their components, so results do not depend on the
session time zone or its daylight-saving gaps.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    split,
    try_make_timestamp_ntz,
    try_to_date,
    when,
)

# English abbreviations used in C ``ctime`` strings.
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "MMMM": "(?:january|february|march|april|may|june|july|august|september|october|november"
    "|december)",
    "MMM": f"(?:{'|'.join(MONTHS)})",
    **dict.fromkeys(["yy", "MM", "dd"], r"\d\d"),
    **dict.fromkeys(["M", "d"], r"\d\d?"),
}
_CTIME_PATTERN = (
    rf"(?i)\A(?:{'|'.join(WEEKDAYS)}) +"
    rf"((?:{'|'.join(MONTHS)}) +\d\d? +\d\d:[0-5]\d:[0-5]\d +{_YEAR_PATTERN})\z"
)
_SHORT_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/\d\d \d\d:\d\d\z"


def month_index(date_col: Column) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def months_crossed(start: Column, end: Column) -> Column:
    """Count month boundaries between two dates; 31 January to 1 February counts as one."""
    return month_index(end) - month_index(start)


def years_crossed(start: Column, end: Column) -> Column:
    """Count year boundaries between two dates; 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(moment)
    )


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (moment - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def parse_date(
    text: Column, padded: bool = True, other_formats: Sequence[str] = ()
) -> Column:
    """Parse a date as ``yyyy-MM-dd`` or a Spark format in ``other_formats``; return null if invalid.

    If ``padded`` is false, single-digit months and days are accepted.
    """
    month_day_regex = r"\d\d" if padded else r"\d\d?"
    iso_date = when(
        text.rlike(rf"\A{_YEAR_PATTERN}-{month_day_regex}-{month_day_regex}\z"),
        text.try_cast("date"),
    )
    return coalesce(
        iso_date,
        *(_parse_date_strict(text, date_format) for date_format in other_formats),
    )


def _parse_date_strict(text: Column, date_format: str) -> Column:
    """Validate the format before parsing, since Spark raises on input only its legacy parser accepts."""
    tokens = re.findall("[A-Za-z]+|.", date_format)
    regex = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token, ".+") if token.isalpha() else re.escape(token)
        for token in tokens
    )
    return try_to_date(when(text.rlike(rf"(?i)\A{regex}\z"), text), date_format)


def parse_ctime(text: Column) -> Column:
    """Parse a timestamp such as ``Tue Mar  5 07:08:09 2024``; return null if invalid.

    Day and month names are case-insensitive, and the weekday is not validated against the date.
    """
    parts = split(regexp_extract(text, _CTIME_PATTERN, 1), "[ :]+")
    month = array_position(lit(list(MONTHS)), lower(get(parts, 0))).cast("int")
    day, hour, minute, second, year = (get(parts, i).cast("int") for i in range(1, 6))
    return try_make_timestamp_ntz(year, month, day, hour, minute, second)


def parse_short_timestamp(text: Column) -> Column:
    """Parse a strict ``MM/dd/yy HH:mm`` timestamp (years 2000 to 2099); return null if invalid."""
    month, day, year, hour, minute = (
        text.substr(i, 2).try_cast("int") for i in range(1, 14, 3)
    )
    timestamp = try_make_timestamp_ntz(year + 2000, month, day, hour, minute, lit(0))
    return when(text.rlike(_SHORT_TIMESTAMP_PATTERN), timestamp)
