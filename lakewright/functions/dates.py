"""Helpers for dates and TIMESTAMP_NTZ values, all independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    expr,
    floor,
    lit,
    timestamp_add,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)

ISO_DATE = "yyyy-M-d"
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"
SQL_TIME = "yyyy-MM-dd HH:mm:ss"

# Date formats used by the source systems, in the order they are tried.
DATE_FORMATS = (ISO_DATE, "yyyyMMdd", ISO_TIME, SQL_TIME, "dd/MM/yyyy")

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

_FORMAT_TOKEN_PATTERN = re.compile(r"'([^']*)'|(([A-Za-z])\3*)|(.)")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _field_to_regex(field: str) -> str:
    if field == "yyyy":
        return "(?!0000)[0-9]{4}"
    if field == "XXX":
        return "(?:Z|[+-][0-9]{2}:[0-9]{2})"
    if field[0] in "MdHmsS" and not field.startswith("MMM"):
        return "[0-9]{1,2}" if len(field) == 1 else f"[0-9]{{{len(field)}}}"
    return ".+?"


def _format_to_regex(date_format: str) -> str:
    """Build an anchored regex matching strings that could be in ``date_format``.

    Checking it before parsing rejects input that Spark would accept (padding, signed years) and avoids the
    exception that Spark raises internally for every string in a different format.
    """
    parts = (
        _field_to_regex(field) if field else re.escape(quoted or literal)
        for quoted, field, _, literal in _FORMAT_TOKEN_PATTERN.findall(date_format)
    )
    return rf"\A{''.join(parts)}\z"


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two timestamps. Avoids ``timestamp_diff``, which uses the session time zone."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to whole seconds since the Unix epoch."""
    return seconds_between(_epoch(), timestamp)


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC without checking the year range."""
    return timestamp_add("SECOND", seconds, _epoch())


def from_epoch_seconds(seconds: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``zone``, returning null outside the years 1 to 9999."""
    utc = epoch_seconds_to_utc(seconds)
    if zone == "UTC":
        return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), utc)
    in_padded_range = seconds.between(
        _FIRST_SECOND - SECONDS_PER_DAY, _LAST_SECOND + SECONDS_PER_DAY
    )
    local = convert_timezone(lit("UTC"), lit(zone), when(in_padded_range, utc))
    return when(year(local).between(1, 9999), local)


def parse_timestamp(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a string strictly in ``date_format``, without trimming. Return null for mismatches and invalid dates.

    If the format includes an offset, the result is converted to UTC.
    """
    if date_format == ISO_DATE:
        parsed = text.try_cast("date").cast("timestamp_ntz")
    elif date_format in (ISO_TIME, ISO_MILLIS, SQL_TIME):
        parsed = text.try_cast("timestamp_ntz")
    elif date_format.endswith(("X", "x", "Z")):
        parsed = to_utc_ntz(try_to_timestamp(text, lit(date_format)))
    else:
        parsed = to_utc_ntz(
            try_to_timestamp(concat(text, lit(" Z")), lit(f"{date_format} X"))
        )
    return when(text.rlike(_format_to_regex(date_format)), parsed)


def normalize_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string using the first of ``formats`` that yields a valid timestamp."""
    return coalesce(*(parse_timestamp(text, date_format) for date_format in formats))


def matching_format_index(
    text: Column, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the 1-based index of the format that ``normalize_date`` uses to parse a string."""
    return coalesce(
        *(
            when(parse_timestamp(text, date_format).isNotNull(), index)
            for index, date_format in enumerate(formats, 1)
        )
    )


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "week")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp. Indices increase with time."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)


def timestamp_ntz_literal(text: str) -> Column:
    """Create a TIMESTAMP_NTZ literal from an ISO date or timestamp string."""
    return lit(text).cast("timestamp_ntz")


def in_period(timestamp: Column, start: str | None, end: str | None) -> Column:
    """Return whether a timestamp is in ``[start, end)``. ``None`` leaves that side unbounded."""
    in_range = timestamp.isNotNull()
    if start is not None:
        in_range &= timestamp >= timestamp_ntz_literal(start)
    if end is not None:
        in_range &= timestamp < timestamp_ntz_literal(end)
    return in_range


def is_on_dates(timestamp: Column, dates: DataFrame) -> Column:
    """Return whether a timestamp falls on one of the distinct dates in the single-column DataFrame ``dates``.

    Null matches null. The earliest date is also applied as a lower bound so Parquet scans can skip older row groups.
    """
    epoch_days = [day for (day,) in dates.select(unix_date(dates[0])).collect()]
    non_null_days = [day for day in epoch_days if day is not None]
    lower_bound = timestamp_add("DAY", lit(min(non_null_days, default=0)), _epoch())
    matches_date = (timestamp >= lower_bound) & unix_date(timestamp.cast("date")).isin(
        non_null_days
    )
    return matches_date | timestamp.isNull() if None in epoch_days else matches_date
