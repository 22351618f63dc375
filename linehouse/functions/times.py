"""UTC timestamp parsing, formatting and arithmetic, all independent of the session time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    replace,
    rlike,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_SNAPSHOT_PATTERN = r"\A(?!0000)\d{8}T(?:[01]\d|2[0-3])[0-5]\d[0-5]\dZ\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)


def _build_timestamp(date_text: Column, time_digits: Column) -> Column:
    # Integer arithmetic is over twice as fast as pattern-based parsing, and this runs for every quote.
    hhmmss = time_digits.cast("int")
    seconds = (
        floor(hhmmss / 10000) * SECONDS_PER_HOUR
        + floor(hhmmss / 100) % 100 * 60
        + hhmmss % 100
    )
    return timestamp_seconds(
        unix_date(date_text.try_cast("date")).cast("bigint") * SECONDS_PER_DAY + seconds
    )


@cache
def snapshot_instant(column: str = "snapshot_time") -> Column:
    """Parse ``yyyyMMddTHHmmssZ`` as a timestamp. Return null for other formats or invalid timestamps."""
    date_text = concat_ws(
        "-", substring(column, 1, 4), substring(column, 5, 2), substring(column, 7, 2)
    )
    return when(
        rlike(column, lit(_SNAPSHOT_PATTERN)),
        _build_timestamp(date_text, substring(column, 10, 6)),
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a timestamp. Return null for other formats or invalid timestamps."""
    time_digits = replace(substring(text, 12, 8), lit(":"))
    return when(
        rlike(text, lit(_ISO_TIMESTAMP_PATTERN)),
        _build_timestamp(substring(text, 1, 10), time_digits),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date. Return null for other formats or invalid dates."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def format_snapshot_time(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyyMMddTHHmmssZ``, truncated to whole seconds."""
    day = replace(utc_date(timestamp).cast("string"), lit("-"))
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    return format_string(
        "%sT%02d%02d%02dZ",
        day,
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds / 60) % 60,
        seconds % 60,
    )
