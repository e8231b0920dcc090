"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_DATE_TIME = rf"{_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})"


def period_start(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def to_utc_timestamp_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid. A plain cast would also accept ``1994``."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. Values without an offset are treated as UTC."""
    is_naive = text.rlike(rf"\A{_DATE_TIME}\z")
    has_offset = text.rlike(rf"\A{_DATE_TIME}{_OFFSET}\z")
    return (
        when(is_naive, concat(text, lit("Z")))
        .when(has_offset, text)
        .try_cast("timestamp")
    )
