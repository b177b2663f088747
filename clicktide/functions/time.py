"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(dt - EPOCH)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. ``divisor`` must be positive."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def window_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of complete windows of ``width`` between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def window_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned window of ``width`` containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(width)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def week_start_date(date: Column | str) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return micros_between(start, end) / to_micros(SECOND)
