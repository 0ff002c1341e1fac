"""Helpers for yyyyMMdd date keys and UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    month,
    timestamp_seconds,
    to_date,
    year,
)

EPOCH = datetime(1970, 1, 1)


def key_to_date(key: str) -> Column:
    """Parse a yyyyMMdd string or integer column as a date."""
    return to_date(col(key).cast("string"), "yyyyMMdd")


def date_to_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(day) * 10000 + month(day) * 100 + F.day(day)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain ``lit`` would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("long")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would use the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp) * expr(
        "INTERVAL 1 HOUR"
    )


def to_event_time(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type watermarks need (whole seconds)."""
    return timestamp_seconds(seconds_between(timestamp_literal(EPOCH), timestamp))


def parse_day(key: str) -> date:
    return date.fromisoformat(key)


def format_day(day: date) -> str:
    return f"{day.year:04d}{day.month:02d}{day.day:02d}"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
