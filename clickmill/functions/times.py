"""Epoch, UTC date and fixed-interval helpers. Columns are passed by name or as SQL expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.numbers import floor_div_sql

DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)
MINUTE = dt.timedelta(minutes=1)
SECOND = dt.timedelta(seconds=1)

# Exclusive upper bound for valid event times (years 1970 to 9999), in epoch seconds.
CALENDAR_END_SECONDS = 253_402_300_800

# JSON and CSV options that preserve microsecond timestamp precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_millis(duration: dt.timedelta) -> int:
    return duration // dt.timedelta(milliseconds=1)


def to_micros(duration: dt.timedelta) -> int:
    return duration // dt.timedelta(microseconds=1)


def format_interval(duration: dt.timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def moment(text: str) -> dt.datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no offset."""
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.UTC)


def is_valid_epoch_millis(epoch_ms: str) -> Column:
    """Check whether epoch milliseconds fall within the years 1970 to 9999."""
    return F.expr(f"{epoch_ms} >= 0 AND {epoch_ms} < {CALENDAR_END_SECONDS * 1000}")


def is_valid_epoch_seconds(epoch_seconds: str) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return F.expr(f"{epoch_seconds} >= 0 AND {epoch_seconds} < {CALENDAR_END_SECONDS}")


def utc_day(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.expr(
        f"date_from_unix_date(try_cast({floor_div_sql(epoch_ms, to_millis(DAY))} AS INT))"
    )


def arrival_day() -> Column:
    """Return the UTC date of `arrived_at`, aliased as `day`."""
    return utc_day("unix_millis(arrived_at)").alias("day")


def with_event_day(df: DataFrame, epoch_ms: str = "ts") -> DataFrame:
    """Add `day`, the UTC date of the event time. Rows without a valid event time are dropped."""
    return df.filter(is_valid_epoch_millis(epoch_ms)).withColumn(
        "day", utc_day(epoch_ms)
    )


def floor_time(time_col: str, interval: dt.timedelta) -> Column:
    """Round `time_col` down to a multiple of `interval` since the epoch."""
    return F.expr(
        f"timestamp_micros(unix_micros({time_col}) - pmod(unix_micros({time_col}), {to_micros(interval)}))"
    )


def add_duration(time_col: Column | str, duration: dt.timedelta) -> Column:
    """Add a fixed duration. Adding a SQL interval instead would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(time_col) + to_micros(duration))


def format_utc_sql(epoch_ms: str) -> str:
    """Build SQL that formats epoch milliseconds as `yyyy-MM-dd HH:mm:ss` in UTC, or yields null if out of range."""
    return (
        f"CASE WHEN {epoch_ms} >= 0 AND {epoch_ms} < {CALENDAR_END_SECONDS * 1000} THEN "
        f"CAST(timestampadd(SECOND, {epoch_ms} div 1000, TIMESTAMP_NTZ'1970-01-01') AS STRING) END"
    )
