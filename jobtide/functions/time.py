"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status times look like 'Sun Jun 01 00:01:14 +0000 2025'.
STATUS_TIME_SHAPE = (
    r"^(?i)(mon|tue|wed|thu|fri|sat|sun) "
    r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
)
STATUS_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def utc(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]' or a datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """Timestamp literal for a UTC wall-clock time."""
    return F.lit(utc(value)).cast("timestamp")


def parse_status_time(raw: Column) -> Column:
    """Status time in UTC, or null when it is not of the expected shape."""
    parsed = F.try_to_timestamp(F.substring(raw, 5, 64), F.lit(STATUS_TIME_FORMAT))
    return F.when(raw.rlike(STATUS_TIME_SHAPE), parsed)


def parse_utc_text(raw: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fraction]' read as UTC, null when unreadable."""
    shaped = raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
    return F.when(shaped, F.concat(raw, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def whole_seconds(ts: Column) -> Column:
    """Instant truncated to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def after_lookback(created_at: Column, run_at: Column, hours) -> Column:
    """created_at, cut to whole seconds, strictly later than run_at minus hours.

    Written as ``created_at >= floor(cutoff) + 1 s`` so that a literal cutoff
    reaches the Parquet reader as a pushed filter.
    """
    cutoff = run_at - F.make_interval(hours=F.lit(hours) if not isinstance(hours, Column) else hours)
    bound = F.timestamp_seconds(F.unix_seconds(cutoff) + F.lit(1))
    return created_at >= bound
