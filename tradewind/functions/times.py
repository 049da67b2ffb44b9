"""Time expressions. Timestamps are TIMESTAMP_NTZ in UTC, and results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    substring,
    trunc,
    unix_micros,
    when,
    window,
)

from tradewind.schemas import EPOCH_SECONDS, TIMESTAMP_NTZ

EPOCH = datetime(1970, 1, 1)
REPORT_WINDOW = timedelta(seconds=10)
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def window_start(time_col: str, size: timedelta = REPORT_WINDOW) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``time_col``."""
    return window(time_col, format_interval(size))["start"]


def month_start(time_col: str) -> Column:
    return trunc(col(time_col).cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast(EPOCH_SECONDS)


def to_epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_literal(EPOCH) + make_dt_interval(secs=seconds)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return from_epoch_seconds(unix_micros(timestamp).cast("decimal(18,0)") / 1_000_000)


def parse_iso_time(text: Column, suffix: str = "") -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` plus ``suffix``. Return null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{ISO_PATTERN}{suffix}\z"), text.try_cast(TIMESTAMP_NTZ))


def format_time_of_day(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm:ss``, dropping fractional seconds."""
    return substring(timestamp.cast("string"), 12, 8)
