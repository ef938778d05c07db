"""UTC calendar arithmetic on epoch time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.numeric import floor_div

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return F.timestamp_micros(F.try_multiply(epoch_ms, F.lit(1000)))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null on overflow."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def utc_week_start(epoch_ms: Column) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_date(epoch_ms), "week")


def tumbling_window_index(timestamp_col: str, minutes: int) -> Column:
    """Return the index of a timestamp's tumbling window. Adjacent windows differ by one."""
    return floor_div(F.unix_millis(timestamp_col), minutes * MINUTE_MS)


def tumbling_window_start(window_index: Column, minutes: int) -> Column:
    """Return the start timestamp for a window index from :func:`tumbling_window_index`."""
    return F.timestamp_millis(window_index * (minutes * MINUTE_MS))
