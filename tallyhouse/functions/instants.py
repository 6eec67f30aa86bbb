"""Timestamp helpers. Python code represents instants such as load times as epoch microseconds, independent of time zone."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def to_epoch_micros(dt: datetime | date) -> int:
    """Convert to epoch microseconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // timedelta(microseconds=1)


def monotonic_now_micros(*previous_micros: int | None) -> int:
    """Return the current time in epoch microseconds, advanced past the given timestamps if the clock is behind."""
    return max(
        [
            time.time_ns() // 1000,
            *(micros + 1 for micros in previous_micros if micros is not None),
        ]
    )


def micros_to_utc_date(micros: int) -> date:
    return (_EPOCH + timedelta(microseconds=micros)).date()


def timestamp_literal(micros: int) -> Column:
    """Create a ``timestamp`` literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a ``timestamp`` column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
