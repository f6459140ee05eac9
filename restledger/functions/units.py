"""Units and the reporting day.

Durations are stored as integer milliseconds so that sums do not depend on
partition order and thresholds compare exactly; reports add hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
MS_PER_SECOND = 1_000

# The reporting day used when a job is given no as_of.
DEFAULT_AS_OF = dt.date(2024, 3, 31)

# Guard for date arithmetic: window lengths beyond this many days reach past
# year 1 from any modern date, so they are clamped before date_sub.
MAX_WINDOW_DAYS = 700_000


def to_date(value) -> dt.date:
    """A Python date from a date, datetime or ISO text."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_timestamp(value) -> dt.datetime:
    """A naive UTC datetime from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def hours(ms: Column) -> Column:
    """Milliseconds to fractional hours."""
    return ms / F.lit(MS_PER_HOUR)


def ms_from_hours(h: Column) -> Column:
    """Hours to milliseconds, rounded half away from zero; null on overflow."""
    return F.round(h * F.lit(MS_PER_HOUR)).try_cast("bigint")


def clamp_days(n: Column) -> Column:
    """A window length safe for date arithmetic."""
    return F.least(F.greatest(n, F.lit(-MAX_WINDOW_DAYS)), F.lit(MAX_WINDOW_DAYS))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
