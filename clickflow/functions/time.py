"""Event-time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(ts_ms: Column | str = "ts_ms") -> Column:
    """The UTC instant ``ts_ms`` milliseconds after the epoch, as a timestamp."""
    return F.timestamp_millis(_col(ts_ms))


def floor_to(ts_ms: Column | str, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ts_ms`` (also below zero)."""
    ts = _col(ts_ms)
    return ts - F.pmod(ts, F.lit(step_ms).cast("bigint"))


def window_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts_ms``."""
    return floor_to(ts_ms, size_ms)


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant; null where no date can hold it."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).try_cast("int"))


def utc_text(ts_ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, always with three fraction digits."""
    ts = _col(ts_ms)
    ms_of_day = F.pmod(ts, F.lit(MS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        (ms_of_day / 3_600_000).cast("int"),
        (F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(ms_of_day, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(ms_of_day, F.lit(1000)).cast("int"),
    )


def floor_text(ts_ms: Column | str, step_ms: int = 5) -> Column:
    """Floor an instant to a multiple of ``step_ms`` and show it as UTC text."""
    return utc_text(floor_to(ts_ms, step_ms))
