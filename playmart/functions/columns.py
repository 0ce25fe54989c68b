"""Scalar column expressions.

All time handling stays in ``TIMESTAMP_NTZ`` or in plain epoch numbers, so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """Midnight of 1970-01-01 with no time zone: the origin of epoch times."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(c), F.lit(divisor))


def epoch_ms_to_start_time(ms: Column | str) -> Column:
    """Epoch milliseconds to a whole-second ``TIMESTAMP_NTZ``; milliseconds are dropped."""
    return F.timestamp_add("SECOND", int_div(ms, 1000), epoch_ntz())


def epoch_ms_to_timestamp_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to a ``TIMESTAMP_NTZ`` that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch_ntz())


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """The UTC hour of day (0-23) of an epoch-millisecond value."""
    return F.pmod(F.floor(_col(ms) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar parts of a timestamp: hour, day of month, ISO week, month, year, weekday."""
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": weekday_sunday0(t),
    }


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (NULL if either is NULL)."""
    interval = (_col(later) - _col(earlier)).cast("interval second")
    return interval.cast("bigint")


def utf8_width(c: Column | str) -> Column:
    """Length of a text value in UTF-8 bytes."""
    return F.octet_length(_col(c))


def region_code(location: Column | str) -> Column:
    """Text after the last comma of a location, trimmed; NULL without a comma."""
    loc = _col(location)
    tail = F.substring_index(loc, ",", -1)
    return F.when(F.instr(loc, ",") > 0, F.regexp_replace(tail, r"(?U)^\s+|\s+$", ""))
