"""Calendar parts computed exactly from epoch milliseconds and UTC text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant (no session-zone dependence)."""
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int"))


def utc_hour_from_millis(ms: Column) -> Column:
    """Two-digit UTC hour, '00'..'23', of an epoch-millisecond instant."""
    return F.lpad((F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int").cast("string"), 2, "0")


def date_from_text(text: Column) -> Column:
    """Date part of 'yyyy-MM-dd HH:mm:ss' text, read without any zone shift."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def hour_from_text(text: Column) -> Column:
    """Two-digit hour of 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(text, 12, 2)


def utc_date(ts: Column) -> Column:
    """UTC date of a timestamp, whatever the session zone."""
    return utc_date_from_millis(F.unix_millis(ts))
