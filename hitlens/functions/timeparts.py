"""Calendar parts and buckets of timestamps, in UTC.

They are computed from epoch microseconds, so they stay UTC whatever the
session time zone, and buckets are aligned to 1970-01-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    if seconds <= 0:
        raise ValueError("bucket length must be positive")
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(seconds * MICROS_PER_SECOND)))


def utc_date(ts: str | Column) -> Column:
    days = F.floor(_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    within_day = F.pmod(_micros(ts), F.lit(MICROS_PER_DAY))
    return F.floor(within_day / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_minute_of_hour(ts: str | Column) -> Column:
    within_hour = F.pmod(_micros(ts), F.lit(MICROS_PER_HOUR))
    return F.floor(within_hour / F.lit(MICROS_PER_MINUTE)).cast("int")


def add_seconds(ts: str | Column, seconds: str | Column) -> Column:
    """``ts`` plus a number of seconds; null when either is null."""
    secs = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(_micros(ts) + secs.cast("long") * F.lit(MICROS_PER_SECOND))


def parse_utc_text(col: str | Column) -> Column:
    """ISO ``YYYY-MM-DDTHH:MM:SS`` text read as a UTC instant.

    Empty or unreadable text gives null. The zone is part of the pattern, so
    the session time zone plays no part.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(text, F.lit("Z")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssX"))



def parse_timestamp_text(col: str | Column) -> Column:
    """Text like ``2025-03-03 10:00:00`` or ``2025-03-03T10:00:00+03:00`` as an instant.

    Text without an offset is read as UTC, never in the session time zone.
    Unreadable text gives null.
    """
    text = F.regexp_replace(F.trim(F.col(col) if isinstance(col, str) else col), "T", " ")
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.coalesce(F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
                      F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XX")),
                      F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")))
