"""Time helpers that do not depend on the session time zone.

Minutes, dates and buckets are computed from microseconds since the epoch, so
results are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Access-log time, e.g. 02/Feb/2026:10:00:00 +0100 (English month abbreviation).
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, 60)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def bucket_index(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide UTC bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def parse_access_time(text: Column) -> Column:
    """Access-log time text to an instant; null when invalid or impossible."""
    return F.try_to_timestamp(text, F.lit(ACCESS_TIME_FORMAT))


def parse_utc_datetime(date_text: Column, time_text: Column) -> Column:
    """``yyyy-MM-dd`` plus ``HH:mm:ss[.fraction]`` read as UTC; null when invalid."""
    return F.try_to_timestamp(F.concat(date_text, F.lit(" "), time_text, F.lit("Z")),
                              F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]X"))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 instant such as 2026-02-04T01:55:34.928845Z; null when invalid."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
