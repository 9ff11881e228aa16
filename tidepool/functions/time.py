"""Event-time conversions and partition keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the span a
# timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def seconds_to_timestamp(es: Column) -> Column:
    """Epoch seconds to a timestamp; NULL outside the years 1 to 9999 (milliseconds
    passed as seconds land there and so give NULL rather than a far-future date)."""
    return F.when(es.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(es))


def millis_to_timestamp(ms: Column) -> Column:
    return F.when(ms.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000), F.timestamp_millis(ms))


def wall_time(ts: Column, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of ``ts`` in ``zone``, whatever the session zone and its summer time."""
    utc = F.timestamp_add("SECOND", F.unix_seconds(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")


def day_key(ts: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of ``ts`` in ``zone``."""
    return F.substring(wall_time(ts, zone), 1, 10)


def hour_key(ts: Column, zone: str = "UTC") -> Column:
    """Two-digit hour of ``ts`` in ``zone``."""
    return F.substring(wall_time(ts, zone), 12, 2)


def utc_day_of_millis(ms: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of epoch milliseconds, independent of the session zone;
    NULL outside the years 1 to 9999."""
    days = F.floor(ms / 86400000).cast("int")
    inside = ms.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999)
    return F.when(inside, F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of a timestamp, independent of the session zone."""
    return utc_day_of_millis(F.floor(F.unix_micros(ts) / 1000))


def epoch_to_text(es: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds formatted in the session zone."""
    return F.from_unixtime(es, pattern)


def text_to_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text such as ``2021-03-17 08:00:00`` in the session zone (NULL when it does not parse)."""
    return F.try_to_timestamp(text, F.lit(pattern))
