"""Calendar buckets and durations for timezone-naive timestamps.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def day_of(timestamp: Column | str) -> Column:
    return F.to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def hours_interval(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    elapsed = F.try_subtract(timestamp, F.expr("timestamp_ntz '1970-01-01 00:00:00'"))
    return F.call_function("div", elapsed, F.expr("interval 1 microsecond"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_SECOND


def time_bucket_start(micros: Column, width_micros: int) -> Column:
    """Floor epoch microseconds to the start of their fixed-width time bucket."""
    return micros - F.pmod(micros, F.lit(width_micros))
