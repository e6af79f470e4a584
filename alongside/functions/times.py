"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName, column

EPOCH = date(1970, 1, 1)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: Column, divisor: int | Column) -> Column:
    """Divide using exact integer arithmetic, rounding towards positive infinity."""
    return -floor_div(-value, divisor)


def period_index(timestamp: ColumnOrName, period_micros: int | Column) -> Column:
    """Return the index of the epoch-aligned period of length `period_micros` that contains `timestamp`."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month as 'yyyy-MM'."""
    return F.substring(utc_day(timestamp).cast("string"), 1, 7)


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    time_parts = [
        F.lpad(
            F.pmod(period_index(timestamp, period_micros), F.lit(modulus)).cast(
                "string"
            ),
            2,
            "0",
        )
        for period_micros, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    ]
    return F.concat(
        utc_day(timestamp).cast("string"), F.lit(" "), F.concat_ws(":", *time_parts)
    )


def truncate_to_millisecond(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / SECOND


def whole_minutes(
    start: ColumnOrName = "start_time", end: ColumnOrName = "end_time"
) -> Column:
    return floor_div(micros_between(start, end), MINUTE)


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    return F.unix_micros(timestamp) / SECOND


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond.

    The fractional part is scaled separately, since scaling the full value would lose floating-point precision.
    """
    whole_seconds = F.floor(seconds)
    return F.timestamp_micros(
        whole_seconds * SECOND
        + F.rint((column(seconds) - whole_seconds) * SECOND).cast("long")
    )
