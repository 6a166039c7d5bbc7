"""UTC date and time window expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_MINUTES_SECONDS = 300
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def period_index(instant: Column | str, seconds: int) -> Column:
    """Return the number of periods of the given length from the Unix epoch to the timestamp, rounded down."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(seconds * 1_000_000)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of a period, given its :func:`period_index`."""
    return F.timestamp_seconds(index.cast("bigint") * seconds)


def window_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window of the given length that contains the timestamp."""
    return period_start(period_index(instant, seconds), seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_index(instant, DAY_SECONDS).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return period_start(F.unix_date(date), DAY_SECONDS)
