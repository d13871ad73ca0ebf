"""Truncate timestamps to UTC hours, days and weeks, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")
