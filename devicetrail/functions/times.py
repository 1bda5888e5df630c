"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")
