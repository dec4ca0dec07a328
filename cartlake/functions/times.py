"""Date and timestamp helpers. Calendar fields use the session time zone, which is UTC in every job."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    floor,
    lit,
    make_ym_interval,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NULL_TIME_LABEL = "none"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def epoch_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC, as in `timestamp_literal`."""
    aware_timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (aware_timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def months_before(timestamp: datetime, months: int) -> Column:
    """Subtract calendar months from a timestamp, clamping to the last day of a shorter month."""
    return timestamp_literal(timestamp) - make_ym_interval(months=lit(months))


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM', or 'none' if it is null."""
    return coalesce(date_format(timestamp, "yyyy-MM"), lit(NULL_TIME_LABEL))


def in_month_range(month_col: str, start: Column | None, end: Column | None) -> Column:
    """Check that a `month_label` column is between the months of `start` and `end`, inclusive. None is unbounded."""
    month = col(month_col).try_cast("date")
    in_range = lit(True)
    if start is not None:
        in_range &= month >= trunc(start, "month")
    if end is not None:
        in_range &= month <= trunc(end, "month")
    return in_range


def day_label(timestamp: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD', or 'none' if it is null."""
    return coalesce(date_format(timestamp, "yyyy-MM-dd"), lit(NULL_TIME_LABEL))


def time_of_day(timestamp: Column | str) -> Column:
    """Bucket by hour: 'morning' from 6:00, 'afternoon' from 12:00, 'evening' from 18:00, 'night' from 22:00 or if null."""
    hour = F.hour(timestamp)
    return (
        when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 21), "evening")
        .otherwise("night")
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end`, truncated to whole seconds."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def duration_seconds(duration: timedelta) -> Column:
    """Return a duration as a bigint literal in seconds."""
    return lit(int(duration.total_seconds())).cast("bigint")


def tumbling_window_index(timestamp: Column | str, window_size: timedelta) -> Column:
    """Return the index of the tumbling window that contains the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / window_size.total_seconds())
