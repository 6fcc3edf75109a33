"""UTC date and time helpers that operate on epoch values, so results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    try_divide,
    unix_millis,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3_600
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_DAY = 86_400_000
DAYS_PER_WEEK = 7


def utc_date_from_millis(epoch_millis: str | Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(
        floor(try_divide(epoch_millis, lit(MILLIS_PER_DAY))).cast("int")
    )


def to_utc_date(timestamp: str | Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date_from_millis(unix_millis(timestamp))


def week_start_date(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def truncate_to_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def format_timestamp(timestamp: str | Column) -> Column:
    """Format a timestamp as a ``yyyy-MM-dd HH:mm:ss`` string in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_run_time(run_time: datetime | None = None) -> str:
    """Format ``run_time`` like :func:`format_timestamp`. Defaults to now; naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(UTC)
    return (
        f"{run_time.astimezone(UTC) if run_time.tzinfo else run_time:%Y-%m-%d %H:%M:%S}"
    )


def batch_timestamp(run_time: datetime | None = None) -> Column:
    """Return :func:`format_run_time` as a literal column, so that all rows in a run share one timestamp."""
    return lit(format_run_time(run_time))
