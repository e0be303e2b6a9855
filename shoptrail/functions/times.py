"""Date and time helpers with microsecond precision. Naive datetimes are treated as UTC."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, unix_micros, when

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Offset from the start of a day to its scheduled daily run, at 06:00 the next day.
RUN_DELAY = DAY + 6 * HOUR

# Date and time separated by 'T' or a space, with optional fractional seconds and UTC offset.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
)


def to_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def day_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def parse_timestamp(text: Column) -> Column:
    """Parse `text` as a timestamp; null if it does not match `TIMESTAMP_PATTERN` or is an invalid date."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit` intervals."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round `number` down to a multiple of `step`."""
    return number - pmod(number, lit(step))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing `ts`, in epoch microseconds."""
    return floor_to_multiple(unix_micros(ts), to_micros(width))


def scheduled_run_time(day: Column) -> Column:
    """Return the scheduled start time of the daily run that processes `day`."""
    return day.cast("timestamp") + RUN_DELAY


def between_days(first_day: date, last_day: date) -> Column:
    """Return whether a staged event falls between `first_day` and `last_day`, inclusive.

    The `event_date` predicate enables partition pruning on date-partitioned tables. The `ts` predicate
    enables Parquet row group skipping when the date is a derived column.
    """
    ts_in_range = (col("ts") >= start_of_day(first_day)) & (
        col("ts") < start_of_day(last_day + DAY)
    )
    return ts_in_range & col("event_date").between(first_day, last_day)


def on_days(days: Sequence[date]) -> Column:
    """Return whether a staged event falls on one of `days`."""
    return between_days(min(days), max(days)) & col("event_date").isin(*days)
