"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    hour,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    transform,
    trunc,
    unix_date,
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def time_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal. A plain ``lit`` would shift it by the local zone offset."""
    if value.tzinfo is not None:
        raise ValueError(f"times are stored without a zone, got {value.isoformat()}")
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for time windows and watermarks."""
    return f"{duration.days} days {duration.seconds} seconds {duration.microseconds} microseconds"


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(timedelta(days=1))


def epoch_micros(column: str) -> Column:
    """Convert the timestamp in ``column`` to microseconds since 1970-01-01 00:00:00."""
    return micros_between(time_literal(EPOCH), col(column))


def truncate_to_date(column: str) -> Column:
    """Return the calendar date of the timestamp in ``column``."""
    return col(column).cast("date")


def truncate_to_hour(column: str) -> Column:
    """Truncate the timestamp in ``column`` to the hour."""
    return truncate_to_date(column).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(column)
    )


def time_bucket_index(column: str, bucket_size: timedelta) -> Column:
    """Return the index of the ``bucket_size`` interval, counted from the epoch, that contains the timestamp."""
    bucket_micros = lit(max(to_micros(bucket_size), 1))
    return call_function(
        "div",
        epoch_micros(column) - pmod(epoch_micros(column), bucket_micros),
        bucket_micros,
    )


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of the calendar dates from ``start`` to ``end``, inclusive."""
    days = sequence(unix_date(start.cast("date")), unix_date(end.cast("date")))
    return transform(days, date_from_unix_date)


def truncate_to_week(column: str) -> Column:
    """Return the Monday on or before the timestamp in ``column``."""
    return trunc(truncate_to_date(column), "week")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month of the timestamp in ``column``."""
    return trunc(truncate_to_date(column), "month")


def in_period(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Return whether the timestamp in ``column`` is in ``[start, end)``. ``None`` leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= time_literal(start)
    if end is not None:
        condition &= col(column) < time_literal(end)
    return condition
