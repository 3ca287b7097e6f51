"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = date(1970, 1, 1)


def epoch_seconds(time: Column) -> Column:
    """Convert a date or timestamp to whole seconds since 1970-01-01 00:00:00, rounded down."""
    timestamp = time.cast("timestamp_ntz")
    midnight_seconds = (
        F.unix_date(timestamp.cast("date")).cast("long") * SECONDS_PER_DAY
    )
    return (
        midnight_seconds
        + F.hour(timestamp) * SECONDS_PER_HOUR
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def epoch_micros(time: Column) -> Column:
    """Convert a date or timestamp to microseconds since 1970-01-01 00:00:00."""
    elapsed = time.cast("timestamp_ntz") - F.lit(EPOCH).cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def time_slot(time: Column, window_hours: int) -> Column:
    """Return the index of the tumbling window containing ``time``, counted from the epoch."""
    return F.floor(epoch_seconds(time) / (window_hours * SECONDS_PER_HOUR))


def to_epoch_days(time: Column) -> Column:
    """Convert a date or timestamp to fractional days since the epoch."""
    return epoch_seconds(time) / SECONDS_PER_DAY


def from_epoch_days(days: Column) -> Column:
    """Convert fractional epoch days to a timestamp; the inverse of :func:`to_epoch_days`.

    Rounds to the nearest second. Truncating would lose a second whenever floating-point error
    made the original division slightly too low.
    """
    seconds = F.rint(days * SECONDS_PER_DAY).cast("long")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def duration_days(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``: 0 for the same day, negative if reversed."""
    return F.datediff(end, start)


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``, at 86,400 seconds per day."""
    return (epoch_seconds(end) - epoch_seconds(start)) / SECONDS_PER_DAY


def has_time_of_day(df: DataFrame, *columns: str) -> bool:
    """Return whether any of the columns has a timestamp type."""
    return any(
        dtype.startswith("timestamp") for name, dtype in df.dtypes if name in columns
    )


def rate_per_day(quantity: Column, days: Column) -> Column:
    """Return the quantity per day, treating a zero-day duration as one day."""
    return quantity / F.when(days == 0, 1).otherwise(days)


def add_months(start_date: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the month as Spark does."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, min(start_date.day, monthrange(year, month + 1)[1]))


def month_number(date_col: Column) -> Column:
    """Return the calendar months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - EPOCH.year) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` value."""
    return F.add_months(F.lit(EPOCH), month_index)


def inactive_on(last_end_date: Column, as_of: Column) -> Column:
    """Return 0 if the last subscription ends strictly after ``as_of``, else 1 (also for nulls)."""
    return F.when(last_end_date > as_of, 0).otherwise(1)


def inactivity_flags(
    last_end_date: Column, as_of: Column, lookback_months: Sequence[int] = (0, 6, 12)
) -> dict[str, Column]:
    """Build an :func:`inactive_on` flag per lookback: ``inactive_now``, ``inactive_6m``, etc."""
    flags = {}
    for months in lookback_months:
        name = f"inactive_{months}m" if months else "inactive_now"
        flags[name] = inactive_on(last_end_date, F.add_months(as_of, -months))
    return flags
