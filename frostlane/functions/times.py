"""Timestamp, duration and calendar expressions in UTC with microsecond precision."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostlane.functions.numbers import rounded_ratio

MICROS_PER_HOUR = 3_600_000_000


def start_of_day(day: date) -> Column:
    """Return the midnight timestamp at the start of `day`."""
    return F.lit(day.isoformat()).cast("timestamp")


def start_of_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp, "month")


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp; `hours` may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * F.lit(MICROS_PER_HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from `start` to `end` as a double."""
    return micros_between(start, end) / MICROS_PER_HOUR


def micros_to_hours(micros: Column, scale: int = 2) -> Column:
    """Convert a duration in microseconds to decimal hours."""
    return rounded_ratio(micros, F.lit(MICROS_PER_HOUR), precision=12, scale=scale)


def mean_hours(micros: Column) -> Column:
    """Average the non-null durations, returning hours to two decimal places.

    The sum uses a decimal because 100 million trip durations in microseconds overflow a bigint.
    """
    hour_micros = F.lit(MICROS_PER_HOUR)
    total = F.sum(micros.cast("decimal(19,0)"))
    return rounded_ratio(
        total, F.count(micros).cast("decimal(14,0)") * hour_micros, precision=12
    )


def time_bucket(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the timestamp's `hours`-long tumbling window, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    width = F.lit(hours * MICROS_PER_HOUR)
    return F.call_function("div", micros - F.pmod(micros, width), width)
