"""Column expressions for temperature deviations and sampling schedules."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostlane.functions.times import micros_between
from frostlane.model.tables import READINGS
from frostlane.policy import TOLERANCE_C


def deviation(temperature_col: str = "temperature_c") -> Column:
    """Return the absolute deviation from the target temperature, in degrees Celsius."""
    return F.abs(F.col(temperature_col) - F.col("required_temperature_c"))


def is_excursion(tolerance: Decimal = TOLERANCE_C) -> Column:
    """Check whether the deviation exceeds `tolerance`; null if the reading or target is null."""
    return deviation() > F.lit(tolerance)


def is_plausible() -> Column:
    """Check whether the reading is within the sensor's range rather than an error code."""
    return F.expr(READINGS.rules["temperature_c"])


def can_schedule_samples() -> Column:
    """Check whether the target temperature, actual pickup and scheduled delivery are all set."""
    return (
        F.col("required_temperature_c").isNotNull()
        & F.col("actual_pickup_at").isNotNull()
        & F.col("scheduled_delivery_at").isNotNull()
    )


def sample_timestamp(reading_no: Column, num_samples: int) -> Column:
    """Return the scheduled timestamp of sample `reading_no` out of `num_samples`.

    Samples are evenly spaced between actual pickup and scheduled delivery, excluding the endpoints.
    The offset is rounded half away from zero to the microsecond using integer arithmetic.
    """
    scaled = micros_between("actual_pickup_at", "scheduled_delivery_at") * reading_no
    intervals = num_samples + 1
    adjusted = F.when(scaled < 0, scaled - intervals // 2).otherwise(
        scaled + intervals // 2
    )
    offset = F.call_function("div", adjusted, F.lit(intervals))
    return F.timestamp_micros(F.unix_micros("actual_pickup_at") + offset)
