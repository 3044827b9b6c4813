"""Detect stuck or drifting sensors so that their excursions can be discounted.

A stuck sensor repeats its last value far more often than noise explains. A drifting sensor deviates
steadily from the target temperature over months, whereas a real excursion ends with its trip.
Baselines are fleet-wide medians, which are robust to a small number of faulty sensors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import clip, or_zero, sum_columns
from frostlane.functions.temperature import is_plausible
from frostlane.functions.times import time_bucket
from frostlane.operators.keyed import count_by
from frostlane.plans.excursions import excursion_readings
from frostlane.plans.summaries import get_temperature_targets
from frostlane.plans.telemetry import build_sensor_series
from frostlane.sources.scratch import Scratch
from frostlane.sources.tables import Tables, load_tables

# Threshold for flagging a sensor, in standard errors.
ALARM_SCORE = 5.0

# Minimum sample sizes: consecutive reading pairs for a verdict, and trip-weeks for a trend.
MIN_STEPS = 8
MIN_SEGMENTS = 8

# Clip offsets to this limit so that a real refrigeration failure is not mistaken for drift.
MAX_OFFSET_C = 5.0

# An ingestion lag longer than this indicates that the sensor's clock was reset.
MAX_CLOCK_LAG_DAYS = 365

# Cap on the baseline repeat rate. A higher rate is unhealthy even if it is the fleet median.
MAX_BASELINE_REPEAT_RATE = 0.25

_COUNT_COLUMNS = (
    "reading_count",
    "empty_readings",
    "error_code_readings",
    "bad_clock_readings",
)


def faulty_sensor_detection(
    tables: Tables, max_clock_lag_days: int = MAX_CLOCK_LAG_DAYS
) -> DataFrame:
    """Return one row per sensor with a `verdict`: STUCK, DRIFTING, OK or TOO_FEW_READINGS.

    A fault requires both statistical significance and a large effect size. A sensor is stuck if
    its repeat rate is significantly high and at least three times the fleet median. It is drifting
    if its trend is significant and its total drift exceeds twice the fleet's median residual
    standard deviation (`scatter`).

    `reading_count` includes every reading, and the next three columns count those with a null
    value, an error code or a reset clock. Repeats are counted over all values, including error
    codes and dry goods. Only the trend requires a plausible value, a target and a valid timestamp.
    `excursion_readings` counts the sensor's alarms in the excursion reports.
    """
    profiles_df = Scratch(tables.spark, "sensors").save(
        _build_sensor_profiles(tables, max_clock_lag_days)
    )
    repeat_rate = F.col("repeat_share")
    baseline_rate = F.col("fleet.repeat_share")
    baseline_stddev = F.col("fleet.scatter")
    # The arcsine transform stabilises the variance of a proportion, even for low repeat rates.
    excess_repeats = F.asin(F.sqrt(repeat_rate)) - F.asin(F.sqrt(baseline_rate))
    stddev = F.greatest("scatter", baseline_stddev)
    scored_df = profiles_df.withColumn(
        "fleet", _fleet_baselines(profiles_df)
    ).withColumns(
        {
            "stuck_score": 2 * F.sqrt("steps") * excess_repeats,
            "drift_score": F.abs("slope") * F.sqrt("day_spread") / stddev,
            "drift_c": F.col("slope") * F.col("days_in_service"),
        }
    )
    is_stuck = (F.col("stuck_score") > ALARM_SCORE) & (repeat_rate >= 3 * baseline_rate)
    is_drifting = (F.col("drift_score") > ALARM_SCORE) & (
        F.abs("drift_c") > 2 * baseline_stddev
    )
    verdict = (
        F.when(F.col("steps") < MIN_STEPS, "TOO_FEW_READINGS")
        .when(is_stuck, "STUCK")
        .when(is_drifting, "DRIFTING")
        .otherwise("OK")
    )
    metric_columns = [
        "repeat_share",
        "stuck_score",
        "mean_offset_c",
        "drift_c",
        "drift_score",
    ]
    return scored_df.select(
        "sensor_id",
        verdict.alias("verdict"),
        *_COUNT_COLUMNS,
        "excursion_readings",
        *[F.round(name, 4).alias(name) for name in metric_columns],
    )


def _fleet_baselines(profiles_df: DataFrame) -> Column:
    """Return the median `repeat_share` and `scatter`, kept above zero for low-noise fleets."""
    median_rate = F.percentile_approx(F.expr("(repeats + 0.5) / (steps + 1)"), 0.5)
    baselines = F.struct(
        F.least(median_rate, F.lit(MAX_BASELINE_REPEAT_RATE)).alias("repeat_share"),
        F.greatest(F.percentile_approx("scatter", 0.5), F.lit(0.05)).alias("scatter"),
    )
    return profiles_df.where(F.col("steps") >= MIN_STEPS).agg(baselines).scalar()


def _build_sensor_profiles(tables: Tables, max_clock_lag_days: int) -> DataFrame:
    bad_clock = F.datediff("created_at", "recorded_at") > max_clock_lag_days
    readings_df = tables.temperature_readings.withColumn("bad_clock", bad_clock).drop(
        "created_at"
    )
    conditions = [
        F.lit(True),
        F.isnull("temperature_c"),
        ~is_plausible(),
        F.col("bad_clock"),
    ]
    counts = [
        F.count_if(cond).alias(name) for cond, name in zip(conditions, _COUNT_COLUMNS)
    ]
    excursion_counts_df = count_by(
        excursion_readings(tables), ["sensor_id"], "excursion_readings"
    )
    series_df = build_sensor_series(
        readings_df.dropna(subset="temperature_c"),
        get_temperature_targets(tables),
        "left",
    )
    return (
        readings_df.groupBy("sensor_id")
        .agg(*counts)
        .join(excursion_counts_df, "sensor_id", "left")
        .join(_compute_repeat_and_drift_stats(series_df), "sensor_id", "left")
        .withColumns(
            {name: or_zero(name) for name in ("excursion_readings", "steps", "repeats")}
        )
    )


def _compute_repeat_and_drift_stats(series_df: DataFrame) -> DataFrame:
    """Compute each sensor's repeat rate and fit a linear trend to its offsets from the target.

    Readings within a trip are correlated, so the regression uses one point per trip and week.
    """
    offset = clip(
        F.expr("temperature_c - required_temperature_c"), -MAX_OFFSET_C, MAX_OFFSET_C
    )
    week = (time_bucket("recorded_at", 7 * 24) * 7).alias("day")
    weekly_df = series_df.groupBy("shipment_id", "sensor_id", week).agg(
        F.count("next").alias("steps"),
        F.count_if(F.col("next.temperature_c") == F.col("temperature_c")).alias(
            "repeats"
        ),
        F.avg(F.when(is_plausible() & ~F.col("bad_clock"), offset)).alias("offset"),
    )
    num_points = F.count("offset")
    day = F.when(F.isnotnull("offset"), F.col("day"))
    has_min_points = num_points >= MIN_SEGMENTS
    slope = F.regr_slope("offset", "day")
    residual_ss = F.abs(
        F.regr_syy("offset", "day") - slope * F.regr_sxy("offset", "day")
    )
    return weekly_df.groupBy("sensor_id").agg(
        *sum_columns("steps", "repeats"),
        F.try_divide(F.sum("repeats"), F.sum("steps")).alias("repeat_share"),
        F.avg("offset").alias("mean_offset_c"),
        F.when(has_min_points, slope).alias("slope"),
        F.when(has_min_points, F.sqrt(F.try_divide(residual_ss, num_points - 2))).alias(
            "scatter"
        ),
        F.regr_sxx("offset", "day").alias("day_spread"),
        (F.max(day) - F.min(day)).alias("days_in_service"),
    )


def query_faulty_sensor_detection(spark: SparkSession, location: str) -> DataFrame:
    """Flag stuck or drifting sensors and count each sensor's excursion readings."""
    return faulty_sensor_detection(load_tables(spark, location))
