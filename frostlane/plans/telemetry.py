"""Time series analysis of readings: excursion episodes, exposure, trip phases and resampling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import percentage
from frostlane.functions.temperature import deviation, is_excursion, is_plausible
from frostlane.functions.times import MICROS_PER_HOUR, micros_between
from frostlane.operators.asof import as_of_join
from frostlane.operators.slices import Slices
from frostlane.plans.derivations import explode_planned_samples
from frostlane.plans.summaries import get_temperature_targets
from frostlane.policy import SAMPLES_PER_TRIP, TOLERANCE_C
from frostlane.sources.tables import Tables, load_tables

# The conventional activation energy for spoilage, 83.144 kJ/mol, divided by the gas constant.
ACTIVATION_KELVIN = 10_000.0
CELSIUS_TO_KELVIN_OFFSET = 273.15

# Temperatures are clamped to this minimum so a mistyped target still has a positive spoilage rate.
MIN_TEMPERATURE_KELVIN = 100.0


def get_plausible_readings(tables: Tables) -> DataFrame:
    """Return readings with a plausible temperature, dropping the unused `created_at` column."""
    return tables.temperature_readings.where(is_plausible()).drop("created_at")


def get_sensor_series(tables: Tables) -> DataFrame:
    """Return one plausible reading per sensor and timestamp, with its target and `next` reading.

    Resent samples are deduplicated by keeping the lowest id. `next` is a struct with the time and
    temperature, and is null for the sensor's last reading on that shipment.
    """
    return build_sensor_series(
        get_plausible_readings(tables), get_temperature_targets(tables)
    )


def build_sensor_series(
    readings: DataFrame, per_shipment: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build a series like `get_sensor_series` from any readings and one-row-per-shipment table."""
    slices = Slices.plan(readings, "shipment_id", ["sensor_id", "recorded_at"])
    sample = F.struct("sensor_id", "recorded_at", "temperature_c")
    samples = slices.with_next(
        slices.arrange(readings, keep_lowest="reading_id"), "next", sample
    )
    return slices.join(
        samples.withColumn("next", _if_same_sensor("next")), per_shipment, how
    )


def thermal_exposure(tables: Tables, tolerance: Decimal = TOLERANCE_C) -> DataFrame:
    """Compute excursion duration and magnitude for each shipment and sensor.

    Each reading applies until the sensor's next one, with no gap limit; the last has zero duration.
    `degree_hours` weights the excursion time by the degrees beyond the tolerance.
    """
    duration_us = F.coalesce(
        micros_between("recorded_at", "next.recorded_at"), F.lit(0)
    )
    excursion_us = F.when(is_excursion(tolerance), duration_us).otherwise(0)
    excess_c = (deviation() - F.lit(tolerance)).cast("double")
    weighted_excess = F.when(is_excursion(tolerance), duration_us * excess_c).otherwise(
        0
    )
    return (
        get_sensor_series(tables)
        .groupBy("shipment_id", "sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            (F.sum(duration_us) / MICROS_PER_HOUR).alias("covered_hours"),
            (F.sum(excursion_us) / MICROS_PER_HOUR).alias("excursion_hours"),
            (F.sum(weighted_excess) / MICROS_PER_HOUR).alias("degree_hours"),
            (F.max(duration_us) / MICROS_PER_HOUR).alias("longest_gap_hours"),
        )
    )


def mean_kinetic_temperature(tables: Tables) -> DataFrame:
    """Compute the constant temperature that would cause the same spoilage as each shipment's trip.

    Spoilage accelerates exponentially with temperature (Arrhenius equation), so an arithmetic mean
    understates short warm spikes. Readings from all sensors are weighted by duration.
    `spoilage_factor` is the ratio of the observed spoilage rate to the rate at the target.
    """
    duration_us = micros_between("recorded_at", "next.recorded_at").cast("double")
    temperature = F.col("temperature_c").cast("double")
    target = F.col("target_temperature_c")
    weighted_averages = (
        get_sensor_series(tables)
        .where("next IS NOT NULL")
        .groupBy(
            "shipment_id", F.col("required_temperature_c").alias("target_temperature_c")
        )
        .agg(
            (F.sum(duration_us * temperature) / F.sum(duration_us)).alias(
                "mean_temperature_c"
            ),
            (
                F.sum(duration_us * _spoilage_rate(temperature)) / F.sum(duration_us)
            ).alias("rate"),
        )
    )
    kinetic_temperature = -ACTIVATION_KELVIN / F.log("rate") - CELSIUS_TO_KELVIN_OFFSET
    return (
        weighted_averages.withColumn("kinetic_temperature_c", kinetic_temperature)
        .withColumn("spoilage_factor", F.col("rate") / _spoilage_rate(target))
        .drop("rate")
    )


def excursion_episodes(tables: Tables, tolerance: Decimal = TOLERANCE_C) -> DataFrame:
    """Group a sensor's consecutive excursions into episodes, with start, end, recovery and peak.

    Only an in-range reading ends an episode; gaps, nulls and error codes do not. All readings in
    an episode therefore share the same next in-range reading, which is found in a single pass in
    reverse time order.
    """
    readings = get_plausible_readings(tables).withColumn(
        "backwards", -F.unix_micros("recorded_at")
    )
    slices = Slices.plan(readings, "shipment_id", ["sensor_id", "backwards"])
    samples = slices.join(
        slices.arrange(readings, keep_lowest="reading_id"),
        get_temperature_targets(tables),
    )
    in_range_reading = F.when(
        ~is_excursion(tolerance), F.struct("sensor_id", "recorded_at")
    )
    episodes = (
        slices.with_last_seen(samples, "recovery", in_range_reading)
        .where(is_excursion(tolerance))
        .withColumn("recovered_at", _if_same_sensor("recovery")["recorded_at"])
        .groupBy("shipment_id", "sensor_id", "recovered_at")
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            F.count("*").alias("reading_count"),
            F.max(deviation()).alias("peak_deviation_c"),
        )
    )
    return episodes.select(
        "shipment_id",
        "sensor_id",
        "started_at",
        "ended_at",
        "recovered_at",
        "reading_count",
        "peak_deviation_c",
    )


def excursions_by_status(tables: Tables, tolerance: Decimal = TOLERANCE_C) -> DataFrame:
    """Count readings and excursions by the shipment's status at the time of the reading.

    Exact duplicates are counted once; resent samples and implausible values are included.
    """
    events = tables.shipment_status_history.selectExpr(
        "shipment_id", "status_time AS at", "status_id AS id", "status"
    )
    readings = tables.temperature_readings.where(
        "temperature_c IS NOT NULL"
    ).selectExpr(
        "shipment_id", "recorded_at AS at", "reading_id AS id", "temperature_c"
    )
    targets = get_temperature_targets(tables)
    readings_with_status = as_of_join(
        readings,
        events,
        "shipment_id",
        ["at", "id"],
        "status",
        distinct=True,
        per_key=targets,
    )
    per_shipment = (
        readings_with_status.fillna({"status": "NO_EVENT"})
        .groupBy("status", "shipment_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_excursion(tolerance)).alias("outside"),
        )
    )
    return per_shipment.groupBy("status").agg(
        F.sum("readings").alias("reading_count"),
        F.sum("outside").alias("excursion_readings"),
        F.count_if(F.col("outside") > 0).alias("excursion_shipments"),
        percentage(F.sum("outside"), F.sum("readings")).alias("excursion_pct"),
    )


def temperature_on_grid(
    tables: Tables, samples: int = SAMPLES_PER_TRIP, tolerance: Decimal = TOLERANCE_C
) -> DataFrame:
    """Forward-fill each trip's readings, from any sensor, onto its planned sample times.

    The lowest id breaks timestamp ties. Values are null before the first reading.
    """
    grid = explode_planned_samples(tables.shipments, samples).selectExpr(
        "shipment_id",
        "recorded_at",
        "bigint(reading_no) AS rank",
        "required_temperature_c",
    )
    readings = tables.temperature_readings.where(
        "temperature_c IS NOT NULL"
    ).selectExpr(
        "shipment_id",
        "recorded_at",
        "~reading_id AS rank",
        "(reading_id, temperature_c) AS last",
    )
    return as_of_join(
        grid, readings, "shipment_id", ["recorded_at", "rank"], "last"
    ).select(
        "shipment_id",
        F.col("rank").cast("int").alias("reading_no"),
        F.col("recorded_at").alias("grid_at"),
        "last.*",
        (deviation("last.temperature_c") > F.lit(tolerance)).alias("is_excursion"),
    )


def _spoilage_rate(celsius: Column) -> Column:
    return F.exp(
        -ACTIVATION_KELVIN
        / F.greatest(celsius + CELSIUS_TO_KELVIN_OFFSET, F.lit(MIN_TEMPERATURE_KELVIN))
    )


def _if_same_sensor(reading_column: str) -> Column:
    """Null out a reading from a different sensor, since a shipment's sensors share one series."""
    other_reading = F.col(reading_column)
    return F.when(other_reading["sensor_id"] == F.col("sensor_id"), other_reading)


def query_thermal_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return excursion duration and magnitude for each shipment and sensor."""
    return thermal_exposure(load_tables(spark, location))


def query_excursion_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return excursion episodes, with start, end, recovery and peak deviation."""
    return excursion_episodes(load_tables(spark, location))


def query_excursions_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Count excursions by the shipment's status when they occurred."""
    return excursions_by_status(load_tables(spark, location))


def query_temperature_on_grid(spark: SparkSession, location: str) -> DataFrame:
    """Resample each trip's telemetry to its planned sample times."""
    return temperature_on_grid(load_tables(spark, location))


def query_mean_kinetic_temperature(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean kinetic temperature and spoilage factor of each shipment."""
    return mean_kinetic_temperature(load_tables(spark, location))
