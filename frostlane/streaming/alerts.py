"""Streaming jobs that raise temperature excursion alerts and match excursions to delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.temperature import deviation, is_excursion
from frostlane.functions.times import add_hours, time_bucket
from frostlane.model.tables import READINGS, STATUS_HISTORY
from frostlane.plans.summaries import get_readings_with_target
from frostlane.streaming.batch import MicroBatch
from frostlane.streaming.runner import StreamJob, run_backfill

# An excursion matches any delay reported up to this many hours before it.
DELAY_WINDOW_HOURS = 6


def raise_excursion_alerts(batch: MicroBatch) -> None:
    """Append one alert per out-of-range reading id, even for late or duplicate readings."""
    is_too_warm = F.col("temperature_c") > F.col("required_temperature_c")
    alerts = _get_excursions(batch).select(
        "reading_id",
        "shipment_id",
        "customer_id",
        "sensor_id",
        "recorded_at",
        "temperature_c",
        "deviation_c",
        F.when(is_too_warm, "WARM").otherwise("COLD").alias("direction"),
    )
    batch.by_period("excursion_alerts", "recorded_at").append_missing(
        alerts, "reading_id"
    )


def match_excursions_to_delays(batch: MicroBatch) -> None:
    """Join DELAYED events to excursions within the delay window, appending each pair once.

    Either side may arrive first, so both are stored in time-partitioned state tables. New delays
    join to all excursions in the partitions their windows overlap, while new excursions join only
    to delays from earlier micro-batches.
    """
    delays = batch.arrived.shipment_status_history.where("status = 'DELAYED'").select(
        "status_id", "shipment_id", "status_time"
    )
    excursions = _get_excursions(batch).select(
        "reading_id", "shipment_id", "recorded_at", "deviation_c"
    )
    delay_state = batch.by_period("delay_events", "status_time")
    excursion_state = batch.by_period("excursion_readings", "recorded_at")
    delays, excursions = batch.draft.write_all(
        lambda: delay_state.append_missing(delays, "status_id"),
        lambda: excursion_state.append_missing(excursions, "reading_id"),
    )
    lookback_bounds = _get_window_bounds(
        excursions, "recorded_at", -DELAY_WINDOW_HOURS
    ).toDF("status_time")
    lookahead_bounds = _get_window_bounds(
        delays, "status_time", DELAY_WINDOW_HOURS
    ).toDF("recorded_at")
    candidate_delays = delay_state.read(
        delay_state.touched_by(lookback_bounds), like=delays
    )
    candidate_excursions = excursion_state.read(
        excursion_state.touched_by(lookahead_bounds), like=excursions
    )
    prior_delays = candidate_delays.join(
        delays.select("status_id"), "status_id", "left_anti"
    )
    matches = _join_delays_to_excursions(delays, candidate_excursions).unionByName(
        _join_delays_to_excursions(prior_delays, excursions)
    )
    batch.by_period("excursions_near_delays", "status_time").write(matches)


def _get_excursions(batch: MicroBatch) -> DataFrame:
    new_readings = batch.arrived.temperature_readings
    tables = batch.warehouse_around(new_readings).replacing(
        temperature_readings=new_readings
    )
    readings = get_readings_with_target(tables, "customer_id")
    return readings.where(is_excursion()).withColumn("deviation_c", deviation())


def _get_window_bounds(df: DataFrame, time_col: str, hours: int) -> DataFrame:
    """Return both bounds of each row's time window.

    The window is shorter than a day, so its bounds identify every partition it overlaps.
    """
    return df.select(F.explode(F.array(time_col, add_hours(time_col, hours))))


def _join_delays_to_excursions(delays: DataFrame, excursions: DataFrame) -> DataFrame:
    """Range-join each delay against two time buckets rather than its shipment's full history."""
    start_bucket = time_bucket("status_time", DELAY_WINDOW_HOURS)
    window_end = add_hours("status_time", DELAY_WINDOW_HOURS)
    bucketed_df = excursions.withColumn(
        "slot", time_bucket("recorded_at", DELAY_WINDOW_HOURS)
    )
    return (
        delays.withColumn("slot", F.explode(F.array(start_bucket, start_bucket + 1)))
        .join(bucketed_df, ["shipment_id", "slot"])
        .where(F.col("recorded_at").between(F.col("status_time"), window_end))
        .select(
            "status_id",
            "reading_id",
            "shipment_id",
            "status_time",
            "recorded_at",
            "deviation_c",
        )
    )


EXCURSION_ALERTS = StreamJob("excursion_alerts", (READINGS,), raise_excursion_alerts)
EXCURSIONS_NEAR_DELAYS = StreamJob(
    "excursions_near_delays", (STATUS_HISTORY, READINGS), match_excursions_to_delays
)


def query_stream_excursion_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return one alert for each out-of-range reading in the sensor stream."""
    return run_backfill(EXCURSION_ALERTS, spark, location)


def query_stream_excursions_near_delays(
    spark: SparkSession, location: str
) -> DataFrame:
    """Return delay events joined to subsequent excursions, from the status and sensor streams."""
    return run_backfill(EXCURSIONS_NEAR_DELAYS, spark, location)
