"""Streaming jobs that ingest sensor samples, aggregate them daily and detect reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.functions.numbers import rounded_ratio
from frostlane.functions.rules import failure_reasons, row_violation_conditions
from frostlane.functions.times import add_hours, time_bucket
from frostlane.model.tables import READINGS, SAMPLE_KEY
from frostlane.operators.keyed import first_per_key, find_duplicate_keys
from frostlane.operators.parents import find_missing_parents, format_orphan_reason
from frostlane.operators.sifting import split_by_candidate_keys, sparse_left_join
from frostlane.policy import MAX_UPLOAD_DELAY_HOURS
from frostlane.sources.store import Release
from frostlane.streaming.batch import ChangeLog, MicroBatch
from frostlane.streaming.runner import StreamJob, run_backfill

# Consecutive readings more than this many hours apart count as a sensor gap.
SENSOR_GAP_HOURS = 6

_SERIES_KEY = ("shipment_id", "sensor_id")

# Intervals in which a sensor reported. `silent_until` is the start of its next interval, if any.
SENSOR_COVERAGE = ChangeLog("sensor_coverage", (*_SERIES_KEY, "heard_from"))


def ingest_readings(batch: MicroBatch) -> None:
    """Deduplicate valid readings by sample key, keeping the lowest id; quarantine invalid rows.

    Unknown shipments and duplicate samples are detected from the key columns alone. Most rows
    have neither problem, so their full contents are shuffled only for the partitioned write.
    """
    readings, [shipment_fk] = batch.arrived.temperature_readings, READINGS.foreign_keys
    orphan_keys = find_missing_parents(
        readings, shipment_fk, batch.warehouse_around(readings)
    )
    orphan_keys = orphan_keys.select(
        shipment_fk.column, F.lit(format_orphan_reason(shipment_fk)).alias("reason")
    )
    checked_df = sparse_left_join(
        readings, batch.scratch.save(orphan_keys), [shipment_fk.column]
    ).withColumn(
        "reason",
        F.coalesce(failure_reasons(row_violation_conditions(READINGS)), "reason"),
    )
    quarantine = batch.by_period("rejected_temperature_readings", "created_at")
    batch.draft.write_all(
        lambda: _upsert_samples(
            batch, checked_df.where("reason IS NULL").drop("reason")
        ),
        lambda: quarantine.append_missing(
            checked_df.where("reason IS NOT NULL"), "reading_id"
        ),
    )


def _deduplicate_samples(batch: MicroBatch, valid_df: DataFrame) -> DataFrame:
    """Keep the reading with the lowest id for each sample key.

    Duplicate candidates are found by key hash; a collision only adds rows to the exact comparison.
    """
    key_hash = F.xxhash64(*SAMPLE_KEY).alias("sample")
    duplicate_hashes = find_duplicate_keys(
        batch.arrived.temperature_readings.select(key_hash), ["sample"]
    )
    candidates_df, unique_df = split_by_candidate_keys(
        valid_df.select("*", key_hash), batch.scratch.save(duplicate_hashes), ["sample"]
    )
    deduplicated_df = first_per_key(
        candidates_df.drop("sample"), SAMPLE_KEY, ["reading_id"]
    )
    return unique_df.drop("sample").unionByName(deduplicated_df)


def _upsert_samples(batch: MicroBatch, valid_df: DataFrame) -> None:
    """Upsert samples, rewriting a partition only if a lower reading id replaces one of its rows."""
    table = batch.by_period(READINGS.name, "recorded_at")
    join_keys = list(SAMPLE_KEY)
    samples = _deduplicate_samples(batch, valid_df)
    affected_partitions = table.touched_by(batch.arrived.temperature_readings)
    if not affected_partitions:
        table.write(samples)
        return
    existing_df = table.read(affected_partitions, like=valid_df).select(
        *join_keys, F.col("reading_id").alias("held_id")
    )
    upserts = samples.join(existing_df, join_keys, "left").where(
        "held_id IS NULL OR reading_id < held_id"
    )
    upserts = batch.scratch.save(upserts)
    partitions_to_rewrite = table.touched_by(upserts.where("held_id IS NOT NULL"))
    unchanged_df = table.read(partitions_to_rewrite, like=valid_df).join(
        upserts, join_keys, "left_anti"
    )
    table.write(
        unchanged_df.unionByName(upserts.drop("held_id")).select(*valid_df.columns),
        partitions_to_rewrite,
    )


def log_daily_temperature(batch: MicroBatch) -> None:
    """Aggregate deduplicated on-time readings by shipment and day; store late ones separately.

    Lateness depends on the row's timestamps, not on arrival order. Counted readings are kept in
    a time-partitioned state table, so a duplicate is detected however late it arrives.
    """
    readings = batch.arrived.temperature_readings
    is_late = F.col("created_at") > add_hours("recorded_at", MAX_UPLOAD_DELAY_HOURS)
    on_time_df = readings.where(~is_late & F.isnotnull("temperature_c")).select(
        "reading_id",
        "shipment_id",
        F.to_date("recorded_at").alias("reading_date"),
        "temperature_c",
    )
    late_table = batch.by_period("late_readings", "created_at")
    batch.draft.write_all(
        lambda: _update_daily_temperature(batch, on_time_df),
        lambda: late_table.append_missing(readings.where(is_late), "reading_id"),
    )


def _update_daily_temperature(batch: MicroBatch, on_time_df: DataFrame) -> None:
    dedup_state = batch.by_period("counted_readings", "reading_date")
    partial_aggs = dedup_state.append_missing(on_time_df, "reading_id").selectExpr(
        "shipment_id",
        "reading_date",
        "1L AS reading_count",
        "temperature_c AS minimum_temperature_c",
        "temperature_c AS maximum_temperature_c",
        "temperature_c AS temperature_sum_c",
    )
    batch.by_period("daily_temperature", "reading_date").merge(
        partial_aggs, _merge_daily_aggregates
    )


def _merge_daily_aggregates(entries: DataFrame) -> DataFrame:
    temperature_sum = F.sum("temperature_sum_c")
    reading_count = F.sum("reading_count")
    return entries.groupBy("shipment_id", "reading_date").agg(
        reading_count.alias("reading_count"),
        F.min("minimum_temperature_c").alias("minimum_temperature_c"),
        F.max("maximum_temperature_c").alias("maximum_temperature_c"),
        rounded_ratio(temperature_sum, reading_count, precision=5).alias(
            "mean_temperature_c"
        ),
        temperature_sum.cast("decimal(18,2)").alias("temperature_sum_c"),
    )


def track_sensor_silences(batch: MicroBatch) -> None:
    """Update each sensor's coverage intervals, from which its reporting gaps are derived.

    A late reading can extend, merge or add intervals, which shortens, closes or splits a gap.
    No gap fits inside a `SENSOR_GAP_HOURS` bucket, so readings are pre-aggregated to one interval
    per bucket. This leaves at most four rows per series per day, regardless of sampling rate.
    """
    readings = batch.arrived.temperature_readings
    new_intervals = (
        readings.groupBy(*_SERIES_KEY, time_bucket("recorded_at", SENSOR_GAP_HOURS))
        .agg(
            F.min("recorded_at").alias("heard_from"),
            F.max("recorded_at").alias("heard_until"),
        )
        .select(*_SERIES_KEY, "heard_from", "heard_until")
    )
    next_start = F.lead("heard_from").over(
        Window.partitionBy(*_SERIES_KEY).orderBy("heard_from")
    )
    existing_intervals = batch.current_rows(
        SENSOR_COVERAGE,
        readings.select(*_SERIES_KEY),
        like=new_intervals.withColumn("silent_until", next_start),
    )
    merged_intervals = _merge_coverage_intervals(
        existing_intervals.drop("silent_until").unionByName(new_intervals)
    )
    batch.record(
        SENSOR_COVERAGE,
        merged_intervals.withColumn("silent_until", next_start),
        existing_intervals,
    )


def _find_sensor_gaps(release: Release) -> DataFrame:
    gaps = SENSOR_COVERAGE.read(release).where("silent_until IS NOT NULL")
    return gaps.selectExpr(*_SERIES_KEY, "heard_until AS silent_from", "silent_until")


def _merge_coverage_intervals(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_SERIES_KEY).orderBy("heard_from", "heard_until")
    prev_end = F.max("heard_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "resumes", F.col("heard_from") > add_hours(prev_end, SENSOR_GAP_HOURS)
        )
        .withColumn("span_no", F.count_if("resumes").over(window))
        .groupBy(*_SERIES_KEY, "span_no")
        .agg(
            F.min("heard_from").alias("heard_from"),
            F.max("heard_until").alias("heard_until"),
        )
        .drop("span_no")
    )


INGEST_READINGS = StreamJob(READINGS.name, (READINGS,), ingest_readings)
DAILY_TEMPERATURE = StreamJob("daily_temperature", (READINGS,), log_daily_temperature)
SENSOR_GAPS = StreamJob(
    "sensor_silences", (READINGS,), track_sensor_silences, _find_sensor_gaps
)


def query_stream_ingest_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid, deduplicated samples from the sensor stream."""
    return run_backfill(INGEST_READINGS, spark, location).select(
        "reading_id", *SAMPLE_KEY, "temperature_c"
    )


def query_stream_daily_temperature(spark: SparkSession, location: str) -> DataFrame:
    """Return daily temperature aggregates per shipment from the sensor stream."""
    return run_backfill(DAILY_TEMPERATURE, spark, location).drop("temperature_sum_c")


def query_stream_sensor_silences(spark: SparkSession, location: str) -> DataFrame:
    """Return the reporting gaps for each shipment and sensor."""
    return run_backfill(SENSOR_GAPS, spark, location)
