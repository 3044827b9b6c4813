"""Tiered telemetry retention by month: recent samples stay raw, older ones become daily rollups."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import FrostlaneError
from frostlane.functions.numbers import rounded_ratio, sum_columns
from frostlane.functions.times import start_of_day, start_of_month
from frostlane.model.tables import SAMPLE_KEY
from frostlane.operators.keyed import first_per_key
from frostlane.policy import REPORTING_YEAR_START
from frostlane.sources.store import Release, TableStore
from frostlane.sources.tables import load_tables, create_scratch_store

RAW_TIER = "telemetry_raw"
DAILY_TIER = "telemetry_daily"


def telemetry_retention(
    readings_df: DataFrame,
    store: TableStore,
    keep_from: date = REPORTING_YEAR_START,
    allow_shrinking: bool = False,
) -> DataFrame:
    """Write each month of readings to its retention tier and summarise all stored telemetry.

    Samples are deduplicated, keeping the lowest reading id. Each month in the input overwrites
    that partition in both tiers, so pass complete months; other partitions are unchanged.
    Raises `FrostlaneError` if a month's sample count would drop, unless `allow_shrinking` is set.
    """
    if keep_from.day != 1:
        raise FrostlaneError(
            "samples are kept by whole months; start on the first of a month"
        )
    samples_df = first_per_key(readings_df, SAMPLE_KEY, ["reading_id"])
    is_recent = F.col("recorded_at") >= start_of_day(keep_from)
    raw_df = samples_df.where(is_recent)
    older_df = _to_partial_aggregates(samples_df.where(~is_recent))
    daily_df = older_df.groupBy("shipment_id", "sensor_id", "recorded_on").agg(
        *_merge_aggregates()
    )
    previous_release = store.current()
    overwrite_months = []
    if RAW_TIER in previous_release:
        months = (
            readings_df.select(start_of_month("recorded_at").cast("string"))
            .distinct()
            .collect()
        )
        overwrite_months = [month for (month,) in months]
    with store.publish() as draft:
        for tier in (RAW_TIER, DAILY_TIER):
            draft.drop(tier, overwrite_months)
        draft.write_all(
            lambda: draft.append_partitioned(
                RAW_TIER, raw_df, start_of_month("recorded_at")
            ),
            lambda: draft.append_partitioned(
                DAILY_TIER, daily_df, start_of_month("recorded_on")
            ),
        )
        if overwrite_months and not allow_shrinking:
            _check_no_sample_loss(previous_release, draft, overwrite_months)
    return summarise_stored_telemetry(draft)


def summarise_stored_telemetry(
    release: Release, months: list[str] | None = None
) -> DataFrame:
    """Aggregate stored counts and temperatures by month and tier, optionally limited to `months`."""
    raw_df = _to_partial_aggregates(release.read(RAW_TIER, months)).withColumn(
        "tier", F.lit("RAW")
    )
    daily_df = release.read(DAILY_TIER, months).withColumn("tier", F.lit("DAILY"))
    mean = rounded_ratio(
        F.col("temperature_sum_c"), F.col("measured_count"), precision=5
    )
    return (
        raw_df.unionByName(daily_df)
        .groupBy(start_of_month("recorded_on").alias("recorded_month"), "tier")
        .agg(F.count("*").alias("stored_rows"), *_merge_aggregates())
        .withColumn("mean_temperature_c", mean)
        .drop("temperature_sum_c", "measured_count")
    )


def _check_no_sample_loss(
    old_release: Release, new_release: Release, months: list[str]
) -> None:
    old_counts, new_counts = (
        dict(
            summarise_stored_telemetry(release, months)
            .select("recorded_month", "sample_count")
            .collect()
        )
        for release in (old_release, new_release)
    )
    for month in sorted(old_counts):
        if new_counts[month] < old_counts[month]:
            raise FrostlaneError(
                f"{month:%Y-%m} would shrink from {old_counts[month]} samples to {new_counts[month]}"
            )


def _to_partial_aggregates(samples_df: DataFrame) -> DataFrame:
    """Convert each sample to a partial aggregate. Unlike means, sums and counts merge exactly."""
    return samples_df.selectExpr(
        "shipment_id",
        "sensor_id",
        "to_date(recorded_at) AS recorded_on",
        "1L AS sample_count",
        "bigint(temperature_c IS NOT NULL) AS measured_count",
        "temperature_c AS temperature_sum_c",
        "temperature_c AS minimum_temperature_c",
        "temperature_c AS maximum_temperature_c",
    )


def _merge_aggregates() -> list[Column]:
    return [
        *sum_columns("sample_count", "measured_count", "temperature_sum_c"),
        F.min("minimum_temperature_c").alias("minimum_temperature_c"),
        F.max("maximum_temperature_c").alias("maximum_temperature_c"),
    ]


def query_telemetry_retention(spark: SparkSession, location: str) -> DataFrame:
    """Write both telemetry tiers to a scratch store and return a monthly summary."""
    readings_df = load_tables(spark, location).temperature_readings
    return telemetry_retention(readings_df, create_scratch_store(spark, "telemetry"))
