"""Daily pickup volume forecasts per facility, for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import or_zero
from frostlane.sources.tables import Tables, load_tables

FIRST_FORECAST_DAY = date(2026, 6, 1)

# Lookback window for the network's mean daily volume. Use whole weeks to avoid day-of-week bias.
LEVEL_DAYS = 42

# Half-life and floor of the exponential decay weights used for facility and weekday shares.
HALF_LIFE_DAYS = 180
MIN_WEIGHT = 1e-6


def daily_volume_forecast(
    tables: Tables, start_date: date = FIRST_FORECAST_DAY, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and booked daily pickups for every facility with pickup history.

    Most facilities ship only a few loads a week, too few to estimate their own seasonality. The
    forecast is therefore top-down: recent network volume is allocated by weekday share and then
    by facility share. Only days before `start_date` are used for training.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    volumes_df = (
        tables.shipments.groupBy(
            F.col("origin_location_id").alias("location_id"),
            F.to_date("scheduled_pickup_at").alias("day"),
        )
        .agg(F.count("*").alias("pickups"))
        .join(tables.locations, "location_id", "left_semi")
    )
    age_days = F.col("age")
    weighted_pickups = F.col("weighted")
    volumes_df = volumes_df.withColumn("age", F.datediff(F.lit(start_date), "day"))
    weight = F.greatest(F.pow(0.5, age_days / HALF_LIFE_DAYS), F.lit(MIN_WEIGHT))
    history_df = volumes_df.where(age_days > 0).withColumn(
        "weighted", F.col("pickups") * weight
    )
    forecast = F.coalesce(
        weighted_pickups * _pickups_per_weight(history_df)[F.weekday("day")], F.lit(0.0)
    )
    return (
        history_df.groupBy("location_id")
        .agg(F.sum(weighted_pickups).alias("weighted"))
        .withColumn("day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .join(volumes_df.where(age_days <= 0), ["location_id", "day"], "left")
        .select(
            "location_id",
            F.col("day").alias("forecast_date"),
            forecast.alias("forecast_shipments"),
            or_zero("pickups").alias("actual_shipments"),
        )
    )


def _pickups_per_weight(history_df: DataFrame) -> Column:
    """Return expected pickups per unit of weighted historical volume, indexed by weekday."""
    age_days = F.col("age")
    weighted_pickups = F.col("weighted")
    recent_pickups = F.sum(
        F.when(age_days <= LEVEL_DAYS, F.col("pickups")).otherwise(0)
    )
    weekly_volume = 7 * recent_pickups / F.least(F.max(age_days), F.lit(LEVEL_DAYS))
    total = F.sum(weighted_pickups)
    shares = [
        F.sum(F.when(F.weekday("day") == weekday, weighted_pickups)) / total
        for weekday in range(7)
    ]
    return history_df.agg(
        F.array(*[weekly_volume * share / total for share in shares])
    ).scalar()


def query_daily_volume_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return four weeks of forecast and actual daily pickups per facility."""
    return daily_volume_forecast(load_tables(spark, location))
