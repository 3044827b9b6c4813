"""Data freshness metrics: the arrival lag of status events and temperature readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import percentage
from frostlane.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    start_of_month,
    micros_to_hours,
)
from frostlane.model.tables import READINGS, STATUS_HISTORY
from frostlane.operators.tally import union_all
from frostlane.policy import MAX_UPLOAD_DELAY_HOURS
from frostlane.sources.tables import Tables, load_tables

_EVENT_TIME_COLUMNS = {STATUS_HISTORY: "status_time", READINGS: "recorded_at"}


def profile_arrival_lag(
    tables: Tables, max_lag_hours: int = MAX_UPLOAD_DELAY_HOURS
) -> DataFrame:
    """Count late-arriving rows and rows with negative lag (clock skew) by table and arrival month.

    This shows how long daily figures keep changing and how many rows a lateness threshold would
    exclude.
    """
    profile_dfs = []
    for table, event_time_col in _EVENT_TIME_COLUMNS.items():
        lag_micros = micros_between(event_time_col, "created_at")
        monthly_groups = tables[table.name].groupBy(
            F.lit(table.name).alias("table_name"),
            start_of_month("created_at").alias("arrival_month"),
        )
        profile_dfs.append(
            monthly_groups.agg(
                F.count("*").alias("row_count"),
                F.count_if(lag_micros < 0).alias("early_rows"),
                F.count_if(lag_micros > MICROS_PER_HOUR).alias("over_an_hour_rows"),
                F.count_if(lag_micros > max_lag_hours * MICROS_PER_HOUR).alias(
                    "over_limit_rows"
                ),
                micros_to_hours(F.max(lag_micros)).alias("longest_lag_hours"),
            )
        )
    over_limit_pct = percentage(F.col("over_limit_rows"), F.col("row_count"))
    return union_all(profile_dfs).withColumn("over_limit_pct", over_limit_pct)


def query_arrival_lag_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly arrival lag profile of events and readings."""
    return profile_arrival_lag(load_tables(spark, location))
