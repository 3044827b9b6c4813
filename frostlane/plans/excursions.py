"""Reports on shipment temperature excursions and their severity.

These reports use raw readings, without deduplicating them or filtering out error codes.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.functions.temperature import deviation, is_excursion
from frostlane.functions.times import start_of_month
from frostlane.operators.keyed import top_n
from frostlane.plans.shortlist import get_extreme_readings, get_candidate_readings
from frostlane.plans.summaries import (
    get_customer_names,
    get_readings_with_target,
    summarize_temperatures,
)
from frostlane.policy import TOLERANCE_C
from frostlane.sources.tables import Tables, load_tables

# HyperLogLog sketches use 2**SKETCH_BITS registers, for a typical distinct-count error below 1%.
SKETCH_BITS = 14


def temperature_excursions(
    tables: Tables, tolerance: Decimal = TOLERANCE_C, limit: int | None = 20
) -> DataFrame:
    """Return the shipments with the most severe excursions; totals cover all of their readings."""
    if limit is not None:
        candidate_readings = get_candidate_readings(tables, tolerance, limit)
        tables = tables.replacing(temperature_readings=candidate_readings)
    return rank_by_excursion(tables, summarize_temperatures(tables, tolerance), limit)


def rank_by_excursion(
    tables: Tables, summaries: DataFrame, limit: int | None = 20
) -> DataFrame:
    """Build the `temperature_excursions` report from precomputed temperature summaries."""
    affected_shipments = (
        summaries.where("excursion_readings > 0")
        .join(tables.shipments, "shipment_id")
        .join(get_customer_names(tables), "customer_id")
    )
    sort_keys = [
        F.desc("maximum_deviation_c"),
        F.desc("excursion_readings"),
        "shipment_id",
    ]
    return top_n(affected_shipments, limit, *sort_keys).select(
        "shipment_id",
        "reference_number",
        "customer_name",
        "cargo_type",
        F.col("required_temperature_c").alias("target_temperature_c"),
        "total_readings",
        "excursion_readings",
        "maximum_deviation_c",
        "minimum_temperature_c",
        "maximum_temperature_c",
    )


def worst_readings(
    tables: Tables, tolerance: Decimal = TOLERANCE_C, limit: int | None = 15
) -> DataFrame:
    """Return the excursion readings with the largest deviation, breaking ties by earliest time."""
    if limit is not None:
        tables = tables.replacing(
            temperature_readings=get_extreme_readings(tables, tolerance, limit)
        )
    return rank_readings(excursion_readings(tables, tolerance), limit)


def excursion_readings(tables: Tables, tolerance: Decimal = TOLERANCE_C) -> DataFrame:
    """Return out-of-tolerance readings with their deviation, shipment reference and cargo type."""
    readings = get_readings_with_target(tables, "reference_number", "cargo_type")
    return readings.where(is_excursion(tolerance)).withColumn(
        "deviation_c", deviation()
    )


def rank_readings(excursions: DataFrame, limit: int | None = 15) -> DataFrame:
    """Build the `worst_readings` report from precomputed excursion readings."""
    return top_n(
        excursions, limit, F.desc("deviation_c"), "recorded_at", "reading_id"
    ).select(
        "reference_number",
        "cargo_type",
        F.col("required_temperature_c").alias("target_temperature_c"),
        F.col("temperature_c").alias("recorded_temperature_c"),
        "deviation_c",
        "recorded_at",
        "sensor_id",
    )


def approx_deviation_percentiles(tables: Tables) -> DataFrame:
    """Compute p50, p95 and p99 temperature deviation by cargo type and month.

    Deviations have a resolution of 0.01 degrees, so a histogram is lossless, merges across tasks
    and has fewer than 200,000 bins regardless of the number of readings.
    """
    keys = ["cargo_type", "recorded_month"]
    histogram = (
        get_readings_with_target(tables, "cargo_type")
        .where("temperature_c IS NOT NULL")
        .groupBy(
            "cargo_type",
            start_of_month("recorded_at").alias(keys[1]),
            deviation().alias("bin"),
        )
        .agg(F.count("*").alias("readings"))
    )
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("readings").over(bin_window),
            "total": F.sum("readings").over(full_window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percentile, F.col("bin"))
        )
        .cast("double")
        .alias(f"p{percentile}_c")
        for percentile in (50, 95, 99)
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum("readings").alias("reading_count"), *percentiles
    )


def approx_excursion_reach(
    tables: Tables, tolerance: Decimal = TOLERANCE_C
) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of shipments and customers with excursions.

    Returns one row per month. HyperLogLog sketches are built once per month, then merged for the
    cumulative counts.
    """
    id_columns = {"shipments": "shipment_id", "customers": "customer_id"}
    monthly_sketches = (
        get_readings_with_target(tables, "customer_id")
        .where(is_excursion(tolerance))
        .groupBy(start_of_month("recorded_at").alias("recorded_month"))
        .agg(
            F.count("*").alias("excursion_readings"),
            *[
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in id_columns.items()
            ],
        )
    )
    window = Window.orderBy("recorded_month")
    sketches = {f"approx_{name}": F.col(name) for name in id_columns}
    sketches |= {
        f"approx_{name}_to_date": F.hll_union_agg(name).over(window)
        for name in id_columns
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return monthly_sketches.select("recorded_month", "excursion_readings", *estimates)


def query_temperature_excursions(spark: SparkSession, location: str) -> DataFrame:
    """Return the 20 shipments with the most severe excursions."""
    return temperature_excursions(load_tables(spark, location))


def query_worst_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 excursion readings with the largest deviation from target."""
    return worst_readings(load_tables(spark, location))


def query_approx_deviation_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return temperature deviation percentiles by cargo type and month."""
    return approx_deviation_percentiles(load_tables(spark, location))


def query_approx_excursion_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct counts of shipments and customers with excursions, by month."""
    return approx_excursion_reach(load_tables(spark, location))
