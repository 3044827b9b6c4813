"""Driver performance, vehicle performance and fleet utilization reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.functions.delivery import (
    delivery_totals,
    is_delivered,
    has_valid_transit_time,
    on_time_pct,
)
from frostlane.functions.geo import distance_km
from frostlane.functions.numbers import or_zero, percentage, sum_columns
from frostlane.functions.times import mean_hours, micros_between
from frostlane.operators.keyed import top_n
from frostlane.operators.overlaps import find_overlapping_pairs
from frostlane.operators.sequence import assign_sequence
from frostlane.operators.slices import Slices
from frostlane.plans.summaries import get_facility_points, with_excursion_flag
from frostlane.policy import TOLERANCE_C
from frostlane.sources.scratch import Scratch
from frostlane.sources.tables import Tables, load_tables


def driver_performance(tables: Tables, limit: int | None = 15) -> DataFrame:
    """Rank drivers by rounded on-time rate, then by number of delivered shipments."""
    transit_micros = micros_between("actual_pickup_at", "actual_delivery_at")
    driver_names = tables.drivers.select(
        "driver_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("driver_name"),
    )
    totals = (
        tables.shipments.where(is_delivered())
        .groupBy("driver_id")
        .agg(
            *delivery_totals(),
            mean_hours(transit_micros).alias("average_transit_hours"),
        )
        .join(driver_names, "driver_id")
        .select("*", on_time_pct())
        .selectExpr(
            "*", "-int(on_time_pct * 100) AS by_rate", "-delivered_count AS by_volume"
        )
    )
    sort_keys = ["by_rate", "by_volume", "driver_id"]
    if limit is None:
        ranked = assign_sequence(
            Scratch(tables.spark, "ranking").save(totals), sort_keys, "rank"
        )
    else:
        rank = F.row_number().over(Window.orderBy(*sort_keys))
        ranked = top_n(totals, limit, *sort_keys).withColumn("rank", rank)
    return ranked.orderBy("rank").select(
        F.col("rank").cast("int").alias("performance_rank"),
        "driver_id",
        "driver_name",
        F.col("delivered_count").alias("delivered_shipments"),
        F.col("on_time_count").alias("on_time_deliveries"),
        "on_time_pct",
        "average_transit_hours",
        "delivered_revenue",
    )


def vehicle_scorecard(tables: Tables, tolerance: Decimal = TOLERANCE_C) -> DataFrame:
    """Return on-time and temperature excursion metrics for every vehicle, including unused ones.

    `uncooled_loads` counts temperature-controlled loads assigned to an unrefrigerated vehicle.
    """
    totals = (
        with_excursion_flag(tables.shipments, tables.temperature_readings, tolerance)
        .groupBy("vehicle_id")
        .agg(
            *delivery_totals(),
            F.count("required_temperature_c").alias("cooled_loads"),
            F.count("had_excursion").alias("monitored_shipments"),
            F.count_if("had_excursion").alias("excursion_shipments"),
        )
    )
    uncooled_loads = F.when(~F.col("refrigerated"), or_zero("cooled_loads")).otherwise(
        0
    )
    excursion_pct = percentage(
        F.col("excursion_shipments"), F.col("monitored_shipments")
    )
    return tables.vehicles.join(totals, "vehicle_id", "left").select(
        "vehicle_id",
        or_zero("shipment_count"),
        on_time_pct(),
        uncooled_loads.alias("uncooled_loads"),
        or_zero("monitored_shipments"),
        or_zero("excursion_shipments"),
        excursion_pct.alias("excursion_pct"),
    )


def vehicle_double_bookings(tables: Tables) -> DataFrame:
    """Return pairs of overlapping trips on the same vehicle, with their time overlap."""
    trips = tables.shipments.where(
        has_valid_transit_time() & F.col("vehicle_id").isNotNull()
    )
    pairs = find_overlapping_pairs(
        trips, "vehicle_id", "shipment_id", "actual_pickup_at", "actual_delivery_at"
    )
    return pairs.withColumnsRenamed(
        {"first_id": "first_shipment_id", "second_id": "second_shipment_id"}
    )


def vehicle_empty_running(tables: Tables) -> DataFrame:
    """Compute the average turnaround time and empty-run rate for each vehicle.

    Trips are ordered by pickup time. A turnaround occurs when the next trip starts at or after the
    end of the current one, and is an empty run if the next origin differs from the current
    destination. Trips with a missing facility are not counted as empty runs.
    """
    gap_micros = micros_between("actual_delivery_at", "next.actual_pickup_at")
    changes_facility = F.col("next.origin_location_id") != F.col(
        "destination_location_id"
    )
    return (
        _consecutive_trips(tables)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(gap_micros >= 0).alias("turnarounds"),
            F.count_if((gap_micros >= 0) & changes_facility).alias("empty_runs"),
            mean_hours(F.when(gap_micros >= 0, gap_micros)).alias(
                "average_turnaround_hours"
            ),
        )
        .withColumn(
            "empty_run_pct", percentage(F.col("empty_runs"), F.col("turnarounds"))
        )
    )


def vehicle_empty_kilometres(tables: Tables) -> DataFrame:
    """Compute each vehicle's loaded and empty great-circle distance, and revenue per total km.

    Each trip is a loaded leg. The leg from its destination to the next trip's origin is empty,
    unless the two trips overlap. A leg without coordinates for both endpoints contributes no
    distance or revenue and is counted in `unmeasured_legs`.
    """
    legs = _consecutive_trips(tables).selectExpr(
        "*", "next.origin_location_id AS next_location_id"
    )
    for stop in ("origin", "destination", "next"):
        points = get_facility_points(tables).toDF(
            f"{stop}_location_id", f"{stop}_point"
        )
        legs = legs.join(points, f"{stop}_location_id", "left")
    is_turnaround = F.col("next.actual_pickup_at") >= F.col("actual_delivery_at")
    loaded_km = distance_km(F.col("origin_point"), F.col("destination_point"))
    empty_km = F.when(
        is_turnaround, distance_km(F.col("destination_point"), F.col("next_point"))
    )
    totals = legs.groupBy("vehicle_id").agg(
        F.coalesce(F.sum(loaded_km), F.lit(0.0)).alias("loaded_km"),
        F.coalesce(F.sum(empty_km), F.lit(0.0)).alias("empty_km"),
        (
            F.count_if(loaded_km.isNull())
            + F.count_if(is_turnaround & empty_km.isNull())
        ).alias("unmeasured"),
        F.sum(
            F.when(loaded_km.isNotNull(), F.col("agreed_revenue")).otherwise(0)
        ).alias("revenue"),
    )
    return totals.selectExpr(
        "vehicle_id",
        "loaded_km",
        "empty_km",
        "try_divide(empty_km, loaded_km + empty_km) AS empty_share",
        "try_divide(revenue, loaded_km + empty_km) AS revenue_per_km",
        "unmeasured AS unmeasured_legs",
    )


def _consecutive_trips(tables: Tables) -> DataFrame:
    """Return each vehicle's trips, with the next trip's pickup time and origin in `next`."""
    trips = tables.shipments.where(
        has_valid_transit_time() & F.col("vehicle_id").isNotNull()
    )
    slices = Slices.plan(trips, "vehicle_id", ["actual_pickup_at", "shipment_id"])
    next_start = F.struct("actual_pickup_at", "origin_location_id")
    return slices.with_next(slices.arrange(trips), "next", next_start)


def fleet_peak_demand(tables: Tables) -> DataFrame:
    """Compute the peak number of concurrent loads for each day with a pickup or delivery.

    This is the number of vehicles required that day, assuming a vehicle is available as soon as
    it delivers. Concurrency is a running total over all pickups and deliveries, computed in slices.
    """
    events = tables.shipments.where(has_valid_transit_time()).selectExpr(
        "stack(2, actual_pickup_at, 1, actual_delivery_at, -1) AS (at, change)"
    )
    slices = Slices.plan(events, None, ["at"])
    deltas = events.groupBy("at").agg(
        *sum_columns("change"), F.expr("count_if(change > 0) AS pickups")
    )
    running_totals = slices.with_running_total(
        slices.arrange(deltas), "level", F.col("change")
    )
    # The count just before an event also applies to that day, unless the event is at midnight.
    prior_count = F.when(
        F.col("at") > F.date_trunc("day", "at"), F.col("level") - F.col("change")
    )
    return running_totals.groupBy(F.to_date("at").alias("operating_date")).agg(
        *sum_columns("pickups"),
        F.sum(F.col("pickups") - F.col("change")).alias("deliveries"),
        F.max(F.greatest("level", prior_count)).alias("peak_loads_on_road"),
    )


def query_driver_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 drivers by on-time rate."""
    return driver_performance(load_tables(spark, location))


def query_vehicle_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Return on-time and temperature excursion metrics for every vehicle."""
    return vehicle_scorecard(load_tables(spark, location))


def query_vehicle_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Return pairs of overlapping trips on the same vehicle."""
    return vehicle_double_bookings(load_tables(spark, location))


def query_vehicle_empty_running(spark: SparkSession, location: str) -> DataFrame:
    """Return each vehicle's turnaround time and empty runs between loads."""
    return vehicle_empty_running(load_tables(spark, location))


def query_vehicle_empty_kilometres(spark: SparkSession, location: str) -> DataFrame:
    """Return each vehicle's loaded and empty kilometres, and revenue per kilometre driven."""
    return vehicle_empty_kilometres(load_tables(spark, location))


def query_fleet_peak_demand(spark: SparkSession, location: str) -> DataFrame:
    """Return the peak number of concurrent loads per day."""
    return fleet_peak_demand(load_tables(spark, location))
