"""Current and historical shipment status, derived from the append-only event log.

Results do not depend on arrival time, so late-arriving events need no special handling.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.functions.delivery import is_delivered
from frostlane.functions.times import (
    mean_hours,
    micros_between,
    start_of_day,
    micros_to_hours,
)
from frostlane.operators.keyed import last_per_key, top_n
from frostlane.operators.slices import Slices
from frostlane.plans.summaries import EVENT_ORDER, get_customer_names, get_latest_events
from frostlane.policy import FIRST_OPERATING_DAY, REPORTING_DATE
from frostlane.sources.tables import Tables, load_tables

# Statuses of a shipment that is in transit.
MOVING_STATUSES = ("PICKED_UP", "IN_TRANSIT", "DELAYED")


def shipment_current_status(tables: Tables) -> DataFrame:
    """Return the latest event for each known shipment that has events."""
    latest = get_latest_events(tables, "status", "notes")
    return tables.shipments.join(latest, "shipment_id").select(
        "shipment_id",
        "reference_number",
        F.col("status").alias("current_status"),
        "status_time",
        "notes",
    )


def latest_status_count(tables: Tables) -> DataFrame:
    """Count the shipment ids with a latest event, i.e. the distinct ids in the event log."""
    return tables.shipment_status_history.agg(
        F.count_distinct("shipment_id").alias("shipments_with_status")
    )


def status_distribution(tables: Tables) -> DataFrame:
    """Count shipments by latest status. Misspelled statuses are counted separately."""
    return (
        get_latest_events(tables, "status")
        .join(tables.shipments, "shipment_id", "left_semi")
        .groupBy(F.col("status").alias("latest_status"))
        .agg(F.count("*").alias("shipment_count"))
    )


def recent_status_changes(tables: Tables, limit: int | None = 20) -> DataFrame:
    """Return the shipments with the most recent status changes."""
    current = tables.shipments.join(get_latest_events(tables, "status"), "shipment_id")
    return top_n(current, limit, F.desc("status_time"), "shipment_id").select(
        "shipment_id",
        "reference_number",
        F.col("status").alias("latest_status"),
        "status_time",
        "actual_delivery_at",
    )


def active_exceptions(
    tables: Tables, as_of: date = REPORTING_DATE, limit: int | None = 20
) -> DataFrame:
    """Return the in-transit shipments that are furthest past their scheduled delivery.

    Few shipments are open, so events are first restricted to those shipments. The status filter
    is applied after selecting the latest event; applying it earlier could select a stale event.
    """
    open_shipments = tables.shipments.where(~is_delivered())
    open_events = tables.shipment_status_history.join(
        open_shipments, "shipment_id", "left_semi"
    )
    filtered_tables = tables.replacing(shipment_status_history=open_events)
    latest = get_latest_events(filtered_tables, "status", "notes")
    hours = micros_to_hours(
        micros_between("scheduled_delivery_at", start_of_day(as_of)), scale=1
    )
    in_transit = (
        open_shipments.join(
            latest.where(F.col("status").isin(*MOVING_STATUSES)), "shipment_id"
        )
        .join(get_customer_names(tables), "customer_id")
        .select(
            "shipment_id",
            "reference_number",
            "customer_name",
            F.col("status").alias("latest_status"),
            "status_time",
            "scheduled_delivery_at",
            hours.alias("hours_past_scheduled_delivery"),
            "notes",
        )
    )
    return top_n(
        in_transit,
        limit,
        F.desc_nulls_last("hours_past_scheduled_delivery"),
        "shipment_id",
    )


def status_intervals(tables: Tables) -> DataFrame:
    """Convert each event to a validity interval ending at the shipment's next event (exclusive)."""
    slices, events = _prepare_ordered_events(tables)
    events = slices.with_running_total(events, "event_no", F.lit(1))
    events = slices.with_next(events, "valid_to", F.col("status_time"))
    return events.select(
        "status_id",
        "shipment_id",
        "event_no",
        "status",
        F.col("status_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def status_transitions(tables: Tables) -> DataFrame:
    """Return the frequency and duration of each transition between consecutive statuses."""
    slices, events = _prepare_ordered_events(tables)
    transitions = slices.with_next(events, "next", F.struct("status", "status_time"))
    duration_us = micros_between("status_time", "next.status_time")
    return (
        transitions.where("next IS NOT NULL")
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("shipment_id").alias("shipment_count"),
            mean_hours(duration_us).alias("average_hours"),
            micros_to_hours(F.max(duration_us)).alias("maximum_hours"),
        )
    )


def daily_status_backlog(
    tables: Tables, since: date = FIRST_OPERATING_DAY, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the shipments in each status at the end of every day before `as_of`.

    To avoid exploding shipments by day, each change emits +1 for the new status and -1 for the
    previous one, and the backlog is the running sum of those deltas. Every window partition has
    at most one row per day, regardless of how many events a shipment or status has.
    """
    events = tables.shipment_status_history.where(
        F.col("status_time") < start_of_day(as_of)
    ).select(
        "shipment_id",
        F.greatest(F.to_date("status_time"), F.lit(since)).alias("day"),
        "status",
        *EVENT_ORDER,
    )
    end_of_day = last_per_key(events, ["shipment_id", "day"], EVENT_ORDER).withColumn(
        "previous",
        F.lag("status").over(Window.partitionBy("shipment_id").orderBy("day")),
    )
    deltas = (
        end_of_day.selectExpr(
            "day", "stack(2, status, 1, previous, -1) AS (status, change)"
        )
        .where("status IS NOT NULL")
        .groupBy("status", "day")
        .agg(F.sum("change").alias("change"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    backlog = deltas.withColumns(
        {
            "shipment_count": F.sum("change").over(status_window),
            "last_day": F.date_sub(
                F.coalesce(F.lead("day").over(status_window), F.lit(as_of)), 1
            ),
        }
    )
    return backlog.where("shipment_count > 0 AND day <= last_day").select(
        F.explode(F.sequence("day", "last_day")).alias("status_date"),
        "status",
        "shipment_count",
    )


def _prepare_ordered_events(tables: Tables) -> tuple[Slices, DataFrame]:
    """Deduplicate the event log and prepare it for per-shipment window operations."""
    events = tables.shipment_status_history.select(
        "shipment_id", *EVENT_ORDER, "status"
    )
    slices = Slices.plan(events, "shipment_id", EVENT_ORDER)
    return slices, slices.arrange(events, keep_lowest="status_id")


def query_shipment_current_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the current status of each shipment."""
    return shipment_current_status(load_tables(spark, location))


def query_latest_status_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the shipment ids that have a current status."""
    return latest_status_count(load_tables(spark, location))


def query_status_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments by latest status."""
    return status_distribution(load_tables(spark, location))


def query_recent_status_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the 20 shipments with the most recent status changes."""
    return recent_status_changes(load_tables(spark, location))


def query_active_exceptions(spark: SparkSession, location: str) -> DataFrame:
    """Return the 20 in-transit shipments that are furthest behind schedule."""
    return active_exceptions(load_tables(spark, location))


def query_status_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Return the event log as validity intervals."""
    return status_intervals(load_tables(spark, location))


def query_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the frequency and duration of each status transition."""
    return status_transitions(load_tables(spark, location))


def query_daily_status_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Count the shipments in each status at the end of each day."""
    return daily_status_backlog(load_tables(spark, location))
