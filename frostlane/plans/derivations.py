"""Derived tables: shipments, status events, sampling schedules and invoices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.billing import payment_status
from frostlane.functions.delivery import is_delivered, is_late
from frostlane.functions.labels import format_padded_id
from frostlane.functions.temperature import can_schedule_samples, sample_timestamp
from frostlane.functions.times import start_of_day, add_hours
from frostlane.model.tables import CREATED_AT, SHIPMENTS, STATUSES
from frostlane.operators.sequence import assign_sequence
from frostlane.policy import (
    DUE_AFTER_DAYS,
    INVOICE_AFTER_DAYS,
    REPORTING_DATE,
    SAMPLES_PER_TRIP,
    TARGET_BY_CARGO_C,
)
from frostlane.sources.tables import Tables, load_tables

# Size of the event ID block reserved for each shipment. Blocks are assigned in shipment ID order.
EVENT_IDS_PER_SHIPMENT = 8


def enrich_shipments(bookings: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert bookings to shipments, adding a reference, scheduled delivery and target temperature.

    Exact duplicates are dropped, but no booking is rejected here: numeric values that overflow
    the shipment schema become null. `extra_columns` lists booking columns to pass through.
    """
    target_temp = F.lit(None)
    for cargo_type, temp_c in TARGET_BY_CARGO_C.items():
        target_temp = F.when(F.col("cargo_type") == cargo_type, temp_c).otherwise(
            target_temp
        )
    enriched = bookings.distinct().withColumns(
        {
            "shipment_id": F.col("booking_id"),
            "reference_number": format_padded_id("SHP-", "booking_id", 7),
            "scheduled_delivery_at": add_hours(
                "scheduled_pickup_at", F.col("transit_hours")
            ),
            "required_temperature_c": target_temp,
        }
    )
    cast_columns = [
        F.col(field.name).try_cast(field.type)
        for field in SHIPMENTS.fields
        if field != CREATED_AT
    ]
    return enriched.select(*cast_columns, *extra_columns)


def needs_follow_up(as_of: date = REPORTING_DATE) -> Column:
    """Return the follow-up condition for open shipments: due before the month of `as_of`."""
    return F.col("scheduled_delivery_at") < start_of_day(as_of.replace(day=1))


def derive_status_events(
    shipments: DataFrame, cancelled: Column, follow_up: Column
) -> DataFrame:
    """Derive lifecycle events from each shipment's milestone columns.

    `cancelled` flags cancelled orders and `follow_up` flags open shipments that count as delayed.
    Event IDs increase with lifecycle stage within a shipment and act as a tie-breaker: a delivery
    exactly one hour late has DELAYED and DELIVERED at the same timestamp, and the higher ID makes
    DELIVERED the current status.
    """
    scheduled = F.col("scheduled_pickup_at")
    picked_up = F.col("actual_pickup_at")
    is_delayed = is_late() | (picked_up.isNotNull() & ~is_delivered() & follow_up)
    delay_note = F.when(is_delivered(), "Arrived behind schedule").otherwise(
        "Overdue; chase it"
    )
    milestones = {
        "CREATED": (add_hours(scheduled, -72), "Order booked"),
        "ASSIGNED": (
            F.when(F.col("driver_id").isNotNull(), add_hours(scheduled, -48)),
            "Crew set",
        ),
        "PICKED_UP": (picked_up, "Loaded at the origin"),
        "IN_TRANSIT": (add_hours(picked_up, 1), "On the road"),
        "DELAYED": (
            F.when(is_delayed, add_hours("scheduled_delivery_at", 1)),
            delay_note,
        ),
        "DELIVERED": (F.col("actual_delivery_at"), "Handed over"),
        "CANCELLED": (F.when(cancelled, add_hours(scheduled, -24)), "Order withdrawn"),
    }
    first_id = F.col("id_block") * EVENT_IDS_PER_SHIPMENT + 1
    events = [
        F.struct(
            (first_id + STATUSES.index(status)).alias("status_id"),
            "shipment_id",
            F.lit(status).alias("status"),
            event_time.alias("status_time"),
            F.lit(note).alias("notes"),
        )
        for status, (event_time, note) in milestones.items()
    ]
    numbered = assign_sequence(shipments, ["shipment_id"], "id_block", start=0)
    return numbered.select(F.inline(F.array(*events))).where("status_time IS NOT NULL")


def explode_planned_samples(
    shipments: DataFrame, num_samples: int = SAMPLES_PER_TRIP
) -> DataFrame:
    """Explode each temperature-controlled trip into one row per planned sample.

    Adds the `reading_no` and `recorded_at` columns.
    """
    return (
        shipments.where(can_schedule_samples())
        .withColumn("reading_no", F.explode(F.sequence(F.lit(1), F.lit(num_samples))))
        .withColumn("recorded_at", sample_timestamp(F.col("reading_no"), num_samples))
    )


def expand_sampling_grid(
    shipments: DataFrame, num_samples: int = SAMPLES_PER_TRIP
) -> DataFrame:
    """Generate evenly spaced sensor sample timestamps for each temperature-controlled trip."""
    with_sensor = shipments.withColumn(
        "sensor_id", format_padded_id("SNS-", "vehicle_id", 4)
    )
    return explode_planned_samples(with_sensor, num_samples).select(
        "shipment_id", "reading_no", "recorded_at", "sensor_id"
    )


def get_earliest_payments(payment_notices: DataFrame) -> DataFrame:
    """Return the earliest reported payment timestamp for each shipment."""
    return payment_notices.groupBy("shipment_id").agg(F.min("paid_at").alias("paid_at"))


def derive_invoices(
    shipments: DataFrame,
    payment_notices: DataFrame | None = None,
    as_of: date = REPORTING_DATE,
    first_id: int = 1,
) -> DataFrame:
    """Create one invoice per delivered shipment, with consecutive IDs in shipment ID order.

    An invoice is paid if its shipment appears in the bank's `payment_notices`. Otherwise it is
    overdue or pending, depending on its due date.
    """
    delivered = shipments.where(is_delivered()).select(
        "shipment_id",
        F.to_date("actual_delivery_at").alias("delivered_on"),
        F.col("agreed_revenue").alias("amount"),
    )
    invoices = assign_sequence(delivered, ["shipment_id"], "invoice_id", first_id)
    if payment_notices is None:
        invoices = invoices.withColumn("paid_at", F.lit(None).cast("timestamp"))
    else:
        invoices = invoices.join(
            get_earliest_payments(payment_notices), "shipment_id", "left"
        )
    return invoices.withColumn(
        "due_date", F.date_add("delivered_on", DUE_AFTER_DAYS)
    ).select(
        "invoice_id",
        format_padded_id("INV-", "invoice_id", 7).alias("invoice_number"),
        "shipment_id",
        F.date_add("delivered_on", INVOICE_AFTER_DAYS).alias("invoice_date"),
        "due_date",
        "amount",
        payment_status(F.col("paid_at"), as_of).alias("payment_status"),
        "paid_at",
    )


def assign_reading_sequence(tables: Tables) -> DataFrame:
    """Assign consecutive surrogate keys to all readings, ordered by shipment, time and ID."""
    readings = tables.temperature_readings.select(
        "reading_id", "shipment_id", "recorded_at"
    )
    return assign_sequence(
        readings, ["shipment_id", "recorded_at", "reading_id"], "sequence_no"
    )


def query_enrich_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Convert the bookings stored at `location` to shipments."""
    return enrich_shipments(load_tables(spark, location).bookings)


def query_derive_status_events(spark: SparkSession, location: str) -> DataFrame:
    """Derive lifecycle events from the bookings stored at `location`."""
    shipments = enrich_shipments(load_tables(spark, location).bookings, "cancelled")
    return derive_status_events(shipments, F.col("cancelled"), needs_follow_up())


def query_expand_sampling_grid(spark: SparkSession, location: str) -> DataFrame:
    """Return the sampling schedule for every temperature-controlled trip."""
    return expand_sampling_grid(load_tables(spark, location).shipments)


def query_derive_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Generate invoices for all deliveries and apply the bank's payment notices."""
    tables = load_tables(spark, location)
    return derive_invoices(tables.shipments, tables.payment_notices)


def query_assign_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive sequence numbers to all readings, starting at 1."""
    return assign_reading_sequence(load_tables(spark, location))
