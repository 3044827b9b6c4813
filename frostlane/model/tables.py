"""Definitions of the eight warehouse tables, their four load inputs and facility coordinates."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    TimestampType,
)

from frostlane.model.spec import (
    Field,
    ForeignKey,
    GeneratedDefault,
    OnDelete,
    Table,
    one_of,
    text,
)

# Allowed values for the enumerated columns.
CUSTOMER_TYPES = ("RETAILER", "GROWER", "DISTRIBUTOR", "MANUFACTURER", "OTHER")
VEHICLE_TYPES = ("TRACTOR", "REFRIGERATED_TRAILER", "DRY_VAN", "STRAIGHT_TRUCK")
STATUSES = (
    "CREATED",
    "ASSIGNED",
    "PICKED_UP",
    "IN_TRANSIT",
    "DELAYED",
    "DELIVERED",
    "CANCELLED",
)
PAYMENT_STATUSES = ("PENDING", "PAID", "OVERDUE", "VOID")
DEFAULT_SOURCE_SYSTEM = "SYNTHETIC_GENERATOR"
SOURCE_SYSTEMS = (DEFAULT_SOURCE_SYSTEM, "TMS", "EDI", "MANUAL")

ID_TYPE = LongType()
TIMESTAMP_TYPE = TimestampType()
MONEY_TYPE = DecimalType(12, 2)
WEIGHT_TYPE = DecimalType(10, 2)
TEMPERATURE_TYPE = DecimalType(5, 2)
RAW_DECIMAL_TYPE = DecimalType(18, 4)

ACTIVE = Field("active", BooleanType(), default=True)
CREATED_AT = Field("created_at", TIMESTAMP_TYPE, default=GeneratedDefault.LOAD_TIME)
SOURCE_SYSTEM = text("source_system", 30, default=DEFAULT_SOURCE_SYSTEM)

# Natural key of a sensor sample, stable even if the sample is resent with a different id.
SAMPLE_KEY = ("shipment_id", "sensor_id", "recorded_at")

CUSTOMERS = Table(
    "customers",
    fields=(
        Field("customer_id", ID_TYPE),
        text("customer_name", 120),
        text("customer_type", 30),
        text("email", 255, required=False),
        text("phone", 30, required=False),
        ACTIVE,
        CREATED_AT,
    ),
    unique_keys={"email": ("email",)},
    rules={"customer_type": one_of("customer_type", CUSTOMER_TYPES)},
)

LOCATIONS = Table(
    "locations",
    fields=(
        Field("location_id", ID_TYPE),
        text("facility_name", 120, required=False),
        text("address_line", 180, required=False),
        text("city", 80),
        text("province_state", 80),
        text("country", 80, default="Canada"),
        text("postal_code", 20, required=False),
        CREATED_AT,
    ),
    unique_keys={
        "uq_location_address": (
            "address_line",
            "city",
            "province_state",
            "country",
            "postal_code",
        )
    },
)

DRIVERS = Table(
    "drivers",
    fields=(
        Field("driver_id", ID_TYPE),
        text("first_name", 60),
        text("last_name", 60),
        text("license_number", 50),
        Field("hire_date", DateType()),
        ACTIVE,
        CREATED_AT,
    ),
    unique_keys={"license_number": ("license_number",)},
)

VEHICLES = Table(
    "vehicles",
    fields=(
        Field("vehicle_id", ID_TYPE),
        text("unit_number", 30),
        text("vehicle_type", 40),
        Field("model_year", ShortType()),
        Field("refrigerated", BooleanType(), default=False),
        ACTIVE,
        CREATED_AT,
    ),
    unique_keys={"unit_number": ("unit_number",)},
    rules={
        "vehicle_type": one_of("vehicle_type", VEHICLE_TYPES),
        "model_year": "model_year BETWEEN 1990 AND 2100",
    },
)

SHIPMENTS = Table(
    "shipments",
    fields=(
        Field("shipment_id", ID_TYPE),
        text("reference_number", 40),
        Field("customer_id", ID_TYPE),
        Field("driver_id", ID_TYPE, required=False),
        Field("vehicle_id", ID_TYPE, required=False),
        Field("origin_location_id", ID_TYPE),
        Field("destination_location_id", ID_TYPE),
        Field("scheduled_pickup_at", TIMESTAMP_TYPE),
        Field("actual_pickup_at", TIMESTAMP_TYPE, required=False),
        Field("scheduled_delivery_at", TIMESTAMP_TYPE),
        Field("actual_delivery_at", TIMESTAMP_TYPE, required=False),
        text("cargo_type", 80),
        Field("weight_kg", WEIGHT_TYPE),
        Field("agreed_revenue", MONEY_TYPE),
        Field("estimated_cost", MONEY_TYPE),
        Field("required_temperature_c", TEMPERATURE_TYPE, required=False),
        CREATED_AT,
    ),
    unique_keys={"reference_number": ("reference_number",)},
    foreign_keys=(
        ForeignKey(
            "fk_shipments_customer", "customer_id", CUSTOMERS, OnDelete.RESTRICT
        ),
        ForeignKey("fk_shipments_driver", "driver_id", DRIVERS, OnDelete.SET_NULL),
        ForeignKey("fk_shipments_vehicle", "vehicle_id", VEHICLES, OnDelete.SET_NULL),
        ForeignKey(
            "fk_shipments_origin", "origin_location_id", LOCATIONS, OnDelete.RESTRICT
        ),
        ForeignKey(
            "fk_shipments_destination",
            "destination_location_id",
            LOCATIONS,
            OnDelete.RESTRICT,
        ),
    ),
    rules={
        "weight_kg": "weight_kg > 0",
        "agreed_revenue": "agreed_revenue >= 0",
        "estimated_cost": "estimated_cost >= 0",
        "chk_different_locations": "origin_location_id <> destination_location_id",
        "chk_scheduled_timeline": "scheduled_delivery_at > scheduled_pickup_at",
        "chk_actual_timeline": "actual_delivery_at >= actual_pickup_at",
        "chk_required_temperature": "required_temperature_c BETWEEN -40 AND 25",
    },
)

STATUS_HISTORY = Table(
    "shipment_status_history",
    fields=(
        Field("status_id", ID_TYPE),
        Field("shipment_id", ID_TYPE),
        text("status", 30),
        Field("status_time", TIMESTAMP_TYPE),
        text("notes", None, required=False),
        CREATED_AT,
    ),
    unique_keys={"uq_shipment_status_event": ("shipment_id", "status", "status_time")},
    foreign_keys=(
        ForeignKey("fk_status_shipment", "shipment_id", SHIPMENTS, OnDelete.CASCADE),
    ),
    rules={"status": one_of("status", STATUSES)},
)

READINGS = Table(
    "temperature_readings",
    fields=(
        Field("reading_id", ID_TYPE),
        Field("shipment_id", ID_TYPE),
        Field("recorded_at", TIMESTAMP_TYPE),
        Field("temperature_c", TEMPERATURE_TYPE),
        text("sensor_id", 50),
        CREATED_AT,
    ),
    unique_keys={"uq_sensor_reading": SAMPLE_KEY},
    foreign_keys=(
        ForeignKey(
            "fk_temperature_shipment", "shipment_id", SHIPMENTS, OnDelete.CASCADE
        ),
    ),
    rules={"temperature_c": "temperature_c BETWEEN -80 AND 60"},
)

INVOICES = Table(
    "invoices",
    fields=(
        Field("invoice_id", ID_TYPE),
        text("invoice_number", 40),
        Field("shipment_id", ID_TYPE),
        Field("invoice_date", DateType()),
        Field("due_date", DateType()),
        Field("amount", MONEY_TYPE),
        text("payment_status", 20, default="PENDING"),
        Field("paid_at", TIMESTAMP_TYPE, required=False),
        CREATED_AT,
    ),
    unique_keys={
        "invoice_number": ("invoice_number",),
        "shipment_id": ("shipment_id",),
    },
    foreign_keys=(
        ForeignKey("fk_invoice_shipment", "shipment_id", SHIPMENTS, OnDelete.RESTRICT),
    ),
    rules={
        "amount": "amount >= 0",
        "payment_status": one_of("payment_status", PAYMENT_STATUSES),
        "chk_invoice_dates": "due_date >= invoice_date",
        "chk_paid_timestamp": "(payment_status = 'PAID') = (paid_at IS NOT NULL)",
    },
)

_SOURCE_SYSTEM_RULE = {
    "chk_shipments_source_system": one_of("source_system", SOURCE_SYSTEMS)
}

# The shipments table after the migration that adds the `source_system` lineage column.
MIGRATED_SHIPMENTS = replace(
    SHIPMENTS,
    fields=(*SHIPMENTS.fields, SOURCE_SYSTEM),
    rules={**SHIPMENTS.rules, **_SOURCE_SYSTEM_RULE},
)

BOOKINGS = Table(
    "bookings",
    fields=(
        Field("booking_id", ID_TYPE),
        Field("customer_id", ID_TYPE),
        Field("driver_id", ID_TYPE, required=False),
        Field("vehicle_id", ID_TYPE, required=False),
        Field("origin_location_id", ID_TYPE),
        Field("destination_location_id", ID_TYPE),
        Field("scheduled_pickup_at", TIMESTAMP_TYPE),
        Field("transit_hours", IntegerType()),
        Field("actual_pickup_at", TIMESTAMP_TYPE, required=False),
        Field("actual_delivery_at", TIMESTAMP_TYPE, required=False),
        text("cargo_type", None),
        Field("weight_kg", RAW_DECIMAL_TYPE),
        Field("agreed_revenue", RAW_DECIMAL_TYPE),
        Field("estimated_cost", RAW_DECIMAL_TYPE),
        Field("cancelled", BooleanType(), required=False),
    ),
)

SHIPMENT_FEED = Table(
    "shipment_feed",
    fields=(
        Field("message_id", ID_TYPE),
        Field("batch_id", ID_TYPE),
        text("change_type", None),
        SOURCE_SYSTEM,
        Field("sent_at", TIMESTAMP_TYPE),
        *SHIPMENTS.fields,
    ),
    rules=_SOURCE_SYSTEM_RULE,
)

PAYMENT_NOTICES = Table(
    "payment_notices",
    fields=(
        Field("notice_id", ID_TYPE),
        Field("shipment_id", ID_TYPE),
        Field("paid_at", TIMESTAMP_TYPE),
        CREATED_AT,
    ),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    fields=(
        Field("line_id", ID_TYPE),
        Field("request_id", ID_TYPE),
        Field("customer_id", ID_TYPE, required=False),
        Field("location_id", ID_TYPE, required=False),
        Field("driver_id", ID_TYPE, required=False),
        Field("vehicle_id", ID_TYPE, required=False),
        Field("shipment_id", ID_TYPE, required=False),
        CREATED_AT,
    ),
)

LOCATION_COORDINATES = Table(
    "location_coordinates",
    fields=(
        Field("location_id", ID_TYPE),
        Field("latitude", DecimalType(9, 6), required=False),
        Field("longitude", DecimalType(9, 6), required=False),
        CREATED_AT,
    ),
)

# Warehouse tables in dependency order: foreign keys only reference tables in earlier levels.
DEPENDENCY_LEVELS = (
    (CUSTOMERS, LOCATIONS, DRIVERS, VEHICLES),
    (SHIPMENTS,),
    (STATUS_HISTORY, READINGS, INVOICES),
)
WAREHOUSE_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)
LOAD_INPUTS = (BOOKINGS, SHIPMENT_FEED, PAYMENT_NOTICES, DELETE_REQUESTS)
TABLES_BY_NAME = {
    table.name: table
    for table in (*WAREHOUSE_TABLES, *LOAD_INPUTS, LOCATION_COORDINATES)
}


def get_dependent_tables(
    parent: Table, on_delete: OnDelete
) -> list[tuple[Table, ForeignKey]]:
    """Return the warehouse tables and foreign keys referencing `parent` with this delete action."""
    return [
        (child, foreign_key)
        for child in WAREHOUSE_TABLES
        for foreign_key in child.foreign_keys
        if foreign_key.parent is parent and foreign_key.on_delete is on_delete
    ]
