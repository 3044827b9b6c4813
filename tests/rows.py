"""Test row factories with valid defaults. All names, addresses and numbers are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from frostlane.model.tables import TABLES_BY_NAME

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from `START`, the default shipment's pickup time."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def customer(customer_id: int, **changes: object) -> dict:
    defaults = {
        "customer_name": f"Firm {customer_id}",
        "customer_type": "GROWER",
        "active": True,
    }
    return {"customer_id": customer_id, **defaults, **changes}


def location(location_id: int, **changes: object) -> dict:
    defaults = {
        "city": f"Town {location_id}",
        "province_state": "North",
        "country": "Canada",
    }
    return {"location_id": location_id, **defaults, **changes}


def coordinates(location_id: int, latitude: object, longitude: object) -> dict:
    return {"location_id": location_id, "latitude": latitude, "longitude": longitude}


def driver(driver_id: int, **changes: object) -> dict:
    defaults = {
        "first_name": "Sam",
        "last_name": f"No{driver_id}",
        "license_number": f"L{driver_id}",
    }
    return {
        "driver_id": driver_id,
        **defaults,
        "hire_date": date(2020, 1, 1),
        "active": True,
        **changes,
    }


def vehicle(vehicle_id: int, **changes: object) -> dict:
    defaults = {
        "unit_number": f"U{vehicle_id}",
        "vehicle_type": "TRACTOR",
        "model_year": 2020,
    }
    return {
        "vehicle_id": vehicle_id,
        **defaults,
        "refrigerated": True,
        "active": True,
        **changes,
    }


def shipment(shipment_id: int, **changes: object) -> dict:
    """Build a dairy shipment at 2 degrees C, picked up at hour 0, delivered on time at hour 16."""
    return {
        "shipment_id": shipment_id,
        "reference_number": f"R{shipment_id}",
        "customer_id": 1,
        "driver_id": 1,
        "vehicle_id": 1,
        "origin_location_id": 1,
        "destination_location_id": 2,
        "scheduled_pickup_at": at(0),
        "actual_pickup_at": at(0),
        "scheduled_delivery_at": at(16),
        "actual_delivery_at": at(16),
        "cargo_type": "DAIRY",
        "weight_kg": 1000,
        "agreed_revenue": 100,
        "estimated_cost": 60,
        "required_temperature_c": 2,
        **changes,
    }


def event(
    status_id: int, shipment_id: int, status: str, hours: float = 0, **changes: object
) -> dict:
    ids = {"status_id": status_id, "shipment_id": shipment_id}
    return {**ids, "status": status, "status_time": at(hours), **changes}


def reading(
    reading_id: int,
    shipment_id: int,
    hours: float,
    temperature: object = 2,
    **changes: object,
) -> dict:
    ids = {"reading_id": reading_id, "shipment_id": shipment_id, "sensor_id": "S"}
    return {
        **ids,
        "recorded_at": at(hours),
        "temperature_c": temperature,
        "created_at": at(hours),
        **changes,
    }


def invoice(invoice_id: int, shipment_id: int, **changes: object) -> dict:
    ids = {
        "invoice_id": invoice_id,
        "invoice_number": f"N{invoice_id}",
        "shipment_id": shipment_id,
    }
    dates = {"invoice_date": date(2026, 3, 3), "due_date": date(2026, 4, 2)}
    return {**ids, **dates, "amount": 100, "payment_status": "PENDING", **changes}


def booking(booking_id: int, **changes: object) -> dict:
    return shipment(
        0,
        **{
            "booking_id": booking_id,
            "transit_hours": 16,
            "cancelled": False,
            **changes,
        },
    )


def message(message_id: int, shipment_id: int, **changes: object) -> dict:
    """Build a CDC insert message in its own batch; `sent_at` increases with `message_id`."""
    envelope = {
        "message_id": message_id,
        "batch_id": message_id,
        "sent_at": at(message_id),
    }
    return shipment(
        shipment_id,
        **{**envelope, "change_type": "INSERT", "source_system": "TMS", **changes},
    )


def notice(notice_id: int, shipment_id: int, hours: float) -> dict:
    return {"notice_id": notice_id, "shipment_id": shipment_id, "paid_at": at(hours)}


def request(line_id: int, request_id: int, **keys: int | None) -> dict:
    return {"line_id": line_id, "request_id": request_id, **keys}


# Parent rows referenced by the default shipment's foreign keys.
PARENT_ROWS = {
    "customers": [customer(1)],
    "locations": [location(1), location(2)],
    "drivers": [driver(1)],
    "vehicles": [vehicle(1)],
}


def write_file(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write Parquet with the table's schema. Missing columns are null; decimals may be strings."""
    schema = to_arrow_schema(TABLES_BY_NAME[table_name].schema)
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in {"created_at": START, **row}.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_landing(landing_dir: Path, **rows_by_table: list[dict]) -> str:
    for table_name in TABLES_BY_NAME:
        write_file(
            landing_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(landing_dir)
