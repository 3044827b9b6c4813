"""Generate small synthetic tables that cover the edge cases possible in landing data.

Values are sampled from short lists of boundary cases, so ties, nulls, duplicate keys and rows,
orphaned foreign keys and exact limits are common. The data is skewed: shipment 1 has a third of
the events and readings.
"""

import random
from datetime import date, datetime, timedelta, timezone

from frostlane.model.tables import STATUSES
from tests import rows

LARGE_ID = 2**40
SHIPMENT_IDS = [*range(-2, 150), *range(LARGE_ID, LARGE_ID + 8)]

# Dates near year ends, month ends and the reporting date.
DAYS = [
    "2024-12-30",
    "2025-03-31",
    "2025-12-31",
    "2026-03-30",
    "2026-06-14",
    "2026-06-30",
    "2026-07-15",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.93 else self.choice(edge_cases)

    def day(self) -> datetime:
        return datetime.fromisoformat(self.choice(DAYS)).replace(tzinfo=timezone.utc)

    def after(self, start: datetime, *hours: int) -> datetime:
        jitter = self.choice([0, 0, 0, 0, 1, -1, 8])
        return start + timedelta(hours=self.choice(hours), microseconds=jitter)

    def shipment_id(self) -> int:
        return (
            1
            if self.random() < 1 / 3
            else self.mostly(self.choice(SHIPMENT_IDS), 900, 901)
        )

    def with_copies(self, table: list[dict]) -> list[dict]:
        table = (
            table
            + self.choices(table, k=len(table) // 8)
            + [table[0]] * (len(table) // 4)
        )
        self.shuffle(table)
        return table


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    days = {i: rng.day() for i in [*SHIPMENT_IDS, 900, 901]}
    shipments = [
        rows.shipment(i, **_generate_shipment_fields(rng, days[i]))
        for i in SHIPMENT_IDS
        if i != 1
    ]
    in_transit = {
        "actual_pickup_at": days[1],
        "scheduled_delivery_at": days[1] + timedelta(days=9),
    }
    shipments.append(
        rows.shipment(
            1, **in_transit, scheduled_pickup_at=days[1], actual_delivery_at=None
        )
    )
    return {
        "customers": [_generate_customer(rng, i) for i in [*range(1, 25), 42]],
        "locations": [_generate_location(rng, i) for i in range(1, 16)],
        "drivers": [
            rows.driver(i, license_number=rng.mostly(f"L{i}", "L1", "l1", "L" * 51))
            for i in range(1, 21)
        ],
        "vehicles": [
            rows.vehicle(
                i, refrigerated=i % 3 > 0, model_year=rng.mostly(2100, 1989, 1990)
            )
            for i in range(1, 12)
        ],
        "shipments": shipments,
        "shipment_status_history": rng.with_copies(
            [_generate_event(rng, i, days) for i in range(700)]
        ),
        "temperature_readings": rng.with_copies(
            [_generate_reading(rng, i, days) for i in range(-5, 1500)]
        ),
        "invoices": [_generate_invoice(rng, i * 2) for i in range(160)],
        "bookings": rng.with_copies([_generate_booking(rng, i) for i in SHIPMENT_IDS]),
        "shipment_feed": rng.with_copies(
            [_generate_message(rng, i) for i in range(400)]
        ),
        "payment_notices": rng.with_copies(
            [rows.notice(i, rng.shipment_id(), rng.randrange(3)) for i in range(150)]
        ),
        "delete_requests": [_generate_request(rng, i) for i in range(80)],
        "location_coordinates": [
            rows.coordinates(
                i,
                rng.mostly(rng.choice([50, "50.3", 53]), None, 91, 90),
                rng.mostly(rng.choice([180, -180, "179.7", "-179.6"]), None, 181),
            )
            for i in [*range(1, 15), 900]
        ],
    }


def _generate_customer(rng: _RandomDataGenerator, customer_id: int) -> dict:
    other_id = rng.randrange(30)
    emails = [
        f"c{customer_id}@x.example",
        f" C{other_id}@X.example ",
        f"É{other_id % 3}@x",
        f"é{other_id % 3}@x",
    ]
    return rows.customer(
        customer_id,
        customer_name=rng.mostly(rng.choice(["Same", "🚚" * 120]), "x" * 121, ""),
        customer_type=rng.mostly(rng.choice(["GROWER", "OTHER"]), "grower"),
        email=rng.mostly(rng.choice([None, *emails, *emails[:2]]), "", "  "),
        phone=rng.choice([None, "n/a", f"+1 ({other_id}) 5", f"1-{other_id}-5"]),
    )


def _generate_location(rng: _RandomDataGenerator, location_id: int) -> dict:
    return rows.location(
        location_id,
        city=rng.choice(["Ash", "ASH "]),
        province_state=rng.choice(["North", "South"]),
        country=rng.mostly("Canada", "Elsewhere"),
        address_line=rng.mostly("1 Dock Road", None, "x" * 181),
        postal_code=rng.choice([None, None, "A1"]),
    )


def _generate_shipment_fields(rng: _RandomDataGenerator, day: datetime) -> dict:
    return {
        "reference_number": rng.mostly(
            f"R{rng.randrange(600)}", None, "", "é", "\uffff", "🚚", "R" * 41
        ),
        "customer_id": rng.mostly(rng.choice([42, rng.randint(1, 22)]), None, 900),
        "driver_id": rng.mostly(rng.randint(1, 19), None, None, 900),
        "vehicle_id": rng.mostly(rng.choice([1, rng.randint(1, 10)]), None, None, 900),
        "origin_location_id": rng.mostly(rng.randint(1, 6), None, 900),
        "destination_location_id": rng.mostly(rng.randint(4, 13), None, 900),
        "scheduled_pickup_at": rng.mostly(day, None),
        "actual_pickup_at": rng.mostly(rng.after(day, 0, 0, 0, 6, 6, 24, 30), None),
        "scheduled_delivery_at": rng.mostly(rng.after(day, 24, 48), None, day),
        "actual_delivery_at": rng.choice(
            [None, *[rng.after(day, 6, 24, 25, 48, 49)] * 3]
        ),
        "cargo_type": rng.mostly(
            rng.choice(["DAIRY", "MEAT", "FROZEN_FOOD"]), None, "dairy", "x" * 81
        ),
        "weight_kg": rng.mostly(rng.choice(["0.01", "10.00", "10.01"]), 0, -1),
        "agreed_revenue": rng.mostly(rng.choice(["0.00", "1.00", "1.01"]), "-1.01"),
        "estimated_cost": rng.mostly("0.50", 0, "-0.01"),
        "required_temperature_c": rng.mostly(rng.choice([2, 2, 2, None]), -40, "25.01"),
    }


def _generate_event(
    rng: _RandomDataGenerator, status_id: int, days: dict[int, datetime]
) -> dict:
    shipment_id = rng.shipment_id()
    return rows.event(
        status_id,
        shipment_id,
        rng.mostly(rng.choice(STATUSES), "delivered", "DELAYED "),
        status_time=rng.after(
            days[shipment_id], *range(0, 200 if shipment_id == 1 else 49, 6)
        ),
        notes=rng.choice([None, "", 'a "quote"\nand a break', f"note {status_id}"]),
    )


def _generate_reading(
    rng: _RandomDataGenerator, reading_id: int, days: dict[int, datetime]
) -> dict:
    shipment_id = rng.shipment_id()
    recorded_at = rng.after(
        days[shipment_id], *range(-3, 400 if shipment_id == 1 else 40, 3)
    )
    temperature = rng.choice([2, "2.01", 5, "5.01", -1, "-1.01", 9])
    return rows.reading(
        reading_id,
        shipment_id,
        0,
        rng.mostly(temperature, None, None, -127, -80, 60, "60.01"),
        recorded_at=recorded_at,
        sensor_id=rng.mostly(
            rng.choice(["A", "A", "a"]), "🚚" * 50, "s" * 51, "\uffff", ""
        ),
        created_at=rng.after(recorded_at, 0, 0, 0, -5, 48, 700),
    )


def _generate_invoice(rng: _RandomDataGenerator, invoice_id: int) -> dict:
    due_date = date(2026, 7, 16) - timedelta(
        rng.choice([-1, 0, 1, 30, 31, 60, 61, 90, 91, 471, 472, 600])
    )
    return rows.invoice(
        invoice_id,
        rng.mostly(rng.choice(SHIPMENT_IDS), 900),
        invoice_number=rng.mostly(f"N{invoice_id}", "N2", "N" * 41),
        invoice_date=due_date - timedelta(rng.mostly(30, 0, -1)),
        due_date=due_date,
        amount=rng.mostly(rng.choice(["1.00", "1.01", "1.02"]), "-1.00"),
        payment_status=rng.mostly(
            rng.choice(["PAID", "PENDING", "OVERDUE", "VOID"]), None, "paid"
        ),
        paid_at=rng.choice([None, None, rng.after(rng.day(), 0, 24)]),
    )


def _generate_booking(rng: _RandomDataGenerator, booking_id: int) -> dict:
    unrounded = {
        "weight_kg": rng.mostly(
            "10.005", "0.0049", "99999999.995", "99999999.9949", None
        ),
        "agreed_revenue": rng.mostly(
            "1.005", "-0.0049", "-1.005", "9999999999.995", None
        ),
    }
    return rows.booking(
        booking_id,
        **{**_generate_shipment_fields(rng, rng.day()), **unrounded},
        transit_hours=rng.mostly(24, None, 0, -3),
        cancelled=rng.mostly(False, True, None),
    )


def _generate_message(rng: _RandomDataGenerator, message_id: int) -> dict:
    return rows.message(
        message_id,
        rng.choice([rng.shipment_id(), *[rng.randrange(1000, 1040)] * 2]),
        **_generate_shipment_fields(rng, rng.day()),
        batch_id=rng.randrange(300),
        sent_at=rows.at(rng.randrange(3)),
        change_type=rng.mostly("INSERT", "UPDATE", "insert"),
        source_system=rng.mostly(rng.choice(["TMS", "EDI", "MANUAL"]), None, "tms"),
    )


def _generate_request(rng: _RandomDataGenerator, line_id: int) -> dict:
    keys = {
        "customer_id": rng.randint(18, 27),
        "location_id": rng.randint(3, 17),
        "driver_id": rng.choice([2, 3, 900]),
        "vehicle_id": rng.choice([2, 900]),
        "shipment_id": rng.shipment_id(),
    }
    key_columns = rng.sample([*keys, "shipment_id", "shipment_id"], rng.mostly(1, 0, 3))
    return rows.request(
        line_id, rng.randrange(45), **{name: keys[name] for name in key_columns}
    )
