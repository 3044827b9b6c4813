"""Test the standard 20,000-shipment load against its control totals.

Orders are generated deterministically from their IDs. The library derives everything else from
them, so the totals cover the derivations, loader, quality checks and reports end to end.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frostlane import TableStore, load_tables
from frostlane.jobs.defaults import apply_defaults
from frostlane.jobs.load import warehouse_setup
from frostlane.model.tables import TABLES_BY_NAME
from frostlane.plans import delivery, derivations, receivables, status
from frostlane.policy import REPORTING_INSTANT
from frostlane.quality import acceptance, exceptions
from tests import rows
from tests.support import values

# SQL expressions that generate the standard load's orders. The control totals depend on them.
ORDER_COLUMN_EXPRESSIONS = {
    "booking_id": "id",
    "block": "id div 100",
    "cancelled": "id % 29 = 0",
    "crewed": "NOT cancelled AND (id % 540 < 525 OR (19 * id + 7 * block) % 13 > 0)",
    "customer_id": "(id - 1) % 100 + 1",
    "driver_id": "if(crewed, customer_id, NULL)",
    "vehicle_id": "if(crewed, (id - 1) % 80 + 1, NULL)",
    "origin_location_id": "(id - 1) % 50 + 1",
    "destination_location_id": "(origin_location_id + id % 49) % 50 + 1",
    "transit_hours": "12 + 11 * id % 109",
    "scheduled_pickup_at": "timestampadd(HOUR, 8 + id % 540 * 24 + 7 * id % 24, '2025-01-01')",
    "due": "timestampadd(HOUR, transit_hours, scheduled_pickup_at)",
    "arrives": "crewed AND (due < '2026-06-15' OR (17 * id + 11 * block) % 10 < 6)",
    "slip": "if((31 * id + 17 * block) % 100 < 22, 1 + 11 * id % 12, 11 * id % 7 - 6)",
    "actual_pickup_at": "if(crewed, timestampadd(HOUR, 5 * id % 7 - 2, scheduled_pickup_at), NULL)",
    "actual_delivery_at": "if(arrives, timestampadd(HOUR, slip, due), NULL)",
    "cargo_type": "array('FRESH_PRODUCE', 'FROZEN_FOOD', 'DAIRY', 'MEAT', 'DRY_GOODS')[id % 5]",
    "weight_kg": "5000 + 137 * id % 35000",
    "agreed_revenue": "1200 + 0.85 * (83 * id % 8000)",
    "estimated_cost": "agreed_revenue * int(68 + id % 15) * 0.01",
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    parent_tables_dir = rows.write_landing(
        tmp_path_factory.mktemp("parents"),
        customers=[rows.customer(customer_id) for customer_id in range(1, 101)],
        locations=[rows.location(location_id) for location_id in range(1, 51)],
        drivers=[rows.driver(driver_id) for driver_id in range(1, 101)],
        vehicles=[rows.vehicle(vehicle_id) for vehicle_id in range(1, 81)],
    )
    orders_df = spark.range(1, 20_001).selectExpr(
        *[f"{expr} AS {name}" for name, expr in ORDER_COLUMN_EXPRESSIONS.items()]
    )
    shipments_df = derivations.enrich_shipments(orders_df, "cancelled").cache()
    has_follow_up = derivations.needs_follow_up() & F.expr("shipment_id % 7 = 0")
    readings_df = (
        derivations.expand_sampling_grid(shipments_df)
        .join(shipments_df, "shipment_id")
        .selectExpr(
            "*",
            "shipment_id * 16 + reading_no AS reading_id",
            """required_temperature_c + 0.1 * (shipment_id * reading_no % 31 - 15)
               + if((shipment_id + reading_no) % 97 = 0, 8, 0) AS temperature_c""",
        )
    )
    payments_df = shipments_df.where("shipment_id % 10 < 7").selectExpr(
        "shipment_id",
        "timestamp(date_add(actual_delivery_at, int(6 + shipment_id % 20))) AS paid_at",
    )
    derived_tables = {
        "shipments": shipments_df,
        "shipment_status_history": derivations.derive_status_events(
            shipments_df, F.col("cancelled"), has_follow_up
        ),
        "temperature_readings": readings_df,
        "invoices": derivations.derive_invoices(shipments_df, payments_df),
    }
    tables_with_defaults = {
        name: apply_defaults(df, TABLES_BY_NAME[name], REPORTING_INSTANT)
        for name, df in derived_tables.items()
    }
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse_setup(
        load_tables(spark, parent_tables_dir).replacing(**tables_with_defaults), store
    )
    shipments_df.unpersist()
    return load_tables(spark, store.root)


def test_all_input_rows_are_loaded(warehouse):
    assert all(
        input_count == loaded_count
        for input_count, loaded_count in values(
            warehouse["load_report"], "input_rows", "loaded_rows"
        )
    )


def test_acceptance_passes_on_all_sixteen_metrics(warehouse):
    metrics = values(acceptance.acceptance_run(warehouse))
    assert {
        metric: actual for metric, actual, _, _ in metrics
    } == acceptance.CONTROL_TOTALS
    assert [result for *_, result in metrics] == ["PASS"] * 16


def test_executive_summary_and_on_time_rate_range(warehouse):
    monetary_totals = Decimal("87799745.80"), Decimal("21958715.80")
    assert values(delivery.executive_summary(warehouse)) == [
        (20_000, 19_097, 903, 78, *monetary_totals)
    ]
    assert values(delivery.on_time_rate_range(warehouse)) == [
        (100, Decimal("76.72"), Decimal("79.58"))
    ]


def test_status_distribution(warehouse):
    assert dict(values(status.status_distribution(warehouse))) == {
        "CANCELLED": 689,
        "CREATED": 39,
        "DELAYED": 28,
        "DELIVERED": 19_097,
        "IN_TRANSIT": 147,
    }


def test_exception_counts(warehouse):
    counts_df = exceptions.count_exceptions(warehouse, *exceptions.EXCEPTION_METRICS)
    assert values(counts_df, "issue_count") == [4_202, 39, 2_375, 2_375, 5_611, 5_709]


def test_receivables_aging(warehouse):
    aging_df = receivables.receivables_aging(warehouse)
    assert values(aging_df, "aging_bucket", "invoice_count", "total_amount") == [
        ("PAID", 13_388, Decimal("61564275.05")),
        ("CURRENT", 98, Decimal("430579.35")),
        ("1-30 DAYS", 323, Decimal("1485286.60")),
        ("31-60 DAYS", 326, Decimal("1514451.20")),
        ("61-90 DAYS", 334, Decimal("1532606.45")),
        ("90+ DAYS", 4_628, Decimal("21272547.15")),
    ]
