"""Tests that compare reports on small inputs with hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal as D

import pytest

from frostlane.plans import (
    delivery,
    excursions,
    fleet,
    lanes,
    rates,
    receivables,
    revenue,
    status,
)
from frostlane.plans.shipments import shipment_facts
from frostlane.plans.telemetry import excursions_by_status, temperature_on_grid
from frostlane.quality.audit import shipment_issue_register
from frostlane.quality.duplicates import find_duplicate_reading_groups
from frostlane.quality.freshness import profile_arrival_lag
from tests.rows import (
    PARENT_ROWS,
    at,
    coordinates,
    customer,
    driver,
    event,
    invoice,
    location,
    reading,
    shipment,
    vehicle,
)
from tests.support import collect_multiset, values

UNDELIVERED = {"actual_delivery_at": None}
MARCH = date(2026, 3, 1)


def lane(
    shipment_id: int, origin: int | None, destination: int | None, **overrides: object
) -> dict:
    endpoints = {"origin_location_id": origin, "destination_location_id": destination}
    return shipment(shipment_id, **endpoints, **overrides)


def test_top_lanes_sort_by_count_then_revenue_then_id_and_include_undelivered(
    tables_of,
):
    tables = tables_of(
        locations=[location(1), location(2)],
        shipments=[
            lane(1, 2, 1, weight_kg="1.00", scheduled_delivery_at=None),
            lane(2, 2, 1, weight_kg="1.01"),
            lane(3, 2, 2, **UNDELIVERED, agreed_revenue=101),
            lane(4, 1, 2),
            lane(5, 1, 1, actual_delivery_at=at(16, microseconds=1)),
            lane(6, 1, 9),
        ],
    )
    assert values(lanes.top_lanes(tables).drop("destination")) == [
        (2, 1, "Town 2, North", 2, D("1.01"), 200, 80, 50),
        (2, 2, "Town 2, North", 1, 1000, 101, 41, None),
        (1, 1, "Town 1, North", 1, 1000, 100, 40, 0),
        (1, 2, "Town 1, North", 1, 1000, 100, 40, 100),
    ]


def test_active_exceptions_tie_on_rounded_hours_and_sort_null_schedules_last(tables_of):
    schedules = [at(minutes=-3), at(minutes=-8), at(minutes=3), None, at(-9), at(-9)]
    tables = tables_of(
        customers=[customer(1)],
        shipments=[
            *[
                shipment(n, **UNDELIVERED, scheduled_delivery_at=due)
                for n, due in enumerate(schedules)
            ],
            shipment(6),
            shipment(7, **UNDELIVERED, customer_id=9),
        ],
        shipment_status_history=[
            *[event(n, n, "DELAYED") for n in (0, 1, 2, 3, 4, 6, 7)],
            event(9, 4, "CANCELLED"),
        ],
    )
    exceptions_df = status.active_exceptions(tables, as_of=at().date())
    hours = values(exceptions_df, "shipment_id", "hours_past_scheduled_delivery")
    assert hours == [(0, D("0.1")), (1, D("0.1")), (2, D("-0.1")), (3, None)]


def test_rolling_average_skips_months_without_deliveries(tables_of):
    deliveries = [(0, "0.01"), (1, 0), (31, "0.04"), (150, 1), (300, 2)]
    shipments = [
        shipment(d, actual_delivery_at=at(days=d), agreed_revenue=r)
        for d, r in deliveries
    ]
    assert values(
        revenue.rolling_trend(
            tables_of(shipments=[*shipments, shipment(9, **UNDELIVERED)])
        )
    ) == [
        (MARCH, 2, D("0.01"), 2, D("0.01")),
        (date(2026, 4, 1), 1, D("0.04"), D("1.50"), D("0.03")),
        (date(2026, 7, 1), 1, 1, D("1.33"), D("0.35")),
        (date(2026, 12, 1), 1, 2, 1, D("1.01")),
    ]


def test_drivers_rank_by_rate_then_volume_then_id(tables_of):
    tables = tables_of(
        drivers=[driver(n) for n in range(1, 6)],
        shipments=[
            shipment(1, driver_id=1, actual_pickup_at=None),
            shipment(2, driver_id=2),
            shipment(3, driver_id=3, actual_pickup_at=at(17)),
            shipment(4, driver_id=3),
            shipment(5, driver_id=4, scheduled_delivery_at=None),
            shipment(6, driver_id=5, **UNDELIVERED),
            shipment(7, driver_id=9),
        ],
    )
    assert values(fleet.driver_performance(tables)) == [
        (1, 3, "Sam No3", 2, 2, 100, D("7.50"), 200),
        (2, 1, "Sam No1", 1, 1, 100, None, 100),
        (3, 2, "Sam No2", 1, 1, 100, 16, 100),
        (4, 4, "Sam No4", 1, 0, 0, 16, 100),
    ]


def test_above_average_customers_strictly_exceed_mean_of_known_customers_with_deliveries(
    tables_of,
):
    amounts = {1: 30, 2: 30, 3: 20, 4: 0, 9: 900}
    shipments = [
        shipment(n, customer_id=n, agreed_revenue=amount)
        for n, amount in amounts.items()
    ]
    tables = tables_of(
        customers=[customer(n) for n in range(1, 6)],
        shipments=[*shipments, shipment(5, customer_id=5, **UNDELIVERED)],
    )
    above_average = values(revenue.above_average_customers(tables))
    assert above_average == [(1, "Firm 1", 1, 30, 10), (2, "Firm 2", 1, 30, 10)]


def test_invoice_reports_filter_on_stored_payment_status(tables_of):
    overdue = {"payment_status": "OVERDUE"}
    later_date = date(2026, 4, 9)
    tables = tables_of(
        customers=[customer(1)],
        shipments=[shipment(1)],
        invoices=[
            invoice(1, 1, **overdue, due_date=later_date),
            invoice(2, 1, **overdue),
            invoice(3, 1, **overdue),
            invoice(4, 1, **overdue, amount=101),
            invoice(5, 0, **overdue),
            invoice(6, 1),
            invoice(7, 1, payment_status="overdue"),
        ],
    )
    overdue_df = receivables.most_overdue_invoices(tables, as_of=date(2026, 4, 5))
    assert values(overdue_df, "invoice_id", "days_overdue") == [
        (4, 3),
        (2, 3),
        (3, 3),
        (1, -4),
    ]
    assert values(
        receivables.oldest_outstanding_invoices(tables, later_date).drop("due_date")
    ) == [
        (0, 100, "OVERDUE"),
        *[(1, 100, "OVERDUE")] * 2,
        (1, 100, "PENDING"),
        (1, 101, "OVERDUE"),
    ]


def test_shipment_lookups_use_exact_midnight_cutoff(tables_of):
    before_midnight = at(microseconds=-1)
    cutoff_date = at().date()
    schedules = {3: before_midnight, 2: before_midnight, 1: at(0), 0: None}
    deliveries = {4: before_midnight, 5: at(0), 6: at(0)}
    tables = tables_of(
        shipments=[
            *[
                shipment(n, **UNDELIVERED, scheduled_delivery_at=due)
                for n, due in schedules.items()
            ],
            *[
                shipment(n, actual_delivery_at=timestamp)
                for n, timestamp in deliveries.items()
            ],
            shipment(7, customer_id=2),
        ]
    )
    assert values(
        delivery.oldest_open_shipments(tables, cutoff_date), "shipment_id"
    ) == [2, 3]
    assert (
        values(delivery.customer_deliveries(tables, 1, cutoff_date))
        == [(at(0), 100, 60)] * 2
    )


def test_kpi_cube_distinguishes_unknown_customers_from_subtotals(tables_of):
    late_orphan_shipment = shipment(2, customer_id=9, actual_delivery_at=at(17))
    tables = tables_of(
        **PARENT_ROWS,
        shipments=[shipment(1), late_orphan_shipment, shipment(3, **UNDELIVERED)],
    )
    cube_df = delivery.delivery_kpi_cube(tables)
    assert cube_df.count() == 12
    assert set(values(cube_df.where("rolled_up IN (5, 7)"))) == {
        (5, None, "GROWER", None, 1, 100, 100, 40),
        (5, None, None, None, 1, 0, 100, 40),
        (7, None, None, None, 2, 50, 200, 80),
    }


def test_regional_flows_include_reverse_direction_counts(tables_of):
    tables = tables_of(
        locations=[location(n, province_state=name) for n, name in enumerate("ABC")],
        shipments=[
            *[
                lane(n, *endpoints)
                for n, endpoints in enumerate([(0, 1), (0, 1), (1, 0), (2, 2)])
            ],
            lane(4, 1, 2, **UNDELIVERED),
        ],
    )
    flows_df = lanes.regional_lane_flows(tables).drop(
        "origin_country", "destination_country"
    )
    assert sorted(values(flows_df)) == [
        ("A", "B", 2, 1, 200, 100),
        ("B", "A", 1, 2, 100, 100),
        ("B", "C", 1, 0, 100, None),
        ("C", "C", 1, 1, 100, 100),
    ]


def test_rate_benchmark_matches_peer_lanes_across_antimeridian(tables_of):
    longitudes = ["179.9", "-179.9", 170, 180, -180, 190]
    tables = tables_of(
        locations=[location(n) for n in range(6)],
        location_coordinates=[
            coordinates(n, 0, lon) for n, lon in enumerate(longitudes)
        ],
        shipments=[
            lane(1, 0, 2),
            lane(2, 1, 2),
            lane(3, 2, 0),
            lane(4, 3, 4),
            lane(5, 5, 2),
        ],
    )
    select_exprs = "int(distance_km)", "peer_lanes", "round(peer_revenue_per_km, 4)"
    benchmark_df = rates.lane_rate_benchmark(tables).orderBy("origin_location_id")
    assert values(benchmark_df.selectExpr(*select_exprs)) == [
        (1100, 1, 0.089),
        (1123, 1, 0.0908),
        (1100, 0, None),
        (0, 0, None),
        (None, 0, None),
    ]


def test_aging_history_buckets_invoice_at_each_month_end_until_paid(tables_of):
    dates = {"due_date": date(2026, 3, 31), "paid_at": at(23, days=120)}
    tables = tables_of(invoices=[invoice(1, 1, **dates, payment_status="VOID")])
    history_df = receivables.receivables_aging_history(tables).orderBy("as_of_date")
    assert values(history_df, "aging_bucket") == [
        "CURRENT",
        "1-30 DAYS",
        "61-90 DAYS",
        "PAID",
    ]


def test_billing_issues_and_credit_exposure(tables_of):
    paid = {"payment_status": "PAID"}
    tables = tables_of(
        customers=[customer(1)],
        shipments=[*map(shipment, (1, 2, 3, 4)), shipment(5, **UNDELIVERED)],
        invoices=[
            invoice(1, 1, amount="100.01", **paid, paid_at=at(days=31)),
            invoice(2, 2, amount="99.98", **paid, paid_at=at(days=32)),
            invoice(3, 3, payment_status="VOID"),
            invoice(4, 3),
            invoice(5, 5, due_date=date(2026, 7, 16)),
            invoice(6, 9),
        ],
    )
    assert sorted(values(receivables.billing_reconciliation(tables))) == [
        (2, "AMOUNT", 1, 100, D("99.98"), D("-0.02")),
        (3, "DUPLICATE", 2, 100, 200, 100),
        (4, "MISSING", 0, 100, 0, -100),
        (5, "PREMATURE", 1, 0, 100, 100),
        (9, "UNKNOWN_SHIPMENT", 1, 0, 100, 100),
    ]
    exposure = values(receivables.customer_credit_exposure(tables))
    assert exposure == [(1, "Firm 1", 200, 100, date(2026, 4, 2), 2, D("30.50"), 50)]


def test_status_reports_order_events_by_time_and_then_by_id(tables_of):
    events = [event(5, 1, "CREATED")] * 2
    events += [event(2, 1, "DELAYED", 24), event(3, 1, "DELIVERED", 24)]
    tables = tables_of(
        shipments=[shipment(0), shipment(1)],
        shipment_status_history=[
            *events,
            event(7, 0, "CREATED", 24),
            event(8, 9, "CREATED", 30),
        ],
    )
    assert values(status.latest_status_count(tables)) == [3]
    recent_changes = values(
        status.recent_status_changes(tables), "shipment_id", "latest_status"
    )
    assert recent_changes == [(0, "CREATED"), (1, "DELIVERED")]
    assert sorted(values(status.status_intervals(tables).where("shipment_id = 1"))) == [
        (2, 1, 2, "DELAYED", at(24), at(24), False),
        (3, 1, 3, "DELIVERED", at(24), None, True),
        (5, 1, 1, "CREATED", at(0), at(24), False),
    ]
    assert sorted(values(status.status_transitions(tables))) == [
        ("CREATED", "DELAYED", 1, 1, 24, 24),
        ("DELAYED", "DELIVERED", 1, 1, 0, 0),
    ]
    assert sorted(
        values(status.daily_status_backlog(tables, MARCH, date(2026, 3, 4)))
    ) == [
        (date(2026, 3, 2), "CREATED", 1),
        (date(2026, 3, 3), "CREATED", 2),
        (date(2026, 3, 3), "DELIVERED", 1),
    ]


def test_reading_reports_handle_exact_duplicates_resends_and_tolerance_boundary(
    tables_of,
):
    tables = tables_of(
        **PARENT_ROWS,
        shipments=[shipment(1)],
        shipment_status_history=[
            event(1, 1, "PICKED_UP", 8),
            event(2, 1, "IN_TRANSIT", 8),
        ],
        temperature_readings=[
            reading(1, 1, 5, 5),
            *[reading(2, 1, 8, "5.01")] * 2,
            reading(3, 1, 8, 2),
            reading(4, 1, 9, None),
        ],
        invoices=[invoice(1, 1), invoice(2, 1, amount=7)],
    )
    by_status = sorted(values(excursions_by_status(tables)))
    assert by_status == [("IN_TRANSIT", 2, 1, 1, 50), ("NO_EVENT", 1, 0, 0, 0)]
    assert sorted(values(temperature_on_grid(tables, samples=3))) == [
        (1, 1, at(4), None, None, None),
        (1, 2, at(8), 2, D("5.01"), True),
        (1, 3, at(12), 2, D("5.01"), True),
    ]
    duplicate_groups = values(find_duplicate_reading_groups(tables))
    assert duplicate_groups == [(1, "S", at(8), 3, 2, 2, 2, D("5.01"), True)]
    percentiles = values(excursions.approx_deviation_percentiles(tables))
    assert percentiles == [("DAIRY", MARCH, 4, 3.0, 3.01, 3.01)]
    [facts] = values(shipment_facts(tables))
    assert facts[6:] == (
        "IN_TRANSIT",
        MARCH,
        False,
        100,
        40,
        5,
        2,
        D("3.01"),
        7,
        "PENDING",
    )
    assert collect_multiset(shipment_issue_register(tables), "check_id") == Counter(
        ["DQ07", "DQ11", "DQ14"]
    )


def test_empty_running_and_backhaul_metrics_for_three_trips(tables_of):
    def make_trip(
        shipment_id: int, origin: int, destination: int, start_hour: int
    ) -> dict:
        pickup = dict.fromkeys(
            ["scheduled_pickup_at", "actual_pickup_at"], at(start_hour)
        )
        return lane(
            shipment_id,
            origin,
            destination,
            **pickup,
            actual_delivery_at=at(start_hour + 10),
        )

    tables = tables_of(
        shipments=[
            make_trip(1, 1, 2, 0),
            make_trip(2, 2, 3, 34),
            make_trip(3, 1, 2, 44),
        ],
        locations=[location(n) for n in (1, 2, 3)],
        location_coordinates=[coordinates(n, n, 0) for n in (1, 2, 3)],
    )
    km_per_degree = 111.194927
    assert values(fleet.vehicle_empty_kilometres(tables)) == [
        pytest.approx(
            (1, 3 * km_per_degree, 2 * km_per_degree, 0.4, 60 / km_per_degree, 0)
        )
    ]
    assert values(fleet.vehicle_empty_running(tables)) == [(1, 3, 2, 1, 12, 50)]
    backhauls = sorted(values(lanes.backhaul_opportunities(tables)))
    assert backhauls == [(2, 2, 1, 50, 24), (3, 1, 0, 0, None)]


def test_scorecard_includes_idle_vehicles_and_unrefrigerated_shipments(tables_of):
    tables = tables_of(
        vehicles=[vehicle(1, refrigerated=False), vehicle(2)],
        shipments=[
            shipment(1),
            shipment(2),
            shipment(3, required_temperature_c=None, **UNDELIVERED),
        ],
        temperature_readings=[
            reading(1, 1, 0, 9),
            reading(2, 2, 0, None),
            reading(3, 3, 0, 40),
        ],
    )
    scorecard = sorted(values(fleet.vehicle_scorecard(tables)))
    assert scorecard == [(1, 3, 100, 2, 1, 1, 100), (2, 0, None, 0, 0, 0, None)]


def test_cohort_retention_counts_returning_customers(tables_of):
    deliveries = enumerate([(1, 0), (2, 29), (1, 60), (1, 61), (9, 0)])
    shipments = [
        shipment(n, customer_id=c, actual_delivery_at=at(days=d))
        for n, (c, d) in deliveries
    ]
    tables = tables_of(customers=[customer(1), customer(2)], shipments=shipments)
    cohorts = sorted(values(revenue.customer_cohort_retention(tables)))
    assert cohorts == [(MARCH, 0, 2, 200, 100), (MARCH, 2, 1, 200, 50)]


def test_arrival_lag_thresholds_are_exclusive(tables_of):
    readings = [reading(lag, 1, 0, created_at=at(lag)) for lag in (-1, 1, 48, 49)]
    profile = values(profile_arrival_lag(tables_of(temperature_readings=readings)))
    assert profile == [("temperature_readings", MARCH, 4, 1, 2, 1, 49, 25)]
