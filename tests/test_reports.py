"""Edge-case tests for the reports, using small datasets."""

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from frostlane import load_tables
from frostlane.catalog import discover_parameterized_reports, load_reference_sql
from frostlane.plans import (
    delivery,
    excursions,
    fleet,
    lanes,
    receivables,
    revenue,
    shipments,
    status,
    telemetry,
)
from frostlane.policy import REPORTING_DATE
from tests.rows import (
    PARENT_ROWS,
    at,
    customer,
    event,
    invoice,
    location,
    reading,
    shipment,
)
from tests.support import (
    assert_same_table,
    compute_shortest_paths,
    connect_duckdb,
    values,
)

QUERIES_WITH_LIMIT = sorted(
    name for name, sql in load_reference_sql().items() if "\nLIMIT " in sql
)


@pytest.mark.parametrize("name", QUERIES_WITH_LIMIT)
def test_report_without_limit_returns_all_rows_in_order(spark, awkward, name):
    result_df = discover_parameterized_reports()[name](
        load_tables(spark, awkward), limit=None
    )
    unlimited_sql = load_reference_sql()[name].rpartition("\nLIMIT ")[0]
    assert_same_table(result_df.toArrow(), connect_duckdb(awkward), unlimited_sql)


@pytest.mark.parametrize(
    "name", ["temperature_excursions", "worst_readings", "exception_severity"]
)
def test_top_n_report_matches_reference_sql(spark, sample, awkward, empty, name):
    unlimited_sql = load_reference_sql()[name].rpartition("\nLIMIT ")[0]
    for input_dir, limit in [
        (sample, 20),
        (awkward, 3),
        (awkward, 40),
        (awkward, 400),
        (empty, 1),
    ]:
        result_df = discover_parameterized_reports()[name](
            load_tables(spark, input_dir), limit=limit
        )
        assert_same_table(
            result_df.toArrow(),
            connect_duckdb(input_dir),
            f"{unlimited_sql} LIMIT {limit}",
        )


def test_revenue_without_deliveries_is_null_in_ranking_and_zero_in_view(tables_of):
    tables = tables_of(
        customers=[customer(1), customer(2), customer(3)],
        shipments=[
            shipment(1, actual_delivery_at=None),
            shipment(2, customer_id=2, agreed_revenue=-5),
        ],
    )
    columns = ("customer_id", "on_time_pct", "delivered_revenue")
    assert values(delivery.customer_performance(tables), *columns) == [
        (2, 100, -5),
        (1, None, None),
    ]
    view_rows = values(delivery.customer_delivery_performance(tables), *columns)
    assert sorted(view_rows) == [(1, None, 0), (2, 100, -5), (3, None, 0)]


def test_latest_event_is_selected_by_timestamp_then_id(tables_of):
    tables = tables_of(
        shipments=[shipment(1), shipment(2)],
        shipment_status_history=[
            event(1, 1, "DELAYED", 17, notes="stuck"),
            event(2, 1, "DELIVERED", 17),
            event(3, 1, "CREATED", 0, notes="arrived late"),
        ],
    )
    assert values(status.shipment_current_status(tables)) == [
        (1, "R1", "DELIVERED", at(17), None)
    ]


def test_excursion_requires_absolute_deviation_above_three_degrees(tables_of):
    temperatures = ["5.00", "-1.00", "5.01", "-1.01", None]
    tables = tables_of(
        shipments=[shipment(1)],
        temperature_readings=[
            reading(n, 1, n, value) for n, value in enumerate(temperatures)
        ],
    )
    worst_temperatures = values(
        excursions.worst_readings(tables), "recorded_temperature_c"
    )
    assert worst_temperatures == [Decimal("5.01"), Decimal("-1.01")]
    assert excursions.worst_readings(tables, tolerance=Decimal("2.99")).count() == 4


def test_aging_buckets_include_upper_bound_and_void_invoices(tables_of):
    invoices = [
        invoice(
            days,
            1,
            due_date=REPORTING_DATE - timedelta(days),
            payment_status="VOID",
            amount=f"1.0{days % 2}",
        )
        for days in (0, 1, 30, 31, 60, 61, 90, 91)
    ]
    aging_df = receivables.receivables_aging(tables_of(invoices=invoices))
    assert values(aging_df, "invoice_count") == [1, 2, 2, 2, 1]
    assert values(aging_df, "average_invoice_amount") == [1, *[Decimal("1.01")] * 4]


def test_revenue_growth_uses_utc_and_skips_months_without_deliveries(
    tables_of, settings
):
    settings({"spark.sql.session.timeZone": "America/Toronto"})
    deliveries = [
        shipment(1),
        shipment(2, actual_delivery_at=at(days=60), agreed_revenue=150),
    ]
    growth_df = revenue.monthly_revenue_growth(tables_of(shipments=deliveries))
    assert values(growth_df, "delivery_month", "revenue_growth_pct") == [
        (date(2026, 3, 1), None),
        (date(2026, 5, 1), 50),
    ]


def test_top_customers_use_dense_rank_for_ties(tables_of):
    amounts = {1: 9, 2: 9, 3: 8, 4: 7, 5: 7, 6: 6}
    tables = tables_of(
        customers=[customer(customer_id) for customer_id in amounts],
        shipments=[
            shipment(n, customer_id=n, agreed_revenue=amount)
            for n, amount in amounts.items()
        ],
    )
    assert values(revenue.top_customers_by_month(tables), "revenue_rank") == [
        1,
        1,
        2,
        3,
        3,
    ]


def test_severity_score_is_additive_and_requires_status_event(tables_of):
    tables = tables_of(
        **PARENT_ROWS,
        shipments=[
            shipment(1, actual_delivery_at=at(17)),
            shipment(2, actual_delivery_at=None),
            shipment(3, actual_delivery_at=at(17)),
        ],
        shipment_status_history=[event(1, 1, "DELAYED"), event(2, 2, "DELAYED")],
        temperature_readings=[reading(1, 1, 1, 9)],
        invoices=[
            invoice(1, 1, payment_status="VOID"),
            invoice(2, 1, payment_status="OVERDUE"),
        ],
    )
    assert values(
        shipments.exception_severity(tables), "shipment_id", "severity_score"
    ) == [
        (1, 9),
        (2, 2),
    ]


def test_excursion_episode_spans_error_codes_and_deviation_sign_changes(tables_of):
    series = [(0, 2), (1, 9), (2, -127), (3, None), (4, -8), (6, 2), (7, 6)]
    resent_reading = reading(99, 1, 1, 2)
    tables = tables_of(
        shipments=[shipment(1)],
        temperature_readings=[
            resent_reading,
            *[reading(hour, 1, hour, value) for hour, value in series],
        ],
    )
    assert sorted(values(telemetry.excursion_episodes(tables))) == [
        (1, "S", at(1), at(4), at(6), 2, 10),
        (1, "S", at(7), at(7), None, 1, 4),
    ]
    assert values(telemetry.thermal_exposure(tables)) == [
        (1, "S", 5, 7, 5, 3 * 4 + 2 * 7, 3)
    ]


def test_mean_kinetic_temperature_weights_high_readings_more_than_mean(tables_of):
    series = [(1, 0, 2), (1, 5, 2), (2, 0, 2), (2, 9, 22), (2, 10, 2)]
    tables = tables_of(
        shipments=[shipment(1), shipment(2)],
        temperature_readings=[reading(n, *sample) for n, sample in enumerate(series)],
    )
    constant_row, spike_row = sorted(values(telemetry.mean_kinetic_temperature(tables)))
    acceleration_factor = math.exp(10_000 / 275.15 - 10_000 / 295.15)
    assert constant_row[2:] == pytest.approx((2, 2, 1))
    assert spike_row[2] == pytest.approx(4) and spike_row[3] > 7
    assert spike_row[4] == pytest.approx(0.9 + 0.1 * acceleration_factor)


def test_peak_demand_releases_vehicle_at_delivery_time(tables_of):
    trips = [(0, 10), (10, 24), (5, 24), (20, 30)]
    tables = tables_of(
        shipments=[
            shipment(n, actual_pickup_at=at(start), actual_delivery_at=at(end))
            for n, (start, end) in enumerate(trips)
        ]
    )
    daily_demand = sorted(values(fleet.fleet_peak_demand(tables)))
    assert daily_demand == [(date(2026, 3, 2), 4, 1, 3), (date(2026, 3, 3), 0, 3, 1)]


def test_relay_routes_minimize_duration_then_leg_count(tables_of):
    trips = [
        (1, 2, 10),
        (1, 2, 10.01),
        (2, 3, 5),
        (1, 3, 60),
        (1, 4, 20),
        (3, 4, 4),
        (5, 1, 1),
        (1, 9, 1),
    ]
    tables = tables_of(
        locations=[location(location_id) for location_id in range(1, 6)],
        shipments=[
            shipment(
                n,
                origin_location_id=src,
                destination_location_id=dst,
                actual_delivery_at=at(minutes=minutes),
            )
            for n, (src, dst, minutes) in enumerate(trips)
        ],
    )
    routes = sorted(values(lanes.fastest_relay_routes(tables)))
    assert routes == [(1, 1, 0, 0), (1, 2, 11, 1), (1, 3, 16, 2), (1, 4, 20, 1)]


def test_relay_routes_match_dijkstra_from_busiest_origin(spark, sample):
    cursor = connect_duckdb(sample).execute(
        """SELECT origin_location_id AS a, destination_location_id AS b,
                  (sum(epoch_us(actual_delivery_at) - epoch_us(actual_pickup_at)) - 1)
                  // (60000000 * count(*)) + 1
           FROM shipments
           WHERE actual_delivery_at > actual_pickup_at AND a <> b
             AND a IN (SELECT location_id FROM locations)
             AND b IN (SELECT location_id FROM locations)
           GROUP BY a, b ORDER BY sum(count(*)) OVER (PARTITION BY a) DESC, a"""
    )
    edges = cursor.fetchall()
    hub = edges[0][0]
    routes = sorted(values(lanes.query_fastest_relay_routes(spark, sample)))
    assert routes == [(hub, *path) for path in compute_shortest_paths(edges, hub)]


def test_transit_percentile_rank_error_is_within_one_percent(tables_of):
    minutes_by_lane = defaultdict(list)
    trips = []
    for n in range(20_000):
        lane = 2 + int(math.log2(n + 1))
        duration = 1 + n * 7919 % 5003
        minutes_by_lane[lane].append(duration)
        trips.append(
            shipment(
                n, destination_location_id=lane, actual_delivery_at=at(minutes=duration)
            )
        )
    tables = tables_of(shipments=trips)
    estimates = values(
        lanes.approx_transit_percentiles(
            tables.replacing(shipments=tables.shipments.repartition(7))
        )
    )
    assert len(estimates) == len(minutes_by_lane)
    for _, lane, count, *percentile_hours in estimates:
        sorted_minutes = sorted(minutes_by_lane[lane])
        assert count == len(sorted_minutes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentile_hours):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                sorted_minutes[min_rank - 1]
                <= round(estimate * 60)
                <= sorted_minutes[max_rank - 1]
            )


def test_excursion_reach_is_within_five_percent(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    excursion_rows = (
        connect_duckdb(input_dir)
        .execute(
            """SELECT date_trunc('month', recorded_at)::DATE, shipment_id, customer_id
           FROM temperature_readings JOIN shipments USING (shipment_id)
           WHERE abs(temperature_c - required_temperature_c) > 3"""
        )
        .fetchall()
    )
    estimates = values(excursions.query_approx_excursion_reach(spark, input_dir))
    assert {row[0] for row in estimates} == {row[0] for row in excursion_rows}
    for month, reading_count, *approx_counts in estimates:
        windows = [row for row in excursion_rows if row[0] == month], [
            row for row in excursion_rows if row[0] <= month
        ]
        exact_counts = [
            len({row[column] for row in window} - {None})
            for window in windows
            for column in (1, 2)
        ]
        assert reading_count == len(windows[0])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
