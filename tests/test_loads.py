"""Tests for warehouse load jobs: validation, rejected rows and idempotency."""

from collections import Counter
from decimal import Decimal

import pytest

from frostlane import load_tables
from frostlane.jobs import append, billing, bookings, feed, load, migrations
from frostlane.jobs.defaults import apply_defaults
from frostlane.jobs.layouts import LAYOUTS
from frostlane.model.tables import (
    CUSTOMERS,
    DEPENDENCY_LEVELS,
    INVOICES,
    SHIPMENT_FEED,
    SHIPMENTS,
)
from frostlane.plans.derivations import query_derive_status_events
from frostlane.sources.store import DraftRelease
from frostlane.sources.tables import working_copy, write_tables
from tests.rows import (
    PARENT_ROWS,
    at,
    booking,
    customer,
    event,
    invoice,
    message,
    notice,
    shipment,
)
from tests.support import collect_multiset, connect_duckdb, values


def test_setup_quarantines_by_stage_and_cascades_rejections(spark, tables_of, store):
    raw_tables = tables_of(
        **{
            **PARENT_ROWS,
            "customers": [
                customer(0, email="a@x.example", customer_type="?"),
                customer(1, email="a@x.example"),
                customer(2, email="a@x.example"),
                customer(3),
                customer(3, active=False),
                customer(None),
            ],
        },
        shipments=[shipment(1), shipment(2, customer_id=2), shipment(3)],
        shipment_status_history=[event(1, 1, "CREATED")] * 3 + [event(2, 2, "CREATED")],
        invoices=[invoice(1, 1), invoice(2, 1), invoice(3, 3, invoice_number="N2")],
    )
    report = {
        row[0]: row[1:] for row in values(load.warehouse_setup(raw_tables, store))
    }
    assert report["shipment_status_history"] == (4, 2, 0, 1, 0, 1)
    assert all(counts[0] == sum(counts[1:]) for counts in report.values())
    assert collect_multiset(
        store.read("rejected_customers"), "customer_id", "stage", "reason"
    ) == {
        (0, "invalid", "breaks rule customer_type"): 1,
        (None, "invalid", "customer_id is missing"): 1,
        (2, "conflict", "repeats email"): 1,
        (3, "conflict", "repeats customer_id"): 2,
    }
    assert values(store.read("rejected_shipments"), "reason") == [
        "customer_id is not in customers"
    ]
    assert values(store.read("invoices"), "invoice_id") == [1]
    assert collect_multiset(store.read("shipments"), "source_system") == {
        "SYNTHETIC_GENERATOR": 2
    }
    assert all(layout.name in store.current() for layout in LAYOUTS)
    assert values(
        spark.sql("SELECT current_status FROM vw_shipment_current_status")
    ) == ["CREATED"]


def test_reloading_warehouse_output_rejects_no_rows(spark, awkward, store):
    first_df = load.warehouse_setup(load_tables(spark, awkward), store)
    second_df = load.warehouse_setup(load_tables(spark, store.root), store)
    assert collect_multiset(second_df) == Counter(
        (name, n, 0, 0, 0, 0, n) for name, *_, n in values(first_df)
    )


def test_failed_load_preserves_previous_tables(tables_of, store, monkeypatch):
    bookings.build_from_bookings(tables_of(**PARENT_ROWS, bookings=[booking(1)]), store)
    original_append = DraftRelease.append

    def fail_on_invoices(draft, table, df):
        if table == "invoices":
            raise OSError("disk lost")
        return original_append(draft, table, df)

    monkeypatch.setattr(DraftRelease, "append", fail_on_invoices)
    with pytest.raises(OSError, match="disk lost"):
        bookings.build_from_bookings(
            tables_of(**PARENT_ROWS, bookings=[booking(2)]), store
        )
    assert values(store.read("shipments"), "shipment_id") == [1]


def test_only_valid_bookings_produce_shipments_events_samples_and_invoices(
    tables_of, store
):
    booking_rows = [
        *[booking(1, agreed_revenue="10.005")] * 2,
        booking(
            2,
            actual_pickup_at=None,
            actual_delivery_at=None,
            driver_id=None,
            cancelled=True,
        ),
        *[booking(3, weight_kg="99999999.995", scheduled_pickup_at=at(-5))] * 2,
        booking(4, customer_id=9),
    ]
    report_df = bookings.build_from_bookings(
        tables_of(**PARENT_ROWS, bookings=booking_rows), store
    )
    assert values(report_df) == [
        ("shipments", 2, 2, at(0), at(0), Decimal("110.01")),
        ("shipment_status_history", 7, 2, at(-72), at(16), None),
        ("sampling_grid", 15, 1, at(1), at(15), None),
        ("invoices", 1, 1, at(24), at(24), Decimal("10.01")),
        ("rejected_bookings", 2, 2, at(-5), at(0), None),
    ]
    assert dict(values(store.read("rejected_bookings"), "booking_id", "reason")) == {
        3: "weight_kg is missing",
        4: "customer_id is not in customers",
    }


@pytest.mark.parametrize("largest", [2**60 - 1, 2**63 - 1])
def test_event_ids_are_unique_and_ordered_by_stage_for_any_booking_id(
    spark, landing, largest
):
    ids = [-largest - 1, 0, largest]
    events_df = query_derive_status_events(
        spark, landing(bookings=[booking(i) for i in ids])
    )
    stages = ["CREATED", "ASSIGNED", "PICKED_UP", "IN_TRANSIT", "DELIVERED"]
    ordered_events = values(events_df.orderBy("status_id"), "shipment_id", "status")
    assert ordered_events == [(i, stage) for i in ids for stage in stages]
    assert len(collect_multiset(events_df, "status_id")) == 15
    assert sorted(values(events_df.where("shipment_id = 0"), "status_id")) == [
        9,
        10,
        11,
        12,
        14,
    ]


def test_defaults_fill_missing_columns_but_preserve_explicit_nulls(spark):
    partial_df = spark.createDataFrame(
        [(None, 7)], "payment_status string, invoice_id int"
    )
    for df, expected in [
        (partial_df, None),
        (partial_df.drop("payment_status"), "PENDING"),
    ]:
        result_df = apply_defaults(df, INVOICES, at(3))
        assert result_df.schema.simpleString() == INVOICES.schema.simpleString()
        assert values(result_df, "payment_status", "created_at") == [(expected, at(3))]


def test_migration_is_idempotent_and_leaves_rejected_table_unchanged(spark, landing):
    landing_dir = landing(
        shipments=[shipment(1)], shipment_feed=[message(1, 1, source_system="tms")]
    )
    store = working_copy(spark, landing_dir, SHIPMENTS, SHIPMENT_FEED)
    feed_dirs = store.current().folders("shipment_feed")
    report = values(
        migrations.migrate_source_system(store, ["shipments", "shipment_feed"])
    )
    release = store.current()
    assert [row[-1] for row in report] == ["APPLIED", "REFUSED"]
    assert release.read("shipments").columns == [*SHIPMENTS.columns, "source_system"]
    assert release.folders("shipment_feed") == feed_dirs
    assert (
        values(migrations.migrate_source_system(store, ["shipments", "shipment_feed"]))
        == report
    )
    assert store.current().number == release.number


def test_batch_append_is_atomic_ordered_and_idempotent(spark, landing):
    messages = [
        *[message(1, 10, batch_id=1)] * 2,
        message(2, 11, batch_id=2),
        message(3, 12, batch_id=2, weight_kg=0, customer_id=9),
        message(4, 11, vehicle_id=9),
        message(5, 13, batch_id=5),
        message(6, 14, batch_id=5, reference_number="R10"),
        message(7, 13),
        message(8, 11),
        message(9, 1, reference_number="new"),
        message(10, 15, batch_id=10),
        message(11, 15, batch_id=10),
        message(12, 16, change_type="UPDATE"),
    ]
    landing_dir = landing(
        **PARENT_ROWS, shipments=[shipment(1)], shipment_feed=messages
    )
    store = working_copy(spark, landing_dir, *DEPENDENCY_LEVELS[0], SHIPMENTS)
    for _ in range(2):
        outcomes_df = append.append_new_shipments(
            store, load_tables(spark, landing_dir).shipment_feed
        )
        assert sorted(values(outcomes_df)) == [
            (1, "ACCEPTED", 1, 1),
            (2, "INVALID", 2, 0),
            (4, "ORPHAN", 1, 0),
            (5, "CONFLICT", 2, 0),
            (7, "ACCEPTED", 1, 1),
            (8, "ACCEPTED", 1, 1),
            (9, "CONFLICT", 1, 0),
            (10, "CONFLICT", 2, 0),
        ]
        assert sorted(values(store.read("shipments"), "shipment_id")) == [1, 10, 11, 13]
        assert store.read("refused_shipments").count() == 8


def test_rejected_batch_is_revalidated_when_resubmitted_with_same_id(
    spark, landing, tables_of
):
    store = working_copy(
        spark, landing(**PARENT_ROWS), *DEPENDENCY_LEVELS[0], SHIPMENTS
    )
    for weight, expected in [(0, (7, "INVALID", 1, 0)), (5, (7, "ACCEPTED", 1, 1))]:
        batch_df = tables_of(
            shipment_feed=[message(7, 1, weight_kg=weight)]
        ).shipment_feed
        assert values(append.append_new_shipments(store, batch_df)) == [expected]
    assert store.read("refused_shipments").isEmpty()


def test_reload_resets_batch_history_for_overwritten_rows(tables_of, store):
    tables = tables_of(
        **PARENT_ROWS, shipments=[shipment(1)], shipment_feed=[message(1, 2)]
    )
    for reload in (write_tables, load.warehouse_setup):
        reload(tables, store)
        append.append_new_shipments(store, tables.shipment_feed)
        assert sorted(values(store.read("shipments"), "shipment_id")) == [1, 2]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_append_matches_sequential_batch_processing(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    connection = connect_duckdb(landing_dir)
    batches = connection.execute(
        """SELECT batch_id, count(*), list(shipment_id), list(reference_number),
                  bool_and((source_system IN ('SYNTHETIC_GENERATOR', 'TMS', 'EDI', 'MANUAL')
                      AND length(reference_number) <= 40 AND length(cargo_type) <= 80
                      AND customer_id IS NOT NULL AND origin_location_id <> destination_location_id
                      AND weight_kg > 0 AND agreed_revenue >= 0 AND estimated_cost >= 0
                      AND scheduled_delivery_at > scheduled_pickup_at
                      AND (actual_delivery_at >= actual_pickup_at) IS NOT FALSE
                      AND (required_temperature_c BETWEEN -40 AND 25) IS NOT FALSE) IS TRUE),
                  bool_and((customer_id IN (SELECT customer_id FROM customers)
                      AND driver_id IN (SELECT driver_id FROM drivers)
                      AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
                      AND origin_location_id IN (SELECT location_id FROM locations)
                      AND destination_location_id IN (SELECT location_id FROM locations)
                  ) IS NOT FALSE)
           FROM (SELECT DISTINCT * FROM shipment_feed WHERE change_type = 'INSERT')
           GROUP BY 1 ORDER BY 1"""
    ).fetchall()
    existing = connection.execute(
        "SELECT shipment_id, reference_number FROM shipments"
    ).fetchall()
    existing_keys = {key for row in existing for key in row}
    expected = []
    for batch_id, size, ids, references, is_valid, has_parents in batches:
        keys = {*ids, *references}
        has_unique_keys = len(keys) == 2 * size and not keys & existing_keys
        stages = [
            ("INVALID", is_valid),
            ("ORPHAN", has_parents),
            ("CONFLICT", has_unique_keys),
        ]
        outcome = next((name for name, passed in stages if not passed), "ACCEPTED")
        existing_keys |= keys if outcome == "ACCEPTED" else set()
        expected.append((batch_id, outcome, size, size if outcome == "ACCEPTED" else 0))
    assert sorted(values(append.query_validated_append(spark, landing_dir))) == expected


def test_append_supports_any_declared_table_and_allows_null_unique_keys(spark, landing):
    store = working_copy(spark, landing(customers=[customer(1)]), CUSTOMERS)
    batch_df = spark.range(2, 4).selectExpr(
        "1L AS batch_id",
        "id AS customer_id",
        "'New' AS customer_name",
        "'OTHER' AS customer_type",
    )
    assert values(append.validated_append(store, CUSTOMERS, batch_df)) == [
        (1, "ACCEPTED", 2, 2)
    ]
    assert collect_multiset(store.read("customers"), "active", "email") == {
        (True, None): 3
    }


def test_upsert_ignores_replayed_and_stale_messages(spark, landing, tables_of):
    store = working_copy(
        spark, landing(shipments=[shipment(1), shipment(2)]), SHIPMENTS
    )
    newer = tables_of(
        shipment_feed=[message(5, 1, driver_id=None), message(6, 2, weight_kg=0)]
    )
    stale = tables_of(shipment_feed=[message(4, 1, driver_id=7)])
    feed.upsert_shipments(store, newer.shipment_feed)
    merged_rows = collect_multiset(store.read("shipments"))
    for tables in (newer, stale):
        feed.upsert_shipments(store, tables.shipment_feed)
        assert collect_multiset(store.read("shipments")) == merged_rows
    assert dict(values(store.read("shipments"), "shipment_id", "driver_id")) == {
        1: None,
        2: 1,
    }
    assert values(store.read(feed.REJECTED_MESSAGES), "reason") == [
        "breaks rule weight_kg"
    ]


def test_customer_totals_reflect_shipment_reassignment_across_feeds(tables_of, store):
    tables = tables_of(
        customers=[customer(i) for i in (1, 2, 3)], shipments=[shipment(1)]
    )
    reassign_to_2_df, reassign_to_3_df = [
        tables_of(shipment_feed=[message(n, 1, customer_id=n)]).shipment_feed
        for n in (2, 3)
    ]
    for feed_df, expected in [
        (reassign_to_2_df, [(1, 0, True), (2, 100, True), (3, 0, False)]),
        (reassign_to_2_df, [(1, 0, False), (2, 100, False), (3, 0, False)]),
        (reassign_to_3_df, [(1, 0, False), (2, 0, True), (3, 100, True)]),
    ]:
        totals_df = feed.refresh_customer_performance(tables, store, feed_df)
        assert (
            sorted(values(totals_df, "customer_id", "delivered_revenue", "changed"))
            == expected
        )


def test_late_arriving_customer_totals_include_earlier_shipments(tables_of, store):
    for customer_ids, expected in [([1], [(1, 0)]), ([1, 2], [(1, 0), (2, 1)])]:
        customers = list(map(customer, customer_ids))
        tables = tables_of(customers=customers, shipments=[shipment(1, customer_id=2)])
        totals_df = feed.refresh_customer_performance(
            tables, store, tables.shipment_feed
        )
        assert sorted(values(totals_df, "customer_id", "shipment_count")) == expected


def test_invoicing_is_idempotent_and_unmatched_notices_apply_once_invoiced(
    spark, landing
):
    landing_dir = landing(
        shipments=[shipment(1), shipment(2)],
        invoices=[invoice(9_999_999, 1)],
        payment_notices=[notice(1, 2, 50), notice(1, 2, 50), notice(2, 2, 40)],
    )
    tables = load_tables(spark, landing_dir)
    store = working_copy(spark, landing_dir, INVOICES)
    for _ in range(2):
        billing.post_payments(store, tables.payment_notices)
        assert collect_multiset(
            store.read("unmatched_payment_notices"), "notice_id"
        ) == {1: 1, 2: 1}
    for expected in (["INV-10000000"], []):
        new_invoices_df = billing.incremental_invoicing(store, tables.shipments)
        assert values(new_invoices_df, "invoice_number") == expected
    billing.post_payments(store, tables.payment_notices.limit(0))
    assert sorted(
        values(store.read("invoices"), "shipment_id", "payment_status", "paid_at")
    ) == [
        (1, "OVERDUE", None),
        (2, "PAID", at(40)),
    ]
    assert store.read("invoices").columns == INVOICES.columns
