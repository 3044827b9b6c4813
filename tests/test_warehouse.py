"""Tests that consecutive jobs on the same loaded warehouse leave no stale data."""

from collections import Counter

import pytest

from frostlane import TableStore, load_tables
from frostlane.cli import main
from frostlane.jobs import (
    append,
    billing,
    cycle,
    deletes,
    drills,
    extracts,
    feed,
    load,
    views,
)
from frostlane.jobs.layouts import LAYOUTS, build_layout_rows
from frostlane.model.tables import INVOICES, SHIPMENTS, STATUS_HISTORY, STATUSES
from frostlane.plans.delivery import customer_delivery_performance
from frostlane.quality import constraints
from frostlane.sources.tables import write_tables
from tests.rows import (
    PARENT_ROWS,
    at,
    customer,
    event,
    invoice,
    message,
    notice,
    request,
    shipment,
)
from tests.support import (
    NO_BROADCASTS,
    collect_multiset,
    connect_duckdb,
    generate_incompressible_text,
    track_shuffle_bytes,
    values,
)

UNDELIVERED = {"actual_delivery_at": None}
SINGLE_DAY_ROWS = {
    **PARENT_ROWS,
    "shipments": [
        shipment(1),
        shipment(2, **UNDELIVERED),
        shipment(3, **UNDELIVERED),
        shipment(8, weight_kg=0),
    ],
    "shipment_status_history": [event(n, n, "CREATED") for n in (1, 2, 3)],
    "invoices": [invoice(1, 1)],
    "shipment_feed": [message(1, 2, agreed_revenue=50), message(2, 4, **UNDELIVERED)],
    "payment_notices": [notice(1, 1, 90)],
    "delete_requests": [request(1, 1, shipment_id=3), request(2, 2, shipment_id=2)],
}


def assert_views_up_to_date(spark, store: TableStore, database: str) -> None:
    tables = load_tables(spark, store.root)
    other_session = spark.newSession()
    for layout in LAYOUTS:
        assert collect_multiset(tables[layout.name]) == collect_multiset(
            build_layout_rows(layout, tables[layout.table.name])
        )
    for name, expected_df in views.build_reporting_views(tables).items():
        assert collect_multiset(
            other_session.table(f"{database}.{name}")
        ) == collect_multiset(expected_df)
        assert collect_multiset(spark.table(name)) == collect_multiset(expected_df)


def test_layouts_views_and_totals_are_current_after_every_job(
    spark, tables_of, store, tmp_path
):
    source = tables_of(**SINGLE_DAY_ROWS)
    totals_store = TableStore(spark, str(tmp_path / "totals"))
    new_events_df = tables_of(shipment_status_history=[event(9, 1, "DELIVERED", 16)])[
        STATUS_HISTORY.name
    ]
    for job in [
        lambda: load.warehouse_setup(source, store, database="following"),
        lambda: feed.upsert_shipments(store, source.shipment_feed),
        lambda: billing.incremental_invoicing(store, store.read("shipments")),
        lambda: billing.post_payments(store, source.payment_notices),
        lambda: append.append_arrivals(
            store, STATUS_HISTORY, new_events_df, at().date()
        ),
        lambda: deletes.delete_cascade(store, source.delete_requests),
    ]:
        job()
        assert_views_up_to_date(spark, store, "following")
        stored = load_tables(spark, store.root)
        refreshed_df = feed.refresh_customer_performance(
            stored, totals_store, source.shipment_feed
        )
        merged_df = feed.apply_upserts(
            stored.shipments.select(SHIPMENTS.columns), source.shipment_feed
        )
        expected_df = customer_delivery_performance(
            stored.replacing(shipments=merged_df)
        )
        assert collect_multiset(refreshed_df.drop("changed")) == collect_multiset(
            expected_df.drop("customer_name")
        )


def test_operating_cycle_reports_each_step_and_is_idempotent(spark, tables_of, store):
    for _ in range(2):
        report_df = cycle.warehouse_operating_cycle(
            tables_of(**SINGLE_DAY_ROWS), store, "daily"
        )
        assert sorted(values(report_df)) == [
            (1, "warehouse_setup", 3, 3, 100, 1, 100, 3, 2, 1, 1),
            (2, "upsert_shipments", 3, 4, 150, 1, 100, 3, 2, 1, 2),
            (3, "incremental_invoicing", 3, 4, 150, 2, 150, 3, 2, 2, 2),
            (4, "post_payments", 3, 4, 150, 2, 50, 3, 2, 1, 2),
            (5, "delete_cascade", 2, 3, 150, 2, 50, 2, 1, 1, 2),
        ]
    assert values(store.read("refused_delete_requests"), "request_id") == [2]


def test_loaded_warehouse_passes_all_constraints_until_unvalidated_write(
    spark, awkward, tables_of, store
):
    load.warehouse_setup(load_tables(spark, awkward), store)
    stored = load_tables(spark, store.root)
    release_number = store.current().number
    assert collect_multiset(constraints.check_row_rules(stored), "violation_count") == {
        0: 17
    }
    assert collect_multiset(
        constraints.check_type_bounds(stored), "violation_count"
    ) == {0: 22}
    assert main(["audit-constraints", "--data", store.root]) == 0
    assert main(["audit-constraints", "--data", awkward]) == 1

    fk_columns = [key.column for key in SHIPMENTS.foreign_keys]
    valid_fks = stored.shipments.select(fk_columns).first().asDict()
    messages = [
        message(1, 7001, **valid_fks, weight_kg=0),
        message(2, 7001, **valid_fks, source_system="X" * 31),
        message(3, 7002, **{**valid_fks, "driver_id": 9000}, source_system=None),
        message(4, 7003, **valid_fks, reference_number="R7002"),
    ]
    unvalidated_df = tables_of(shipment_feed=messages).shipment_feed
    rows = values(drills.warehouse_constraint_audit(store, unvalidated_df))
    check_counts = {"NOT_NULL": 56, "ROW_RULE": 17, "LENGTH": 22, "UNIQUE": 9}
    assert Counter(row[1] for row in rows) == {
        **check_counts,
        "PRIMARY_KEY": 8,
        "FOREIGN_KEY": 8,
    }
    assert sorted(row[:-1] for row in rows if row[-1] == "FAIL") == [
        ("shipments", "FOREIGN_KEY", "fk_shipments_driver", 0, 1),
        ("shipments", "LENGTH", "source_system", 0, 1),
        ("shipments", "NOT_NULL", "source_system", 0, 1),
        ("shipments", "ROW_RULE", "chk_shipments_source_system", 0, 1),
        ("shipments", "UNIQUE", "reference_number", 0, 2),
    ]
    assert store.current().number == release_number


def test_unvalidated_write_shuffles_only_affected_shipments(
    spark, tables_of, store, settings
):
    settings(NO_BROADCASTS)
    shipments = [
        shipment(n, cargo_type=generate_incompressible_text(n, 2000))
        for n in range(200)
    ]
    tables = tables_of(
        **PARENT_ROWS,
        shipments=shipments,
        shipment_feed=[message(1, 7), message(2, 900)],
    )
    write_tables(tables.replacing(shipments=feed.with_lineage(tables.shipments)), store)
    get_shuffle_bytes = track_shuffle_bytes(spark)
    audit_df = drills.warehouse_constraint_audit(store, tables.shipment_feed)
    assert (
        get_shuffle_bytes()
        < sum(len(row["cargo_type"].encode()) for row in shipments) / 4
    )
    assert [row for row in values(audit_df) if row[-1] == "FAIL"] == [
        ("shipments", "LENGTH", "cargo_type", 200, 199, "FAIL")
    ]


def test_append_arrivals_can_be_rerun_with_corrected_or_additional_rows(
    landing, tables_of, store
):
    tables = tables_of(shipments=[shipment(1), shipment(2)])
    write_tables(tables, store, [SHIPMENTS, STATUS_HISTORY])
    first = event(1, 1, "CREATED")
    second = event(2, 2, "CREATED")
    for events, stored_ids, rejected_ids in [
        ([first, second, event(3, 2, "?")], [1], [2, 3]),
        (
            [first, second, event(3, 2, "ASSIGNED"), event(4, 1, "ASSIGNED")],
            [1, 2, 3, 4],
            [],
        ),
        ([first, event(5, 1, "CREATED")], [1, 2, 3, 4], [5]),
    ]:
        options = f"--store {store.root} --table shipment_status_history --since 2026-03-02".split()
        data_dir = landing(shipment_status_history=events)
        assert main(["append-arrivals", "--data", data_dir, *options]) == 0
        assert (
            sorted(values(store.read("shipment_status_history"), "status_id"))
            == stored_ids
        )
        assert (
            sorted(values(store.read("refused_shipment_status_history"), "status_id"))
            == rejected_ids
        )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_append_arrivals_matches_sequential_batch_inserts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    valid_invoice_sql = """length(invoice_number) <= 40 AND amount >= 0 AND due_date >= invoice_date
        AND if(paid_at IS NULL, payment_status IN ('PENDING', 'OVERDUE', 'VOID'),
               payment_status = 'PAID')"""
    for table, keys_sql, valid_row_sql in [
        (
            STATUS_HISTORY,
            "[(shipment_id, status, status_time)::TEXT]",
            f"status IN {STATUSES}",
        ),
        (INVOICES, "['n' || invoice_number, 's' || shipment_id]", valid_invoice_sql),
    ]:
        execute = connect_duckdb(data_dir).execute
        stored = execute(
            f"SELECT unnest({keys_sql}) FROM {table.name} WHERE created_at < '2026-01-01'"
        )
        existing_keys = {key for (key,) in stored.fetchall()}
        for batch_id, size, batch_keys, is_valid, has_parent in execute(
            f"""SELECT min({table.id}), count(*), flatten(list({keys_sql})),
                       bool_and(({valid_row_sql}) IS TRUE),
                       shipment_id IN (SELECT shipment_id FROM shipments)
                FROM (SELECT DISTINCT * FROM {table.name} WHERE created_at >= '2026-01-01')
                GROUP BY shipment_id, created_at::DATE ORDER BY 1"""
        ).fetchall():
            has_unique_keys = len(set(batch_keys) - existing_keys) == len(batch_keys)
            checks = [
                ("INVALID", is_valid),
                ("ORPHAN", has_parent),
                ("CONFLICT", has_unique_keys),
            ]
            outcome = next((name for name, passed in checks if not passed), "ACCEPTED")
            existing_keys.update(batch_keys if outcome == "ACCEPTED" else ())
            expected.append(
                (table.name, batch_id, outcome, size, size * (outcome == "ACCEPTED"))
            )
    assert collect_multiset(
        append.query_append_events_and_invoices(spark, data_dir)
    ) == Counter(expected)


def test_union_of_published_and_withheld_rows_equals_input(spark, awkward, store):
    tables = load_tables(spark, awkward)
    extracts.publish_customer_extracts(tables, store)
    customer_shipment_ids = set(
        values(tables.shipments.where("customer_id = 1"), "shipment_id")
    )
    for name in (
        "shipments",
        "shipment_status_history",
        "temperature_readings",
        "invoices",
    ):
        published = collect_multiset(store.read(f"extract_{name}").drop("owner_id"))
        assert published + collect_multiset(
            store.read(f"withheld_{name}")
        ) == collect_multiset(tables[name])
        expected_df = tables[name].where(
            tables[name].shipment_id.isin(customer_shipment_ids)
        )
        assert collect_multiset(
            extracts.read_customer_extract(store.current(), 1)[name]
        ) == collect_multiset(expected_df)


def test_reassigned_shipment_is_removed_from_previous_customer_extract(
    tables_of, store
):
    for customer_id, expected_customer_ids in [(1, [1]), (2, [2]), (3, [])]:
        shipments = [shipment(7, customer_id=customer_id)]
        tables = tables_of(customers=[customer(1), customer(2)], shipments=shipments)
        extracts.publish_customer_extracts(tables, store)
        extract_dfs = {
            n: extracts.read_customer_extract(store.current(), n).shipments
            for n in (1, 2, 3)
        }
        assert [
            n for n, df in extract_dfs.items() if df.count()
        ] == expected_customer_ids
