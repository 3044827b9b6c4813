"""Tests for deletes, backups, retention, lookup layouts and report publishing."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from frostlane import TableStore, load_tables
from frostlane.catalog import load_reference_sql
from frostlane.errors import FrostlaneError, StoreError
from frostlane.jobs import deletes, layouts, publishing, retention, snapshots, warehouse
from frostlane.model.tables import WAREHOUSE_TABLES
from frostlane.plans import lanes
from frostlane.quality.constraints import check_foreign_keys
from frostlane.sources.tables import working_copy
from tests.rows import invoice, reading, request, shipment
from tests.support import assert_same_table, collect_multiset, connect_duckdb, values


def list_table_files(store: TableStore, table: str) -> list[Path]:
    folders = [
        Path(folder.removeprefix("file:")) for folder in store.current().folders(table)
    ]
    return [file for folder in folders for file in sorted(folder.glob("*.parquet"))]


def test_deletes_remove_reported_rows_create_no_orphans_and_are_idempotent(
    spark, awkward
):
    before = load_tables(spark, awkward)
    store = working_copy(spark, awkward, *WAREHOUSE_TABLES)
    unused_count = deletes.delete_unused(store, before.delete_requests).count()
    assert (
        0
        < unused_count
        == 40 - store.read("customers").count() - store.read("locations").count()
    )
    unassigned_df = deletes.delete_set_null(store, before.delete_requests)
    assert (
        unassigned_df.count() > 0
        and store.read("shipments").count() == before.shipments.count()
    )
    deleted_ids = set(
        values(deletes.delete_cascade(store, before.delete_requests), "shipment_id")
    )
    after = load_tables(spark, store.root)
    assert deleted_ids == set(values(before.shipments, "shipment_id")) - set(
        values(after.shipments, "shipment_id")
    )
    for child in ("shipment_status_history", "temperature_readings"):
        assert collect_multiset(after[child]) == {
            row: n
            for row, n in collect_multiset(before[child]).items()
            if row[1] not in deleted_ids
        }
    orphan_counts = [
        dict(values(check_foreign_keys(tables), "constraint_name", "violation_count"))
        for tables in (before, after)
    ]
    assert all(
        orphan_counts[1][key] <= count for key, count in orphan_counts[0].items()
    )
    assert deleted_ids and after["refused_delete_requests"].count() > 0
    assert deletes.delete_set_null(store, before.delete_requests).isEmpty()
    assert deletes.delete_cascade(store, before.delete_requests).isEmpty()


def test_only_invoices_of_existing_shipments_block_delete_requests(spark, landing):
    targets = [(1, 1), (1, 9), (2, 2), (2, 3)]
    data_dir = landing(
        shipments=[shipment(1), shipment(2), shipment(3)],
        invoices=[invoice(1, 3, payment_status="VOID"), invoice(2, 9)],
        delete_requests=[
            request(line, r, shipment_id=key) for line, (r, key) in enumerate(targets)
        ],
    )
    assert values(deletes.query_delete_cascade(spark, data_dir)) == [(1, 0, 0)]


def test_restore_recovers_all_rows_and_overwrites_target(
    spark, awkward, store, tmp_path
):
    snapshot = snapshots.snapshot_tables(spark, awkward, str(tmp_path / "backups"))
    with store.publish() as draft:
        draft.replace("leftover", spark.range(1))
    for _ in range(2):
        assert collect_multiset(
            snapshots.restore_and_verify(snapshot, store), "result"
        ) == {"PASS": 8}
    source = load_tables(spark, awkward)
    assert "leftover" not in store.current()
    for table in WAREHOUSE_TABLES:
        restored_df = store.read(table.name)
        assert (restored_df.dtypes, collect_multiset(restored_df)) == (
            source[table.name].dtypes,
            collect_multiset(source[table.name]),
        )


def test_restore_reports_missing_rows_and_rejects_unsafe_paths(
    spark, awkward, store, tmp_path
):
    snapshot = snapshots.snapshot_tables(spark, awkward, str(tmp_path / "backups"))
    (tmp_path / "alias").symlink_to(awkward)
    for target in (
        awkward,
        f"{awkward}/inside",
        f"file://{awkward}/x/..",
        tmp_path / "alias",
        snapshot,
    ):
        with pytest.raises(StoreError, match="refusing"):
            snapshots.restore_and_verify(snapshot, TableStore(spark, str(target)))
    with pytest.raises(StoreError, match="no finished snapshot"):
        snapshots.restore_and_verify(str(tmp_path / "nowhere"), store)
    # Simulate data loss by deliberately dropping a row from a snapshot file.
    corrupted_file = list_table_files(TableStore(spark, snapshot), "invoices")[0]
    pq.write_table(pq.read_table(corrupted_file).slice(1), corrupted_file)
    corrupted_file.with_name(f".{corrupted_file.name}.crc").unlink(missing_ok=True)
    failed_df = snapshots.restore_and_verify(snapshot, store).where("result = 'FAIL'")
    assert values(failed_df) == [("invoices", 160, 159, "FAIL")]


def test_interrupted_backup_cannot_be_restored(
    spark, awkward, store, tmp_path, monkeypatch
):
    original_back_up = snapshots._back_up

    def fail_on_invoices(tables, table, draft):
        if table.name == "invoices":
            raise OSError("disk lost")
        return original_back_up(tables, table, draft)

    monkeypatch.setattr(snapshots, "_back_up", fail_on_invoices)
    with pytest.raises(OSError, match="disk lost"):
        snapshots.snapshot_tables(spark, awkward, str(tmp_path / "backups"))
    [partial_snapshot] = (tmp_path / "backups").iterdir()
    with pytest.raises(StoreError, match="no finished snapshot"):
        snapshots.restore_and_verify(str(partial_snapshot), store)


def test_retention_overwrites_monthly_partitions_and_moves_them_between_tiers(
    tables_of, store
):
    march_df = tables_of(
        temperature_readings=[reading(1, 1, 1, 2), reading(2, 1, 2, 3)]
    ).temperature_readings
    april_df = tables_of(
        temperature_readings=[reading(3, 1, 24 * 31)]
    ).temperature_readings
    for readings_df in (march_df, april_df, march_df):
        summary_df = retention.telemetry_retention(readings_df, store)
    assert sorted(values(summary_df, "tier", "stored_rows", "sample_count")) == [
        ("RAW", 1, 1),
        ("RAW", 2, 2),
    ]
    rollup_summary_df = retention.telemetry_retention(
        march_df, store, keep_from=date(2026, 4, 1)
    )
    assert sorted(values(rollup_summary_df, "tier", "stored_rows", "sample_count")) == [
        ("DAILY", 1, 2),
        ("RAW", 1, 1),
    ]
    assert store.current().partitions(retention.RAW_TIER) == ["2026-04-01"]


def test_partial_month_overwrites_partition_only_with_allow_shrinking(tables_of, store):
    samples = [reading(1, 1, 1), reading(2, 1, 2)]
    march_df = tables_of(temperature_readings=samples).temperature_readings
    retention.telemetry_retention(march_df, store)
    with pytest.raises(
        FrostlaneError, match="2026-03 would shrink from 2 samples to 1"
    ):
        retention.telemetry_retention(march_df.limit(1), store)
    assert values(
        retention.summarise_stored_telemetry(store.current()), "sample_count"
    ) == [2]
    summary_df = retention.telemetry_retention(
        march_df.limit(1), store, allow_shrinking=True
    )
    assert values(summary_df, "sample_count") == [1]


def test_layouts_are_sorted_and_match_source_table_results(spark, awkward, store):
    tables = load_tables(spark, awkward)
    layouts.write_lookup_layouts(tables, store)
    for layout in layouts.LAYOUTS:
        layout_result_df = layout.serves(
            layout.in_place_of_table(tables, store.current())
        )
        assert collect_multiset(layout_result_df) == collect_multiset(
            layout.serves(tables)
        )
        keys = pq.read_table(
            list_table_files(store, layout.name), columns=list(layout.keys)
        )
        sort_order = [
            (key, "descending" if key in layout.descending else "ascending")
            for key in layout.keys
        ]
        assert keys == keys.sort_by(sort_order)


def test_report_pack_writes_sorted_reports_and_preserves_them_on_failed_rerun(
    spark, awkward, store, monkeypatch
):
    tables = load_tables(spark, awkward)
    written_reports = values(publishing.business_report_pack(tables, store))
    monkeypatch.setattr(lanes, "top_lanes", lambda tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publishing.business_report_pack(tables, store, as_of=date(2020, 1, 1))
    assert [number for number, _, _ in written_reports] == list(range(1, 13))
    for _, name, row_count in written_reports:
        report = pq.read_table(list_table_files(store, name))
        assert report.num_rows == row_count
        assert_same_table(report, connect_duckdb(awkward), load_reference_sql()[name])


def test_catalog_views_are_visible_across_sessions_and_replaced_on_republish(
    spark, awkward
):
    store = working_copy(spark, awkward, *WAREHOUSE_TABLES)
    for as_of in (date(2026, 1, 1), date(2026, 2, 1)):
        warehouse.publish_to_catalog(store, "dashboards", as_of=as_of)
        dates_df = spark.newSession().sql(
            "SELECT DISTINCT as_of_date FROM dashboards.vw_invoice_aging"
        )
        assert values(dates_df) == [as_of]
