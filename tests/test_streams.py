"""Test that streams match batch results despite reordering, batching, duplicates and restarts."""

import os
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from frostlane import TableStore
from frostlane.model.tables import SHIPMENTS
from frostlane.sources.tables import write_tables
from frostlane.streaming import alerts, batch, readings, shipments
from frostlane.streaming.batch import Partitioning
from frostlane.streaming.runner import TriggerConfig, start
from tests.rows import at, event, message, reading, shipment, write_file
from tests.support import (
    NO_BROADCASTS,
    generate_incompressible_text,
    track_shuffle_bytes,
    values,
)

FINE_PARTITIONING = Partitioning(period_days=3, ids_per_block=40, block_partitions=5)


def write_file_atomically(landing_dir, table: str, name: str, rows: list[dict]) -> None:
    """Write to a temporary path and rename, so a running stream never reads a partial file."""
    staging_path = landing_dir / f"{table}.parquet" / f"_{name}.parquet"
    write_file(staging_path, table, rows)
    staging_path.rename(staging_path.with_name(f"{name}.parquet"))


def test_ingest_appends_new_readings_and_rewrites_partition_only_on_replacement(
    landing, store, tmp_path
):
    warehouse_dir = landing(shipments=[shipment(1)])
    landing_dir = tmp_path / "landing"

    def ingest(name: str, *rows: dict) -> set[str]:
        write_file_atomically(landing_dir, "temperature_readings", name, list(rows))
        start(
            readings.INGEST_READINGS,
            str(landing_dir),
            store,
            warehouse_dir,
            partitioning=FINE_PARTITIONING,
        ).awaitTermination()
        return set(store.current().folders("temperature_readings"))

    first_dirs = ingest(
        "a",
        reading(5, 1, 0),
        reading(6, 1, 500),
        reading(7, 1, 1, -127),
        reading(8, 9, 1),
    )
    second_dirs = ingest(
        "b", reading(9, 1, 0, 4), reading(10, 1, 2), reading(7, 1, 1, -127)
    )
    third_dirs = ingest("c", reading(1, 1, 0, 3))
    assert first_dirs < second_dirs and len(first_dirs & third_dirs) == 1
    stored_rows = values(
        store.read("temperature_readings"), "reading_id", "temperature_c"
    )
    assert sorted(stored_rows) == [(1, 3), (6, 2), (10, 2)]
    assert sorted(
        values(store.read("rejected_temperature_readings"), "reading_id", "reason")
    ) == [
        (7, "breaks rule temperature_c"),
        (8, "shipment_id is not in shipments"),
    ]


def test_ingest_shuffles_valid_row_payloads_only_once(spark, landing, settings):
    settings(NO_BROADCASTS)
    valid_rows = [
        reading(n, n % 20, 0, sensor_id=generate_incompressible_text(n, 50))
        for n in range(4000)
    ]
    resent_reading = {**valid_rows[5], "reading_id": 9000}
    orphan_reading = reading(9001, 77, 0)
    landing_dir = landing(
        shipments=[shipment(n) for n in range(20)],
        temperature_readings=[
            resent_reading,
            *valid_rows,
            valid_rows[8],
            orphan_reading,
        ],
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    stored_df = readings.query_stream_ingest_readings(spark, landing_dir)
    assert get_shuffle_bytes() < 2 * sum(
        len(row["sensor_id"].encode()) for row in valid_rows
    )
    assert sorted(values(stored_df, "reading_id")) == list(range(4000))


@pytest.mark.parametrize(
    "job, state, news, written, expected",
    [
        (
            shipments.CURRENT_STATUS,
            [event(n, n, "CREATED") for n in range(900)],
            [event(999, 7, "CANCELLED", -1), event(8, 8, "CREATED")],
            1,
            (7, 7, "CREATED", at(0), None, True),
        ),
        (
            readings.SENSOR_GAPS,
            [reading(n, n % 3, n * 4) for n in range(900)],
            [reading(999, 0, 1)],
            1,
            (0, "S", at(1), at(12)),
        ),
        (
            shipments.MONTHLY_REVENUE,
            [message(n, n) for n in range(900)],
            [message(999, 7, agreed_revenue=105)],
            2,
            (at(days=-1).date(), 900, 90_005, 36_005),
        ),
    ],
    ids=["status", "silences", "revenue"],
)
def test_incremental_batch_writes_only_changed_rows(
    spark, empty, store, tmp_path, job, state, news, written, expected
):
    for name, rows in [("state", state), ("news", news)]:
        write_file_atomically(tmp_path / "landing", job.sources[0].name, name, rows)
        start(job, str(tmp_path / "landing"), store, empty).awaitTermination()
    files = (tmp_path / "store" / "data").glob(
        f"release-{store.current().number}-*/**/*.parquet"
    )
    assert sum(pq.read_metadata(file).num_rows for file in files) == written
    assert expected in values(job.result(store))


def test_delay_joins_excursions_within_next_six_hours_inclusive(spark, landing):
    timestamps = [at(microseconds=-1), at(0), at(6), at(6, microseconds=1)]
    excursion_rows = [
        reading(n, 1, 0, "5.01", recorded_at=ts) for n, ts in enumerate(timestamps)
    ]
    landing_dir = landing(
        shipments=[shipment(1)],
        shipment_status_history=[*[event(1, 1, "DELAYED")] * 2, event(2, 1, "delayed")],
        temperature_readings=[*excursion_rows, *excursion_rows, reading(9, 1, 1, 5)],
    )
    matches_df = alerts.query_stream_excursions_near_delays(spark, landing_dir)
    assert sorted(values(matches_df, "status_id", "reading_id")) == [(1, 1), (1, 2)]


def test_changelog_compaction_drops_superseded_and_deleted_rows(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch, "MAX_FOLDERS_PER_PARTITION", 1)
    landing_dir = tmp_path / "landing"
    for hours in ([0, 10, 30], [5]):
        write_file_atomically(
            landing_dir,
            "temperature_readings",
            f"at-{hours[0]}",
            [reading(h, 1, h) for h in hours],
        )
        start(readings.SENSOR_GAPS, str(landing_dir), store).awaitTermination()
    assert store.read(readings.SENSOR_COVERAGE.name).count() == 2
    assert values(readings.SENSOR_GAPS.result(store)) == [(1, "S", at(10), at(30))]


def test_late_readings_split_then_close_sensor_gap(store, tmp_path):
    landing_dir = tmp_path / "landing"
    for hours, expected_gaps in [
        ([0, 20], [(0, 20)]),
        ([7], [(0, 7), (7, 20)]),
        ([6, 13, 19], []),
    ]:
        write_file_atomically(
            landing_dir,
            "temperature_readings",
            f"at-{hours[0]}",
            [reading(h, 1, h, None) for h in hours],
        )
        start(readings.SENSOR_GAPS, str(landing_dir), store).awaitTermination()
        actual_gaps = values(
            readings.SENSOR_GAPS.result(store), "silent_from", "silent_until"
        )
        assert sorted(actual_gaps) == [
            (at(begin), at(end)) for begin, end in expected_gaps
        ]


def test_late_file_with_old_modification_time_is_processed(store, tmp_path):
    landing_dir = tmp_path / "landing"
    write_file_atomically(
        landing_dir, "temperature_readings", "new", [reading(1, 1, 0)]
    )
    start(readings.SENSOR_GAPS, str(landing_dir), store).awaitTermination()
    write_file_atomically(
        landing_dir, "temperature_readings", "old", [reading(2, 1, 9)]
    )
    os.utime(
        landing_dir / "temperature_readings.parquet" / "old.parquet", (10**9, 10**9)
    )
    start(readings.SENSOR_GAPS, str(landing_dir), store).awaitTermination()
    assert values(readings.SENSOR_GAPS.result(store), "silent_until") == [at(9)]


def test_checkpoint_loss_does_not_skip_or_double_count_files(store, tmp_path):
    landing_dir = tmp_path / "landing"
    job = readings.DAILY_TEMPERATURE
    write_file_atomically(landing_dir, "temperature_readings", "a", [reading(1, 1, 0)])
    start(job, str(landing_dir), store).awaitTermination()
    write_file_atomically(landing_dir, "temperature_readings", "b", [reading(2, 1, 1)])
    # Rename the job's output to simulate a lost checkpoint. It still writes to the same tables.
    start(replace(job, output="renamed"), str(landing_dir), store).awaitTermination()
    assert values(store.read("daily_temperature"), "reading_count") == [2]


def test_running_stream_picks_up_newly_loaded_shipments(
    spark, tables_of, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    (landing_dir / "temperature_readings.parquet").mkdir(parents=True)
    trigger = TriggerConfig(interval="200 milliseconds")
    query = start(
        alerts.EXCURSION_ALERTS, str(landing_dir), store, warehouse.root, trigger
    )
    try:
        for shipment_id in (1, 2):
            write_tables(
                tables_of(shipments=[shipment(shipment_id)]),
                warehouse,
                [SHIPMENTS],
                True,
            )
            write_file_atomically(
                landing_dir,
                "temperature_readings",
                str(shipment_id),
                [reading(shipment_id, shipment_id, 0, 9)],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(store.read("excursion_alerts"), "shipment_id")) == [1, 2]


def test_partition_granularity_scales_with_data_volume():
    assert Partitioning.for_volume(10**7) == Partitioning(
        period_days=182, block_partitions=8
    )
    assert Partitioning.for_volume(10**14) == Partitioning()


def test_compaction_preserves_rows_and_late_readings_are_quarantined(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch, "MAX_FOLDERS_PER_PARTITION", 2)
    landing_dir = tmp_path / "landing"
    late_reading = reading(9, 1, 0, created_at=at(48, microseconds=1))
    for hour in random.Random(0).sample(range(3), 3):
        write_file_atomically(
            landing_dir,
            "temperature_readings",
            f"at-{hour}",
            [reading(hour, 1, hour, hour), late_reading],
        )
    start(
        readings.DAILY_TEMPERATURE,
        str(landing_dir),
        store,
        pace=TriggerConfig(max_files=1),
    ).awaitTermination()
    release = store.current()
    assert (
        len(release.folders("counted_readings")) == 1
        and release.read("counted_readings").count() == 3
    )
    assert values(
        release.read("daily_temperature"), "reading_count", "mean_temperature_c"
    ) == [(3, 1)]
    assert values(release.read("late_readings"), "reading_id") == [9]
