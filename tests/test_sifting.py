"""Test that unmatched rows bypass the shuffle when joining to a small set of keys."""

import pyarrow.parquet as pq
import pytest

from frostlane.jobs.deletes import delete_cascade
from frostlane.jobs.load import flag_suspect_rows
from frostlane.model.tables import STATUS_HISTORY
from frostlane.operators import sifting
from frostlane.sources.tables import write_tables
from tests.rows import event, request, shipment
from tests.support import (
    NO_BROADCASTS,
    collect_multiset,
    generate_incompressible_text,
    track_shuffle_bytes,
    values,
)

EVENTS = [
    event(n, n, "CREATED", notes=generate_incompressible_text(n, 2000))
    for n in range(200)
]
NOTE_BYTES = sum(len(row["notes"].encode()) for row in EVENTS)


@pytest.mark.parametrize("cells", [1, sifting.MAX_FILTER_CELLS])
def test_sparse_left_join_matches_left_join(spark, monkeypatch, cells):
    monkeypatch.setattr(sifting, "MAX_FILTER_CELLS", cells)
    left_df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 7) AS key", "id % 3 AS value"
    )
    lookup_df = spark.range(0, 1500, 7).selectExpr(
        "int(nullif(id % 1400, 14)) AS key", "id AS mark"
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        expected_df = left_df.join(right_df, "key", "left")
        assert collect_multiset(
            sifting.sparse_left_join(left_df, right_df, ["key"])
        ) == collect_multiset(expected_df)


def test_load_does_not_shuffle_valid_row_payloads(spark, tables_of, settings):
    settings(NO_BROADCASTS)
    tables = tables_of(
        shipments=[shipment(n) for n in range(199)],
        shipment_status_history=[*EVENTS, EVENTS[3], event(900, 5, "CREATED")],
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    flagged_rows = flag_suspect_rows(
        tables.shipment_status_history, STATUS_HISTORY, tables
    ).collect()
    assert len(flagged_rows) == 202
    assert sorted(row.status_id for row in flagged_rows if row.suspect) == [
        3,
        3,
        5,
        199,
        900,
    ]
    assert get_shuffle_bytes() < NOTE_BYTES / 4


def test_cascade_delete_does_not_shuffle_retained_rows(
    spark, tables_of, store, settings
):
    settings(NO_BROADCASTS)
    tables = tables_of(
        shipments=[shipment(n) for n in range(200)],
        shipment_status_history=EVENTS,
        delete_requests=[request(1, 1, shipment_id=3)],
    )
    write_tables(tables, store)
    get_shuffle_bytes = track_shuffle_bytes(spark)
    assert values(delete_cascade(store, tables.delete_requests)) == [(3, 1, 0)]
    assert get_shuffle_bytes() < NOTE_BYTES / 4
    retained_df = tables.shipment_status_history.where("shipment_id <> 3")
    assert collect_multiset(store.read(STATUS_HISTORY.name)) == collect_multiset(
        retained_df
    )


def test_sequential_ids_are_encoded_compactly(spark, store, tmp_path):
    with store.publish() as draft:
        draft.replace("numbers", spark.range(100_000, numPartitions=1))
    [file] = tmp_path.rglob("*.parquet")
    assert file.stat().st_size < 10_000
    assert pq.read_table(file)["id"].to_pylist() == list(range(100_000))
