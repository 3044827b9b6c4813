"""Tests for atomic multi-table publishing and scratch storage in the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from frostlane import TableStore, load_tables
from frostlane.errors import StoreError
from frostlane.model.tables import CUSTOMERS, SHIPMENTS
from frostlane.sources.scratch import Scratch, get_checkpoint_dir
from frostlane.sources.tables import working_copy, write_tables
from tests import rows
from tests.support import collect_multiset, values


def test_failed_write_rolls_back_all_tables(spark, store, tmp_path):
    with store.publish() as draft:
        draft.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(SparkRuntimeException), store.publish() as draft:
        draft.replace_all(
            {
                "a": spark.range(5),
                "b": spark.range(5).where(F.raise_error("no").isNull()),
            }
        )
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    assert len(list((tmp_path / "store" / "data").iterdir())) == 1


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, store):
    with store.publish() as draft:
        draft.replace("a", spark.range(2))
    snapshot_df = store.read("a")
    with store.publish() as draft:
        draft.replace("a", draft.read("a").selectExpr("id + 10 AS id"))
    assert (sorted(values(snapshot_df)), sorted(values(store.read("a")))) == (
        [0, 1],
        [10, 11],
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(
        StoreError, match="another writer"
    ), store.publish() as slow_writer:
        slow_writer.replace("a", spark.range(1))
        with TableStore(spark, store.root).publish() as fast_writer:
            fast_writer.replace("a", spark.range(2))
    assert store.read("a").count() == 2


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.publish() as draft:
        draft.append("a", spark.range(1))
        draft.append("a", spark.range(1, 2).withColumn("more", F.lit("x")))
    assert sorted(values(store.read("a"))) == [(0, None), (1, "x")]
    with pytest.raises(StoreError, match="stored as"), store.publish() as draft:
        draft.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_partitions_can_be_read_and_dropped_individually(spark, store):
    with store.publish() as draft:
        draft.append_partitioned("a", spark.range(-3, 3), F.col("id") % 3)
        draft.drop("a", ["0"])
    release = store.current()
    assert release.partitions("a") == ["-1", "-2", "1", "2"]
    assert values(release.read("a", ["-2", "7"])) == [-2]
    assert values(release.read("a", [])) == []


def test_write_tables_overwrites_or_appends_rows_unchanged(spark, tables_of, store):
    tables = tables_of(customers=[rows.customer(1, customer_type="odd")])
    for append, copies in [(False, 1), (True, 2), (False, 1)]:
        write_tables(tables, store, [CUSTOMERS], append)
        assert (
            values(load_tables(spark, store.root).customers)
            == values(tables.customers) * copies
        )


def test_working_copy_does_not_modify_source(spark, landing):
    source_dir = landing(shipments=[rows.shipment(1)])
    working_store = working_copy(
        spark, working_copy(spark, source_dir, SHIPMENTS).root, SHIPMENTS
    )
    assert collect_multiset(working_store.read("shipments")) == collect_multiset(
        load_tables(spark, source_dir).shipments
    )
    with working_store.publish() as draft:
        draft.replace("shipments", draft.read("shipments").limit(0))
    assert load_tables(spark, source_dir).shipments.count() == 1


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_data(spark):
    other_scratch_df = Scratch(spark, "test").save(spark.range(3))
    with Scratch(spark, "test") as scratch:
        scratch.save(spark.range(3))
        scratch_dir = Path(scratch.uri.removeprefix("file:"))
        assert scratch_dir.parent == Path(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scratch_dir.exists() and other_scratch_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_superseded_folders_exclude_shared_files(spark, landing):
    store = working_copy(spark, landing(shipments=[rows.shipment(1)]), SHIPMENTS)
    for _ in range(3):
        with store.publish() as draft:
            draft.replace("shipments", draft.read("shipments"))
            draft.append("log", spark.range(1))
    assert store.superseded_folders(keep_releases=2) == store.release(2).folders(
        "shipments"
    )
    assert store.release(2).read("log").count() == 1
