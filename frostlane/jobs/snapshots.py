"""Warehouse snapshot backups and restore verification."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import StoreError
from frostlane.functions.labels import verdict
from frostlane.model.spec import Table
from frostlane.model.tables import WAREHOUSE_TABLES
from frostlane.operators.tally import literal_dataframe
from frostlane.sources.files import Location
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, Release, TableStore
from frostlane.sources.tables import Tables, load_tables, create_scratch_store


def snapshot_tables(spark: SparkSession, primary: str, destination: str) -> str:
    """Copy the eight tables unchanged to a new UTC-timestamped directory and return its path.

    The manifest, with schemas and row counts, is written last. A snapshot is invalid without it,
    so an interrupted run never leaves one that appears complete.
    """
    tables = load_tables(spark, primary, declared=False)
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    snapshot = TableStore(spark, f"{destination}/snapshot-{timestamp}")
    with snapshot.publish() as draft:
        draft.notes["primary"] = Location(spark, primary).uri
        draft.notes["contents"] = draft.write_all(
            *[partial(_back_up, tables, table, draft) for table in WAREHOUSE_TABLES]
        )
    return snapshot.root


def snapshot_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the row count and min/max id of each table in a complete snapshot."""
    entries = _open_snapshot(spark, snapshot).notes["contents"]
    schema = "table_name string, row_count bigint, min_id bigint, max_id bigint"
    return literal_dataframe(spark, entries, schema)


def restore_and_verify(
    snapshot: str, target: TableStore, primary: str | None = None
) -> DataFrame:
    """Overwrite all of `target` with a snapshot and compare row counts against its manifest.

    Only the snapshot is read. The target path must not overlap the snapshot, its original source
    location, or `primary` if the warehouse has since moved.
    """
    spark = target.spark
    source = _open_snapshot(spark, snapshot)
    for protected_path in filter(None, [source.notes["primary"], primary, snapshot]):
        if target.location.overlaps(Location(spark, protected_path)):
            raise StoreError(
                f"refusing to restore into {target.root}: it overlaps {protected_path}"
            )

    def restore_table(entry: dict) -> dict:
        name = entry["table_name"]
        row_count = draft.replace(name, source.read(name)).count()
        return {
            "table_name": name,
            "manifest_rows": entry["row_count"],
            "restored_rows": row_count,
        }

    with target.publish() as draft:
        draft.clear()
        counts = draft.write_all(
            *[partial(restore_table, entry) for entry in source.notes["contents"]]
        )
    schema = "table_name string, manifest_rows bigint, restored_rows bigint"
    counts_df = literal_dataframe(spark, counts, schema)
    return counts_df.select(
        "*", verdict(F.col("manifest_rows") == F.col("restored_rows"))
    )


def _back_up(tables: Tables, table: Table, draft: DraftRelease) -> dict:
    """Copy one table and return its manifest entry, computed from the written files."""
    backup_df = draft.replace(table.name, tables[table.name], compression="zstd")
    if not backup_df.inputFiles():
        raise StoreError(f"nothing was written for {table.name}")
    return (
        backup_df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(table.id).alias("min_id"),
            F.max(table.id).alias("max_id"),
        )
        .first()
        .asDict()
    )


def _open_snapshot(spark: SparkSession, snapshot: str) -> Release:
    release = TableStore(spark, snapshot).current()
    if "contents" not in release.notes:
        raise StoreError(f"{snapshot} holds no finished snapshot")
    for table in WAREHOUSE_TABLES:
        for path in release.folders(table.name):
            if not Location(spark, path).exists():
                raise StoreError(f"{snapshot} is incomplete: {table.name} is gone")
    return release


def query_snapshot_tables(spark: SparkSession, location: str) -> DataFrame:
    """Take a snapshot of the warehouse and return its manifest."""
    return snapshot_manifest(
        spark, snapshot_tables(spark, location, Scratch(spark, "backup").uri)
    )


def query_restore_and_verify(spark: SparkSession, location: str) -> DataFrame:
    """Back up the warehouse, restore it to a scratch store and compare row counts."""
    snapshot = snapshot_tables(spark, location, Scratch(spark, "backup").uri)
    return restore_and_verify(snapshot, create_scratch_store(spark, "restored"))
