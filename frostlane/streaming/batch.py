"""Micro-batch context for a streaming job: its input rows and the partitioned tables it updates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostlane.model.tables import SHIPMENTS
from frostlane.operators.keyed import last_per_key
from frostlane.operators.tally import empty_dataframe
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, Release
from frostlane.sources.tables import Tables

TARGET_PARTITION_BYTES = 128 * 2**20

# Each append adds a folder. A partition with more folders than this is compacted into one.
MAX_FOLDERS_PER_PARTITION = 32

# A micro-batch that spans more shipment id blocks than this reads all shipments.
MAX_BLOCKS_IN_FILTER = 64


@dataclass(frozen=True)
class Partitioning:
    """Partitioning settings for a stream's tables, fixed by the store's first micro-batch.

    Sample tables are partitioned by time. Shipment tables are partitioned by blocks of
    consecutive ids, because ids are sequential and active shipments cluster in a few recent
    blocks. Blocks are assigned to a fixed number of partitions by modulo, however sparse the ids
    are.
    """

    period_days: int = 1
    ids_per_block: int = 10_000_000
    block_partitions: int = 4096

    @classmethod
    def for_volume(cls, bytes_per_year: int) -> "Partitioning":
        """Size partitions by volume; less data gets fewer, with periods of up to half a year."""
        days = 365 * TARGET_PARTITION_BYTES // max(bytes_per_year, 1)
        num_partitions = bytes_per_year // TARGET_PARTITION_BYTES
        return cls(
            period_days=min(max(days, 1), 182),
            block_partitions=min(max(num_partitions, 8), cls.block_partitions),
        )

    def period(self, time_col: Column | str) -> Column:
        """Return the start date of the period containing a timestamp or date."""
        day = F.to_date(time_col)
        return F.date_sub(day, F.pmod(F.unix_date(day), self.period_days))

    def shipment_block(self) -> Column:
        """Return the index of the id block containing each row's shipment id."""
        return F.call_function("div", F.col("shipment_id"), F.lit(self.ids_per_block))


@dataclass(frozen=True)
class PartitionedTable:
    """A table in a draft release, partitioned by a column expression."""

    draft: DraftRelease
    name: str
    partition: Column
    order: tuple[str, ...] = ()

    def touched_by(self, df: DataFrame) -> list[str]:
        """Collect the existing partitions that `df` maps to; the manifest bounds their number."""
        if self.name not in self.draft or not self.draft.partitions(self.name):
            return []
        values = df.select(self.partition.alias("label")).distinct()
        is_stored = F.col("label").cast("string").isin(self.draft.partitions(self.name))
        return [
            value
            for (value,) in values.where(is_stored)
            .selectExpr("string(label)")
            .collect()
        ]

    def read(self, partitions: Sequence[str], like: DataFrame) -> DataFrame:
        """Read the given partitions; if none, return an empty DataFrame with `like`'s schema."""
        return self.draft.read(self.name, partitions) if partitions else like.limit(0)

    def write(self, df: DataFrame, replacing: Sequence[str] = ()) -> DataFrame:
        """Drop the `replacing` partitions, append `df`, and return the written rows."""
        self.draft.drop(self.name, replacing)
        return self.draft.append_partitioned(self.name, df, self.partition, self.order)

    def append_missing(self, df: DataFrame, row_id: str) -> DataFrame:
        """Append the distinct rows whose id is not yet stored, and return only those rows."""
        new_df = df.distinct()
        if affected_partitions := self.touched_by(df):
            existing_ids = self.draft.read(self.name, affected_partitions).select(
                row_id
            )
            new_df = new_df.join(existing_ids, row_id, "left_anti").select(*df.columns)
        return self.write(new_df)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the affected partitions by applying `combine` to their existing and new rows."""
        affected_partitions = self.touched_by(df)
        existing_df = self.read(affected_partitions, like=df).select(*df.columns)
        return self.write(
            combine(existing_df.unionByName(df)), replacing=affected_partitions
        )


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table of shipment data with one current row per `key`.

    A micro-batch appends only upserts and tombstones, tagged with its release number, and readers
    take the latest per key. Superseded rows are removed when their partition is compacted.
    """

    name: str
    key: tuple[str, ...]

    def read(self, release: Release) -> DataFrame:
        """Read the current rows as of the given release."""
        return self.current(release.read(self.name))

    def current(self, changes: DataFrame) -> DataFrame:
        """Resolve change records to the current rows, without the metadata columns."""
        return self.standing(changes).drop("_release", "_removed")

    def standing(self, changes: DataFrame) -> DataFrame:
        """Return the latest change record per key, excluding deleted keys."""
        return last_per_key(changes, self.key, ["_release"]).where("NOT _removed")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows (`arrived`), current `warehouse` snapshot and draft release."""

    arrived: Tables
    warehouse: Tables
    draft: DraftRelease
    scratch: Scratch
    partitioning: Partitioning

    def by_period(self, name: str, time_col: str) -> PartitionedTable:
        """Return a handle to a table partitioned by the period of `time_col`."""
        return PartitionedTable(self.draft, name, self.partitioning.period(time_col))

    def by_shipment(self, name: str) -> PartitionedTable:
        """Return a handle to a table partitioned by shipment id block."""
        partition = F.pmod(
            self.partitioning.shipment_block(), self.partitioning.block_partitions
        )
        return PartitionedTable(self.draft, name, partition, ("shipment_id",))

    def current_rows(
        self, log: ChangeLog, keys_df: DataFrame, like: DataFrame
    ) -> DataFrame:
        """Return the log's current rows matching `keys_df`, which has some or all key columns.

        If no stored partition matches, return an empty DataFrame with the schema of `like`.
        """
        partitions = self.by_shipment(log.name).touched_by(keys_df)
        if not partitions:
            return like.limit(0)
        pruned_df = self.draft.read(log.name, partitions).where(
            self._id_ranges(keys_df) or "false"
        )
        return log.current(
            pruned_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def record(
        self, log: ChangeLog, after: DataFrame, before: DataFrame | None = None
    ) -> None:
        """Diff `after` against `before`, logging upserts and tombstones for deleted keys."""
        key_cols = list(log.key)
        value_cols = [name for name in after.columns if name not in log.key]
        before = after.limit(0) if before is None else before
        old_df = before.select(*key_cols, F.struct(*value_cols).alias("old"))
        new_df = after.select(*key_cols, F.struct(*value_cols).alias("new"))
        changes = new_df.join(old_df, key_cols, "full").where(
            "new IS DISTINCT FROM old"
        )
        metadata_exprs = f"{self.draft.number}L AS _release", "new IS NULL AS _removed"
        table = self.by_shipment(log.name)
        table.write(changes.selectExpr(*key_cols, "new.*", *metadata_exprs))
        if fragmented := self._scattered(log.name):
            table.write(
                log.standing(self.draft.read(log.name, fragmented)),
                replacing=fragmented,
            )

    def warehouse_around(self, df: DataFrame) -> Tables:
        """Return the warehouse tables with shipments filtered to the id ranges in `df`."""
        if predicate := self._id_ranges(df):
            return self.warehouse.replacing(
                shipments=self.warehouse.shipments.where(predicate)
            )
        return self.warehouse.replacing(
            shipments=empty_dataframe(self.draft.spark, SHIPMENTS.schema)
        )

    def compact(self) -> None:
        """Compact the partitions that many small appends have fragmented."""
        for name in self.draft.table_names:
            for partition in self._scattered(name):
                df = self.draft.read(name, [partition])
                PartitionedTable(self.draft, name, F.lit(partition)).write(
                    df, replacing=[partition]
                )

    def _scattered(self, name: str) -> list[str]:
        return [
            partition
            for partition in self.draft.partitions(name)
            if len(self.draft.folders(name, [partition])) > MAX_FOLDERS_PER_PARTITION
        ]

    def _id_ranges(self, df: DataFrame) -> str:
        """Build a SQL predicate covering the shipment ids in `df`; empty if there are none.

        It is pushed down to the Parquet scan, so a small batch skips files of inactive shipments.
        """
        ranges = (
            df.dropna(subset=["shipment_id"])
            .groupBy(self.partitioning.shipment_block())
            .agg(F.min("shipment_id"), F.max("shipment_id"))
            .take(MAX_BLOCKS_IN_FILTER + 1)
        )
        if len(ranges) > MAX_BLOCKS_IN_FILTER:
            return "true"
        return " OR ".join(
            f"shipment_id BETWEEN {low} AND {high}" for _, low, high in ranges
        )
