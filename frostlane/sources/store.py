"""Atomic commits across multiple Parquet tables.

A job writes to a new folder and then commits one numbered manifest listing each table's folders.
Readers use the latest manifest, so they see either all of a job's output or none of it, and a job
can read the tables that it is overwriting. Published folders are immutable.

    <root>/_releases/0000000002.json
    <root>/data/release-2-<random>/<table>/part-*.parquet

A store supports one writer at a time; a commit fails if its release number already exists.
"""

import json
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostlane.errors import StoreError
from frostlane.session import run_concurrently, configure
from frostlane.sources.files import Location, ManagedFolder

MANIFESTS = "_releases"
_PARTITION = "partition"
_UNPARTITIONED = ""

# Every release is retained on disk. Parquet v2 saves space by delta-encoding ids and timestamps.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Release:
    """A snapshot of a store's tables, defined by one manifest. `notes` holds job metadata."""

    def __init__(self, spark: SparkSession, root: str, number: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = number
        self.manifest = manifest
        self.notes: dict = manifest["notes"]
        self._tables: dict = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def table_names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._tables)

    def partitions(self, table: str) -> list[str]:
        """Return a table's sorted partition values, or an empty list if it is unpartitioned."""
        return sorted(set(self._tables[table]["partitions"]) - {_UNPARTITIONED})

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet folders, optionally limited to the given partitions."""
        if table not in self:
            raise StoreError(f"{self.root} has no table named {table}")
        folders_by_partition = self._tables[table]["partitions"]
        return [
            f"{self.root}/{folder}" if folder.startswith("data/") else folder
            for partition in (
                folders_by_partition if partitions is None else partitions
            )
            for folder in folders_by_partition.get(partition, ())
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Later releases do not affect the result."""
        folders = self.folders(table, partitions)
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(*folders)


class DraftRelease(Release):
    """An uncommitted release that stages changes on top of a base release."""

    def __init__(self, base: Release):
        super().__init__(
            base.spark, base.root, base.number + 1, deepcopy(base.manifest)
        )
        self.folder = ManagedFolder(
            self.spark, f"{self.root}/data", f"release-{self.number}"
        )
        self._base = base
        self._writes: Counter[str] = Counter()

    def changed(self, table: str) -> bool:
        """Return whether this draft has written to or dropped the table."""
        return self._tables.get(table) != self._base._tables.get(table)

    def added(self, table: str) -> DataFrame | None:
        """Return the rows this draft appended, or None if the table is new or had data removed."""
        base_folders = set(self._base.folders(table)) if table in self._base else None
        if base_folders is None or base_folders - set(self.folders(table)):
            return None
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(
            *set(self.folders(table)) - base_folders
        )

    def replace(self, table: str, df: DataFrame, **options: str) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self.drop(table)
        return self.append(table, df, **options)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        self.write_all(*[partial(self.replace, *table) for table in tables.items()])

    def write_all(self, *write_fns: Callable[[], object]) -> list:
        """Run writes to different tables concurrently and return their results."""
        return run_concurrently(self.spark, write_fns)

    def append(self, table: str, df: DataFrame, **options: str) -> DataFrame:
        """Append to a table without rewriting existing files, and return the written rows."""
        folder = self._next_folder(table)
        df.write.options(**_PARQUET_WRITE_OPTIONS | options).parquet(
            f"{self.root}/{folder}"
        )
        self._add(table, df.schema, {_UNPARTITIONED: folder})
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def append_missing(self, table: str, df: DataFrame, row_id: str) -> DataFrame:
        """Append the distinct rows whose id is not yet in the table, so reruns are idempotent."""
        new_df = df.distinct()
        if table in self:
            new_df = new_df.join(self.read(table), row_id, "left_anti").select(
                *df.columns
            )
        return self.append(table, new_df)

    def append_partitioned(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like `append`, but partitioned by `partition_expr`: a date, integer or name."""
        folder = self._next_folder(table)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        balanced_df = df.withColumn(_PARTITION, partition_expr).hint(
            "rebalance", _PARTITION
        )
        folders = self._write_apart(
            balanced_df.sortWithinPartitions(_PARTITION, *sort_by), folder
        )
        self._add(table, df.schema, folders)
        reader = self.spark.read.schema(df.schema)
        return reader.parquet(f"{self.root}/{folder}", recursiveFileLookup=True)

    def append_split(
        self,
        df: DataFrame,
        table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by `table`, with that table's columns, in one pass."""
        folder = self._next_folder(next(iter(columns_by_table)))
        folder_by_table = self._write_apart(df.withColumn(_PARTITION, table), folder)
        for name, columns in columns_by_table.items():
            folders = (
                {_UNPARTITIONED: folder_by_table[name]}
                if name in folder_by_table
                else {}
            )
            self._add(
                name, StructType([df.schema[column] for column in columns]), folders
            )

    def link(self, table: str, schema: StructType, folders: Iterable[str]) -> None:
        """Create or replace a table that references external Parquet files, read-only."""
        self.drop(table)
        self._add(table, schema, {})
        for folder in folders:
            self._add(table, schema, {_UNPARTITIONED: Location(self.spark, folder).uri})

    def drop(self, table: str, partitions: Iterable[str] | None = None) -> None:
        """Remove a table, or only the given partitions, from this release's manifest."""
        if partitions is None:
            self._tables.pop(table, None)
        elif table in self:
            for partition in partitions:
                self._tables[table]["partitions"].pop(partition, None)

    def clear(self) -> None:
        """Remove all tables and job metadata from this release's manifest."""
        self._tables.clear()
        self.notes.clear()

    def _write_apart(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write partitioned Parquet and return the subfolder for each partition value."""
        path = f"{self.root}/{folder}"
        prefix = f"{_PARTITION}="
        df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(_PARTITION).parquet(path)
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in Location(self.spark, path).names()
            if name.startswith(prefix)
        }

    def _next_folder(self, table: str) -> str:
        write_index = self._writes[table]
        self._writes[table] += 1
        return f"data/{self.folder.name}/{table}" + (
            f".{write_index}" if write_index else ""
        )

    def _add(self, table: str, schema: StructType, folders: dict[str, str]) -> None:
        """Register folders and merge the schema. New columns read as null from older folders."""
        entry = self._tables.setdefault(
            table, {"schema": StructType().jsonValue(), "partitions": {}}
        )
        fields = entry["schema"]["fields"]
        dtypes = {field["name"]: field["type"] for field in fields}
        for field in schema.toNullable().jsonValue()["fields"]:
            if field["name"] not in dtypes:
                fields.append({**field, "metadata": {}})
            elif field["type"] != dtypes[field["name"]]:
                raise StoreError(
                    f"{table}.{field['name']} is stored as {dtypes[field['name']]}"
                )
        for partition, folder in folders.items():
            entry["partitions"].setdefault(partition, []).append(folder)


class TableStore:
    """A versioned store of tables on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.location = Location(spark, root)
        self.root = self.location.uri
        self._manifests = self.location / MANIFESTS

    def current(self) -> Release:
        """Return the latest release, or the empty release 0 if nothing has been published."""
        # Release numbers are contiguous, so binary search avoids listing a stream's many manifests.
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        latest = bisect(
            range(1, upper_bound), False, key=lambda n: not self._manifest(n).exists()
        )
        return self.release(latest)

    def release(self, number: int) -> Release:
        """Return the snapshot of the store as of the given release number."""
        if not number:
            return Release(self.spark, self.root, 0, {"tables": {}, "notes": {}})
        manifest = json.loads(self._manifest(number).read_text())
        return Release(self.spark, self.root, number, manifest)

    def superseded_folders(self, keep_releases: int = 2) -> list[str]:
        """List store-owned folders not referenced by the latest `keep_releases` releases.

        The library never deletes published data; this list is intended for external cleanup.
        """
        latest = self.current().number
        last_used_by = {}
        for release in map(self.release, range(1, latest + 1)):
            for table in release.table_names:
                last_used_by.update(
                    dict.fromkeys(release.folders(table), release.number)
                )
        return sorted(
            folder
            for folder, number in last_used_by.items()
            if number <= latest - max(keep_releases, 1)
            and folder.startswith(f"{self.root}/data/")
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    @contextmanager
    def publish(self) -> Iterator[DraftRelease]:
        """Yield a draft release and commit it on success, unless it has no changes.

        If the block raises, the store is left unchanged and the draft's folder is deleted.
        """
        base = self.current()
        draft = DraftRelease(base)
        try:
            yield draft
        except Exception:
            draft.folder.remove()
            raise
        if draft.manifest != base.manifest:
            staging_file = self._manifests / f"{draft.folder.name}.pending"
            self._manifest(draft.number).create_text(
                json.dumps(draft.manifest), staging_file
            )

    def _manifest(self, number: int) -> Location:
        return self._manifests / f"{number:010d}.json"
