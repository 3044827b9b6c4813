"""Load tables from a landing folder or a store, and write them to a store."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from frostlane.errors import StoreError
from frostlane.model.spec import Table
from frostlane.model.tables import TABLES_BY_NAME, WAREHOUSE_TABLES
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, TableStore


class Tables:
    """Named DataFrames: `tables.shipments` or `tables["shipments"]`.

    Each table is loaded on first access and then reused, so all readers see the same files.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._read(name))
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except (AnalysisException, StoreError):
            return False
        return True

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES_BY_NAME:
            raise AttributeError(f"no table is declared under the name {name}")
        return self[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )


def get_landing_path(folder: str, name: str) -> str:
    """Return a table's landing path, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def load_tables(spark: SparkSession, location: str, declared: bool = True) -> Tables:
    """Load tables from a landing folder or from the latest release of a store.

    Landing files are read with their declared schemas, which avoids a schema inference job. With
    `declared=False`, the schemas are inferred from the files.
    """
    release = TableStore(spark, location).current()
    if release.number:
        return Tables(spark, release.read)

    def read_landing_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(TABLES_BY_NAME[name].schema) if declared else spark.read
        )
        return reader.parquet(get_landing_path(location, name))

    return Tables(spark, read_landing_table)


def get_append_audit_table_names(table: Table) -> tuple[str, str]:
    """Return the table names for the log of appended batches and the rows of rejected batches."""
    return f"{table.name}_batches", f"refused_{table.name}"


def reload_table(draft: DraftRelease, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table and drop its audit tables, so earlier batches can be appended again."""
    for name in get_append_audit_table_names(table):
        draft.drop(name)
    return draft.replace(table.name, df)


def write_tables(
    tables: Tables,
    store: TableStore,
    which: Iterable[Table] = WAREHOUSE_TABLES,
    append: bool = False,
) -> None:
    """Publish tables unchanged in one atomic release, either overwriting or appending."""

    def write_table(table: Table) -> None:
        if append:
            draft.append(table.name, tables[table.name])
        else:
            reload_table(draft, table, tables[table.name])

    with store.publish() as draft:
        draft.write_all(*[partial(write_table, table) for table in which])


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store in a new scratch folder, to run a job without keeping its output."""
    return TableStore(spark, Scratch(spark, label).uri)


def working_copy(spark: SparkSession, location: str, *which: Table) -> TableStore:
    """Shallow-clone the given tables from a landing folder or store into a scratch store.

    The clone references the source files, so it is created in constant time. All changes are
    written to the clone's own folder, and the source files are never modified.
    """
    source = TableStore(spark, location).current()
    clone = create_scratch_store(spark, "working-copy")

    def link_table(name: str) -> None:
        if source.number:
            draft.link(name, source.read(name).schema, source.folders(name))
        else:
            path = get_landing_path(location, name)
            draft.link(name, spark.read.parquet(path).schema, [path])

    with clone.publish() as draft:
        draft.write_all(*[partial(link_table, table.name) for table in which])
    return clone
