"""Idempotent forward schema migrations."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.jobs.warehouse import Warehouse
from frostlane.model.spec import Field
from frostlane.model.tables import (
    DEFAULT_SOURCE_SYSTEM,
    SHIPMENT_FEED,
    SHIPMENTS,
    SOURCE_SYSTEM,
    SOURCE_SYSTEMS,
)
from frostlane.operators.tally import literal_dataframe
from frostlane.sources.store import DraftRelease, TableStore
from frostlane.sources.tables import working_copy

_COUNT_COLUMNS = {
    code: "default_rows" if code == DEFAULT_SOURCE_SYSTEM else f"{code.lower()}_rows"
    for code in SOURCE_SYSTEMS
}


def add_column_backfill(df: DataFrame, field: Field) -> DataFrame:
    """Append `field` as a column backfilled with its default, unless the column already exists."""
    if field.name in df.columns:
        return df
    return df.withColumn(field.name, F.lit(field.default).cast(field.type))


def migrate_source_system(
    store: TableStore, table_names: Iterable[str] = (SHIPMENTS.name,)
) -> DataFrame:
    """Add the `source_system` lineage column to stored tables and return value counts per table.

    A table with any null or unknown value is reported as REFUSED and left unchanged. Tables that
    already have the column are only validated, so a rerun writes nothing.
    """
    with Warehouse(store).publish() as draft:
        report = draft.write_all(
            *[partial(_migrate_table, draft, name) for name in table_names]
        )
    counts_ddl = ", ".join(f"{column} bigint" for column in _COUNT_COLUMNS.values())
    schema = f"table_name string, row_count bigint, {counts_ddl}, invalid_rows bigint, result string"
    return literal_dataframe(store.spark, report, schema)


def _migrate_table(draft: DraftRelease, name: str) -> dict:
    existing_df = draft.read(name)
    migrated_df = add_column_backfill(existing_df, SOURCE_SYSTEM)
    source_col = F.col(SOURCE_SYSTEM.name)
    counts = migrated_df.agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(source_col == code).alias(column)
            for code, column in _COUNT_COLUMNS.items()
        ],
        F.count_if(source_col.isNull() | ~source_col.isin(*SOURCE_SYSTEMS)).alias(
            "invalid_rows"
        ),
    ).first()
    if not counts.invalid_rows and migrated_df is not existing_df:
        draft.replace(name, migrated_df)
    result = "REFUSED" if counts.invalid_rows else "APPLIED"
    return {"table_name": name, **counts.asDict(), "result": result}


def query_migrate_source_system(spark: SparkSession, location: str) -> DataFrame:
    """Run the lineage migration on a working copy of the shipments table and its change feed."""
    store = working_copy(spark, location, SHIPMENTS, SHIPMENT_FEED)
    return migrate_source_system(store, [SHIPMENTS.name, SHIPMENT_FEED.name])
