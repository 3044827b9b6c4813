"""Publish isolated per-customer extracts of shipments, events, readings and invoices.

Every published row has an `owner_id`, and files are sorted by it. This enables data skipping on
file statistics while still spreading a large customer over many files. Partitioning by customer
would create millions of small files. Because customers share files, the store itself must stay
private: expose only what `read_customer_extract` returns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import resolve_choice
from frostlane.functions.numbers import money_total, or_zero
from frostlane.model.spec import Table
from frostlane.model.tables import INVOICES, READINGS, SHIPMENTS, STATUS_HISTORY
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, Release, TableStore
from frostlane.sources.tables import Tables, load_tables, create_scratch_store

_COUNT_COLUMN = {
    SHIPMENTS: "shipment_rows",
    STATUS_HISTORY: "event_rows",
    READINGS: "reading_rows",
    INVOICES: "invoice_rows",
}
_EXTRACT_OF = {table.name: f"extract_{table.name}" for table in _COUNT_COLUMN}


def publish_customer_extracts(tables: Tables, store: TableStore) -> DataFrame:
    """Overwrite all extracts, and return each customer's row counts and invoiced amount.

    A customer owns the shipments with its id and all their child rows, including duplicate and
    invalid rows. Rows without a known shipment or customer are written to `withheld_<table>`.
    """
    owned_shipments = tables.shipments.join(
        tables.customers, "customer_id", "left_semi"
    )
    with Scratch(store.spark, "owners") as scratch, store.publish() as draft:
        owners = scratch.save(
            owned_shipments.selectExpr("shipment_id", "customer_id AS owner_id")
        )
        draft.write_all(
            *[
                partial(_publish_extract, draft, spec, tables[spec.name], owners)
                for spec in _COUNT_COLUMN
            ]
        )
    report = tables.customers.select("customer_id")
    for table, column in _COUNT_COLUMN.items():
        totals = [F.count("*").alias(column)]
        if table is INVOICES:
            totals.append(money_total("amount").alias("invoiced_amount"))
        by_owner = draft.read(_EXTRACT_OF[table.name]).groupBy(
            F.expr("owner_id AS customer_id")
        )
        report = report.join(by_owner.agg(*totals), "customer_id", "left")
    return report.select("customer_id", *map(or_zero, report.columns[1:]))


def read_customer_extract(release: Release, customer_id: int) -> Tables:
    """Return the four extract tables filtered to one customer; all are empty for an unknown id."""

    def read(name: str) -> DataFrame:
        published = release.read(resolve_choice(_EXTRACT_OF, name))
        return published.where(F.col("owner_id") == customer_id).drop("owner_id")

    return Tables(release.spark, read)


def _publish_extract(
    draft: DraftRelease, table: Table, rows: DataFrame, owners: DataFrame
) -> None:
    extract_table = _EXTRACT_OF[table.name]
    withheld_table = f"withheld_{table.name}"
    # Break ties on the input partition id so heavily duplicated keys still span several files.
    by_owner = (
        rows.withColumn("_origin", F.spark_partition_id())
        .join(owners, "shipment_id", "left")
        .repartitionByRange("owner_id", table.id, "_origin")
        .sortWithinPartitions("owner_id", table.id)
        .drop("_origin")
    )
    columns_by_table = {
        extract_table: [*rows.columns, "owner_id"],
        withheld_table: rows.columns,
    }
    for name in columns_by_table:
        draft.drop(name)
    draft.append_split(
        by_owner,
        F.when(F.isnull("owner_id"), withheld_table).otherwise(extract_table),
        columns_by_table,
    )


def query_publish_customer_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Publish the extracts to a scratch store, and return the size of each customer's extract."""
    return publish_customer_extracts(
        load_tables(spark, location), create_scratch_store(spark, "extracts")
    )
