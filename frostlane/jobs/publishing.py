"""Jobs that publish tables, reports and the dashboard fact table to a store."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.jobs.warehouse import Warehouse
from frostlane.operators.tally import union_all
from frostlane.plans.pack import build_business_reports
from frostlane.plans.shipments import shipment_facts
from frostlane.policy import REPORTING_DATE
from frostlane.quality.acceptance import table_row_counts
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import (
    Tables,
    load_tables,
    create_scratch_store,
    write_tables,
)


def copy_tables(tables: Tables, store: TableStore) -> DataFrame:
    """Publish the eight tables unchanged, without constraint checks, and return their row counts."""
    write_tables(tables, Warehouse(store))
    return table_row_counts(load_tables(store.spark, store.root))


def business_report_pack(
    tables: Tables, store: TableStore, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write the twelve business reports and return their row counts.

    Each report is written to its own directory, preserving row order. All reports read the same
    warehouse version. The first failure aborts the run and leaves the previous pack in place.
    """
    with Scratch(store.spark, "pack") as scratch, store.publish() as draft:
        report_builders = build_business_reports(tables, as_of, scratch)

        def write_report(name: str) -> DataFrame:
            return draft.replace(name, report_builders[name]())

        report_dfs = draft.write_all(
            *[partial(write_report, name) for name in report_builders]
        )
    return union_all(
        report_df.agg(
            F.lit(report_no).alias("report_no"),
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
        )
        for report_no, (name, report_df) in enumerate(
            zip(report_builders, report_dfs), start=1
        )
    )


def shipment_fact_table(tables: Tables, store: TableStore) -> DataFrame:
    """Overwrite and return the denormalised dashboard fact table, with one row per shipment."""
    with store.publish() as draft:
        return draft.replace("shipment_facts", shipment_facts(tables))


def query_copy_tables(spark: SparkSession, location: str) -> DataFrame:
    """Copy the eight tables to a scratch store and return their row counts."""
    return copy_tables(
        load_tables(spark, location), create_scratch_store(spark, "copy")
    )


def query_business_report_pack(spark: SparkSession, location: str) -> DataFrame:
    """Write the twelve business reports to a scratch store and return their row counts."""
    return business_report_pack(
        load_tables(spark, location), create_scratch_store(spark, "reports")
    )


def query_shipment_fact_table(spark: SparkSession, location: str) -> DataFrame:
    """Build the shipment fact table with customer, lane, status, temperature and billing data."""
    return shipment_fact_table(
        load_tables(spark, location), create_scratch_store(spark, "facts")
    )
