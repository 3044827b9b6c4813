"""Run the daily warehouse cycle: load, upsert, invoice, post payments and delete, in that order."""

import os
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import money_total, or_zero
from frostlane.jobs.billing import incremental_invoicing, post_payments
from frostlane.jobs.deletes import delete_cascade
from frostlane.jobs.feed import upsert_shipments
from frostlane.jobs.load import warehouse_setup
from frostlane.jobs.views import quote_identifier
from frostlane.operators.tally import union_all
from frostlane.policy import REPORTING_DATE
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import Tables, load_tables, create_scratch_store

_COUNTED_LAYOUTS = {
    "event_rows": "idx_status_latest",
    "open_rows": "idx_shipments_open_schedule",
    "outstanding_rows": "idx_invoices_outstanding_due",
    "delivered_rows": "idx_shipments_customer_delivery",
}


def warehouse_operating_cycle(
    source_tables: Tables,
    store: TableStore,
    database: str,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run the five steps on one store, and return its view and layout control totals after each.

    Each step publishes one release, and the views in the catalog `database` are updated to it. The
    first step overwrites the warehouse, so an interrupted cycle can be rerun from the start.
    """
    load_time = datetime.combine(as_of, time.min, timezone.utc)
    steps = {
        "warehouse_setup": lambda: warehouse_setup(
            source_tables, store, as_of, database
        ),
        "upsert_shipments": lambda: upsert_shipments(
            store, source_tables.shipment_feed
        ),
        "incremental_invoicing": lambda: incremental_invoicing(
            store, store.read("shipments"), load_time
        ),
        "post_payments": lambda: post_payments(
            store, source_tables.payment_notices, as_of
        ),
        "delete_cascade": lambda: delete_cascade(store, source_tables.delete_requests),
    }
    scratch = Scratch(store.spark, "cycle")
    reports = []
    for step_number, (name, step) in enumerate(steps.items(), start=1):
        step()
        labels = F.lit(step_number).alias("step_no"), F.lit(name).alias("step_name")
        reports.append(
            scratch.save(_get_control_totals(store, database).select(*labels, "*"))
        )
    return union_all(reports)


def _get_control_totals(store: TableStore, database: str) -> DataFrame:
    """Return one row of control totals from the catalog views and the stored layouts."""

    def read_view(name: str) -> DataFrame:
        return store.spark.table(f"{quote_identifier(database)}.{name}")

    row_count = F.count("*")
    unpaid_amount = F.when(F.col("aging_bucket") != "PAID", F.col("amount"))
    combined, *other_aggregates = [
        read_view("vw_shipment_current_status").agg(row_count.alias("status_rows")),
        read_view("vw_customer_delivery_performance").agg(
            F.sum("shipment_count").alias("shipment_count"),
            money_total("delivered_revenue").alias("delivered_revenue"),
        ),
        read_view("vw_invoice_aging").agg(
            row_count.alias("invoice_count"),
            money_total(unpaid_amount).alias("unpaid_amount"),
        ),
        *[
            store.read(layout).agg(row_count.alias(name))
            for name, layout in _COUNTED_LAYOUTS.items()
        ],
    ]
    for aggregate in other_aggregates:
        combined = combined.unionByName(aggregate, allowMissingColumns=True)
    totals = combined.agg(*[F.max(name).alias(name) for name in combined.columns])
    return totals.select(*map(or_zero, totals.columns))


def query_warehouse_operating_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Run the cycle on a scratch store, and return the control totals after each step."""
    source_tables = load_tables(spark, location)
    store = create_scratch_store(spark, "cycle")
    database = f"frostlane_trial_{os.urandom(8).hex()}"
    try:
        return warehouse_operating_cycle(source_tables, store, database)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
