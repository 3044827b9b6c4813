"""Build shipments, events, a sampling grid and invoices from bookings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import money_total
from frostlane.functions.rules import failure_reasons, row_violation_conditions
from frostlane.jobs.defaults import apply_defaults
from frostlane.jobs.warehouse import Warehouse
from frostlane.model.spec import Table
from frostlane.model.tables import INVOICES, SHIPMENTS, STATUS_HISTORY
from frostlane.operators.parents import with_orphan_reason
from frostlane.operators.tally import union_all
from frostlane.plans.derivations import (
    derive_invoices,
    derive_status_events,
    enrich_shipments,
    expand_sampling_grid,
    needs_follow_up,
)
from frostlane.policy import REPORTING_INSTANT
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import Release, TableStore
from frostlane.sources.tables import (
    Tables,
    load_tables,
    reload_table,
    create_scratch_store,
)

# The date column and optional amount column used to summarise each output table.
_DATE_AND_AMOUNT_COLUMNS = {
    "shipments": ("scheduled_pickup_at", "agreed_revenue"),
    "shipment_status_history": ("status_time", None),
    "sampling_grid": ("recorded_at", None),
    "invoices": ("invoice_date", "amount"),
    "rejected_bookings": ("scheduled_pickup_at", None),
}


def build_from_bookings(
    tables: Tables, store: TableStore, load_time: datetime = REPORTING_INSTANT
) -> DataFrame:
    """Rebuild the derived tables from the bookings, and return a summary of each output table.

    A booking whose shipment would violate a constraint is written unchanged to
    `rejected_bookings` with the reason, and nothing is derived from it.
    """
    as_of = load_time.astimezone(timezone.utc).date()
    enriched = enrich_shipments(tables.bookings, "cancelled")
    candidates = apply_defaults(enriched, SHIPMENTS, load_time, "cancelled")
    checked = with_orphan_reason(candidates, SHIPMENTS, tables, "reason").withColumn(
        "reason",
        F.coalesce(failure_reasons(row_violation_conditions(SHIPMENTS)), "reason"),
    )
    with Scratch(store.spark, "bookings") as scratch, Warehouse(
        store
    ).publish() as draft:

        def write(table: Table, rows: DataFrame) -> None:
            reload_table(draft, table, apply_defaults(rows, table, load_time))

        checked = scratch.save(checked)
        shipments = checked.where("reason IS NULL")
        events = derive_status_events(
            shipments, F.col("cancelled"), needs_follow_up(as_of)
        )
        rejection_reasons = checked.selectExpr(
            "shipment_id AS booking_id", "reason"
        ).dropna()
        rejected = tables.bookings.join(rejection_reasons, "booking_id").distinct()
        draft.write_all(
            lambda: write(INVOICES, derive_invoices(shipments, as_of=as_of)),
            lambda: write(SHIPMENTS, shipments),
            lambda: write(STATUS_HISTORY, events),
            lambda: draft.replace("sampling_grid", expand_sampling_grid(shipments)),
            lambda: draft.replace("rejected_bookings", rejected),
        )
    return union_all(_summarise_table(draft, name) for name in _DATE_AND_AMOUNT_COLUMNS)


def _summarise_table(release: Release, name: str) -> DataFrame:
    date_column, amount_column = _DATE_AND_AMOUNT_COLUMNS[name]
    rows = release.read(name).withColumnRenamed("booking_id", "shipment_id")
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("shipment_id").alias("shipment_count"),
        F.min(date_column).cast("timestamp").alias("first_at"),
        F.max(date_column).cast("timestamp").alias("last_at"),
        money_total(amount_column or F.lit(None)).alias("total_amount"),
    )


def query_build_from_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Load the bookings and return each output table's row count, time range and total amount."""
    return build_from_bookings(
        load_tables(spark, location), create_scratch_store(spark, "order-book")
    )
