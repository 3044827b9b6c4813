"""Job entry points for schedulers and the CLI.

A `Tables` parameter maps to `--data`; other parameters map to CLI arguments of the same name.
"""

import json
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.catalog import discover_queries
from frostlane.errors import GateFailed, resolve_choice
from frostlane.jobs import (
    append,
    billing,
    bookings,
    cycle,
    deletes,
    extracts,
    feed,
    layouts,
    load,
    migrations,
    publishing,
    retention,
    snapshots,
    views,
)
from frostlane.jobs.warehouse import publish_to_catalog
from frostlane.learning import predictor
from frostlane.learning.models import PREDICTORS
from frostlane.model.tables import TABLES_BY_NAME
from frostlane.policy import REPORTING_DATE, REPORTING_INSTANT, REPORTING_YEAR_START
from frostlane.quality import acceptance, constraints
from frostlane.quality.audit import GATE_TABLE, structural_quality_audit
from frostlane.quality.exceptions import exception_summary
from frostlane.sources.files import Location
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import Tables, load_tables
from frostlane.streaming import alerts, readings, runner, shipments
from frostlane.streaming.batch import Partitioning

STREAMS = {
    "ingest-readings": readings.INGEST_READINGS,
    "daily-temperature": readings.DAILY_TEMPERATURE,
    "sensor-silences": readings.SENSOR_GAPS,
    "excursion-alerts": alerts.EXCURSION_ALERTS,
    "excursions-near-delays": alerts.EXCURSIONS_NEAR_DELAYS,
    "current-status": shipments.CURRENT_STATUS,
    "monthly-revenue": shipments.MONTHLY_REVENUE,
}


@dataclass(frozen=True)
class Gate:
    """Quality check results. The full `report` is output before `verdicts` can fail the run."""

    report: DataFrame
    verdicts: DataFrame | None = None
    passing: str = "PASS"

    def enforce(self) -> None:
        """Raise `GateFailed` unless every `result` in `verdicts` (default: `report`) passes."""
        results_df = self.report if self.verdicts is None else self.verdicts
        failure = results_df.where(~F.col("result").eqNullSafe(self.passing)).first()
        if failure:
            raise GateFailed(", ".join(f"{k} {v}" for k, v in failure.asDict().items()))


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query with its defaults. Jobs do a dry run and persist no tables."""
    return resolve_choice(discover_queries(), name)(spark, data)


def sql(tables: Tables, statement: str, as_of: date = REPORTING_DATE) -> DataFrame:
    """Run Spark SQL over the tables and the three reporting views."""
    for name in TABLES_BY_NAME:
        if name in tables:
            tables[name].createOrReplaceTempView(name)
        else:
            tables.spark.catalog.dropTempView(name)
    views.register_views(tables, as_of)
    return tables.spark.sql(statement)


def setup(tables: Tables, store: TableStore, as_of: date = REPORTING_DATE) -> DataFrame:
    """Overwrite the warehouse with the valid rows from the raw extracts."""
    return load.warehouse_setup(tables, store, as_of)


def operating_cycle(
    tables: Tables, store: TableStore, database: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the load, merge, billing, payment and delete jobs, keeping catalog views up to date."""
    return cycle.warehouse_operating_cycle(tables, store, database, as_of)


def copy_tables(tables: Tables, store: TableStore) -> DataFrame:
    """Publish the eight tables unchanged, without enforcing constraints."""
    return publishing.copy_tables(tables, store)


def build_from_bookings(
    tables: Tables, store: TableStore, load_time: datetime = REPORTING_INSTANT
) -> DataFrame:
    """Build shipments, events, a sampling plan and invoices from bookings."""
    return bookings.build_from_bookings(tables, store, load_time)


def migrate(store: TableStore, table: str = "shipments") -> Gate:
    """Add the lineage column to a stored table; fail on unknown source systems."""
    return Gate(migrations.migrate_source_system(store, [table]), passing="APPLIED")


def audit(tables: Tables, store: TableStore) -> Gate:
    """Run the structural quality checks and store the results; fail on any issue."""
    results_df = structural_quality_audit(tables, store)
    return Gate(results_df.orderBy("check_id"), verdicts=store.read(GATE_TABLE))


def audit_constraints(tables: Tables) -> Gate:
    """Count violations of each declared constraint; fail if any are found."""
    counts_df = Scratch(tables.spark, "constraints").save(
        constraints.audit_constraints(tables)
    )
    return Gate(counts_df.orderBy("result", *constraints.CONSTRAINT_COLUMNS))


def accept(
    spark: SparkSession,
    data: str,
    control_totals: str | None = None,
    as_of: date = REPORTING_DATE,
) -> Gate:
    """Reconcile a warehouse against a JSON file of control totals; fail on any mismatch."""
    expected = acceptance.CONTROL_TOTALS
    if control_totals:
        expected = json.loads(Location(spark, control_totals).read_text())
    metrics_df = acceptance.acceptance_run(
        load_tables(spark, data, declared=False), expected, as_of
    )
    return Gate(Scratch(spark, "acceptance").save(metrics_df).orderBy("metric"))


def offenders(
    tables: Tables, kind: constraints.ConstraintKind, table: str, constraint: str
) -> DataFrame:
    """List the rows that violate a constraint.

    `kind` is one of not_null, primary_key, unique, row_rule, foreign_key or type_bound.
    """
    return constraints.find_violating_rows(
        tables, kind, resolve_choice(TABLES_BY_NAME, table), constraint
    )


def exceptions(
    tables: Tables, store: TableStore, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish operational exceptions and their worklists; findings never fail the run."""
    return exception_summary(tables, store, as_of)


def report_pack(
    tables: Tables, store: TableStore, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the twelve business reports for a reporting date."""
    return publishing.business_report_pack(tables, store, as_of)


def fact_table(tables: Tables, store: TableStore) -> DataFrame:
    """Publish the denormalized shipment fact table for dashboards."""
    return publishing.shipment_fact_table(tables, store)


def publish_views(
    store: TableStore, database: str, as_of: date = REPORTING_DATE
) -> None:
    """Register the three warehouse views in a catalog database; later jobs refresh them."""
    publish_to_catalog(store, database, as_of)


def publish_extracts(tables: Tables, store: TableStore) -> DataFrame:
    """Publish per-customer extracts of shipments, events, readings and invoices."""
    return extracts.publish_customer_extracts(tables, store)


def extract(store: TableStore, customer_id: int, table: str) -> DataFrame:
    """Read only the given customer's rows from a published table."""
    return extracts.read_customer_extract(store.current(), customer_id)[table]


def write_layouts(tables: Tables, store: TableStore) -> DataFrame:
    """Rebuild the sorted table copies used for frequent lookups."""
    return layouts.write_lookup_layouts(tables, store)


def append_shipments(tables: Tables, store: TableStore) -> DataFrame:
    """Append new shipments from the feed, atomically per batch."""
    return append.append_new_shipments(store, tables.shipment_feed).orderBy("batch_id")


def append_arrivals(
    tables: Tables, store: TableStore, table: str, since: date
) -> DataFrame:
    """Append shipment_status_history or invoices created since a date, in validated batches."""
    table_spec = resolve_choice(append.APPENDABLE_TABLES, table)
    return append.append_arrivals(store, table_spec, tables[table], since).orderBy(
        "batch_id"
    )


def merge_feed(tables: Tables, store: TableStore) -> DataFrame:
    """Upsert the change feed into the stored shipments table."""
    return (
        feed.upsert_shipments(store, tables.shipment_feed)
        .groupBy("merge_action")
        .count()
    )


def refresh_customers(
    tables: Tables, store: TableStore, warehouse: str | None = None
) -> DataFrame:
    """Refresh the stored customer aggregates from the change feed and return the changed rows."""
    base_tables = load_tables(store.spark, warehouse) if warehouse else tables
    return feed.refresh_customer_performance(
        base_tables, store, tables.shipment_feed
    ).where("changed")


def invoice(
    tables: Tables, store: TableStore, load_time: datetime = REPORTING_INSTANT
) -> DataFrame:
    """Create invoices for delivered shipments that have no stored invoice."""
    return billing.incremental_invoicing(store, tables.shipments, load_time)


def post_payments(
    tables: Tables, store: TableStore, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Apply bank payment notices to the stored invoices."""
    posted_df = billing.post_payments(store, tables.payment_notices, as_of)
    return posted_df.groupBy("previous_status", "payment_status").count()


def delete_unused(tables: Tables, store: TableStore) -> DataFrame:
    """Delete the requested customers and locations, unless they are still referenced."""
    return deletes.delete_unused(store, tables.delete_requests)


def delete_fleet(tables: Tables, store: TableStore) -> DataFrame:
    """Delete the requested drivers and vehicles, setting shipment references to null."""
    return deletes.delete_set_null(store, tables.delete_requests)


def delete_shipments(tables: Tables, store: TableStore) -> DataFrame:
    """Delete the requested shipments unless invoiced, cascading to their events and readings."""
    return deletes.delete_cascade(store, tables.delete_requests)


def retain_telemetry(
    tables: Tables,
    store: TableStore,
    keep_from: date = REPORTING_YEAR_START,
    allow_shrinking: bool = False,
) -> DataFrame:
    """Retain recent raw readings and roll up older ones into daily summaries."""
    readings_df = tables.temperature_readings
    return retention.telemetry_retention(readings_df, store, keep_from, allow_shrinking)


def snapshot(spark: SparkSession, data: str, to: str) -> DataFrame:
    """Back up the eight tables to a new timestamped directory and print its path."""
    location = snapshots.snapshot_tables(spark, data, to)
    print(f"Snapshot written to {location}")
    return snapshots.snapshot_manifest(spark, location)


def restore(snapshot: str, target: TableStore, primary: str | None = None) -> Gate:
    """Restore a snapshot into a separate store; fail if any table is missing rows."""
    return Gate(snapshots.restore_and_verify(snapshot, target, primary))


def superseded(store: TableStore, keep_releases: int = 2) -> None:
    """List store directories not referenced by the latest releases, without deleting them."""
    for folder in store.superseded_folders(keep_releases):
        print(folder)


def stream(
    name: str,
    data: str,
    store: TableStore,
    warehouse: str | None = None,
    interval: str | None = None,
    max_files: int | None = None,
    period_days: int = Partitioning.period_days,
    ids_per_block: int = Partitioning.ids_per_block,
) -> None:
    """Start or resume a stream. Without a trigger interval, process available data and stop."""
    job = resolve_choice(STREAMS, name)
    trigger = runner.TriggerConfig(interval, max_files=max_files)
    partitioning = Partitioning(period_days, ids_per_block)
    runner.start(job, data, store, warehouse, trigger, partitioning).awaitTermination()


def stream_result(name: str, store: TableStore) -> DataFrame:
    """Show the current output of a streaming job."""
    return resolve_choice(STREAMS, name).result(store)


def train(
    name: str,
    tables: Tables,
    store: TableStore,
    hold_out_from: date = predictor.HOLD_OUT_FROM,
) -> DataFrame:
    """Train and save a model, score the holdout set and return evaluation metrics."""
    predictor.train_and_score(
        resolve_choice(PREDICTORS, name), tables, store, hold_out_from
    )
    return store.read(f"{name}_quality")


def predict(name: str, tables: Tables, store: TableStore, since: date) -> DataFrame:
    """Use a saved model to score shipments picked up or invoices issued since a date."""
    spec = resolve_choice(PREDICTORS, name)
    return predictor.Model.load(spec, store.current()).score(
        spec.examples(tables, since)
    )


COMMANDS = (
    query,
    sql,
    setup,
    operating_cycle,
    copy_tables,
    build_from_bookings,
    migrate,
    audit,
    audit_constraints,
    accept,
    offenders,
    exceptions,
    report_pack,
    fact_table,
    publish_views,
    publish_extracts,
    extract,
    write_layouts,
    append_shipments,
    append_arrivals,
    merge_feed,
    refresh_customers,
    invoice,
    post_payments,
    delete_unused,
    delete_fleet,
    delete_shipments,
    retain_telemetry,
    snapshot,
    restore,
    superseded,
    stream,
    stream_result,
    train,
    predict,
)
