"""Acceptance checks that reconcile a loaded warehouse against control totals."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import SchemaMismatch, StoreError
from frostlane.functions.delivery import delivery_totals, is_delivered, on_time_pct
from frostlane.functions.labels import verdict
from frostlane.functions.times import start_of_day
from frostlane.model.spec import Table
from frostlane.model.tables import WAREHOUSE_TABLES
from frostlane.operators.tally import literal_dataframe, union_all
from frostlane.plans.pack import Report, build_business_reports
from frostlane.plans.summaries import get_latest_events
from frostlane.policy import REPORTING_DATE, REPORTING_YEAR_START
from frostlane.quality.audit import CHECKS, dq_gate, run_checks
from frostlane.session import run_concurrently
from frostlane.sources.scratch import Scratch
from frostlane.sources.tables import Tables, load_tables

# Control totals for the standard 20,000-shipment load; other loads must supply their own.
CONTROL_TOTALS = {
    "customers": 100,
    "locations": 50,
    "drivers": 100,
    "vehicles": 80,
    "shipments": 20_000,
    "shipment_status_history": 101_832,
    "temperature_readings": 231_225,
    "invoices": 19_097,
    "delivered_shipments": 19_097,
    "late_deliveries": 4_202,
    "cancelled_shipments": 689,
    "open_non_cancelled": 214,
    "historical_open": 0,
    "extreme_customer_rates": 0,
    "extreme_driver_rates": 0,
    "failed_structural_checks": 0,
}


def table_row_counts(
    tables: Tables, table_specs: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the row count of each table, including duplicates, ordered by table name."""
    return union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in sorted(table.name for table in table_specs)
    ).orderBy("table_name")


def delivery_snapshot(tables: Tables) -> DataFrame:
    """Return one row with total, delivered and late shipment counts and the on-time rate."""
    return tables.shipments.agg(*delivery_totals()).select(
        F.col("shipment_count").alias("total_shipments"),
        F.col("delivered_count").alias("delivered_shipments"),
        F.col("late_count").alias("late_deliveries"),
        on_time_pct().alias("on_time_delivery_pct"),
    )


def backlog_snapshot(
    tables: Tables, stale_before: date = REPORTING_YEAR_START
) -> DataFrame:
    """Return one row counting cancelled, open and stale open shipments by latest status."""
    is_cancelled = F.col("status") == "CANCELLED"
    is_open = ~is_cancelled & ~is_delivered()
    is_stale = F.col("scheduled_pickup_at") < start_of_day(stale_before)
    return tables.shipments.join(
        get_latest_events(tables, "status"), "shipment_id"
    ).agg(
        F.count_if(is_cancelled).alias("cancelled_shipments"),
        F.count_if(is_open).alias("open_non_cancelled"),
        F.count_if(is_open & is_stale).alias("historical_open"),
    )


def extreme_customer_rates(tables: Tables) -> DataFrame:
    """Count customer IDs with a 0% or 100% on-time rate, which may indicate a faulty extract."""
    return _count_extreme_rates(tables, "customer_id", "extreme_customer_rates")


def extreme_driver_rates(tables: Tables) -> DataFrame:
    """Count driver IDs with a 0% or 100% on-time rate; unassigned deliveries form one group."""
    return _count_extreme_rates(tables, "driver_id", "extreme_driver_rates")


def _count_extreme_rates(tables: Tables, group_key: str, output_col: str) -> DataFrame:
    totals_df = tables.shipments.groupBy(group_key).agg(*delivery_totals())
    return totals_df.agg(F.count_if(on_time_pct().isin(0, 100)).alias(output_col))


def reconcile_metrics(
    tables: Tables,
    control_totals: Mapping[str, int] = CONTROL_TOTALS,
    stale_before: date = REPORTING_YEAR_START,
) -> DataFrame:
    """Compare each metric with its control total. Metrics without a control total fail."""
    gate_df = dq_gate(run_checks(tables, *CHECKS))
    metric_dfs = [
        delivery_snapshot(tables).select("delivered_shipments", "late_deliveries"),
        backlog_snapshot(tables, stale_before),
        extreme_customer_rates(tables),
        extreme_driver_rates(tables),
        gate_df.select(F.col("checks_failed").alias("failed_structural_checks")),
    ]
    actual_df = union_all(
        [
            table_row_counts(tables).toDF("metric", "actual_value"),
            *[
                df.unpivot([], df.columns, "metric", "actual_value")
                for df in metric_dfs
            ],
        ]
    )
    expected_df = literal_dataframe(
        tables.spark,
        [
            {"metric": metric, "expected_value": value}
            for metric, value in control_totals.items()
        ],
        "metric string, expected_value bigint",
    )
    comparison_df = actual_df.join(expected_df, "metric", "left")
    return comparison_df.select(
        "*", verdict(F.col("actual_value") == F.col("expected_value"))
    )


def validate_declared_schemas(
    tables: Tables, table_specs: Iterable[Table] = WAREHOUSE_TABLES
) -> None:
    """Raise `SchemaMismatch` if a declared table or column is missing or a column type differs.

    Extra columns are allowed because migrations may add them.
    """

    def find_schema_errors(table: Table) -> list[str]:
        try:
            actual_types = dict(tables[table.name].dtypes)
        except (AnalysisException, StoreError):
            return [f"{table.name} is missing"]
        return [
            f"{table.name}.{field.name} is {actual_types.get(field.name, 'missing')}, not {expected_type}"
            for field in table.fields
            if actual_types.get(field.name)
            != (expected_type := field.type.simpleString())
        ]

    errors_per_table = run_concurrently(
        tables.spark, [partial(find_schema_errors, table) for table in table_specs]
    )
    if errors := [error for table_errors in errors_per_table for error in table_errors]:
        raise SchemaMismatch("; ".join(errors))


def acceptance_run(
    tables: Tables,
    control_totals: Mapping[str, int] = CONTROL_TOTALS,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Validate the schemas, fully execute every business report, and reconcile the metrics.

    Load landing tables with `declared=False` so that their actual schemas are validated.
    """
    validate_declared_schemas(tables)

    def dry_run_report(report: Report) -> None:
        report().write.format("noop").mode("append").save()

    with Scratch(tables.spark, "rehearsal") as scratch:
        reports = build_business_reports(tables, as_of, scratch).values()
        run_concurrently(
            tables.spark, [partial(dry_run_report, report) for report in reports]
        )
    return reconcile_metrics(
        tables, control_totals, stale_before=as_of.replace(month=1, day=1)
    )


def query_acceptance_run(spark: SparkSession, location: str) -> DataFrame:
    """Validate schemas and reports, then reconcile 16 metrics with the standard control totals."""
    return acceptance_run(load_tables(spark, location, declared=False))


def query_table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each warehouse table."""
    return table_row_counts(load_tables(spark, location))


def query_delivery_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Return total, delivered and late shipment counts with the on-time rate."""
    return delivery_snapshot(load_tables(spark, location))


def query_backlog_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Count cancelled, open and stale open shipments."""
    return backlog_snapshot(load_tables(spark, location))


def query_extreme_customer_rates(spark: SparkSession, location: str) -> DataFrame:
    """Count customers with a 0% or 100% on-time rate."""
    return extreme_customer_rates(load_tables(spark, location))


def query_extreme_driver_rates(spark: SparkSession, location: str) -> DataFrame:
    """Count drivers with a 0% or 100% on-time rate."""
    return extreme_driver_rates(load_tables(spark, location))


def query_reconcile_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the warehouse metrics against the standard control totals."""
    return reconcile_metrics(load_tables(spark, location))
