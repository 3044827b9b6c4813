"""Business exceptions: valid records that are reported for manual review and never fail a run."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.billing import is_outstanding
from frostlane.functions.delivery import is_late
from frostlane.operators.keyed import count_by
from frostlane.operators.tally import compute_named_aggregates, union_all
from frostlane.plans.excursions import excursion_readings, rank_readings
from frostlane.plans.receivables import most_overdue_invoices
from frostlane.plans.status import recent_status_changes
from frostlane.policy import REPORTING_DATE, TOLERANCE_C
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import Tables, load_tables, create_scratch_store


def _get_late_shipments(tables: Tables, _tolerance: Decimal) -> DataFrame:
    return tables.shipments.where(is_late())


def _get_unassigned_shipments(tables: Tables, _tolerance: Decimal) -> DataFrame:
    cancellations_df = tables.shipment_status_history.where("status = 'CANCELLED'")
    cancelled_ids_df = cancellations_df.select("shipment_id").distinct()
    return tables.shipments.where("driver_id IS NULL").join(
        cancelled_ids_df, "shipment_id", "left_anti"
    )


def _get_excursion_counts(tables: Tables, tolerance: Decimal) -> DataFrame:
    return _count_readings_by_shipment(excursion_readings(tables, tolerance))


def _count_readings_by_shipment(excursions_df: DataFrame) -> DataFrame:
    return count_by(excursions_df, ["shipment_id"], "readings")


def _get_outstanding_invoices(tables: Tables, _tolerance: Decimal) -> DataFrame:
    return tables.invoices.where(is_outstanding())


@dataclass(frozen=True)
class ExceptionMetric:
    """A metric that applies the SQL aggregate `count` to the rows returned by `subject`."""

    name: str
    subject: Callable[[Tables, Decimal], DataFrame]
    count: str = "count(*)"


LATE_DELIVERIES = ExceptionMetric("Late completed deliveries", _get_late_shipments)
UNASSIGNED = ExceptionMetric(
    "Currently unassigned, non-cancelled shipments", _get_unassigned_shipments
)
EXCURSION_READINGS = ExceptionMetric(
    "Temperature excursion readings (> {tolerance} C from target)",
    _get_excursion_counts,
    "coalesce(sum(readings), 0)",
)
EXCURSION_SHIPMENTS = ExceptionMetric(
    "Shipments with at least one temperature excursion", _get_excursion_counts
)
OVERDUE_INVOICES = ExceptionMetric(
    "Overdue invoices",
    _get_outstanding_invoices,
    "count_if(payment_status = 'OVERDUE')",
)
OUTSTANDING_INVOICES = ExceptionMetric(
    "Outstanding invoice count", _get_outstanding_invoices
)

EXCEPTION_METRICS = (
    LATE_DELIVERIES,
    UNASSIGNED,
    EXCURSION_READINGS,
    EXCURSION_SHIPMENTS,
    OVERDUE_INVOICES,
    OUTSTANDING_INVOICES,
)


def count_exceptions(
    tables: Tables,
    *metrics: ExceptionMetric,
    tolerance: Decimal = TOLERANCE_C,
    at_hand: Mapping[Callable, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per metric, marked REVIEW, including zero counts.

    Metrics that share a source are aggregated in a single pass. `at_hand` maps source functions
    to precomputed DataFrames to avoid recomputing them.
    """
    at_hand = at_hand or {}
    count_dfs = [
        compute_named_aggregates(
            at_hand[source] if source in at_hand else source(tables, tolerance),
            {
                metric.name.format(tolerance=tolerance): metric.count
                for metric in metrics
                if metric.subject is source
            },
            "exception_name",
            "issue_count",
        )
        for source in dict.fromkeys(metric.subject for metric in metrics)
    ]
    return union_all(count_dfs).withColumn("result", F.lit("REVIEW"))


def exception_summary(
    tables: Tables, store: TableStore, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the exception counts and three detail tables for triage, and return the counts.

    Only excursions are needed, so the readings table (the largest) is filtered once and reused.
    """
    sort_order = [F.desc("issue_count"), "exception_name"]
    with Scratch(store.spark, "excursions") as scratch, store.publish() as transaction:
        excursions_df = scratch.save(excursion_readings(tables).drop("created_at"))
        counts_df = count_exceptions(
            tables,
            *EXCEPTION_METRICS,
            at_hand={_get_excursion_counts: _count_readings_by_shipment(excursions_df)},
        )
        transaction.replace_all(
            {
                "exception_summary": counts_df.orderBy(*sort_order),
                "worst_readings": rank_readings(excursions_df),
                "most_overdue_invoices": most_overdue_invoices(tables, as_of),
                "recent_status_changes": recent_status_changes(tables),
            }
        )
    return transaction.read("exception_summary").orderBy(*sort_order)


def query_exception_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count late deliveries, unassigned shipments, temperature excursions and unpaid invoices."""
    return exception_summary(
        load_tables(spark, location), create_scratch_store(spark, "exceptions")
    )


def query_ex_late_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments delivered after their scheduled time."""
    return count_exceptions(load_tables(spark, location), LATE_DELIVERIES)


def query_ex_unassigned(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments that have no driver and were never cancelled."""
    return count_exceptions(load_tables(spark, location), UNASSIGNED)


def query_ex_excursion_readings(spark: SparkSession, location: str) -> DataFrame:
    """Count reading rows outside the temperature tolerance."""
    return count_exceptions(load_tables(spark, location), EXCURSION_READINGS)


def query_ex_excursion_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments with at least one reading outside the temperature tolerance."""
    return count_exceptions(load_tables(spark, location), EXCURSION_SHIPMENTS)


def query_ex_overdue_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Count invoices marked overdue."""
    return count_exceptions(load_tables(spark, location), OVERDUE_INVOICES)


def query_ex_outstanding_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Count invoices marked pending or overdue."""
    return count_exceptions(load_tables(spark, location), OUTSTANDING_INVOICES)
