"""Fifteen structural data quality checks that a valid warehouse passes with zero issues.

Each check is a SQL predicate on a source DataFrame. Checks that share a source are counted in a
single pass. The issue register reports the same predicates per shipment, so it stays consistent
with the counts. Predicates that evaluate to null never count as an issue.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.labels import verdict
from frostlane.model.tables import SAMPLE_KEY, SHIPMENTS
from frostlane.operators.keyed import count_by, join_aggregate, find_duplicate_keys
from frostlane.operators.parents import with_orphan_reason
from frostlane.operators.tally import count_by_condition, union_all
from frostlane.policy import BILLING_TOLERANCE
from frostlane.sources.store import TableStore
from frostlane.sources.tables import Tables, load_tables, create_scratch_store

CheckSource = Callable[[Tables], DataFrame]

RESULTS_TABLE = "structural_checks"
GATE_TABLE = "structural_gate"


def _shipments_with_summaries(tables: Tables) -> DataFrame:
    """Left join shipments to their event, reading and invoice aggregates.

    Each aggregate has one row per shipment, so Spark eliminates the joins that the selected
    checks do not reference.
    """
    event_summary_df = tables.shipment_status_history.groupBy("shipment_id").agg(
        F.expr("bool_or(status = 'DELIVERED') AS delivered_event"),
        F.expr("bool_or(status = 'CANCELLED') AS cancelled_event"),
        F.count("*").alias("events"),
    )
    reading_counts_df = count_by(
        tables.temperature_readings, ["shipment_id"], "readings"
    )
    invoice_counts_df = count_by(tables.invoices, ["shipment_id"], "invoices")
    return (
        tables.shipments.join(event_summary_df, "shipment_id", "left")
        .join(reading_counts_df, "shipment_id", "left")
        .join(invoice_counts_df, "shipment_id", "left")
    )


def _shipments_with_orphan_reason(tables: Tables) -> DataFrame:
    return with_orphan_reason(tables.shipments, SHIPMENTS, tables, "unknown_parents")


def _invoices_with_shipments(tables: Tables) -> DataFrame:
    shipments_df = tables.shipments.selectExpr(
        "shipment_id", "agreed_revenue", "actual_delivery_at IS NULL AS undelivered"
    )
    return tables.invoices.join(shipments_df, "shipment_id", "left")


def _find_duplicate_references(tables: Tables) -> DataFrame:
    return find_duplicate_keys(tables.shipments, ["reference_number"])


def _find_duplicate_samples(tables: Tables) -> DataFrame:
    return find_duplicate_keys(tables.temperature_readings, SAMPLE_KEY)


@dataclass(frozen=True)
class Check:
    """A structural check that counts the rows of `subject` matching the SQL predicate `issue`."""

    check_id: str
    name: str
    subject: CheckSource
    issue: str = "true"


def build_invoice_amount_check(tolerance: Decimal) -> Check:
    """Build a check for invoices that differ from the agreed revenue by more than `tolerance`."""
    condition = f"abs(amount - agreed_revenue) > {tolerance:f}"
    return Check(
        "DQ14", "Bill is not for the agreed amount", _invoices_with_shipments, condition
    )


MISSING_REQUIRED = Check(
    "DQ01",
    "Shipment lacks an essential value",
    _shipments_with_summaries,
    """reference_number IS NULL OR customer_id IS NULL OR cargo_type IS NULL
       OR origin_location_id IS NULL OR destination_location_id IS NULL
       OR scheduled_pickup_at IS NULL OR scheduled_delivery_at IS NULL""",
)
DUPLICATE_REFERENCES = Check(
    "DQ02", "Shipments share a reference number", _find_duplicate_references
)
BROKEN_FOREIGN_KEYS = Check(
    "DQ03",
    "Shipment lacks a known customer, facility, driver or vehicle",
    _shipments_with_orphan_reason,
    """unknown_parents IS NOT NULL OR customer_id IS NULL
       OR origin_location_id IS NULL OR destination_location_id IS NULL""",
)
SAME_ORIGIN_DESTINATION = Check(
    "DQ04",
    "Shipment ends where it starts",
    _shipments_with_summaries,
    "origin_location_id = destination_location_id",
)
INVALID_TIMELINES = Check(
    "DQ05",
    "Delivery does not follow pickup",
    _shipments_with_summaries,
    "scheduled_delivery_at <= scheduled_pickup_at OR actual_delivery_at < actual_pickup_at",
)
MISSING_HISTORY = Check(
    "DQ06", "Shipment has no status event", _shipments_with_summaries, "events IS NULL"
)
DELIVERED_EVENT_MISMATCH = Check(
    "DQ07",
    "Event log and delivery time tell different stories",
    _shipments_with_summaries,
    "(delivered_event IS TRUE) <> (actual_delivery_at IS NOT NULL)",
)
CANCELLED_WITH_ACTIVITY = Check(
    "DQ08",
    "Cancelled order was crewed or moved",
    _shipments_with_summaries,
    """cancelled_event AND (coalesce(driver_id, vehicle_id) IS NOT NULL
       OR coalesce(actual_pickup_at, actual_delivery_at) IS NOT NULL)""",
)
MISSING_READINGS = Check(
    "DQ09",
    "Cooled load travelled without telemetry",
    _shipments_with_summaries,
    "readings IS NULL AND required_temperature_c IS NOT NULL AND actual_pickup_at IS NOT NULL",
)
UNEXPECTED_READINGS = Check(
    "DQ10",
    "Load without a target has telemetry",
    _shipments_with_summaries,
    "readings > 0 AND required_temperature_c IS NULL",
)
DUPLICATE_READINGS = Check(
    "DQ11", "Sample is stored more than once", _find_duplicate_samples
)
MISSING_INVOICES = Check(
    "DQ12",
    "Delivery was never billed",
    _shipments_with_summaries,
    "invoices IS NULL AND actual_delivery_at IS NOT NULL",
)
PREMATURE_INVOICES = Check(
    "DQ13",
    "Bill was raised without a delivery",
    _invoices_with_shipments,
    "undelivered",
)
INVOICE_AMOUNT_MISMATCH = build_invoice_amount_check(BILLING_TOLERANCE)
PAYMENT_TIMESTAMP_MISMATCH = Check(
    "DQ15",
    "Payment time contradicts the invoice status",
    _invoices_with_shipments,
    "(payment_status = 'PAID') <> (paid_at IS NOT NULL)",
)

CHECKS = (
    MISSING_REQUIRED,
    DUPLICATE_REFERENCES,
    BROKEN_FOREIGN_KEYS,
    SAME_ORIGIN_DESTINATION,
    INVALID_TIMELINES,
    MISSING_HISTORY,
    DELIVERED_EVENT_MISMATCH,
    CANCELLED_WITH_ACTIVITY,
    MISSING_READINGS,
    UNEXPECTED_READINGS,
    DUPLICATE_READINGS,
    MISSING_INVOICES,
    PREMATURE_INVOICES,
    INVOICE_AMOUNT_MISMATCH,
    PAYMENT_TIMESTAMP_MISMATCH,
)


def run_checks(tables: Tables, *checks: Check) -> DataFrame:
    """Return each check's ID, name, issue count and result (PASS if no issues, else FAIL)."""
    counts_df = union_all(
        count_by_condition(source(tables), conditions, "check_id", "issue_count")
        for source, conditions in _group_conditions_by_subject(checks).items()
    )
    names_by_id = F.create_map(
        *[F.lit(text) for check in checks for text in (check.check_id, check.name)]
    )
    return counts_df.select(
        "check_id",
        names_by_id[F.col("check_id")].alias("check_name"),
        "issue_count",
        verdict(F.col("issue_count") == 0),
    )


def dq_structural_summary(tables: Tables) -> DataFrame:
    """Run all structural checks and sort the results with passing checks first, then by name."""
    return run_checks(tables, *CHECKS).orderBy(F.desc("result"), "check_name")


def dq_gate(results_df: DataFrame, expected_count: int = len(CHECKS)) -> DataFrame:
    """Return one row that passes only if exactly `expected_count` checks ran with no issues."""
    totals_df = results_df.agg(
        F.count("*").alias("checks_run"),
        F.count_if(F.expr("result <> 'PASS' OR issue_count <> 0")).alias(
            "checks_failed"
        ),
    )
    return totals_df.select(
        "*",
        verdict(
            (F.col("checks_run") == expected_count) & (F.col("checks_failed") == 0)
        ),
    )


def structural_quality_audit(tables: Tables, store: TableStore) -> DataFrame:
    """Run all checks, publish the check and quality gate results, and return the check results."""
    with store.publish() as transaction:
        results_df = transaction.replace(RESULTS_TABLE, run_checks(tables, *CHECKS))
        transaction.replace(GATE_TABLE, dq_gate(results_df))
    return results_df


def shipment_issue_register(tables: Tables) -> DataFrame:
    """List the checks that each stored shipment fails, for remediation after a failed audit."""
    failure_dfs = []
    for source, conditions in _group_conditions_by_subject(CHECKS).items():
        source_df = source(tables)
        if source is _find_duplicate_references:
            duplicate_refs_df = source_df.select(
                F.col("reference_number").alias("shared")
            )
            join_condition = F.col("reference_number").eqNullSafe(F.col("shared"))
            source_df = join_aggregate(
                tables.shipments, duplicate_refs_df, join_condition, "left_semi"
            )
        failed_check_ids = F.array(
            *[
                F.when(F.expr(condition), check_id)
                for check_id, condition in conditions.items()
            ]
        )
        failures_df = source_df.select(
            "shipment_id", F.explode(failed_check_ids).alias("check_id")
        ).dropna()
        if source in (_invoices_with_shipments, _find_duplicate_samples):
            failures_df = failures_df.distinct().join(
                tables.shipments, "shipment_id", "left_semi"
            )
        failure_dfs.append(failures_df)
    return union_all(failure_dfs)


def _group_conditions_by_subject(
    checks: Iterable[Check],
) -> dict[CheckSource, dict[str, str]]:
    conditions_by_source: dict[CheckSource, dict[str, str]] = {}
    for check in checks:
        conditions_by_source.setdefault(check.subject, {})[check.check_id] = check.issue
    return conditions_by_source


def query_structural_quality_audit(spark: SparkSession, location: str) -> DataFrame:
    """Run all structural checks and write the check and quality gate results to a scratch store."""
    results_df = structural_quality_audit(
        load_tables(spark, location), create_scratch_store(spark, "audit")
    )
    return results_df.drop("check_name")


def query_dq_gate(spark: SparkSession, location: str) -> DataFrame:
    """Return the result of the structural quality gate."""
    return dq_gate(run_checks(load_tables(spark, location), *CHECKS))


def query_dq_structural_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the results of all structural checks by name, without persisting them."""
    return dq_structural_summary(load_tables(spark, location))


def query_shipment_issue_register(spark: SparkSession, location: str) -> DataFrame:
    """List the structural checks that each shipment fails."""
    return shipment_issue_register(load_tables(spark, location))


def query_dq_missing_required(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments that are missing a required value."""
    return run_checks(load_tables(spark, location), MISSING_REQUIRED)


def query_dq_duplicate_references(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicated reference numbers, treating all nulls as one value."""
    return run_checks(load_tables(spark, location), DUPLICATE_REFERENCES)


def query_dq_broken_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments with at least one unmatched foreign key."""
    return run_checks(load_tables(spark, location), BROKEN_FOREIGN_KEYS)


def query_dq_same_origin_destination(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments with the same origin and destination."""
    return run_checks(load_tables(spark, location), SAME_ORIGIN_DESTINATION)


def query_dq_invalid_timelines(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments whose pickup and delivery timestamps are out of order."""
    return run_checks(load_tables(spark, location), INVALID_TIMELINES)


def query_dq_missing_history(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments with no status events."""
    return run_checks(load_tables(spark, location), MISSING_HISTORY)


def query_dq_delivered_event_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments with a delivery timestamp or a DELIVERED event, but not both."""
    return run_checks(load_tables(spark, location), DELIVERED_EVENT_MISMATCH)


def query_dq_cancelled_with_activity(spark: SparkSession, location: str) -> DataFrame:
    """Count cancelled shipments with a driver, a vehicle, or an actual pickup or delivery time."""
    return run_checks(load_tables(spark, location), CANCELLED_WITH_ACTIVITY)


def query_dq_missing_readings(spark: SparkSession, location: str) -> DataFrame:
    """Count temperature-controlled shipments that were picked up but have no readings."""
    return run_checks(load_tables(spark, location), MISSING_READINGS)


def query_dq_unexpected_readings(spark: SparkSession, location: str) -> DataFrame:
    """Count shipments that have readings but no required temperature."""
    return run_checks(load_tables(spark, location), UNEXPECTED_READINGS)


def query_dq_duplicate_readings(spark: SparkSession, location: str) -> DataFrame:
    """Count sample keys that appear in more than one row."""
    return run_checks(load_tables(spark, location), DUPLICATE_READINGS)


def query_dq_missing_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Count delivered shipments with no invoice."""
    return run_checks(load_tables(spark, location), MISSING_INVOICES)


def query_dq_premature_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Count invoices for undelivered shipments."""
    return run_checks(load_tables(spark, location), PREMATURE_INVOICES)


def query_dq_invoice_amount_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Count invoices that differ from the agreed revenue by more than one cent."""
    return run_checks(load_tables(spark, location), INVOICE_AMOUNT_MISMATCH)


def query_dq_payment_timestamp_mismatch(
    spark: SparkSession, location: str
) -> DataFrame:
    """Count invoices whose payment status and payment timestamp are inconsistent."""
    return run_checks(load_tables(spark, location), PAYMENT_TIMESTAMP_MISMATCH)
