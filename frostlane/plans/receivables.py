"""Accounts receivable reports: invoice aging, credit exposure and billing reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.billing import (
    aging_bucket,
    aging_order,
    is_outstanding,
    is_overdue,
    is_paid,
)
from frostlane.functions.delivery import is_delivered
from frostlane.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    or_zero,
    percentage,
    rounded_ratio,
)
from frostlane.operators.keyed import top_n
from frostlane.plans.summaries import get_customer_names
from frostlane.policy import BILLING_TOLERANCE, FIRST_OPERATING_DAY, REPORTING_DATE
from frostlane.sources.tables import Tables, load_tables

# Invoices due before this date are eligible for collection.
COLLECTION_CUTOFF = date(2025, 4, 1)


def invoice_aging(tables: Tables, as_of: date = REPORTING_DATE) -> DataFrame:
    """Assign each invoice an aging bucket, treating any status other than PAID as unpaid."""
    return tables.invoices.select(
        "invoice_id",
        "invoice_number",
        "shipment_id",
        "amount",
        "payment_status",
        "due_date",
        F.lit(as_of).alias("as_of_date"),
        aging_bucket(is_paid(), F.lit(as_of)),
    )


def receivables_aging(tables: Tables, as_of: date = REPORTING_DATE) -> DataFrame:
    """Return the invoice count, total and average amount for each non-empty aging bucket."""
    avg_amount = rounded_ratio(
        F.col("total_amount"), F.col("invoice_count"), precision=12
    )
    return (
        invoice_aging(tables, as_of)
        .groupBy("aging_bucket")
        .agg(
            F.count("*").alias("invoice_count"),
            money_total("amount").alias("total_amount"),
        )
        .withColumn("average_invoice_amount", avg_amount)
        .orderBy(aging_order())
    )


def receivables_aging_history(
    tables: Tables, since: date = FIRST_OPERATING_DAY, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return month-end aging snapshots from the month of `since` to the month before `as_of`.

    The stored status only reflects the current state, so `paid_at` determines what was paid at
    each month end. Invoices with the same issue month, payment month and due date are
    pre-aggregated, so only those groups are exploded by month.
    """
    month_starts = F.sequence(
        F.lit(since.replace(day=1)), F.lit(as_of), F.expr("INTERVAL 1 MONTH")
    )
    cohorts = tables.invoices.groupBy(
        F.last_day("invoice_date").alias("issued_by"),
        F.last_day("paid_at").alias("paid_by"),
        "due_date",
    ).agg(F.count("*").alias("invoices"), F.sum("amount").alias("amount"))
    month_end = F.col("as_of_date")
    return (
        cohorts.withColumn("month", F.explode(month_starts))
        .withColumn("as_of_date", F.last_day("month"))
        .where((F.col("issued_by") <= month_end) & (month_end < F.lit(as_of)))
        .groupBy("as_of_date", aging_bucket(F.col("paid_by") <= month_end, month_end))
        .agg(
            F.sum("invoices").alias("invoice_count"),
            money_total("amount").alias("total_amount"),
        )
        .orderBy("as_of_date", aging_order())
    )


def oldest_outstanding_invoices(
    tables: Tables, due_before: date = COLLECTION_CUTOFF, limit: int | None = 50
) -> DataFrame:
    """Return outstanding invoices due before `due_before` for collection, earliest due first."""
    columns = ["shipment_id", "due_date", "amount", "payment_status"]
    past_due = tables.invoices.where(
        is_outstanding() & (F.col("due_date") < F.lit(due_before))
    )
    return top_n(
        past_due.select(*columns),
        limit,
        "due_date",
        "shipment_id",
        "amount",
        "payment_status",
    )


def most_overdue_invoices(
    tables: Tables, as_of: date = REPORTING_DATE, limit: int | None = 15
) -> DataFrame:
    """Return the OVERDUE invoices furthest past due, with shipment and customer details."""
    shipments = tables.shipments.select(
        "shipment_id", "reference_number", "customer_id"
    )
    overdue = (
        tables.invoices.where(is_overdue())
        .join(shipments, "shipment_id")
        .join(get_customer_names(tables), "customer_id")
    )
    return top_n(overdue, limit, "due_date", F.desc("amount"), "invoice_id").select(
        "invoice_id",
        "invoice_number",
        "reference_number",
        "customer_name",
        "amount",
        "due_date",
        F.datediff(F.lit(as_of), "due_date").alias("days_overdue"),
    )


def customer_credit_exposure(tables: Tables, as_of: date = REPORTING_DATE) -> DataFrame:
    """Return the open balance, past-due balance and payment metrics for each invoiced customer.

    The stored status lags by a few days, so the due date determines what is past due. Days to pay
    are measured from issue to payment, for PAID invoices with a non-null `paid_at`.
    """
    amount = F.col("amount")
    past_due = is_outstanding() & (F.col("due_date") < F.lit(as_of))
    days_to_pay = F.when(is_paid(), F.datediff("paid_at", "invoice_date"))
    avg_days_to_pay = rounded_ratio(
        F.sum(days_to_pay), F.count(days_to_pay), precision=12
    )
    paid_late = is_paid() & (F.to_date("paid_at") > F.col("due_date"))
    exposure = (
        tables.invoices.join(
            tables.shipments.select("shipment_id", "customer_id"), "shipment_id"
        )
        .groupBy("customer_id")
        .agg(
            money_total(F.when(is_outstanding(), amount).otherwise(0)).alias(
                "open_amount"
            ),
            money_total(F.when(past_due, amount).otherwise(0)).alias("past_due_amount"),
            F.min(F.when(past_due, F.col("due_date"))).alias("oldest_due_date"),
            F.count(days_to_pay).alias("paid_invoices"),
            avg_days_to_pay.alias("average_days_to_pay"),
            percentage(F.count_if(paid_late), F.count(days_to_pay)).alias(
                "paid_late_pct"
            ),
        )
    )
    return get_customer_names(tables).join(exposure, "customer_id")


def billing_reconciliation(tables: Tables) -> DataFrame:
    """Return each shipment id whose invoices do not match its delivery, with the amount difference.

    `issue` is the first matching rule: unknown shipment, invoiced before delivery, missing invoice,
    duplicate invoices, or amount mismatch. Void invoices are included.
    """
    billed = tables.invoices.groupBy("shipment_id").agg(
        F.count("*").alias("invoice_count"),
        money_total("amount").alias("billed_amount"),
    )
    expected = tables.shipments.select(
        "shipment_id",
        is_delivered().alias("delivered"),
        F.when(is_delivered(), F.col("agreed_revenue")).alias("expected_amount"),
    )
    metrics = ["invoice_count", "expected_amount", "billed_amount"]
    delivered = F.col("delivered")
    invoice_count = F.col("invoice_count")
    difference = F.expr("billed_amount - expected_amount").cast(MONEY_TOTAL)
    issue = (
        F.when(delivered.isNull(), "UNKNOWN_SHIPMENT")
        .when(~delivered & (invoice_count > 0), "PREMATURE")
        .when(delivered & (invoice_count == 0), "MISSING")
        .when(invoice_count > 1, "DUPLICATE")
        .when(F.abs(difference) > F.lit(BILLING_TOLERANCE), "AMOUNT")
    )
    return (
        expected.join(billed, "shipment_id", "full")
        .select("shipment_id", "delivered", *map(or_zero, metrics))
        .select(
            "shipment_id",
            issue.alias("issue"),
            *metrics,
            difference.alias("difference")
        )
        .where("issue IS NOT NULL")
    )


def query_invoice_aging(spark: SparkSession, location: str) -> DataFrame:
    """Return each invoice's aging bucket as of the reporting date."""
    return invoice_aging(load_tables(spark, location))


def query_receivables_aging(spark: SparkSession, location: str) -> DataFrame:
    """Return invoice counts and amounts per aging bucket."""
    return receivables_aging(load_tables(spark, location))


def query_receivables_aging_history(spark: SparkSession, location: str) -> DataFrame:
    """Return receivables aging at each past month end."""
    return receivables_aging_history(load_tables(spark, location))


def query_oldest_outstanding_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Return the 50 outstanding invoices with the earliest due dates."""
    return oldest_outstanding_invoices(load_tables(spark, location))


def query_most_overdue_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Return the 15 most overdue invoices, with shipment and customer details."""
    return most_overdue_invoices(load_tables(spark, location))


def query_billing_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Report missing, duplicate, premature and incorrect invoices, with their amounts."""
    return billing_reconciliation(load_tables(spark, location))


def query_customer_credit_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's open balance and payment metrics."""
    return customer_credit_exposure(load_tables(spark, location))
