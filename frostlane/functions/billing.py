"""Column expressions for payment status and accounts receivable aging."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum days past due (inclusive) for each aging bucket of unpaid invoices.
_BUCKET_MAX_DAYS = {"CURRENT": 0, "1-30 DAYS": 30, "31-60 DAYS": 60, "61-90 DAYS": 90}
AGING_BUCKETS = ("PAID", *_BUCKET_MAX_DAYS, "90+ DAYS")


def is_paid() -> Column:
    """Check whether the stored payment status is PAID."""
    return F.col("payment_status") == "PAID"


def is_overdue() -> Column:
    """Check whether the stored payment status is OVERDUE, regardless of the due date."""
    return F.col("payment_status") == "OVERDUE"


def is_outstanding() -> Column:
    """Check whether the stored payment status is PENDING or OVERDUE."""
    return F.col("payment_status").isin("PENDING", "OVERDUE")


def payment_status(paid_at: Column, as_of: date) -> Column:
    """Derive an invoice's status as of a date from its payment timestamp and due date."""
    return (
        F.when(paid_at.isNotNull(), "PAID")
        .when(F.col("due_date") < F.lit(as_of), "OVERDUE")
        .otherwise("PENDING")
    )


def aging_bucket(paid: Column, as_of: Column) -> Column:
    """Bucket invoices, including void ones, by days past due, or as PAID if `paid` is true."""
    days_past_due = F.datediff(as_of, "due_date")
    bucket = F.when(paid, AGING_BUCKETS[0])
    for name, max_days in _BUCKET_MAX_DAYS.items():
        bucket = bucket.when(days_past_due <= max_days, name)
    return bucket.otherwise(AGING_BUCKETS[-1]).alias("aging_bucket")


def aging_order() -> Column:
    """Return a sort key that orders `aging_bucket` from paid to most overdue."""
    return F.array_position(F.lit(list(AGING_BUCKETS)), F.col("aging_bucket"))
