"""Row-level predicates and aggregates for shipment delivery performance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostlane.functions.numbers import money_total, percentage
from frostlane.functions.times import start_of_month


def is_delivered() -> Column:
    """Check whether the shipment has a delivery timestamp, regardless of its event log."""
    return F.col("actual_delivery_at").isNotNull()


def is_late() -> Column:
    """Check whether delivery was later than scheduled; null if either timestamp is null."""
    return F.col("actual_delivery_at") > F.col("scheduled_delivery_at")


def has_valid_transit_time() -> Column:
    """Check whether delivery is strictly after pickup, giving a positive transit time."""
    return F.col("actual_delivery_at") > F.col("actual_pickup_at")


def margin() -> Column:
    """Return agreed revenue minus estimated cost."""
    return F.col("agreed_revenue") - F.col("estimated_cost")


def delivery_month() -> Column:
    """Return the first day of the delivery month."""
    return start_of_month("actual_delivery_at").alias("delivery_month")


def delivery_totals() -> list[Column]:
    """Return shipment aggregates. Amounts cover only deliveries and are null if there are none.

    All measures are additive across groups, and Spark prunes those a report does not select.
    """
    delivered, late = is_delivered(), is_late()
    return [
        F.count("*").alias("shipment_count"),
        F.count_if(delivered).alias("delivered_count"),
        F.count_if(late).alias("late_count"),
        F.count_if(~late).alias("on_time_count"),
        money_total(F.when(delivered, F.col("agreed_revenue"))).alias(
            "delivered_revenue"
        ),
        money_total(F.when(delivered, margin())).alias("delivered_margin"),
    ]


def on_time_pct() -> Column:
    """Compute the on-time delivery percentage from the `delivery_totals` columns."""
    return percentage(F.col("on_time_count"), F.col("delivered_count")).alias(
        "on_time_pct"
    )
