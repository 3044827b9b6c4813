"""Delivered revenue over time and by customer.

Unpartitioned windows run over monthly aggregates, never over individual shipments. They are
row-based, so a month without deliveries is skipped rather than counted as zero.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.functions.delivery import delivery_month, is_delivered, margin
from frostlane.functions.numbers import money_total, percentage, rounded_ratio
from frostlane.operators.keyed import top_n
from frostlane.plans.summaries import get_customer_names
from frostlane.sources.tables import Tables, load_tables


def monthly_totals(shipments: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate delivered shipment count, revenue and margin by month and `group_keys`."""
    return (
        shipments.where(is_delivered())
        .groupBy(delivery_month(), *group_keys)
        .agg(
            F.count("*").alias("delivered_shipments"),
            money_total("agreed_revenue").alias("monthly_revenue"),
            money_total(margin()).alias("monthly_margin"),
        )
    )


def monthly_revenue_growth(tables: Tables) -> DataFrame:
    """Return monthly totals with month-over-month growth (null if prior revenue is absent or 0)."""
    previous = F.col("previous_month_revenue")
    growth_pct = rounded_ratio(
        (F.col("monthly_revenue") - previous) * 100, previous, precision=22
    )
    month_window = Window.orderBy("delivery_month")
    return (
        monthly_totals(tables.shipments)
        .withColumn(
            "previous_month_revenue", F.lag("monthly_revenue").over(month_window)
        )
        .withColumn("revenue_growth_pct", growth_pct)
        .orderBy("delivery_month")
    )


def rolling_trend(tables: Tables, months: int = 3) -> DataFrame:
    """Return trailing averages of monthly volume and revenue; early months use partial windows."""
    frame = Window.orderBy("delivery_month").rowsBetween(1 - months, Window.currentRow)
    columns_by_alias = {
        f"rolling_{months}_month_shipments": "delivered_shipments",
        f"rolling_{months}_month_revenue": "monthly_revenue",
    }
    rolling_averages = [
        rounded_ratio(
            F.sum(column).over(frame), F.count("*").over(frame), precision=22
        ).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return (
        monthly_totals(tables.shipments)
        .select(
            "delivery_month",
            "delivered_shipments",
            "monthly_revenue",
            *rolling_averages,
        )
        .orderBy("delivery_month")
    )


def top_customers_by_month(
    tables: Tables, max_rank: int = 3, limit: int | None = 36
) -> DataFrame:
    """Return each month's top customers by revenue, up to `max_rank`, latest month first.

    Tied customers share a dense rank. Only distinct amounts are ranked, and Spark applies the rank
    limit in each task before the shuffle, so neither a large month nor a large number of ties
    causes skew.
    """
    totals = monthly_totals(tables.shipments, "customer_id").join(
        get_customer_names(tables), "customer_id"
    )
    rank_window = Window.partitionBy("delivery_month").orderBy(
        F.desc("monthly_revenue")
    )
    # Referencing the count here too lets both uses of `totals` share one scan and shuffle.
    top_revenues = (
        totals.where("delivered_shipments > 0")
        .select("delivery_month", "monthly_revenue")
        .distinct()
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .where(F.col("revenue_rank") <= max_rank)
    )
    # Safe to broadcast: at most `max_rank` rows per calendar month.
    ranked = totals.join(
        F.broadcast(top_revenues), ["delivery_month", "monthly_revenue"]
    )
    return top_n(
        ranked, limit, F.desc("delivery_month"), "revenue_rank", "customer_id"
    ).select(
        "delivery_month",
        "revenue_rank",
        "customer_id",
        "customer_name",
        "delivered_shipments",
        "monthly_revenue",
    )


def above_average_customers(tables: Tables, limit: int | None = 20) -> DataFrame:
    """Return the top customers with above-average delivered revenue among those with a delivery.

    To avoid rounding the average, revenue times the customer count is compared with the total.
    """
    totals = (
        tables.shipments.where(is_delivered())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("delivered_shipments"),
            money_total("agreed_revenue").alias("lifetime_revenue"),
        )
        .join(get_customer_names(tables), "customer_id")
    )
    # Referencing the count here too lets both uses of `totals` share one scan and shuffle.
    grand_totals = F.struct(
        F.count_if(F.col("delivered_shipments") > 0)
        .cast("decimal(13,0)")
        .alias("customers"),
        F.sum("lifetime_revenue").alias("revenue"),
    )
    excess = F.expr("lifetime_revenue * everyone.customers - everyone.revenue")
    above_avg = totals.withColumn("everyone", totals.agg(grand_totals).scalar()).where(
        excess > 0
    )
    return top_n(above_avg, limit, F.desc("lifetime_revenue"), "customer_id").select(
        "customer_id",
        "customer_name",
        "delivered_shipments",
        "lifetime_revenue",
        rounded_ratio(excess, F.col("everyone.customers"), 22).alias(
            "revenue_above_average"
        ),
    )


def customer_cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention of known customers, in cohorts by first delivery month.

    Returns one row per cohort and month with deliveries. Each window partition has at most one
    row per month for a customer or cohort.
    """
    customer_months = monthly_totals(tables.shipments, "customer_id")
    first_month = F.min("delivery_month").over(Window.partitionBy("customer_id"))
    age = (
        F.months_between("delivery_month", "cohort_month")
        .cast("int")
        .alias("months_later")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.join(tables.customers, "customer_id", "left_semi")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", age)
        .agg(
            F.count("*").alias("active_customers"),
            money_total("monthly_revenue").alias("revenue"),
        )
        .withColumn("retained_pct", percentage(F.col("active_customers"), cohort_size))
    )


def query_monthly_revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue and margin, with month-over-month revenue growth."""
    return monthly_revenue_growth(load_tables(spark, location))


def query_rolling_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return three-month rolling averages of delivered volume and revenue."""
    return rolling_trend(load_tables(spark, location))


def query_top_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 3 customers by revenue for each recent month."""
    return top_customers_by_month(load_tables(spark, location))


def query_above_average_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 customers with above-average revenue."""
    return above_average_customers(load_tables(spark, location))


def query_customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return customer retention by monthly cohort."""
    return customer_cohort_retention(load_tables(spark, location))
