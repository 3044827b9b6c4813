"""Shipment volume and on-time delivery reports, overall and per customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.delivery import (
    delivery_month,
    delivery_totals,
    is_delivered,
    on_time_pct,
)
from frostlane.functions.numbers import money_total, or_zero
from frostlane.functions.times import start_of_day
from frostlane.operators.keyed import top_n
from frostlane.plans.summaries import get_customer_names
from frostlane.policy import REPORTING_DATE, REPORTING_YEAR_START
from frostlane.sources.tables import Tables, load_tables

# Default customer ID for `customer_deliveries`.
KEY_ACCOUNT_ID = 42


def executive_summary(tables: Tables) -> DataFrame:
    """Return one row with shipment volume, on-time rate, and delivered revenue and margin."""
    return tables.shipments.agg(*delivery_totals()).select(
        F.col("shipment_count").alias("total_shipments"),
        F.col("delivered_count").alias("delivered_shipments"),
        F.expr("shipment_count - delivered_count").alias("open_or_cancelled_shipments"),
        on_time_pct().alias("on_time_delivery_pct"),
        "delivered_revenue",
        F.col("delivered_margin").alias("estimated_margin"),
    )


def customer_totals(shipments: DataFrame) -> DataFrame:
    """Aggregate delivery totals by customer ID. Reports join names afterwards to avoid skew."""
    return shipments.groupBy("customer_id").agg(*delivery_totals())


def customer_performance(tables: Tables, limit: int | None = 15) -> DataFrame:
    """Return the top customers by delivered revenue; those with no deliveries sort last."""
    totals = customer_totals(tables.shipments).join(
        get_customer_names(tables), "customer_id"
    )
    return top_n(
        totals, limit, F.desc_nulls_last("delivered_revenue"), "customer_id"
    ).select(
        "customer_id",
        "customer_name",
        "shipment_count",
        "delivered_count",
        F.col("late_count").alias("late_delivery_count"),
        on_time_pct(),
        "delivered_revenue",
        F.col("delivered_margin").alias("estimated_margin"),
    )


def customer_delivery_performance(tables: Tables) -> DataFrame:
    """Return shipment volume, on-time rate and revenue for every customer.

    Customers with no shipments get zero counts and revenue.
    """
    totals = get_customer_names(tables).join(
        customer_totals(tables.shipments), "customer_id", "left"
    )
    return totals.select(
        "customer_id",
        "customer_name",
        or_zero("shipment_count"),
        or_zero("delivered_count"),
        or_zero("late_count"),
        on_time_pct(),
        or_zero("delivered_revenue"),
    )


def on_time_rate_range(tables: Tables) -> DataFrame:
    """Return the number of customers with an on-time rate, and the minimum and maximum rates."""
    totals = customer_totals(tables.shipments).join(
        tables.customers, "customer_id", "left_semi"
    )
    return totals.select(on_time_pct()).agg(
        F.count("on_time_pct").alias("rated_customers"),
        F.min("on_time_pct").alias("lowest_on_time_pct"),
        F.max("on_time_pct").alias("highest_on_time_pct"),
    )


def delivery_kpi_cube(tables: Tables) -> DataFrame:
    """Build a cube of delivery KPIs by month, customer type and cargo type, with subtotals.

    The `rolled_up` grouping ID distinguishes subtotals from null dimension values: its bits are
    4 for month, 2 for customer type and 1 for cargo type. Shipments are pre-aggregated to the
    finest grain, so the cube's eightfold expansion applies to aggregates rather than raw rows.
    """
    customer_types = tables.customers.select("customer_id", "customer_type")
    pre_aggregated = (
        tables.shipments.where(is_delivered())
        .join(customer_types, "customer_id", "left")
        .groupBy(delivery_month(), "customer_type", "cargo_type")
        .agg(*delivery_totals())
    )
    dimensions = ["delivery_month", "customer_type", "cargo_type"]
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("delivered_count").alias("delivered_count"),
        F.sum("on_time_count").alias("on_time_count"),
        money_total("delivered_revenue").alias("delivered_revenue"),
        money_total("delivered_margin").alias("estimated_margin"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        F.col("delivered_count").alias("delivered_shipments"),
        on_time_pct(),
        "delivered_revenue",
        "estimated_margin",
    )


def oldest_open_shipments(
    tables: Tables, as_of: date = REPORTING_DATE, limit: int | None = 50
) -> DataFrame:
    """Return undelivered shipments due before `as_of`, including cancelled ones, oldest first."""
    is_overdue = ~is_delivered() & (
        F.col("scheduled_delivery_at") < start_of_day(as_of)
    )
    overdue_shipments = tables.shipments.where(is_overdue).select(
        "shipment_id", "reference_number", "customer_id", "scheduled_delivery_at"
    )
    return top_n(overdue_shipments, limit, "scheduled_delivery_at", "shipment_id")


def customer_deliveries(
    tables: Tables,
    customer_id: int = KEY_ACCOUNT_ID,
    since: date = REPORTING_YEAR_START,
) -> DataFrame:
    """Return a customer's deliveries on or after `since`, with revenue and cost, oldest first."""
    columns = ["actual_delivery_at", "agreed_revenue", "estimated_cost"]
    return (
        tables.shipments.where(F.col("customer_id") == customer_id)
        .where(F.col("actual_delivery_at") >= start_of_day(since))
        .select(*columns)
        .orderBy(*columns)
    )


def query_executive_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return overall shipment volume, on-time rate, revenue and margin."""
    return executive_summary(load_tables(spark, location))


def query_customer_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 customers by delivered revenue."""
    return customer_performance(load_tables(spark, location))


def query_customer_delivery_performance(
    spark: SparkSession, location: str
) -> DataFrame:
    """Return shipment volume, on-time rate and revenue for every customer."""
    return customer_delivery_performance(load_tables(spark, location))


def query_on_time_rate_range(spark: SparkSession, location: str) -> DataFrame:
    """Return the minimum and maximum on-time rates across customers."""
    return on_time_rate_range(load_tables(spark, location))


def query_delivery_kpi_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return delivery KPIs by month, customer type and cargo type, with subtotals."""
    return delivery_kpi_cube(load_tables(spark, location))


def query_oldest_open_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Return the 50 most overdue undelivered shipments."""
    return oldest_open_shipments(load_tables(spark, location))


def query_customer_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Return the key account's deliveries since the start of the reporting year."""
    return customer_deliveries(load_tables(spark, location))
