"""Shipment-level views that combine status, temperature and invoice data.

Events, readings and invoices are each reduced to one row per shipment before joining, so the
joins do not fan out and can share one partitioning.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.billing import is_overdue
from frostlane.functions.delivery import delivery_month, is_delivered, is_late, margin
from frostlane.functions.numbers import or_zero
from frostlane.operators.keyed import top_n
from frostlane.operators.tally import compute_once
from frostlane.plans.summaries import (
    get_customer_names,
    get_latest_events,
    get_latest_invoices,
    get_location_labels,
    get_temperature_targets,
    summarize_temperatures,
    with_excursion_flag,
)
from frostlane.policy import TOLERANCE_C
from frostlane.sources.tables import Tables, load_tables

# Points that each exception type adds to a shipment's severity score.
SEVERITY_POINTS = {"late": 3, "excursion": 4, "overdue": 2, "delayed": 2}


def exception_severity(
    tables: Tables, tolerance: Decimal = TOLERANCE_C, limit: int | None = 25
) -> DataFrame:
    """Return the top shipments scored on lateness, excursions, overdue payment and active delay.

    Only shipments with a known customer, at least one event and a positive score are included.
    """
    if limit is None:
        return rank_by_severity(
            tables, summarize_temperatures(tables, tolerance), limit
        )
    # Scoring only needs an excursion flag, so excursions are counted for the top shipments only.
    flags = with_excursion_flag(
        get_temperature_targets(tables), tables.temperature_readings, tolerance
    ).selectExpr(
        "shipment_id",
        "maximum_deviation_c",
        "bigint(had_excursion) AS excursion_readings",
    )
    top_shipments = compute_once(
        rank_by_severity(tables, flags, limit, "required_temperature_c")
    )
    temperature_stats = summarize_temperatures(
        tables.replacing(shipments=F.broadcast(top_shipments)), tolerance
    )
    with_counts = top_shipments.join(
        temperature_stats, "shipment_id", "left"
    ).withColumn("temperature_excursions", or_zero("excursion_readings"))
    return _top_by_severity(with_counts, limit).select(*top_shipments.columns[:-1])


def rank_by_severity(
    tables: Tables,
    temperature_stats: DataFrame,
    limit: int | None = 25,
    *extra_columns: str
) -> DataFrame:
    """Compute `exception_severity` from `temperature_stats`, appending shipment `extra_columns`."""
    rules = {
        "late": is_late(),
        "excursion": F.col("excursion_readings") > 0,
        "overdue": is_overdue(),
        "delayed": ~is_delivered() & (F.col("status") == "DELAYED"),
    }
    score = sum(
        F.when(cond, SEVERITY_POINTS[name]).otherwise(0) for name, cond in rules.items()
    )
    scored = (
        tables.shipments.join(get_latest_events(tables, "status"), "shipment_id")
        .join(temperature_stats, "shipment_id", "left")
        .join(get_latest_invoices(tables), "shipment_id", "left")
        .withColumn("severity_score", score)
        .where("severity_score > 0")
        .join(get_customer_names(tables), "customer_id")
    )
    return _top_by_severity(scored, limit).select(
        "shipment_id",
        "reference_number",
        "customer_name",
        F.col("status").alias("latest_status"),
        or_zero("excursion_readings").alias("temperature_excursions"),
        or_zero("maximum_deviation_c").alias("max_temp_deviation_c"),
        "payment_status",
        "severity_score",
        *extra_columns,
    )


def shipment_facts(tables: Tables, tolerance: Decimal = TOLERANCE_C) -> DataFrame:
    """Return one denormalized row per shipment, with nulls for missing related data."""
    return (
        tables.shipments.join(
            get_latest_events(tables, "status"), "shipment_id", "left"
        )
        .join(summarize_temperatures(tables, tolerance), "shipment_id", "left")
        .join(get_latest_invoices(tables), "shipment_id", "left")
        .join(get_customer_names(tables), "customer_id", "left")
        .join(get_location_labels(tables, "origin"), "origin_location_id", "left")
        .join(
            get_location_labels(tables, "destination"),
            "destination_location_id",
            "left",
        )
        .select(
            "shipment_id",
            "reference_number",
            "customer_name",
            "origin",
            "destination",
            "cargo_type",
            F.col("status").alias("latest_status"),
            delivery_month(),
            is_late().alias("is_late"),
            "agreed_revenue",
            margin().alias("margin"),
            or_zero("total_readings"),
            or_zero("excursion_readings"),
            "maximum_deviation_c",
            F.col("amount").alias("invoice_amount"),
            "payment_status",
        )
    )


def _top_by_severity(scored: DataFrame, limit: int | None) -> DataFrame:
    order = [
        F.desc("severity_score"),
        F.asc_nulls_last("reference_number"),
        "shipment_id",
    ]
    return top_n(scored, limit, *order)


def query_exception_severity(spark: SparkSession, location: str) -> DataFrame:
    """Return the 25 shipments with the highest severity scores."""
    return exception_severity(load_tables(spark, location))
