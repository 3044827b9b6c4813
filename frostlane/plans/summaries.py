"""Per-shipment summaries of one-to-many tables, and dimension lookups used by reports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.functions.geo import point
from frostlane.functions.labels import location_label
from frostlane.functions.temperature import deviation, is_excursion
from frostlane.operators.keyed import last_per_key
from frostlane.policy import TOLERANCE_C
from frostlane.sources.tables import Tables

# Events are ordered by event time. Ids reflect arrival order and only break ties.
EVENT_ORDER = ("status_time", "status_id")


def get_latest_events(tables: Tables, *columns: str) -> DataFrame:
    """Return the time, id and requested columns of the latest event for each shipment id."""
    events = tables.shipment_status_history.select(
        "shipment_id", *EVENT_ORDER, *columns
    )
    return last_per_key(events, ["shipment_id"], EVENT_ORDER)


def get_latest_invoices(tables: Tables) -> DataFrame:
    """Deduplicate invoices by shipment id, keeping the one with the highest invoice id."""
    invoices = tables.invoices.select(
        "shipment_id", "invoice_id", "amount", "payment_status"
    )
    return last_per_key(invoices, ["shipment_id"], ["invoice_id"])


def get_temperature_targets(tables: Tables, *columns: str) -> DataFrame:
    """Return the id, target and requested columns of each temperature-controlled shipment."""
    refrigerated = tables.shipments.where("required_temperature_c IS NOT NULL")
    return refrigerated.select("shipment_id", "required_temperature_c", *columns)


def get_readings_with_target(tables: Tables, *columns: str) -> DataFrame:
    """Join readings to temperature-controlled shipments, adding the target and requested columns.

    Both sides are plain scans, so Spark broadcasts the shipments if they are small enough and
    otherwise splits skewed partitions, such as a standing order's readings, across tasks.
    """
    return tables.temperature_readings.join(
        get_temperature_targets(tables, *columns), "shipment_id"
    )


def summarize_temperatures(
    tables: Tables, tolerance: Decimal = TOLERANCE_C
) -> DataFrame:
    """Aggregate reading counts and temperature extremes for each known shipment with readings."""
    shipments = tables.shipments.select("shipment_id", "required_temperature_c")
    stats = (
        tables.temperature_readings.join(shipments, "shipment_id")
        .groupBy("shipment_id")
        .agg(
            F.any_value("required_temperature_c").alias("required_temperature_c"),
            F.count("*").alias("total_readings"),
            F.count_if(is_excursion(tolerance)).alias("excursion_readings"),
            F.min("temperature_c").alias("minimum_temperature_c"),
            F.max("temperature_c").alias("maximum_temperature_c"),
        )
    )
    max_deviation = F.greatest(
        deviation("minimum_temperature_c"), deviation("maximum_temperature_c")
    )
    return stats.withColumn("maximum_deviation_c", max_deviation).drop(
        "required_temperature_c"
    )


def with_maximum_deviation(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `maximum_deviation_c` to shipments; it is null without a target or a temperature.

    Only the min and max temperature are needed, so readings are pre-aggregated per shipment
    before the shuffle.
    """
    extremes = readings.groupBy("shipment_id").agg(
        F.min("temperature_c").alias("coldest"), F.max("temperature_c").alias("warmest")
    )
    max_deviation = F.greatest(deviation("coldest"), deviation("warmest"))
    joined = shipments.join(extremes, "shipment_id", "left")
    return joined.select(*shipments.columns, max_deviation.alias("maximum_deviation_c"))


def with_excursion_flag(
    shipments: DataFrame, readings: DataFrame, tolerance: Decimal = TOLERANCE_C
) -> DataFrame:
    """Add `maximum_deviation_c` and a `had_excursion` flag for whether it exceeds the tolerance."""
    out_of_range = F.col("maximum_deviation_c") > F.lit(tolerance)
    return with_maximum_deviation(shipments, readings).withColumn(
        "had_excursion", out_of_range
    )


def get_customer_names(tables: Tables) -> DataFrame:
    """Return the id and name of each customer."""
    return tables.customers.select("customer_id", "customer_name")


def get_location_labels(tables: Tables, endpoint: str) -> DataFrame:
    """Return location ids and labels, aliased for a lane endpoint: `origin` or `destination`."""
    return tables.locations.select(
        F.col("location_id").alias(f"{endpoint}_location_id"),
        location_label().alias(endpoint),
    )


def get_facility_points(tables: Tables) -> DataFrame:
    """Return each facility's `location_id` and `point`, which is null without valid coordinates."""
    facilities = tables.locations.join(
        tables.location_coordinates, "location_id", "left"
    )
    facility_point = point(F.col("latitude"), F.col("longitude"))
    return facilities.select("location_id", facility_point.alias("point"))
