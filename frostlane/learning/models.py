"""The four supervised models. Each uses only features available at prediction time."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.delivery import is_late, has_valid_transit_time
from frostlane.functions.numbers import clip
from frostlane.functions.temperature import is_plausible
from frostlane.functions.times import hours_between, start_of_day
from frostlane.learning.predictor import (
    Duration,
    Predictor,
    Probability,
    train_and_score,
)
from frostlane.plans.summaries import with_excursion_flag
from frostlane.policy import REPORTING_DATE
from frostlane.sources.tables import Tables, load_tables, create_scratch_store

# Features are centred on these values, so imputing a null as zero treats it as typical.
TYPICAL_TRIP_HOURS = 36
TYPICAL_WEIGHT_KG = 15_000
TYPICAL_AMOUNT = 3_000
TYPICAL_TERMS_DAYS = 30
TYPICAL_VEHICLE_AGE_YEARS = 5

# Loads with a target at or below this are frozen, and harder to keep in range than chilled ones.
FROZEN_C = -10

# Payments are posted with a lag, so invoices due in the reporting month have no label yet.
PAYMENTS_KNOWN_BEFORE = REPORTING_DATE.replace(day=1)

_SEASONAL_FEATURES = ("winter", "spring")


def _late_delivery_examples(tables: Tables, hold_out_from: date) -> DataFrame:
    delay = hours_between("scheduled_pickup_at", "actual_pickup_at")
    return _shipments_with_locations(tables).select(
        "shipment_id",
        is_late().alias("was_late"),
        *_split_by_pickup(hold_out_from),
        clip(delay, -3, 8).alias("pickup_delay"),
        clip(F.try_divide(delay, _planned_hours()), -0.3, 0.6).alias(
            "share_of_plan_lost"
        ),
        _log_ratio(_planned_hours(), TYPICAL_TRIP_HOURS).alias("trip_length"),
        _relative_weight(),
        _crosses_border(),
        *_seasonal_features(),
        "driver_id",
        "origin_location_id",
        "destination_region",
        "destination_location_id",
    )


def _transit_time_examples(tables: Tables, hold_out_from: date) -> DataFrame:
    """Build examples with lane and price as distance proxies, as locations lack coordinates."""
    transit_hours = hours_between("actual_pickup_at", "actual_delivery_at")
    return _shipments_with_locations(tables).select(
        "shipment_id",
        F.when(has_valid_transit_time(), transit_hours).alias("actual_hours"),
        *_split_by_pickup(hold_out_from),
        _log_ratio(F.col("agreed_revenue"), TYPICAL_AMOUNT).alias("price"),
        _relative_weight(),
        _crosses_border(),
        *_seasonal_features(),
        F.xxhash64("origin_region", "destination_region").alias("region_pair"),
        F.xxhash64("origin_city", "destination_city").alias("city_pair"),
        F.xxhash64("origin_location_id", "destination_location_id").alias("lane"),
    )


def _excursion_examples(tables: Tables, hold_out_from: date) -> DataFrame:
    cold_chain_df = tables.shipments.where("required_temperature_c IS NOT NULL")
    vehicle_age = F.year("actual_pickup_at") - F.col("model_year")
    return (
        with_excursion_flag(
            cold_chain_df, tables.temperature_readings.where(is_plausible())
        )
        .join(tables.vehicles, "vehicle_id", "left")
        .select(
            "shipment_id",
            "had_excursion",
            *_split_by_pickup(hold_out_from),
            (clip(vehicle_age, 0, 25) - TYPICAL_VEHICLE_AGE_YEARS).alias("vehicle_age"),
            (~F.col("refrigerated")).alias("uncooled"),
            (F.col("required_temperature_c") <= FROZEN_C).alias("frozen"),
            _log_ratio(_planned_hours(), TYPICAL_TRIP_HOURS).alias("trip_length"),
            *_seasonal_features(),
            "vehicle_id",
        )
    )


def _late_payment_examples(tables: Tables, hold_out_from: date) -> DataFrame:
    issued = F.col("invoice_date")
    due = F.col("due_date")
    label_cutoff = max(PAYMENTS_KNOWN_BEFORE, hold_out_from)
    missed_due_date = F.isnull("paid_at") | (F.to_date("paid_at") > due)
    return (
        tables.invoices.where("payment_status IS DISTINCT FROM 'VOID'")
        .join(
            tables.shipments.select("shipment_id", "customer_id"), "shipment_id", "left"
        )
        .join(
            tables.customers.select("customer_id", "customer_type"),
            "customer_id",
            "left",
        )
        .select(
            "invoice_id",
            F.when(due < F.lit(label_cutoff), missed_due_date).alias("missed_due"),
            (F.greatest(issued, due) < F.lit(hold_out_from)).alias("settled"),
            (issued >= F.lit(hold_out_from)).alias("held_out"),
            _log_ratio(clip(F.datediff(due, issued), 1, 365), TYPICAL_TERMS_DAYS).alias(
                "terms"
            ),
            _log_ratio(F.col("amount"), TYPICAL_AMOUNT).alias("price"),
            clip(F.col("amount") / TYPICAL_AMOUNT - 1, 0, 4).alias("excess_size"),
            "customer_type",
            "customer_id",
        )
    )


def _split_by_pickup(hold_out_from: date) -> list[Column]:
    """Return the training and holdout flags. Trips in transit at the cutoff are in neither set."""
    cutoff = start_of_day(hold_out_from)
    pickup_at = F.col("actual_pickup_at")
    return [
        ((pickup_at < cutoff) & (F.col("actual_delivery_at") < cutoff)).alias(
            "settled"
        ),
        (pickup_at >= cutoff).alias("held_out"),
    ]


def _shipments_with_locations(tables: Tables) -> DataFrame:
    shipments_df = tables.shipments
    for side in ("origin", "destination"):
        locations_df = tables.locations.select(
            F.col("location_id").alias(f"{side}_location_id"),
            F.col("country").alias(f"{side}_country"),
            F.xxhash64("country", "province_state").alias(f"{side}_region"),
            F.xxhash64("country", "province_state", F.upper(F.trim("city"))).alias(
                f"{side}_city"
            ),
        )
        shipments_df = shipments_df.join(locations_df, f"{side}_location_id", "left")
    return shipments_df


def _planned_hours() -> Column:
    return hours_between("scheduled_pickup_at", "scheduled_delivery_at")


def _log_ratio(value: Column, baseline: int) -> Column:
    return clip(F.log(value.cast("double") / baseline), -4, 4)


def _relative_weight() -> Column:
    return clip(F.col("weight_kg") / TYPICAL_WEIGHT_KG - 1, -1, 2).alias("heaviness")


def _crosses_border() -> Column:
    return (F.col("origin_country") != F.col("destination_country")).alias(
        "crosses_border"
    )


def _seasonal_features() -> list[Column]:
    angle = F.dayofyear("scheduled_pickup_at") * (2 * math.pi / 365.25)
    return [F.cos(angle).alias("winter"), F.sin(angle).alias("spring")]


LATE_DELIVERY = Predictor(
    name="late_delivery",
    kind=Probability(),
    examples=_late_delivery_examples,
    row_id="shipment_id",
    prediction="late_probability",
    outcome="was_late",
    features=(
        "pickup_delay",
        "share_of_plan_lost",
        "trip_length",
        "heaviness",
        "crosses_border",
        *_SEASONAL_FEATURES,
    ),
    ladders={
        "driver_record": ("driver_id",),
        "origin_record": ("origin_location_id",),
        "destination_record": ("destination_region", "destination_location_id"),
    },
    prior_cases=15,
)

TRANSIT_TIME = Predictor(
    name="transit_time",
    kind=Duration(),
    examples=_transit_time_examples,
    row_id="shipment_id",
    prediction="predicted_hours",
    outcome="actual_hours",
    features=("price", "heaviness", "crosses_border", *_SEASONAL_FEATURES),
    ladders={"lane_record": ("region_pair", "city_pair", "lane")},
    prior_cases=1,
)

EXCURSION_RISK = Predictor(
    name="excursion_risk",
    kind=Probability(),
    examples=_excursion_examples,
    row_id="shipment_id",
    prediction="excursion_probability",
    outcome="had_excursion",
    features=("vehicle_age", "uncooled", "frozen", "trip_length", *_SEASONAL_FEATURES),
    ladders={"vehicle_record": ("vehicle_id",)},
    prior_cases=15,
)

LATE_PAYMENT = Predictor(
    name="late_payment",
    kind=Probability(),
    examples=_late_payment_examples,
    row_id="invoice_id",
    prediction="miss_probability",
    outcome="missed_due",
    features=("terms", "price", "excess_size"),
    ladders={"customer_record": ("customer_type", "customer_id")},
    prior_cases=4,
)

PREDICTORS = {
    spec.name: spec
    for spec in (LATE_DELIVERY, TRANSIT_TIME, EXCURSION_RISK, LATE_PAYMENT)
}


def _run_predictor(
    predictor: Predictor, spark: SparkSession, location: str
) -> DataFrame:
    return train_and_score(
        predictor, load_tables(spark, location), create_scratch_store(spark, "model")
    )


def query_late_delivery_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability of late delivery for each holdout shipment, as of pickup."""
    return _run_predictor(LATE_DELIVERY, spark, location)


def query_transit_time_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict transit hours for each holdout shipment, as of booking."""
    return _run_predictor(TRANSIT_TIME, spark, location)


def query_excursion_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the excursion probability for each holdout cold-chain shipment, as of pickup."""
    return _run_predictor(EXCURSION_RISK, spark, location)


def query_late_payment_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each holdout invoice misses its due date, as of issue."""
    return _run_predictor(LATE_PAYMENT, spark, location)
