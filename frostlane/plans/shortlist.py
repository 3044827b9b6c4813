"""Pre-filters that let top-N temperature queries avoid shuffling all readings.

Counting excursions joins each reading to its shipment's target, which shuffles the largest table.
A shipment's maximum deviation, however, depends only on its min and max temperature. Top-N queries
therefore select candidates from those two aggregates and then join only the relevant readings. The
first step is a scalar subquery that filters the second scan, so the plan stays lazy and is the same
at any data size. The filters allow false positives but no false negatives, so results are exact.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostlane.operators.keyed import top_n
from frostlane.plans.summaries import get_temperature_targets, with_maximum_deviation
from frostlane.sources.tables import Tables

# Candidate ids are hashed into this many buckets, so the filter size is fixed regardless of ties.
NUM_ID_BUCKETS = 8192


def get_candidate_readings(tables: Tables, tolerance: Decimal, limit: int) -> DataFrame:
    """Pre-filter readings to known customers' top `limit` shipments by deviation, with ties."""
    eligible = get_temperature_targets(tables, "customer_id").join(
        tables.customers, "customer_id", "left_semi"
    )
    prefilter = _build_candidate_filter(tables, eligible, tolerance, limit)
    return tables.temperature_readings.where(
        F.get(prefilter["slots"], _shipment_bucket())
    )


def get_extreme_readings(tables: Tables, tolerance: Decimal, limit: int) -> DataFrame:
    """Return candidate shipments' readings that could rank in the top `limit` by deviation."""
    prefilter = _build_candidate_filter(
        tables, get_temperature_targets(tables), tolerance, limit
    )
    temperature = F.col("temperature_c")
    is_extreme = (temperature <= prefilter["cold"]) | (temperature >= prefilter["warm"])
    return tables.temperature_readings.where(
        is_extreme & F.get(prefilter["slots"], _shipment_bucket())
    )


def _shipment_bucket() -> Column:
    return F.pmod(F.hash("shipment_id"), NUM_ID_BUCKETS)


def _build_candidate_filter(
    tables: Tables, eligible: DataFrame, tolerance: Decimal, limit: int
) -> Column:
    """Build a scalar subquery of candidate bucket flags (`slots`) and `cold`/`warm` thresholds."""
    max_deviation = F.col("maximum_deviation_c")
    deviations = with_maximum_deviation(eligible, tables.temperature_readings)
    out_of_range = deviations.where(max_deviation > F.lit(tolerance))
    cutoff = (
        top_n(out_of_range, limit, max_deviation.desc())
        .agg(F.min(max_deviation))
        .scalar()
    )
    # With fewer than `limit` candidates, any of their excursions could rank in the top N.
    threshold = F.when(F.count("*") >= limit, F.min(max_deviation)).otherwise(tolerance)
    candidate_stats = out_of_range.where(max_deviation >= cutoff).agg(
        F.collect_set(_shipment_bucket()).alias("taken"),
        (F.max("required_temperature_c") - threshold).alias("cold"),
        (F.min("required_temperature_c") + threshold).alias("warm"),
    )
    mask_sql = f"transform(sequence(0, {NUM_ID_BUCKETS - 1}), slot -> array_contains(taken, slot))"
    return candidate_stats.selectExpr(
        f"struct({mask_sql} AS slots, cold, warm)"
    ).scalar()
