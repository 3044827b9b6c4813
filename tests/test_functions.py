"""Tests that check column expressions against exact arithmetic."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from frostlane.functions.labels import format_padded_id
from frostlane.functions.numbers import rounded_ratio
from frostlane.functions.temperature import sample_timestamp
from frostlane.functions.times import mean_hours, start_of_month, time_bucket
from tests.support import values


def round_half_away_from_zero(value: Fraction) -> int:
    return int(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(3)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-8, 3, 7, 8, 200])) for _ in range(300)
    ]
    just_under_half_a_cent = (5 * 10**15 - 1, 10**18)
    pairs += [just_under_half_a_cent, (1, 200), (-1, 200)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    actual = values(df.select(rounded_ratio(F.col("a"), F.col("b"), precision=22)))
    assert actual == [
        Decimal(round_half_away_from_zero(Fraction(a, b) * 100)) / 100 for a, b in pairs
    ]


def test_rounded_ratio_is_null_for_zero_or_null_divisor(spark):
    ratios = [
        rounded_ratio(F.lit(1), F.lit(divisor), precision=5) for divisor in (0, None)
    ]
    assert values(spark.range(1).select(*ratios)) == [(None, None)]


def test_mean_hours_avoids_64_bit_overflow(spark):
    million_hours = F.lit(3_600_000_000 * 10**6)
    assert values(spark.range(10_000).agg(mean_hours(million_hours))) == [10**6]


def test_sample_offsets_round_half_away_from_zero_in_both_directions(spark):
    shipments_df = spark.range(-40, 41).selectExpr(
        "timestamp_micros(0) AS actual_pickup_at",
        "timestamp_micros(id) AS scheduled_delivery_at",
    )
    for index, num_samples in [(1, 15), (7, 15), (2, 4)]:
        offsets = values(
            shipments_df.select(
                F.unix_micros(sample_timestamp(F.lit(index), num_samples))
            )
        )
        assert offsets == [
            round_half_away_from_zero(Fraction(span * index, num_samples + 1))
            for span in range(-40, 41)
        ]


def test_time_bucket_and_start_of_month_floor_pre_epoch_timestamps(spark):
    timestamps_df = spark.range(-1, 2).selectExpr("timestamp_micros(id) AS at")
    actual = values(
        timestamps_df.select(time_bucket("at", 6), start_of_month("at").cast("string"))
    )
    assert actual == [(-1, "1969-12-01"), (0, "1970-01-01"), (0, "1970-01-01")]


def test_format_padded_id_pads_without_truncating(spark):
    ids_df = spark.createDataFrame([(7,), (123456,), (None,)], "n bigint")
    assert values(ids_df.select(format_padded_id("SNS-", "n", 4))) == [
        "SNS-0007",
        "SNS-123456",
        None,
    ]
