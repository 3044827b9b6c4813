"""Tests for physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane import load_tables
from frostlane.catalog import discover_parameterized_reports, discover_queries
from frostlane.jobs.load import flag_suspect_rows
from frostlane.learning.history import compute_target_stats, with_target_encoding
from frostlane.model.tables import READINGS, WAREHOUSE_TABLES
from frostlane.operators.keyed import join_aggregate
from frostlane.plans import delivery, excursions, receivables, shipments
from frostlane.quality import audit
from frostlane.session import configure
from frostlane.sources.scratch import Scratch

# Disable auto-broadcast joins and lower the AQE thresholds so kilobyte partitions count as large.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

# Match single-partition windows, except those over slice summaries, whose row count is bounded.
SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window \[(?!sum\(_summary).*\n.*Sort .*\n.*Exchange SinglePartition"
)

# Only these queries may use a single-partition window, as they sort calendar months or top-N rows.
SMALL_WINDOW_QUERIES = {
    "approx_excursion_reach",
    "driver_performance",
    "monthly_revenue_growth",
    "rolling_trend",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def skewed(spark, sample, tmp_path_factory):
    """Return the sample tables with 200,000 readings, a third of them on one hot shipment key."""
    readings_dir = str(tmp_path_factory.mktemp("skewed") / "readings")
    spark.range(200_000, numPartitions=8).selectExpr(
        "id AS reading_id",
        "if(id % 3 = 0, 1, id % 3001) AS shipment_id",
        "timestamp_seconds(id) AS recorded_at",
        "cast(hash(id) % 2000 / 100 AS decimal(5,2)) AS temperature_c",
        "'S' AS sensor_id",
        "timestamp_seconds(id) AS created_at",
    ).write.parquet(readings_dir)
    return load_tables(spark, sample).replacing(
        temperature_readings=spark.read.parquet(readings_dir)
    )


@pytest.mark.parametrize("name", sorted(discover_parameterized_reports()))
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_windows(
    spark, awkward, plan_of, name
):
    plan = plan_of(discover_parameterized_reports()[name](load_tables(spark, awkward)))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert (
        not SINGLE_PARTITION_WINDOW_PATTERN.search(plan) or name in SMALL_WINDOW_QUERIES
    )


@pytest.mark.parametrize("name", ["assign_sequence", "derive_invoices"])
def test_gapless_sequences_avoid_single_partition_windows(spark, sample, plan_of, name):
    assert SINGLE_PARTITION_WINDOW_PATTERN.search(
        plan_of(spark.range(9).selectExpr("rank() OVER (ORDER BY -id)"))
    )
    assert not SINGLE_PARTITION_WINDOW_PATTERN.search(
        plan_of(discover_queries()[name](spark, sample))
    )


@pytest.mark.parametrize(
    "report",
    [
        excursions.temperature_excursions,
        excursions.worst_readings,
        shipments.shipment_facts,
    ],
)
def test_reports_use_skew_join_when_shipments_are_too_large_to_broadcast(
    skewed, settings, plan_of, report
):
    expected = sorted(report(skewed).collect(), key=str)
    settings(LARGE_SCALE_SETTINGS)
    result_df = report(skewed)
    assert sorted(result_df.collect(), key=str) == expected
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    "report",
    [
        excursions.temperature_excursions,
        excursions.worst_readings,
        shipments.exception_severity,
    ],
)
def test_top_n_report_triggers_no_jobs_during_planning(spark, sample, report):
    tables = load_tables(spark, sample)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        report(tables)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not tracker.getJobIdsForGroup("planning")


@pytest.mark.parametrize("table", WAREHOUSE_TABLES, ids=lambda table: table.name)
def test_load_shuffles_full_rows_once(spark, sample, settings, plan_of, table):
    settings(LARGE_SCALE_SETTINGS)
    tables = load_tables(spark, sample)
    plan = plan_of(flag_suspect_rows(tables[table.name], table, tables), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert sum("created_at" in columns for columns in exchange_inputs) == 1


def test_load_uses_skew_join_for_hot_key(skewed, settings, plan_of):
    settings(LARGE_SCALE_SETTINGS)
    flagged_df = flag_suspect_rows(skewed.temperature_readings, READINGS, skewed)
    assert flagged_df.toArrow().num_rows == 200_000
    assert re.search(r"skew=true\).*LeftAnti", plan_of(flagged_df))


def test_target_encoding_uses_skew_join_for_hot_key(spark, skewed, settings, plan_of):
    settings(LARGE_SCALE_SETTINGS)
    examples_df = skewed.temperature_readings.selectExpr(
        "*", "1D AS target", "0 AS fold"
    )
    stats_df = Scratch(spark, "test").save(
        compute_target_stats(examples_df, ["shipment_id"])
    )
    encoded_df = with_target_encoding(
        examples_df, lambda _: stats_df, {"x": ["shipment_id"]}, 0.5, 1
    )
    assert encoded_df.toArrow().num_rows == 200_000 and "skew=true" in plan_of(
        encoded_df
    )


def test_skew_is_detected_with_thousands_of_partitions(skewed, settings, plan_of):
    settings({**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "2500"})
    ranked_df = excursions.rank_readings(excursions.excursion_readings(skewed))
    assert len(ranked_df.collect()) == 15 and "skew=true" in plan_of(ranked_df)


def test_configure_warns_when_session_cannot_detect_skew(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "2500"})
    monkeypatch.setattr(spark.sparkContext, "getConf", dict)
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        configure(spark)


def test_join_aggregate_enables_skew_handling_unlike_plain_join(
    skewed, settings, plan_of
):
    settings(LARGE_SCALE_SETTINGS)
    readings_df = skewed.temperature_readings
    counts_df = readings_df.groupBy("shipment_id").agg(F.count("*"))
    plain_df = readings_df.join(counts_df, "shipment_id")
    optimized_df = join_aggregate(readings_df, counts_df, "shipment_id")
    assert plain_df.toArrow().num_rows == optimized_df.toArrow().num_rows
    assert "skew=true" in plan_of(optimized_df) and "skew=true" not in plan_of(plain_df)


@pytest.mark.parametrize(
    "report, pushed, columns",
    [
        (delivery.customer_deliveries, "EqualTo(customer_id,42)", 4),
        (delivery.oldest_open_shipments, "LessThan(scheduled_delivery_at,", 5),
        (receivables.oldest_outstanding_invoices, "LessThan(due_date,2025-04-01)", 4),
    ],
)
def test_lookups_use_predicate_pushdown_and_column_pruning(
    spark, sample, plan_of, report, pushed, columns
):
    plan = plan_of(report(load_tables(spark, sample)), "formatted")
    assert pushed in re.search("PushedFilters: .*", plan).group()
    assert re.search("ReadSchema: (.*)", plan).group(1).count(":") == columns


@pytest.mark.parametrize(
    "check, scans", [(audit.INVALID_TIMELINES, 1), (audit.MISSING_HISTORY, 2)]
)
def test_single_check_scans_only_required_tables(spark, sample, plan_of, check, scans):
    assert (
        plan_of(audit.run_checks(load_tables(spark, sample), check)).count("FileScan")
        == scans
    )
