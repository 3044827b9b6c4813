"""Tests for model quality on holdout data and for target leakage."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostlane import load_tables
from frostlane.learning import forecast, models, segments, sensors
from frostlane.learning.predictor import train_and_score
from tests.rows import at, invoice, reading, shipment
from tests.support import connect_duckdb, values


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize(
    "name, least",
    [("late_delivery", 0.74), ("excursion_risk", 0.65), ("late_payment", 0.70)],
)
def test_classifiers_meet_minimum_holdout_auc(spark, large, store, name, least):
    scores = values(
        train_and_score(models.PREDICTORS[name], load_tables(spark, large), store)
    )
    positives, negatives = (
        np.array([p for _, p, label in scores if label is target])
        for target in (True, False)
    )
    auc = (positives[:, None] > negatives).mean() + (
        positives[:, None] == negatives
    ).mean() / 2
    assert auc >= least
    assert values(store.read(f"{name}_quality")) == [
        (len(positives) + len(negatives), pytest.approx(auc, abs=1e-3))
    ]


def test_transit_time_model_halves_median_baseline_mae(spark, large, store):
    scores = values(
        train_and_score(models.TRANSIT_TIME, load_tables(spark, large), store)
    )
    predicted, actual = np.array([row[1:] for row in scores if row[2] is not None]).T
    [(_, mae, baseline_mae)] = values(store.read("transit_time_quality"))
    assert mae == pytest.approx(np.abs(predicted - actual).mean())
    assert mae <= min(baseline_mae, np.abs(actual - np.median(actual)).mean()) / 2


@pytest.mark.parametrize("name", sorted(models.PREDICTORS))
def test_predictions_have_no_target_leakage(spark, sample, store, name):
    tables = load_tables(spark, sample)
    model = models.PREDICTORS[name]
    is_holdout = "actual_pickup_at >= '2026-04-01'"
    leakage_columns = ["actual_delivery_at"]
    if model is models.TRANSIT_TIME:
        leakage_columns += ["scheduled_delivery_at", "actual_pickup_at"]
    perturbed_tables = tables.replacing(
        shipments=tables.shipments.withColumns(
            {
                c: F.expr(f"if({is_holdout}, {c} + INTERVAL 9 DAYS, {c})")
                for c in leakage_columns
            }
        ),
        invoices=tables.invoices.withColumn(
            "paid_at", F.expr("if(invoice_date < '2026-04-01', paid_at, NULL)")
        ),
        temperature_readings=tables.temperature_readings.join(
            tables.shipments.where(is_holdout), "shipment_id", "left_anti"
        ),
    )
    before, after = (
        dict(
            values(
                train_and_score(model, dataset, store), model.row_id, model.prediction
            )
        )
        for dataset in (tables, perturbed_tables)
    )
    assert len(before) > 500 and after == pytest.approx(before, rel=1e-6)


@pytest.mark.parametrize("name", sorted(models.PREDICTORS))
@pytest.mark.parametrize("history", [0, 2])
def test_scores_incomplete_rows_with_little_or_no_training_data(
    tables_of, store, name, history
):
    null_fields = dict.fromkeys(
        [
            "customer_id",
            "vehicle_id",
            "origin_location_id",
            "scheduled_pickup_at",
            "cargo_type",
        ]
    )
    incomplete = shipment(
        9,
        **null_fields,
        actual_pickup_at=at(days=60),
        agreed_revenue=-1,
        weight_kg="99999999.99",
    )
    past_dates = {"invoice_date": at(days=-40).date(), "due_date": at(days=-10).date()}
    tables = tables_of(
        shipments=[
            incomplete,
            *[shipment(1), shipment(2, actual_delivery_at=at(30))][:history],
        ],
        temperature_readings=[reading(1, 1, 1, 2), reading(2, 2, 1, 9)],
        invoices=[
            invoice(
                9, 99, invoice_date=at(days=60).date(), amount=0, payment_status=None
            ),
            *[
                invoice(1, 1, **past_dates),
                invoice(2, 2, **past_dates, paid_at=at(days=-20)),
            ][:history],
        ],
    )
    [(row_id, prediction, _)] = values(
        train_and_score(models.PREDICTORS[name], tables, store)
    )
    assert row_id == 9 and 0 < prediction < (100 if name == "transit_time" else 1)


def test_forecast_beats_four_week_seasonal_naive_baseline(spark, large):
    volume = Counter(
        connect_duckdb(large)
        .execute("SELECT origin_location_id, scheduled_pickup_at::DATE FROM shipments")
        .fetchall()
    )
    rows = values(forecast.query_daily_volume_forecast(spark, large))
    assert all(
        actual == volume[origin, day] and predicted >= 0
        for origin, day, predicted, actual in rows
    )
    model_sse = sum((predicted - actual) ** 2 for _, _, predicted, actual in rows)
    baseline_sse = sum(
        (volume[origin, day - timedelta(28)] - actual) ** 2
        for origin, day, _, actual in rows
    )
    network_error = Counter()
    for _, day, predicted, actual in rows:
        network_error[day] += predicted - actual
    assert model_sse <= 0.8 * baseline_sse
    assert sum(map(abs, network_error.values())) <= 0.25 * sum(row[3] for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, data_dir, scale
):
    _, count, revenue, share, segment = np.array(
        values(segments.query_customer_segments(spark, str(data_dir / scale)))
    ).T
    features = np.column_stack([revenue, share, np.log(count)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= (
        features**2
    ).sum() / 2


def test_detects_injected_sensor_faults_and_ignores_real_excursions(tables_of):
    rng = random.Random(8)
    shipments = []
    readings = []
    faults = {
        "stuck": lambda week, hour, noise: 0.4 if week % 2 else noise,
        "drifting": lambda week, hour, noise: noise - 0.1 * week,
        "biased": lambda week, hour, noise: noise + 1,
        "warm load": lambda week, hour, noise: noise + (hour if week == 29 else 0),
    }
    for sensor in [*faults, *[f"healthy {n}" for n in range(20)]]:
        for week in range(30):
            shipments.append(shipment(len(shipments)))
            shipment_bias = rng.gauss(0, 0.3)
            for hour in range(12):
                noise = rng.gauss(shipment_bias, 0.4)
                offset = (
                    faults[sensor](week, hour, noise) if sensor in faults else noise
                )
                readings.append(
                    reading(
                        len(readings),
                        len(shipments) - 1,
                        week * 168 + hour,
                        f"{2 + offset:.2f}",
                        sensor_id=sensor,
                    )
                )
    readings.append(reading(-1, 0, 0, sensor_id="new"))
    result_df = sensors.faulty_sensor_detection(
        tables_of(shipments=shipments, temperature_readings=readings)
    )
    assert dict(values(result_df.where("verdict <> 'OK'"), "sensor_id", "verdict")) == {
        "stuck": "STUCK",
        "drifting": "DRIFTING",
        "new": "TOO_FEW_READINGS",
    }


def test_fault_detection_reports_every_sensor_and_counts_every_reading(tables_of):
    factories = {
        "at 85": lambda hour: reading(0, 1, hour, 85),
        "at -127": lambda hour: reading(0, 1, hour, -127),
        "reset clock": lambda hour: reading(
            0, 1, hour, hour % 7, created_at=at(days=400)
        ),
        "dry goods": lambda hour: reading(0, 2, hour, 20),
        "unknown load": lambda hour: reading(0, 9, hour, hour % 3),
        "mute": lambda hour: reading(0, 1, hour, None),
    }
    readings = [
        {**build(hour), "sensor_id": name}
        for name, build in factories.items()
        for hour in range(63)
    ]
    tables = tables_of(
        shipments=[shipment(1), shipment(2, required_temperature_c=None)],
        temperature_readings=[
            {**row, "reading_id": n} for n, row in enumerate(readings)
        ],
    )
    result_df = sensors.faulty_sensor_detection(tables)
    assert sorted(values(result_df, *result_df.columns[:7])) == [
        ("at -127", "STUCK", 63, 0, 63, 0, 63),
        ("at 85", "STUCK", 63, 0, 63, 0, 63),
        ("dry goods", "STUCK", 63, 0, 0, 0, 0),
        ("mute", "TOO_FEW_READINGS", 63, 63, 0, 0, 0),
        ("reset clock", "OK", 63, 0, 0, 63, 9),
        ("unknown load", "OK", 63, 0, 0, 0, 0),
    ]
