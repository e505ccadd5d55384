"""Tests for model holdout accuracy, data leakage and detection of injected patterns."""

import math
from collections import defaultdict
from datetime import date
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exp, lit, randn, when

from tests.compare import assert_same_rows, check_neighbour_recall
from tests.rows import (
    JAKARTA,
    at,
    create_df,
    hour,
    hours,
    reading,
    readings,
    collect_records,
    values,
)
from wattloom import schemas
from wattloom.functions import clock, periods
from wattloom.models import (
    anomalies,
    baselines,
    device_types,
    forecast,
    operating_states,
    shapes,
    thresholds,
)
from wattloom.queries import models
from wattloom.session import stage
from wattloom.settings import DAY, DEFAULTS, HOUR, MINUTE, Settings
from wattloom.sources.datasets import read_table

HOLDOUT = clock.midnight(models.HOLDOUT_START, DEFAULTS.zone)
REALISTIC_DATASETS = ["sample_dir", "fleet_dir"]


@pytest.fixture(params=[*REALISTIC_DATASETS, "awkward_dir", "empty_dir"])
def tables(request) -> str:
    return request.param


@pytest.fixture
def data_dir(request, tables) -> str:
    return request.getfixturevalue(tables)


@pytest.fixture
def stored(spark, data_dir) -> list[dict]:
    columns = (
        "bucket_start",
        "meter_id",
        "device_type",
        "sample_count",
        "impep_delta",
        "counter_reset",
    )
    rows = collect_records(
        read_table(spark, data_dir, "hourly_history").select(*columns)
    )
    return [{**row, "local": row["bucket_start"].astimezone(JAKARTA)} for row in rows]


@pytest.fixture
def measured(stored) -> list[dict]:
    return [
        row
        for row in stored
        if row["sample_count"] > 0
        and row["impep_delta"] is not None
        and not row["counter_reset"]
    ]


def energy_by_meter(rows) -> dict[str, dict]:
    energies = defaultdict(dict)
    for row in rows:
        energies[row["meter_id"]][row["bucket_start"]] = row["impep_delta"]
    return energies


def check_predictions(
    predictions: list[dict],
    column: str,
    expected_keys: set,
    training: dict,
    actuals: dict,
) -> list[float]:
    """Validate predictions and return each meter's absolute error relative to a training-mean baseline."""
    assert sorted(
        (row["meter_id"], row["bucket_start"]) for row in predictions
    ) == sorted(expected_keys)
    training_means = {
        meter: mean(energies.values()) for meter, energies in training.items()
    }
    errors = defaultdict(lambda: np.zeros(2))
    for row in predictions:
        meter, actual = row["meter_id"], row["actual_kwh"]
        assert 0 <= row[column] < math.inf and actual == actuals[meter].get(
            row["bucket_start"]
        )
        if actual is not None:
            errors[meter] += abs(row[column] - actual), abs(
                training_means[meter] - actual
            )
    return [
        model_error / baseline_error
        for model_error, baseline_error in errors.values()
        if baseline_error > 1e-6
    ]


def test_forecast_outperforms_mean_baseline(spark, tables, data_dir, measured):
    training = energy_by_meter(row for row in measured if row["bucket_start"] < HOLDOUT)
    expected_keys = {
        (meter, HOLDOUT + step * HOUR) for meter in training for step in range(168)
    }
    predictions = collect_records(models.forecast_hourly_energy(spark, data_dir))
    relative_errors = check_predictions(
        predictions, "forecast_kwh", expected_keys, training, energy_by_meter(measured)
    )
    assert tables not in REALISTIC_DATASETS or mean(relative_errors) <= 0.85


def test_gap_estimates_outperform_mean_baseline_on_masked_days(
    spark, tables, data_dir, stored, measured
):
    training = energy_by_meter(
        row for row in measured if row["local"].day not in models.MASKED_DAYS_OF_MONTH
    )
    spans = {
        meter: (min(starts), max(starts))
        for meter, starts in energy_by_meter(stored).items()
        if meter in training
    }
    grid = {
        (meter, first + n * HOUR)
        for meter, (first, last) in spans.items()
        for n in range((last - first) // HOUR + 1)
    }
    expected_keys = {
        (meter, start) for meter, start in grid if start not in training[meter]
    }
    predictions = collect_records(models.learned_gap_estimates(spark, data_dir))
    relative_errors = check_predictions(
        predictions, "estimate_kwh", expected_keys, training, energy_by_meter(measured)
    )
    assert tables not in REALISTIC_DATASETS or mean(relative_errors) <= 0.85


def test_held_out_hours_do_not_affect_predictions(spark, sample_dir):
    hourly_df = read_table(spark, sample_dir, "hourly_history")
    is_holdout = col("bucket_start") >= periods.instant(HOLDOUT)
    perturbed_df = hourly_df.withColumn(
        "impep_delta", when(is_holdout, 1e6).otherwise(col("impep_delta"))
    )
    for predict in (
        lambda df: forecast.forecast_hours(df, models.HOLDOUT_START),
        lambda df: forecast.estimate_gaps(df, is_holdout),
    ):
        assert_same_rows(
            predict(perturbed_df).drop("actual_kwh"),
            predict(hourly_df).drop("actual_kwh"),
        )


def test_forecast_tracks_level_shift_and_handles_non_finite_values(spark):
    rows = [
        hour(
            at("07-01 00:00") + n * HOUR,
            (10.0 if n < 24 * 22 else 20.0) * (n % 24 >= 12),
        )
        for n in range(24 * 31)
    ]
    rows += [
        hour("06-30 13:00", math.nan),
        hour("06-30 13:00", math.inf, meter_id="broken"),
    ]
    forecast_df = forecast.forecast_hours(
        hours(spark, rows), date(2026, 8, 1), hours=24
    )
    assert values(
        forecast_df.groupBy("meter_id").agg(
            F.round(F.max("forecast_kwh"), -1), F.min("forecast_kwh")
        )
    ) == [
        ("broken", 0, 0),
        ("m", 20, 0),
    ]


def compute_energy_shares(measured: list[dict], key_fn) -> dict:
    energies = defaultdict(lambda: np.zeros(24))
    for row in measured:
        if row["impep_delta"] > 0:
            energies[key_fn(row)][row["local"].hour] += row["impep_delta"]
    return {key: energy / energy.sum() for key, energy in energies.items()}


def test_similar_meters_are_nearest_neighbours_by_load_shape(spark, data_dir, measured):
    neighbours = collect_records(models.similar_load_meters(spark, data_dir))
    assert (
        check_neighbour_recall(
            neighbours,
            "meter_id",
            compute_energy_shares(measured, lambda row: row["meter_id"]),
            slack=0,
        )
        == 1
    )


def test_clustering_reduces_within_cluster_variance(spark, tables, data_dir, measured):
    day_shapes = compute_energy_shares(
        measured, lambda row: (row["local"].replace(hour=0), row["meter_id"])
    )
    assignments = {
        (row["bucket_start"], row["meter_id"]): row
        for row in collect_records(models.load_shape_clusters(spark, data_dir))
    }
    assert assignments.keys() == day_shapes.keys()
    for cluster_no in {row["cluster_no"] for row in assignments.values()}:
        members = [
            key for key, row in assignments.items() if row["cluster_no"] == cluster_no
        ]
        points = np.array([day_shapes[key] for key in members])
        assert 0 <= cluster_no < 8
        assert [assignments[key]["distance"] for key in members] == pytest.approx(
            np.linalg.norm(points - points.mean(0), axis=1)
        )
    if tables in REALISTIC_DATASETS:
        all_shapes = np.array(list(day_shapes.values()))
        total_sum_of_squares = ((all_shapes - all_shapes.mean(0)) ** 2).sum()
        assert (
            sum(row["distance"] ** 2 for row in assignments.values())
            <= 0.6 * total_sum_of_squares
        )


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    rows = [hour("09:00", 1.0), hour("08-05 09:00", 7.0), hour("08-06 15:00", 2.0)]
    clusters = shapes.cluster_days(hours(spark, rows))
    assert values(clusters.days, "day_kwh", "distance") == [(1, 0), (2, 0), (7, 0)]
    assert sorted(
        (size, shape.index(1.0))
        for size, shape in values(clusters.library, "day_count", "mean_shape")
    ) == [
        (1, 15),
        (2, 9),
    ]


def test_classifies_device_types_in_holdout_week(spark, tables, data_dir, stored):
    labels = defaultdict(str)
    for row in stored:
        if row["sample_count"] > 0 and row["device_type"] in schemas.DEVICE_TYPES:
            if HOLDOUT <= row["bucket_start"] < HOLDOUT + 7 * DAY:
                key = row["local"].replace(hour=0), row["meter_id"]
                labels[key] = max(labels[key], row["device_type"])
    predictions = collect_records(models.classify_device_type(spark, data_dir))
    assert {
        (row["bucket_start"], row["meter_id"]): row["device_type"]
        for row in predictions
    } == labels
    assert all(0 <= row["utils_score"] <= 1 for row in predictions)
    assert all(
        (row["utils_score"] >= 0.5) == (row["predicted_type"] == "utils")
        for row in predictions
    )
    if tables in REALISTIC_DATASETS:
        recalls = [
            mean(
                row["predicted_type"] == device_type
                for row in predictions
                if row["device_type"] == device_type
            )
            for device_type in schemas.DEVICE_TYPES
        ]
        assert mean(recalls) >= 0.85


def test_prediction_ignores_id_declared_type_and_sample_count(spark, sample_dir):
    hourly_df = read_table(spark, sample_dir, "hourly_history").filter(
        col("device_type").isin(*schemas.DEVICE_TYPES)
    )
    relabelled_df = hourly_df.filter(
        col("bucket_start") >= periods.instant(HOLDOUT)
    ).withColumns(
        {
            "meter_id": concat(lit("twin "), "meter_id"),
            "device_type": lit("utils"),
            "sample_count": col("sample_count") * 9,
        }
    )
    scores_df = device_types.classify_days(
        hourly_df.unionByName(relabelled_df),
        models.HOLDOUT_START,
        models.HOLDOUT_START + DAY,
    )
    scores = {
        (day, meter): score
        for day, meter, score in values(
            scores_df, "bucket_start", "meter_id", "utils_score"
        )
    }
    assert scores and all(
        scores[day, meter.removeprefix("twin ")] == score
        for (day, meter), score in scores.items()
    )


def test_single_class_training_data_predicts_that_class(spark):
    hourly_df = hours(
        spark, [hour("10:00", 1.0, device_type="utils"), hour("08-05 10:00", 1.0)]
    )
    assert values(
        device_types.classify_days(hourly_df, date(2026, 8, 5), date(2026, 8, 5)),
        "predicted_type",
    ) == [("utils",)]


def test_coarse_histogram_converges_to_same_thresholds(spark):
    rng = Random(4)
    rows = [
        reading("10:00", meter_id=meter, pt=rng.expovariate(1 / 900))
        for meter in "abc"
        for _ in range(400)
    ]
    readings_df = readings(spark, rows)
    assert_same_rows(
        thresholds.tune_thresholds(readings_df, cells_per_unit=2),
        thresholds.tune_thresholds(readings_df),
    )


@pytest.mark.parametrize("start", [5.0, 50_000.0], ids=["rising", "falling"])
def test_high_volume_meter_converges_to_exact_threshold_in_few_passes(
    spark, monkeypatch, start
):
    staged_dfs = []
    monkeypatch.setattr(
        thresholds, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    log_normal = exp(6 + 1.5 * randn(1))
    readings_df = spark.range(0, 10**6, numPartitions=4).withColumns(
        {"meter_id": lit("m"), "pt": log_normal}
    )
    power = readings_df.toArrow()["pt"].to_numpy()
    log_power = np.log1p(power)
    is_on = power > start
    prev_is_on = None
    while prev_is_on is None or (is_on != prev_is_on).any():
        log_threshold = (log_power[is_on].mean() + log_power[~is_on].mean()) / 2
        is_on, prev_is_on = log_power > log_threshold, is_on
    tuned_df = thresholds.tune_thresholds(readings_df, Settings(on_threshold=start))
    assert (
        values(tuned_df)
        == [
            ("m", pytest.approx(math.expm1(log_threshold)), is_on.sum(), (~is_on).sum())
        ]
        and len(staged_dfs) <= 5
    )


def test_neighbours_and_clusters_stay_accurate_when_meters_exceed_block_size(spark):
    rng = np.random.default_rng(2)
    base_shapes = rng.dirichlet(np.ones(24), 6)
    true_shapes = {
        f"m{i}": rng.dirichlet(300 * base_shapes[i % 6] + 1) for i in range(2500)
    }
    rows = [
        hour(f"{h:02}:00", shape[h], meter_id=meter)
        for meter, shape in true_shapes.items()
        for h in range(24)
    ]
    hourly_df = stage(hours(spark, rows))
    assert (
        check_neighbour_recall(
            collect_records(shapes.find_similar_meters(hourly_df)),
            "meter_id",
            true_shapes,
            slack=0.1,
        )
        > 0.95
    )
    [(inertia,)] = values(
        shapes.cluster_days(hourly_df).days.agg(F.sum(col("distance") ** 2))
    )
    assert (
        inertia
        < 0.65 * len(true_shapes) * np.var(list(true_shapes.values()), axis=0).sum()
    )


def test_outlier_clipping_iterates_until_convergence(spark):
    energies = [1.0] * 30 + [10.0, 1e3, 1e5]
    hourly_df = hours(
        spark, (hour(at("10:00") + day * DAY, kwh) for day, kwh in enumerate(energies))
    )
    assert values(baselines.compute_clipped_baseline(hourly_df)) == [
        ("m", 10, 30, 3, 3, 1, 0)
    ]


def test_injected_faults_are_flagged_as_anomalies(spark):
    rng, rows, sessions = Random(6), [], []
    for day in range(1, 29):
        midnight = at(f"07-{day:02} 00:00")
        for local_hour in range(6 if day == 22 else 24):
            is_working = local_hour < 8 if day == 9 else 8 <= local_hour < 16
            kwh = (
                (10 if is_working else 1)
                * rng.uniform(0.95, 1.05)
                * (3 if day == 6 else 1)
            )
            gauges = {
                "pt_avg": kwh * 1000,
                "pft_avg": 0.6 if day == 14 else 0.9,
                **{
                    f"{phase}_avg": 190.0 if day == 17 else 221.0
                    for phase in schemas.PHASE_VOLTAGES
                },
                **({"ub_avg": 150.0} if day == 18 else {}),
            }
            rows.append(hour(midnight + local_hour * HOUR, kwh, **gauges))
        if day != 25:
            seconds = 3600.0 * (20 if day == 20 else 8)
            sessions.append(
                {"bucket_start": midnight, "meter_id": "m", "running_seconds": seconds}
            )
    rows += [
        hour(f"08-0{day} 10:00", 500.0 if day == 3 else 5.0, meter_id="new")
        for day in range(1, 7)
    ]

    scored_days = collect_records(
        anomalies.score_daily_anomalies(
            hours(spark, rows), create_df(spark, schemas.SESSIONS, sessions)
        )
    )
    ranked_days, new_meter_days = (
        [row for row in scored_days if row["meter_id"] == meter]
        for meter in ("m", "new")
    )
    assert [(row["status"], row["unusual"]) for row in new_meter_days] == [
        ("short_history", rank == 0) for rank in range(6)
    ]
    assert [(row["meter_rank"], row["status"]) for row in ranked_days] == [
        (rank, "ok") for rank in range(1, 29)
    ]
    assert min(row["load_shape_z"] for row in ranked_days) == 0
    flagged = [row for row in ranked_days if row["unusual"]]
    assert {
        (row["bucket_start"].astimezone(JAKARTA).day, row["signal"], row["direction"])
        for row in flagged
    } == {
        (6, "energy", "high"),
        (9, "load_shape", "high"),
        (14, "power_factor", "low"),
        (17, "voltage", "low"),
        (18, "voltage_unbalance", "high"),
        (20, "running_hours", "high"),
        (25, "running_hours", "low"),
    }


def test_anomaly_rate_is_low(spark, tables, data_dir):
    ranked_days = collect_records(models.unusual_meter_days(spark, data_dir))
    scores = [row["score"] for row in ranked_days]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))
    assert (
        tables not in REALISTIC_DATASETS
        or 0 < mean(row["unusual"] for row in ranked_days) < 0.15
    )


def test_detects_operating_states_in_synthetic_data(spark):
    rng = Random(8)
    # Each profile maps a power level in watts to its duration in hours.
    load_profiles = {
        "plain": {0: 5, 1500: 2, 10_000: 3},
        "standby": {40: 5, 1500: 2, 10_000: 3},
        "never off": {1500: 4, 10_000: 6},
        "no idling": {2: 5, 10_000: 5},
        "standby only": {40: 5, 10_000: 5},
        "unused": {1: 10},
    }
    rows = []
    for meter, profile in load_profiles.items():
        powers = [
            watts * rng.uniform(0.85, 1.15)
            for watts, duration in profile.items()
            for _ in range(duration * 60)
        ]
        powers[-1] = 6e6 if 10_000 in profile else 0.0
        rows += [
            reading(at("00:00") + n * MINUTE, meter_id=meter, pt=watts)
            for n, watts in enumerate([*powers, 0.0])
        ]
    states_df = operating_states.operating_states(readings(spark, rows))
    assert values(
        states_df.select(
            "meter_id", "off_hours", "idle_hours", "working_hours", F.round("idle_kwh")
        )
    ) == [
        ("never off", 0, 4, 6, 6),
        ("no idling", 5, 0, 5, 0),
        ("plain", 5, 2, 3, 3),
        ("standby", 5, 2, 3, 3),
        ("standby only", 5, 0, 5, 0),
        ("unused", 10, 0, 0, 0),
    ]


def test_operating_state_power_levels_are_ordered(spark, tables, data_dir):
    machines = collect_records(models.machine_operating_states(spark, data_dir))
    idling_machines = [row for row in machines if row["idle_hours"]]
    for row in idling_machines:
        assert (
            row["off_below_watts"]
            <= row["idle_watts"]
            < row["idle_below_watts"]
            <= row["working_watts"]
        )
        assert 0 < row["idle_energy_share"] < 1
    assert tables not in REALISTIC_DATASETS or len(idling_machines) > len(machines) / 3
