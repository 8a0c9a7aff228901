"""Tests for model accuracy on held-out data and for target leakage."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, when

from gridbook.models.circuit_form import predict_circuit_form
from gridbook.models.outcomes import predict_podium, predict_retirement
from gridbook.models.profiles import PROFILE_FEATURES, cluster_driver_profiles
from gridbook.models.season_points import forecast_season_points
from gridbook.models.training import model_path, save_model
from gridbook.plans.statements import expand_subqueries
from gridbook.sources.tables import read_table, read_tables
from tests.building import make_race, result
from tests.comparing import as_rows, assert_matches_sql, assert_same_rows

LATEST_ENTRIES_SQL = "FROM {{parts/entries}} QUALIFY year = max(year) OVER ()"

# Maps each model to its prediction column and a SQL query for the expected values of its observed columns.
GROUND_TRUTH = {
    predict_podium: (
        "probability",
        f"SELECT result_id, (position_order <= 3) IS TRUE AS podium {LATEST_ENTRIES_SQL}",
    ),
    predict_retirement: (
        "risk",
        f"SELECT result_id, regexp_full_match(position_text, '[0-9]+') IS NOT TRUE AS unclassified {LATEST_ENTRIES_SQL}",
    ),
    forecast_season_points: (
        "forecast_points",
        """
        SELECT series_id, year, driver_id,
               sum(points) FILTER (round <= half) AS half_points, sum(points) AS actual_points
        FROM {{parts/entries}}
        JOIN (SELECT series_id, year, max(round) // 2 AS half FROM races GROUP BY ALL) USING (series_id, year)
        WHERE driver_id IS NOT NULL AND year >= (SELECT max(year) - 1 FROM {{parts/entries}})
        GROUP BY ALL HAVING half_points IS NOT NULL
        """,
    ),
    predict_circuit_form: (
        "predicted_gain",
        """
        WITH gains AS (
            SELECT *, avg(position_order) OVER (PARTITION BY race_id) - position_order AS gain,
                   year = max(year) OVER () AS scored
            FROM {{parts/entries}}
            WHERE driver_id IS NOT NULL AND position_order IS NOT NULL AND circuit_id IS NOT NULL
        )
        SELECT driver_id, circuit_id, bool_or(NOT scored) AS raced_before, avg(gain) FILTER (scored) AS actual_gain
        FROM gains WHERE driver_id IN (SELECT driver_id FROM gains WHERE NOT scored)
        GROUP BY ALL HAVING bool_or(scored)
        """,
    ),
}


@pytest.fixture
def history(spark, training_dir):
    return read_tables(spark, training_dir, "results", "races")


def test_podium_model_beats_the_base_rate(history, tmp_path):
    report = predict_podium(*history, str(tmp_path)).report
    assert report["scored_rows"] >= 2000
    assert report["squared_error"] <= 0.75 * report["baseline_squared_error"]


def test_retirement_model_meets_auc_threshold_and_is_calibrated(history, tmp_path):
    report = predict_retirement(*history, str(tmp_path)).report
    assert report["area_under_roc"] >= 0.57
    assert report["mean_risk"] == pytest.approx(report["unclassified_share"], abs=0.03)


def test_season_forecast_beats_first_half_extrapolation(history, tmp_path):
    predictions, report = forecast_season_points(*history, str(tmp_path))
    assert (
        report["scored_rows"] >= 500
        and report["error"] <= 0.98 * report["baseline_error"]
    )
    assert predictions.filter("forecast_points < half_points").isEmpty()


def test_circuit_form_beats_the_field_mean_baseline(history, tmp_path):
    report = predict_circuit_form(*history, str(tmp_path)).report
    assert (
        report["scored_rows"] >= 2000
        and report["error"] <= 0.98 * report["baseline_error"]
    )


@pytest.mark.parametrize("job", GROUND_TRUTH)
def test_expected_rows_get_finite_predictions_on_dirty_data(
    spark, rough_dir, tmp_path, job
):
    prediction_col, expected_sql = GROUND_TRUTH[job]
    predictions = job(
        *read_tables(spark, rough_dir, "results", "races"), str(tmp_path)
    ).predictions
    assert_matches_sql(
        predictions.drop(prediction_col, "projected_points"),
        rough_dir,
        expand_subqueries(expected_sql),
    )
    assert all(
        math.isfinite(value) for (value,) in as_rows(predictions.select(prediction_col))
    )


@pytest.mark.parametrize("job", GROUND_TRUTH)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job
):
    results, races = read_tables(spark, sample_dir, "results", "races")
    held_out_filter = (
        "year >= 2023 and round > half"
        if job is forecast_season_points
        else "year = 2024"
    )
    races_with_midpoint = races.withColumn(
        "half", expr("max(round) over (partition by series_id, year) div 2")
    )
    held_out_races = races_with_midpoint.filter(held_out_filter).select("race_id")
    overrides = {
        "position": 1,
        "position_order": 1,
        "position_text": "R",
        "points": 99.0,
        "laps": 1,
        "status": "Engine",
    }
    perturbed_held_out = results.join(held_out_races, "race_id").withColumns(
        {name: when(col(name).isNotNull(), value) for name, value in overrides.items()}
    )
    perturbed_results = results.join(
        held_out_races, "race_id", "left_anti"
    ).unionByName(perturbed_held_out)

    def predict(df, subdir):
        label_cols = ("podium", "unclassified", "actual_points", "actual_gain")
        predictions = job(df, races, str(tmp_path / subdir)).predictions.drop(
            *label_cols, "projected_points"
        )
        return {row[:-1]: row[-1] for row in as_rows(predictions)}

    assert predict(perturbed_results, "rewritten") == pytest.approx(
        predict(results, "real"), abs=1e-6
    )


@pytest.mark.parametrize(
    "job", [predict_podium, predict_retirement, forecast_season_points]
)
def test_first_year_is_scored_without_history(table, tmp_path, job):
    results = table("results", [result(202401, 1, "ada"), result(202401, 9, "ben")])
    predictions = job(
        results,
        table("races", [make_race(202401), make_race(202402)]),
        str(tmp_path / "job"),
    ).predictions
    assert [
        math.isfinite(value)
        for (value,) in as_rows(predictions.select(GROUND_TRUTH[job][0]))
    ] == [True, True]


def test_clusters_are_converged_compact_and_reproducible_from_the_saved_model(
    spark, training_dir, tmp_path
):
    clustered = cluster_driver_profiles(
        read_table(spark, training_dir, "results"), str(tmp_path)
    )
    rows = np.array(as_rows(clustered.select(*PROFILE_FEATURES, "cluster")))
    features = (rows[:, :4] - rows[:, :4].mean(axis=0)) / rows[:, :4].std(axis=0)
    clusters = rows[:, 4].astype(int)
    assert set(clusters) == set(range(5))
    distances = np.array(
        [
            ((features - features[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.97
    assert (
        distances[clusters, np.arange(len(features))].sum() <= 0.5 * (features**2).sum()
    )

    predictions = PipelineModel.load(model_path(str(tmp_path))).transform(
        clustered.drop("cluster")
    )
    assert_same_rows(predictions.select(clustered.columns), clustered)


def test_driver_profile_requires_five_results_with_a_position(table, tmp_path):
    rows = [
        result(202400 + n, n, "ada", points=10.0 if n == 1 else None)
        for n in range(1, 5)
    ]
    rows += [
        result(202405, 5, "ada", position_text="R"),
        result(202406, 6, "ada", position_order=None),
    ]
    rows += [result(202400 + n, 9, "ben") for n in range(4)]
    clustered = cluster_driver_profiles(table("results", rows), str(tmp_path / "job"))
    assert_same_rows(clustered, [("ada", 3.0, math.sqrt(2.5), 2.0, 0.2, 0)])
    assert (
        len(
            PipelineModel.load(model_path(str(tmp_path / "job")))
            .stages[-1]
            .clusterCenters()
        )
        == 1
    )


def test_fewer_profiles_than_clusters(table, tmp_path):
    rows = [
        result(202400 + n, position, f"d{position}")
        for n in range(5)
        for position in (1, 2)
    ]
    clustered = cluster_driver_profiles(table("results", rows), str(tmp_path / "job"))
    assert_same_rows(clustered.select("cluster"), [(0,), (1,)])


def test_save_model_overwrites_only_an_existing_model(spark, tmp_path):
    model = PipelineModel([])
    save_model(model, str(tmp_path / "job"))
    save_model(model, str(tmp_path / "job"))
    (tmp_path / "model").write_text("keep me")
    with pytest.raises(ValueError, match="Not replacing"):
        save_model(model, str(tmp_path))
