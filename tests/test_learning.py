"""Tests for the ML models: accuracy on held-out dates, target leakage and empty inputs."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions.measures import MEASURES
from skyledger.learning import daily_mean, forecast, suspects, zones
from skyledger.models import WeatherModels
from skyledger.operators.relational import literal_rows
from skyledger.plans import estimates
from skyledger.session import materialize
from tests.builders import day, make_mart_df, collect_sorted_rows
from tests.comparison import assert_same_rows, run_partial_sql


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    result_df = estimates.next_day_tmax_forecast(spark, medium_dir)
    assert_same_rows(
        result_df.drop("predicted_c"), run_partial_sql("forecast_days", medium_dir)
    )
    actual, previous, predicted = np.array(
        [row[2:] for row in result_df.collect()], float
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.98 * np.linalg.norm(
        previous - actual
    )


def test_forecast_features_have_no_lookahead_leakage(spark, small_dir):
    models = WeatherModels.from_archive(spark, small_dir)
    target_date = date(2025, 6, 10)
    history_df = materialize(models.history_days, "history")
    perturbation = (F.col("observation_date") >= target_date).cast("int")
    perturbed_df = history_df.withColumns(
        {measure: F.col(measure) + perturbation for measure in MEASURES}
    )
    original_features, perturbed_features = (
        collect_sorted_rows(
            examples_df.where(F.col("observation_date") == target_date).drop("actual_c")
        )
        for examples_df in (
            forecast.build_forecast_examples(df, models.sites)
            for df in (history_df, perturbed_df)
        )
    )
    assert original_features and original_features == perturbed_features


def test_daily_mean_estimate_beats_midpoint_baseline(spark, medium_dir):
    result_df = estimates.estimate_daily_mean(spark, medium_dir)
    assert_same_rows(
        result_df.drop("estimated_c"), run_partial_sql("daily_mean_days", medium_dir)
    )
    actual, midpoint, estimated = np.array(
        [row[2:] for row in result_df.collect()], float
    ).T
    assert np.isfinite(estimated).all()
    assert np.nanmean(abs(estimated - actual)) <= 0.9 * np.nanmean(
        abs(midpoint - actual)
    )


@pytest.mark.parametrize(("reported_mean", "estimate"), [(None, 5.0), (4.0, 4.0)])
def test_daily_mean_handles_zero_or_one_training_example(
    spark, tmp_path, reported_mean, estimate
):
    row = {
        "observation_date": day(0),
        "tmax_c": 10.0,
        "tmin_c": 0.0,
        "tavg_c": reported_mean,
    }
    examples_df = daily_mean.build_daily_mean_examples(make_mart_df(spark, [row]))
    daily_mean.fit_daily_mean(examples_df, str(tmp_path))
    assert (
        daily_mean.predict_daily_mean(examples_df, str(tmp_path)).first().estimated_c
        == estimate
    )


def test_suspect_scores_rank_flagged_readings_first(spark, medium_dir):
    result_df = estimates.suspect_reading_scores(spark, medium_dir)
    assert_same_rows(
        result_df.drop("score"), run_partial_sql("scored_readings", medium_dir)
    )
    scored_pdf = result_df.toArrow().to_pandas()
    assert scored_pdf.score.between(0, 1).all()
    flagged_count = scored_pdf.is_flagged.sum()
    valid_count = (~scored_pdf.is_flagged).sum()
    mann_whitney_u = (
        scored_pdf.score.rank()[scored_pdf.is_flagged].sum()
        - flagged_count * (flagged_count + 1) / 2
    )
    assert mann_whitney_u / (flagged_count * valid_count) >= 0.7


def test_suspect_features_do_not_leak_quality_flags(spark, awkward_dir):
    readings_df = WeatherModels.from_archive(spark, awkward_dir).readings
    all_flagged_df = readings_df.withColumn("quality_flag", F.lit("X"))
    original_df, perturbed_df = map(
        suspects.suspect_examples, (readings_df, all_flagged_df)
    )
    assert_same_rows(
        original_df.drop("is_flagged"), perturbed_df.drop("is_flagged").toArrow()
    )


def test_climate_zones_are_compact_clusters(spark, medium_dir):
    result_df = estimates.climate_zones(spark, medium_dir)
    assert_same_rows(
        result_df.drop("zone"), run_partial_sql("station_climates", medium_dir)
    )
    stations_pdf = result_df.toArrow().to_pandas()
    assert set(stations_pdf.zone) == set(range(5))
    features = stations_pdf[zones.CLIMATE_FEATURES].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[stations_pdf.zone == zone].mean(axis=0) for zone in range(5)]
    )
    nearest_zones = (
        ((scaled_features[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_zones == stations_pdf.zone).mean() >= 0.95
    assert ((scaled_features - centroids[stations_pdf.zone]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2


@pytest.mark.parametrize(
    ("known", "zone"), [([], None), ([9.0], 0), ([0.0, 0.0, 20.0], 1)]
)
def test_saved_model_assigns_zone_to_new_station(spark, tmp_path, known, zone):
    def make_features_df(temperatures):
        schema = ", ".join(f"{feature} double" for feature in zones.CLIMATE_FEATURES)
        return literal_rows(
            spark, [(temperature, 5.0, 2.0) for temperature in temperatures], schema
        )

    zones.fit_zones(make_features_df(known), str(tmp_path))
    assert (
        zones.assign_zones(make_features_df([18.0]), str(tmp_path)).first().zone == zone
    )


def test_seasonal_fit_matches_numpy_least_squares(spark, medium_dir):
    station_groups = (
        run_partial_sql("long_running_highs", medium_dir)
        .to_pandas()
        .groupby("station_id")
    )
    fits = collect_sorted_rows(estimates.seasonal_trend_fit(spark, medium_dir))
    assert fits
    for fit, (station_id, days_pdf) in zip(fits, station_groups, strict=True):
        angle = 2 * np.pi * days_pdf.t
        design_matrix = np.column_stack(
            [np.ones(len(days_pdf)), days_pdf.t, np.cos(angle), np.sin(angle)]
        )
        (intercept, slope, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
            design_matrix, days_pdf.tmax_c
        )
        expected = (
            station_id,
            len(days_pdf),
            intercept,
            slope,
            np.hypot(cos_coef, sin_coef),
            np.sqrt(rss / len(days_pdf)),
        )
        assert fit == pytest.approx(expected, abs=1e-9)
