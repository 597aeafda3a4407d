"""Train and save models, then score with the saved copies. Predictions use held-out dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.learning import daily_mean, forecast, suspects, trend, zones
from skyledger.models import WeatherModels
from skyledger.session import new_scratch_path, materialize


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five zones by temperature, variability and precipitation."""
    station_days = WeatherModels.from_archive(spark, data_dir).station_days
    features = materialize(zones.station_climates(station_days), "station-climates")
    model_path = new_scratch_path(spark, "zones")
    zones.fit_zones(features, model_path)
    return zones.assign_zones(features, model_path)


def next_day_tmax_forecast(
    spark: SparkSession, data_dir: str, test_year: int = 2025
) -> DataFrame:
    """Forecast the next day's maximum temperature for `test_year`, training on earlier years."""
    models = WeatherModels.from_archive(spark, data_dir)
    year = F.year("observation_date")
    examples = forecast.build_forecast_examples(models.history_days, models.sites)
    examples = materialize(examples, "forecast-examples")
    model_path = new_scratch_path(spark, "forecast")
    forecast.fit_forecast(examples.filter(year < test_year), model_path)
    return forecast.apply_forecast(examples.filter(year == test_year), model_path)


def estimate_daily_mean(
    spark: SparkSession, data_dir: str, test_year: int = 2025
) -> DataFrame:
    """Estimate daily means for `test_year` from highs and lows, training on the previous year."""
    models = WeatherModels.from_archive(spark, data_dir)
    year = F.year("observation_date")
    examples = materialize(
        daily_mean.build_daily_mean_examples(models.station_days), "mean-examples"
    )
    model_path = new_scratch_path(spark, "daily-mean")
    daily_mean.fit_daily_mean(examples.filter(year == test_year - 1), model_path)
    return daily_mean.predict_daily_mean(examples.filter(year == test_year), model_path)


def suspect_reading_scores(
    spark: SparkSession, data_dir: str, test_year: int = 2025
) -> DataFrame:
    """Score how suspect each high and low is from `test_year` on, training on earlier QC flags."""
    models = WeatherModels.from_archive(spark, data_dir)
    year = F.year("observation_date")
    examples = materialize(
        suspects.suspect_examples(models.readings), "suspect-examples"
    )
    model_path = new_scratch_path(spark, "suspects")
    suspects.fit_suspect_model(examples.filter(year < test_year), model_path)
    return suspects.score_suspects(examples.filter(year >= test_year), model_path)


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal temperature curve and warming trend for each station with a long history."""
    return trend.fit_seasonal_trend(
        WeatherModels.from_archive(spark, data_dir).history_days
    )
