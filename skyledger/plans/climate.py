"""Climate data products built on the mart, and archive-wide data profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import WeatherModels
from skyledger.operators import profiles, series, summaries
from skyledger.sources.warehouse import Warehouse


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, extremes and totals per station and month."""
    days = WeatherModels.from_archive(spark, data_dir).station_days
    return summaries.monthly_station_summary(days)


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station measures into one row per city and day."""
    models = WeatherModels.from_archive(spark, data_dir)
    return summaries.city_daily_weather(
        models.daily_measures, models.int_target_stations
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly weather by province, by country and for the whole network."""
    models = WeatherModels.from_archive(spark, data_dir)
    countries = models.read("raw_countries")
    return summaries.regional_rollup(models.station_days, models.sites, countries)


def gridded_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures on a one-degree grid."""
    models = WeatherModels.from_archive(spark, data_dir)
    return summaries.gridded_monthly_temperature(models.station_days, models.sites)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily high's deviation from the station's normal for the time of year."""
    models = WeatherModels.from_archive(spark, data_dir)
    return models.in_window(series.temperature_anomalies(models.history_days))


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature means, precipitation totals and days since the last wet day."""
    return series.rolling_weather(
        WeatherModels.from_archive(spark, data_dir).station_days
    )


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves, cold waves and dry spells in each station's full history."""
    return series.weather_spells(
        WeatherModels.from_archive(spark, data_dir).history_days
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days per station."""
    return summaries.degree_days(
        WeatherModels.from_archive(spark, data_dir).station_days
    )


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's extreme values, with the first and last dates they occurred."""
    return summaries.station_records(
        WeatherModels.from_archive(spark, data_dir).history_days
    )


def snow_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize snowfall, snow cover, and first and last snowfall dates per station and season."""
    models = WeatherModels.from_archive(spark, data_dir)
    return summaries.snow_season_summary(models.history_days, models.sites)


def wettest_days_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wettest station-days per country and year."""
    days = WeatherModels.from_archive(spark, data_dir).station_days
    return summaries.wettest_days_by_country(days)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per element and month, for tuning range checks."""
    models = WeatherModels.from_archive(spark, data_dir)
    return profiles.value_quantiles(models.readings, models.read("element_metadata"))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stations and station-days per element, by year and overall, from stored sketches."""
    sketches = profiles.coverage_sketches(
        WeatherModels.from_archive(spark, data_dir).readings
    )
    stored_sketches = (
        Warehouse.fresh(spark).table("coverage_sketches").replace(sketches)
    )
    return profiles.estimate_network_coverage(stored_sketches)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a source reports unusually often, such as defaults and placeholders."""
    return profiles.frequent_values(
        WeatherModels.from_archive(spark, data_dir).readings
    )
