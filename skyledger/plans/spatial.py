"""Spatial queries over stations and their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import WeatherModels
from skyledger.operators import homogenization, neighbour_weather, proximity
from skyledger.operators.joins import join_per_station
from skyledger.operators.series import TEMPERATURE_SERIES
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured station's ten nearest configured neighbours within 50 km."""
    return WeatherModels.from_archive(spark, data_dir).neighbours


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations in the station list as candidates for merging their records."""
    return proximity.group_colocated_sites(
        WeatherModels.from_archive(spark, data_dir).sites
    )


def spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily highs that deviate sharply from those of nearby stations."""
    models = WeatherModels.from_archive(spark, data_dir)
    return neighbour_weather.find_spatial_outliers(
        models.station_days, models.neighbours
    )


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the gaps in each station's daily highs from adjacent days or nearby stations."""
    models = WeatherModels.from_archive(spark, data_dir)
    return neighbour_weather.fill_temperature_gaps(
        models.station_days, models.neighbours
    )


def neighbour_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate nearby stations to help select substitutes and detect instrument bias."""
    models = WeatherModels.from_archive(spark, data_dir)
    return neighbour_weather.neighbour_correlations(
        models.station_days, models.neighbours
    )


def heavy_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group heavy-rain days at nearby stations and on adjacent dates into regional events."""
    models = WeatherModels.from_archive(spark, data_dir)
    return neighbour_weather.heavy_rain_events(models.station_days, models.neighbours)


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the timing and size of level shifts in highs or lows relative to nearby stations."""
    return homogenization.detect_level_shifts(
        *_load_temperatures_and_neighbours(spark, data_dir)
    ).shifts


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust all historical highs and lows for level shifts from relocated or new instruments."""
    history, neighbours = _load_temperatures_and_neighbours(spark, data_dir)
    return homogenization.homogenize(
        history, homogenization.detect_level_shifts(history, neighbours)
    )


def _load_temperatures_and_neighbours(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all historical highs and lows, and the neighbours among stations that report them."""
    models = WeatherModels.from_archive(spark, data_dir)
    history = models.history_days.select(*STATION_DAY, *TEMPERATURE_SERIES)
    history = materialize(
        history.dropna(how="all", subset=TEMPERATURE_SERIES), "temperatures"
    )
    reporting_sites = join_per_station(
        history.select("station_id").distinct(), models.sites
    )
    return history, proximity.find_nearest_neighbours(reporting_sites)
