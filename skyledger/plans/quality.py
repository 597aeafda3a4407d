"""Data quality gate, violation reports, and audits of the readings and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_BOUNDS, DEFAULT_WINDOW, DateWindow, ValueBounds
from skyledger.models import WeatherModels
from skyledger.operators import audits, checks, plausibility, series
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 27 quality checks and store the report. `checks.require_passing` enforces it."""
    report = checks.quality_report(
        WeatherModels.from_archive(spark, data_dir).for_counting()
    )
    return Warehouse.fresh(spark).table("quality_report").replace(report)


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns by model, column, station and month."""
    models = WeatherModels.from_archive(spark, data_dir)
    return checks.required_value_violations(models.for_counting())


def duplicate_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station IDs that fail the uniqueness checks and would fan out readings in a join."""
    models = WeatherModels.from_archive(spark, data_dir)
    return checks.duplicate_station_ids(models.by_name(checks.UNIQUE_STATION_MODELS))


def value_range_violations(
    spark: SparkSession, data_dir: str, bounds: ValueBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return readings that fail the temperature range or the non-negative precipitation check."""
    models = WeatherModels.from_archive(spark, data_dir)
    failing = checks.out_of_range(
        models.stg_observations, models.read("element_metadata"), bounds
    )
    return checks.value_range_violations(
        models.enrich(materialize(failing, "failing")), bounds
    )


def metadata_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of stricter coordinate, country, inventory year, flag and unit rules."""
    models = WeatherModels.from_archive(spark, data_dir)
    return audits.metadata_rule_violations(
        models.readings,
        models.stg_configured_stations,
        models.stg_stations,
        models.stg_inventory,
        countries=models.read("raw_countries"),
        catalog=models.read("element_metadata"),
        flags=models.read("quality_flag_metadata"),
    )


def dropped_reading_funnel(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the readings that reach the mart and those dropped by each rule, per station."""
    models = WeatherModels.from_archive(spark, data_dir)
    return audits.dropped_reading_funnel(
        models.readings,
        models.stg_configured_stations,
        models.stg_stations,
        models.stg_inventory,
        models.read("element_metadata"),
        window,
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with conflicting values for an element; flag whether the maximum is the latest."""
    readings = WeatherModels.from_archive(spark, data_dir).received_readings
    return audits.find_conflicting_readings(readings)


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data lost to each quality issue by year, element and source."""
    models = WeatherModels.from_archive(spark, data_dir)
    return audits.quality_flag_summary(
        models.readings, models.read("quality_flag_metadata")
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the years declared in the inventory with the years that have valid readings."""
    models = WeatherModels.from_archive(spark, data_dir)
    return audits.reconcile_inventory(
        models.readings, models.stg_inventory, models.int_target_stations
    )


def monthly_completeness(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute monthly completeness per station and declared element, including empty months."""
    models = WeatherModels.from_archive(spark, data_dir)
    return audits.monthly_completeness(
        models.readings,
        models.stg_inventory,
        models.int_target_stations,
        models.read("element_metadata"),
        window,
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each station's time series."""
    return series.find_reporting_gaps(
        WeatherModels.from_archive(spark, data_dir).station_days
    )


def cross_measure_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days whose measures are inconsistent with each other."""
    station_days = WeatherModels.from_archive(spark, data_dir).station_days
    return plausibility.find_cross_measure_conflicts(station_days)


def stuck_sensor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a temperature sensor reports the same value."""
    station_days = WeatherModels.from_archive(spark, data_dir).station_days
    return plausibility.stuck_sensor_streaks(station_days)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-day temperature spikes and dips."""
    station_days = WeatherModels.from_archive(spark, data_dir).station_days
    return plausibility.find_temperature_spikes(station_days)


def climatological_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to the station's climatology for that calendar month."""
    history = WeatherModels.from_archive(spark, data_dir).history_days
    return plausibility.find_climatological_outliers(history)
