"""Warehouse data quality gate. Results apply only to the mart version that was checked."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.config import ALL_DATES, DEFAULT_BOUNDS, DateWindow, ValueBounds
from skyledger.models import WeatherModels
from skyledger.operators.checks import quality_report, require_passing
from skyledger.operators.mart import deduplicate_station_days
from skyledger.sources.warehouse import Warehouse


class UncheckedMartError(RuntimeError):
    """The stored mart has not been checked since it last changed."""


def check_mart(
    warehouse: Warehouse, models: WeatherModels, bounds: ValueBounds = DEFAULT_BOUNDS
) -> None:
    """Validate the stored mart and its upstream `models`, and write the quality report.

    Raises `QualityGateError` if any check failed. The mart stays readable either way.
    """
    mart = warehouse.table("mart_daily_weather")
    window = models.window or ALL_DATES
    check_metadata = {
        "mart_version": mart.version(),
        "dates": [str(window.start), str(window.end)],
    }
    mart_df = models.in_window(mart.read(window.month_starts()))
    report = quality_report(models.for_counting(mart_df, bounds), bounds)
    require_passing(warehouse.table("quality_report").replace(report, **check_metadata))


def checked_station_days(warehouse: Warehouse) -> DataFrame:
    """Return the station-days eligible for narration: those in the last validated date range.

    Raises `QualityGateError` if the last checks failed, and `UncheckedMartError` if the mart was
    never checked or has changed since.
    """
    mart = warehouse.table("mart_daily_weather")
    report = warehouse.table("quality_report")
    mart_df = mart.read()
    check_metadata = report.progress()
    if check_metadata.get("mart_version") != mart.version():
        raise UncheckedMartError(
            "the mart is unchecked; rerun the job that last changed it"
        )
    require_passing(report.read())
    window = DateWindow(*map(date.fromisoformat, check_metadata["dates"]))
    return deduplicate_station_days(mart_df.filter(window.contains("observation_date")))
