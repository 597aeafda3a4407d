"""Write the daily mart and backfill it with all available years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import ALL_DATES, DateWindow
from skyledger.models import WeatherModels
from skyledger.schemas import OBSERVATION_FIELDS
from skyledger.session import materialize
from skyledger.sources.landing import scan_observations
from skyledger.sources.observation_lines import loaded_rows
from skyledger.sources.warehouse import Warehouse


def store_mart(warehouse: Warehouse, models: WeatherModels) -> DataFrame:
    """Overwrite the stored mart with the one computed by `models`, and return the stored rows."""
    finished_years = models.window.whole_years() if models.window else []
    table = warehouse.table("mart_daily_weather")
    return table.replace(models.mart_daily_weather, finished_years=finished_years)


def months_of_years(years: list[int]) -> set[date]:
    """Return the month partition keys that `Table` uses to read or overwrite `years`."""
    return {date(year, month, 1) for year in years for month in range(1, 13)}


def with_landed_history(models: WeatherModels, landing_dir: str) -> WeatherModels:
    """Return `models` extended with the landed readings that fall outside the load window.

    As in the load, malformed lines outside the window are skipped and not reported as errors.
    """
    landed = loaded_rows(
        scan_observations(landing_dir, models.stg_configured_stations, ALL_DATES)
    )
    history = landed.filter(~models.window.contains("obs_date"))
    raw = models.read("raw_observations").select(OBSERVATION_FIELDS)
    return models.with_tables(
        raw_observations=raw.unionByName(materialize(history, "history"))
    )


def backfill_history(
    warehouse: Warehouse,
    models: WeatherModels,
    max_years: int | None = None,
    years_per_save: int = 10,
) -> list[int]:
    """Backfill the mart's unfinished years that have readings, oldest first, and return them.

    Progress is checkpointed in the same commit as each year's rows. If a run is interrupted or
    limited by `max_years`, the next run resumes it without rewriting finished years.
    """
    table = warehouse.table("mart_daily_weather")
    finished_years = table.progress().get("finished_years", [])
    available_years = (
        models.readings.select(F.year("observation_date")).distinct().collect()
    )
    pending_years = sorted(
        year for (year,) in available_years if year not in finished_years
    )[:max_years]

    for start in range(0, len(pending_years), years_per_save):
        batch_years = pending_years[start : start + years_per_save]
        window = DateWindow(date(batch_years[0], 1, 1), date(batch_years[-1], 12, 31))
        raw = models.read("raw_observations").filter(
            F.year("obs_date").isin(batch_years)
        )
        mart_df = (
            models.with_tables(raw_observations=raw)
            .with_window(window)
            .mart_daily_weather
        )
        finished_years = sorted([*finished_years, *batch_years])
        table.replace_months(
            mart_df, months_of_years(batch_years), finished_years=finished_years
        )
    return pending_years
