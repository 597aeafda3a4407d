"""Deduplicate and refresh the stored narratives, and publish the validated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.models import WeatherModels
from skyledger.narration import reports, upkeep
from skyledger.narration.template import stamp_provenance
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse


def deduplicate_narratives(warehouse: Warehouse, station_days: DataFrame) -> DataFrame:
    """Keep at most one narrative for each of `station_days`, and return the reloaded table.

    Removed rows are archived in `removed_narratives` first, so a failure cannot lose any.
    """
    table = warehouse.table("weather_narratives")
    classified = materialize(
        upkeep.classify_narratives(table.read(), station_days), "rated-narratives"
    )
    warehouse.table("removed_narratives").append_unseen(
        upkeep.removed_narratives(classified)
    )
    return table.replace(upkeep.get_retained_narratives(classified), **table.progress())


def refresh_stale_narratives(warehouse: Warehouse, models: WeatherModels) -> DataFrame:
    """Replace all narratives of each stale station-day with one new one, and return those days."""
    table = warehouse.table("weather_narratives")
    stale = materialize(
        upkeep.find_stale_narratives(models, table.read()), "stale-narratives"
    )
    table.upsert(stamp_provenance(stale), STATION_DAY)
    return stale


def publish_daily_reports(
    warehouse: Warehouse, models: WeatherModels, narratives: DataFrame
) -> DataFrame:
    """Overwrite `daily_reports` and `withheld_narratives`, and return the reloaded reports.

    Does not modify `narratives` or call a model.
    """
    station_days = materialize(models.station_days, "station-days")
    validated = reports.validate_candidates(
        narratives, station_days, models.int_target_stations
    )
    validated = materialize(validated, "checked-narratives")
    # Text makes up most of a report, so write it from the tasks that produce it to avoid a shuffle.
    staged = warehouse.table("daily_reports").stage_in_place(
        reports.build_daily_reports(station_days, validated)
    )
    withheld = validated.filter("size(reasons) > 0")
    warehouse.replace_all({"withheld_narratives": withheld}, daily_reports=staged)
    return warehouse.read("daily_reports")
