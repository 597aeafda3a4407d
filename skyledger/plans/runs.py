"""End-to-end pipeline runs, from landed files to narratives."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.full_run import run_all
from skyledger.jobs.load import LoadRequest
from skyledger.operators.checks import QualityGateError
from skyledger.operators.joins import mark_matches, hint_shuffle_join
from skyledger.schemas import STATION_DAY
from skyledger.sources.archive import Archive
from skyledger.sources.fixed_width import INVENTORY, STATIONS
from skyledger.sources.restore import restore_warehouse


def full_run_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five steps, stopping at failed checks, and return each step's status and count."""
    archive = Archive(spark, data_dir)
    warehouse = restore_warehouse(archive, "weather_narratives")
    # A quality gate failure is reported through the returned step statuses.
    with suppress(QualityGateError):
        run_all(
            warehouse,
            LoadRequest.from_archive(archive),
            listing=archive.read("landed_files"),
        )
    return warehouse.read("run_steps")


def full_run_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all steps, quarantining invalid rows; return the mart, flagging newly narrated days."""
    archive = Archive(spark, data_dir)
    warehouse = restore_warehouse(archive, "weather_narratives")
    request = LoadRequest.from_archive(archive, metadata=[STATIONS, INVENTORY])
    new_narratives = run_all(warehouse, request, quarantine=True).appended
    mart = warehouse.read("mart_daily_weather")
    flagged = mark_matches(
        mart, hint_shuffle_join(new_narratives), STATION_DAY, "newly_narrated"
    )
    return flagged.select(*mart.columns, "newly_narrated")
