"""Individual load, model and check steps, for tracing where a row is modified or dropped.

Each query returns the output of one step over the full archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_BATCH_SIZE, DEFAULT_WINDOW, DateWindow
from skyledger.models import WeatherModels
from skyledger.narration import backlog, prompts, replies
from skyledger.operators import checks, enrichment, mart, staging
from skyledger.sources.archive import Archive
from skyledger.sources.fixed_width import INVENTORY, STATIONS, FixedWidthFile
from skyledger.sources.landing import scan_metadata
from skyledger.sources.restore import restore_metadata


def _scan(spark: SparkSession, data_dir: str, file: FixedWidthFile) -> DataFrame:
    return scan_metadata(
        spark, restore_metadata(Archive(spark, data_dir), [file]), file
    )


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station file into string columns, without casting."""
    return _scan(spark, data_dir, STATIONS)


def scan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inventory file into string columns, without casting."""
    return _scan(spark, data_dir, INVENTORY)


def filter_date_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the raw observations within the date window."""
    return staging.filter_date_window(
        Archive(spark, data_dir).read("raw_observations"), window
    )


def stage_configured_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged station configuration that defines the models' scope."""
    return WeatherModels.from_archive(spark, data_dir).stg_configured_stations


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add element metadata and scaled values to all readings, in scope or not."""
    models = WeatherModels.from_archive(spark, data_dir)
    return enrichment.normalize_units(models.readings, models.read("element_metadata"))


def attach_quality_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the quality flag description and a validity flag to all readings, in scope or not."""
    models = WeatherModels.from_archive(spark, data_dir)
    flag_metadata = models.read("quality_flag_metadata")
    return enrichment.flag_validity(
        enrichment.attach_quality_issue(models.readings, flag_metadata)
    )


def match_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-scope readings to their inventory ranges; `covers` flags if the year is in range."""
    models = WeatherModels.from_archive(spark, data_dir)
    readings = models.in_scope(models.stg_observations)
    matched = enrichment.match_inventory(readings, models.int_station_elements)
    return matched.withColumn(
        "covers", enrichment.within_inventory_years().eqNullSafe(True)
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the enriched readings into the mart. The result must equal the stored mart."""
    return mart.daily_weather(
        WeatherModels.from_archive(spark, data_dir).int_weather_observations
    )


def check_not_null(
    spark: SparkSession, data_dir: str, model: str = "int_weather_observations"
) -> DataFrame:
    """Return a model's full rows that have a null in a required column, with that column's name."""
    df = WeatherModels.from_archive(spark, data_dir).by_name([model])[model]
    return checks.check_not_null(df, *checks.REQUIRED_COLUMNS[model])


def assign_batches(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the backlog as model input records, each with its position and batch."""
    models = WeatherModels.from_archive(spark, data_dir)
    pending = backlog.narration_backlog(
        models.station_days, models.read("weather_narratives")
    )
    return backlog.narrative_records(prompts.assign_batches(pending, size))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged response item and failed call, with its rejection reason if any."""
    return replies.parse_responses(Archive(spark, data_dir).read("model_replies"))
