"""Replay an archive through the streaming jobs to build their tables from historical data.

The history is delivered in batches. Each job is started and stopped once per batch, as it would
be by a scheduler, so each result also shows that the job resumes correctly after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.models import WeatherModels
from skyledger.session import (
    LISTING_PARALLELISM_KEY,
    SESSION_DEFAULTS,
    new_scratch_path,
    session_setting,
)
from skyledger.sources.archive import Archive
from skyledger.sources.restore import restore_warehouse, write_station_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import monitoring, weather
from skyledger.streaming.feed import (
    read_readings_stream,
    split_into_deliveries,
    run_until_idle,
)
from skyledger.streaming.station_files import load_station_files


def _replay_deliveries(
    archive: Archive, job: Callable[..., DataStreamWriter], *job_args: object
) -> None:
    source_dir = new_scratch_path(archive.spark, "inbox")
    for delivery in split_into_deliveries(archive.read("raw_observations")):
        delivery.write.mode("append").parquet(source_dir)
        run_until_idle(job(read_readings_stream(archive.spark, source_dir), *job_args))


def stream_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the station files as they land in two batches, and return per-file load statistics."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    landing_dir = new_scratch_path(spark, "landing")
    stations = archive.read("configured_stations")
    in_first_batch = F.xxhash64("file_name") < 0
    with session_setting(
        spark, LISTING_PARALLELISM_KEY, SESSION_DEFAULTS[LISTING_PARALLELISM_KEY]
    ):
        for batch_filter in (in_first_batch, ~in_first_batch):
            write_station_files(
                archive.read("observation_lines").filter(batch_filter), landing_dir
            )
            run_until_idle(load_station_files(warehouse, landing_dir, stations))
    return warehouse.table("loaded_files").ensure().read()


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from a stream with late, duplicate and out-of-order readings."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _replay_deliveries(
        archive, weather.maintain_daily_mart, warehouse, WeatherModels(archive.read)
    )
    return warehouse.read("live_daily_weather")


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed so each reading appears once, regardless of redeliveries."""
    warehouse = Warehouse.fresh(spark)
    _replay_deliveries(
        Archive(spark, data_dir), weather.pass_distinct_readings, warehouse
    )
    return warehouse.read("distinct_readings")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged, unusable, out-of-range and late readings per day and source."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    element_metadata = archive.read("element_metadata")
    _replay_deliveries(
        archive, monitoring.monitor_feed_quality, warehouse, element_metadata
    )
    return warehouse.read("feed_quality")


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid value for each station and catalogued element."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    element_metadata = archive.read("element_metadata")
    _replay_deliveries(
        archive, weather.maintain_latest_conditions, warehouse, element_metadata
    )
    return warehouse.read("latest_conditions")


def stream_station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a configured station sent no data for over three days."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _replay_deliveries(
        archive,
        monitoring.watch_for_silences,
        warehouse,
        archive.read("configured_stations"),
    )
    return monitoring.get_silence_alerts(warehouse)


def stream_narrate_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a narrative for each new station-day as its readings arrive; return the new rows."""
    archive = Archive(spark, data_dir)
    warehouse = restore_warehouse(archive, "weather_narratives")
    narratives_table = warehouse.table("weather_narratives")
    existing_dirs = narratives_table.folders()
    _replay_deliveries(
        archive, weather.narrate_new_days, warehouse, WeatherModels(archive.read)
    )
    return narratives_table.read_except(existing_dirs)
