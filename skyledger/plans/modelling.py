"""Build the staging, intermediate and mart models from the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_WINDOW, DateWindow
from skyledger.jobs.delivery import refresh_mart, upsert_readings
from skyledger.jobs.load import to_storage_schema
from skyledger.jobs.mart import backfill_history, store_mart
from skyledger.models import MODEL_LAYERS, WeatherModels
from skyledger.operators.mart import ExtraElement
from skyledger.operators.relational import union_all
from skyledger.sources.warehouse import Warehouse

EXTRA_ELEMENTS = (
    ExtraElement("WSFG", "Peak gust wind speed", 0.1, "m/s", "peak_gust_ms"),
    ExtraElement(
        "WDFG", "Direction of the peak gust", 1.0, "degrees", "gust_direction_deg"
    ),
    ExtraElement("TOBS", "Temperature at the time of observation", 0.1, "C", "tobs_c"),
    ExtraElement("WT01", "Fog was observed", 1.0, "marker", "fog_marker"),
)


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw readings, cleaned and typed."""
    return WeatherModels.from_archive(spark, data_dir).readings


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width station list into typed station metadata."""
    return WeatherModels.from_archive(spark, data_dir).stg_stations


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width inventory into typed year ranges per station and element."""
    return WeatherModels.from_archive(spark, data_dir).stg_inventory


def target_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured stations with their metadata."""
    return WeatherModels.from_archive(spark, data_dir).int_target_stations


def station_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available elements and their year ranges for each configured station."""
    return WeatherModels.from_archive(spark, data_dir).int_station_elements


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add station, scaled value, unit and quality details to in-scope readings, flagged or not."""
    return WeatherModels.from_archive(spark, data_dir).int_weather_observations


def daily_weather_mart(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    stations: DataFrame | None = None,
) -> DataFrame:
    """Build and store one row of quality-checked weather per configured station and day."""
    models = WeatherModels.from_archive(spark, data_dir).with_window(window)
    if stations is not None:
        models = models.with_tables(configured_stations=stations)
    return store_mart(Warehouse.fresh(spark), models)


def extended_element_mart(
    spark: SparkSession,
    data_dir: str,
    extra_elements: Sequence[ExtraElement] = EXTRA_ELEMENTS,
) -> DataFrame:
    """Return the mart with one additional column for each extra catalog entry."""
    return WeatherModels.from_archive(spark, data_dir).extended_mart(extra_elements)


def publish_weather_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight models as views, and query their row and station counts with SQL."""
    WeatherModels.from_archive(spark, data_dir).publish_views()
    count_sql = """
        SELECT :model AS model_name, :layer AS layer,
               count(*) AS row_count, count(DISTINCT station_id) AS station_count
        FROM IDENTIFIER(:model)
    """
    return union_all(
        spark.sql(count_sql, {"model": model, "layer": layer})
        for model, layer in MODEL_LAYERS.items()
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mart, refresh it from the landed delivery, and return the changed rows."""
    models = WeatherModels.from_archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    initial_tables = {
        "raw_observations": to_storage_schema(models.read("raw_observations")),
        "mart_daily_weather": models.mart_daily_weather,
    }
    staged = {
        name: warehouse.table(name).stage_in_place(df)
        for name, df in initial_tables.items()
    }
    warehouse.replace_all({}, **staged)
    lines = models.read("observation_lines")
    affected_keys = upsert_readings(warehouse, lines, models.stg_configured_stations)
    updated_models = models.with_tables(
        raw_observations=warehouse.read("raw_observations")
    )
    return refresh_mart(warehouse, updated_models, affected_keys)


def backfill_history_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored mart's full history in two runs: one year, then the remaining years."""
    models = WeatherModels.from_archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    store_mart(warehouse, models)
    backfill_history(warehouse, models, max_years=1)
    backfill_history(warehouse, models)
    return warehouse.read("mart_daily_weather").withColumn(
        "year", F.year("observation_date")
    )
