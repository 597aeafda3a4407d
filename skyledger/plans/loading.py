"""Ingest landed files into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_BASE_URL, DEFAULT_WINDOW, DateWindow
from skyledger.jobs import delivery, load
from skyledger.operators.relational import union_all
from skyledger.schemas import OBSERVATION_FIELDS
from skyledger.sources import landing, observation_lines
from skyledger.sources.archive import Archive
from skyledger.sources.fixed_width import COUNTRIES
from skyledger.sources.restore import restore_landing, restore_metadata
from skyledger.sources.warehouse import RAW_LAYER, Warehouse


def missing_source_files(
    spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return the files required by the configured scope that have not landed, with their URLs."""
    read = Archive(spark, data_dir).read
    return landing.missing_source_files(
        read("configured_stations"), read("landed_files"), base_url
    )


def load_raw_observations(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Load the configured stations' gzip files, and return the stored observations."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    landing_dir = restore_landing(archive, metadata=[])
    request = load.LoadRequest(
        landing_dir, archive.read("configured_stations"), window, strict
    )
    load.load_observations(warehouse, request)
    return warehouse.read("raw_observations").select(OBSERVATION_FIELDS)


def load_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven raw tables from files, and return their stored row and distinct key counts."""
    warehouse = Warehouse.fresh(spark)
    load.load_raw_layer(
        warehouse, load.LoadRequest.from_archive(Archive(spark, data_dir))
    )
    return union_all(
        warehouse.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.countDistinct(key).alias("distinct_keys"),
        )
        for table, key in RAW_LAYER.items()
    )


def load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fixed-width country file, and return the stored codes and names."""
    landing_dir = restore_metadata(Archive(spark, data_dir), [COUNTRIES])
    countries = landing.scan_metadata(spark, landing_dir, COUNTRIES)
    return Warehouse.fresh(spark).table(COUNTRIES.raw_table).replace(countries)


def rejected_observation_lines(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each landed line that would fail a strict load, with its location and the reason."""
    read = Archive(spark, data_dir).read
    lines = observation_lines.filter_lines_in_scope(
        read("observation_lines"), read("configured_stations")
    )
    return observation_lines.rejected_lines(
        observation_lines.parse_lines(lines, window)
    )


def upsert_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed lines into a copy of the observations; return it with each row's origin."""
    read = Archive(spark, data_dir).read
    warehouse = Warehouse.fresh(spark)
    raw_table = warehouse.table("raw_observations")
    raw_table.publish(
        raw_table.stage_in_place(load.to_storage_schema(read("raw_observations")))
    )
    delivery.upsert_readings(
        warehouse, read("observation_lines"), read("configured_stations")
    )
    return warehouse.read("raw_observations").select(*OBSERVATION_FIELDS, "origin")
