"""Staging: cast and rename the columns of raw tables without dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import DateWindow
from skyledger.functions.text import empty_to_null, parse_decimal, parse_integer


def filter_date_window(
    df: DataFrame, window: DateWindow, date_col: str = "obs_date"
) -> DataFrame:
    """Return the rows whose `date_col` falls within the date window."""
    return df.filter(window.contains(date_col))


def stage_observations(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert raw observations to readings: trim strings, null out blanks and cast values to int.

    An empty station id stays empty. Columns in `passthrough_cols` are included unchanged.
    """
    return raw_df.select(
        F.trim("station_id").alias("station_id"),
        F.col("obs_date").alias("observation_date"),
        empty_to_null(F.trim("element")).alias("element"),
        F.col("obs_value").try_cast("int").alias("raw_value"),
        empty_to_null(F.trim("mflag")).alias("measurement_flag"),
        empty_to_null(F.trim("qflag")).alias("quality_flag"),
        empty_to_null(F.trim("sflag")).alias("source_flag"),
        empty_to_null(F.trim("obs_time")).alias("observation_time"),
        *passthrough_cols,
    )


def stage_stations(raw_df: DataFrame) -> DataFrame:
    """Cast the station columns. Blank fields other than the id and the name become null."""
    return raw_df.select(
        "station_id",
        *(
            parse_decimal(F.col(c)).alias(c)
            for c in ("latitude", "longitude", "elevation")
        ),
        empty_to_null(F.col("state")).alias("province"),
        "station_name",
        *(
            empty_to_null(F.col(c)).alias(c)
            for c in ("gsn_flag", "hcn_crn_flag", "wmo_id")
        ),
    )


def stage_inventory(raw_df: DataFrame) -> DataFrame:
    """Cast the inventory columns. Reversed and overlapping year ranges are left unchanged."""
    return raw_df.select(
        "station_id",
        *(parse_decimal(F.col(c)).alias(c) for c in ("latitude", "longitude")),
        "element",
        *(parse_integer(F.col(c), "int").alias(c) for c in ("first_year", "last_year")),
    )


def stage_configured_stations(configured_stations: DataFrame) -> DataFrame:
    """Select the city and station id of each configured station, unchanged."""
    return configured_stations.select("city", "station_id")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with no quality flag. Any flag, even an unknown one, excludes a row."""
    return readings.filter(F.col("quality_flag").isNull())
