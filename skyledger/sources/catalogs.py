"""Built-in lookup tables and the user-configured station list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.relational import literal_rows

# Daily elements supported by the mart: code, description, raw value scale factor, unit.
ELEMENTS = [
    ("TMAX", "Maximum temperature", 0.1, "C"),
    ("TMIN", "Minimum temperature", 0.1, "C"),
    ("TAVG", "Average daily temperature", 0.1, "C"),
    ("PRCP", "Precipitation", 0.1, "mm"),
    ("SNOW", "Snowfall", 1.0, "mm"),
    ("SNWD", "Snow depth", 1.0, "mm"),
    ("AWND", "Average daily wind speed", 0.1, "m/s"),
]

# Quality flags that a source can set on a reading: code, description.
QUALITY_FLAGS = [
    ("D", "failed duplicate check"),
    ("G", "failed gap check"),
    ("I", "failed internal consistency check"),
    ("K", "failed streak/frequent-value check"),
    ("L", "failed check on length of multiday period"),
    ("M", "failed megaconsistency check"),
    ("N", "failed naught check"),
    ("O", "failed climatological outlier check"),
    ("R", "failed lagged range check"),
    ("S", "failed spatial consistency check"),
    ("T", "failed temporal consistency check"),
    ("W", "temperature too warm for snow"),
    ("X", "failed bounds check"),
    ("Z", "flagged by official Datzilla investigation"),
]


def element_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in `element_metadata` table."""
    return literal_rows(spark, ELEMENTS, schemas.ELEMENT_METADATA)


def quality_flag_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in `quality_flag_metadata` table."""
    return literal_rows(spark, QUALITY_FLAGS, schemas.QUALITY_FLAG_METADATA)


def configured_stations(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a `configured_stations` table from (city, station ID) pairs, keeping duplicates."""
    return spark.createDataFrame(list(pairs), schemas.CONFIGURED_STATIONS)


def read_configured_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read a `configured_stations` table from a CSV file with the header `city,station_id`."""
    reader = spark.read.schema(schemas.CONFIGURED_STATIONS)
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
