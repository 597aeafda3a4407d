"""A read-only directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.fixed_width import METADATA_FILES

ARCHIVE_SCHEMAS = {
    "raw_observations": schemas.RAW_OBSERVATIONS,
    "observation_lines": schemas.OBSERVATION_LINES,
    "landed_files": schemas.LANDED_FILES,
    "station_lines": schemas.TEXT_LINES,
    "inventory_lines": schemas.TEXT_LINES,
    "country_lines": schemas.TEXT_LINES,
    "configured_stations": schemas.CONFIGURED_STATIONS,
    "element_metadata": schemas.ELEMENT_METADATA,
    "quality_flag_metadata": schemas.QUALITY_FLAG_METADATA,
    "weather_narratives": schemas.NARRATIVES,
    "model_replies": schemas.MODEL_REPLIES,
}
_FIXED_WIDTH_FILES_BY_TABLE = {file.raw_table: file for file in METADATA_FILES}


@dataclass(frozen=True)
class Archive:
    """Reader for a directory of `ARCHIVE_SCHEMAS` tables. Only requested tables need to exist."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read an archived table, or parse a raw metadata table from archived fixed-width lines."""
        if name in _FIXED_WIDTH_FILES_BY_TABLE:
            file = _FIXED_WIDTH_FILES_BY_TABLE[name]
            return file.cut(self.read(file.line_table))
        reader = self.spark.read.schema(ARCHIVE_SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")
