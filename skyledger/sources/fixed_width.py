"""Layouts and parsing for the three fixed-width metadata files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip


@dataclass(frozen=True)
class FixedWidthFile:
    """A metadata file's landing file name, archive table, raw table and field layout.

    `fields` maps each field to its start and end positions (1-based, inclusive). An end position
    of None means the end of the line.
    """

    file_name: str
    line_table: str
    raw_table: str
    fields: dict[str, tuple[int, int | None]]

    def cut(self, lines_df: DataFrame) -> DataFrame:
        """Parse each `line` into trimmed string columns. Blank or missing fields are empty."""
        fields = (
            strip(_slice_line(*span)).alias(name) for name, span in self.fields.items()
        )
        return lines_df.select(*fields)


def _slice_line(start: int, end: int | None) -> Column:
    if end is None:
        return F.substr("line", F.lit(start))
    return F.substring("line", start, end - start + 1)


STATIONS = FixedWidthFile(
    "stations.txt",
    "station_lines",
    "raw_stations",
    {
        "station_id": (1, 11),
        "latitude": (13, 20),
        "longitude": (22, 30),
        "elevation": (32, 37),
        "state": (39, 40),
        "station_name": (42, 71),
        "gsn_flag": (73, 75),
        "hcn_crn_flag": (77, 79),
        "wmo_id": (81, 85),
    },
)
INVENTORY = FixedWidthFile(
    "inventory.txt",
    "inventory_lines",
    "raw_inventory",
    {
        "station_id": (1, 11),
        "latitude": (13, 20),
        "longitude": (22, 30),
        "element": (32, 35),
        "first_year": (37, 40),
        "last_year": (42, 45),
    },
)
COUNTRIES = FixedWidthFile(
    "countries.txt",
    "country_lines",
    "raw_countries",
    {"country_code": (1, 2), "country_name": (4, None)},
)
METADATA_FILES = (STATIONS, INVENTORY, COUNTRIES)
