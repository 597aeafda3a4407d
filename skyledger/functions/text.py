"""Cleaning and strict parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST_SPACE_CODE_POINT = 0x3000
_WHITE_SPACE = "".join(
    c for c in map(chr, range(_LAST_SPACE_CODE_POINT + 1)) if c.isspace()
)

# A plain cast also accepts "NaN", "Infinity", "1.5d" and numbers padded with control characters.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if it is invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer, returning null if it is invalid or overflows `data_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def word_pattern(*alternatives: str) -> str:
    """Build a case-insensitive regex that matches any of `alternatives` as whole words."""
    return rf"(?i)(?<!\p{{L}})(?:{'|'.join(alternatives)})(?!\p{{L}})"


def country_code(station_id_col: str = "station_id") -> Column:
    """Extract the country code from the first two characters of a station id."""
    return F.substring(station_id_col, 1, 2)
