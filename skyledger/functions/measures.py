"""Mart measure definitions and helpers for comparing them exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_BOUNDS, ValueBounds

# Maps element codes to mart columns, in the mart's column order.
ELEMENT_COLUMNS = {
    "TMAX": "tmax_c",
    "TMIN": "tmin_c",
    "TAVG": "tavg_c",
    "PRCP": "precipitation_mm",
    "SNOW": "snowfall_mm",
    "SNWD": "snow_depth_mm",
    "AWND": "avg_wind_speed_ms",
}
MEASURES = list(ELEMENT_COLUMNS.values())
TEMPERATURE_ELEMENTS = ["TMAX", "TMIN", "TAVG"]
PRECIPITATION_ELEMENTS = ["PRCP", "SNOW", "SNWD"]

# Unit labels used in narratives.
DISPLAY_UNITS = {
    "tmax_c": "°C",
    "tmin_c": "°C",
    "tavg_c": "°C",
    "precipitation_mm": "mm",
    "snowfall_mm": "mm",
    "snow_depth_mm": "mm",
    "avg_wind_speed_ms": "m/s",
}


def tenths(value: Column | str | float) -> Column:
    """Convert a measure or threshold to tenths of its unit.

    Stations report whole tenths, but `-174 * 0.1` is `-17.400000000000002`. Comparing in tenths
    prevents floating-point error from affecting ties and threshold checks.
    """
    if isinstance(value, (int, float)):
        return F.lit(round(value * 10.0, 6))
    return F.rint((F.col(value) if isinstance(value, str) else value) * 10)


def is_plausible_temperature(
    value: Column | str, bounds: ValueBounds = DEFAULT_BOUNDS
) -> Column:
    """Check whether a temperature is within `bounds`. Null input returns null."""
    lower = tenths(bounds.lowest_temperature_c)
    upper = tenths(bounds.highest_temperature_c)
    return tenths(value).between(lower, upper)


def has_plausible_high_and_low() -> Column:
    """Check whether the daily maximum and minimum temperatures are both plausible."""
    return is_plausible_temperature("tmax_c") & is_plausible_temperature("tmin_c")


def midpoint_temperature() -> Column:
    """Return the mean of the daily maximum and minimum temperatures."""
    return (F.col("tmax_c") + F.col("tmin_c")) / 2


def range_failure_conditions(bounds: ValueBounds = DEFAULT_BOUNDS) -> dict[str, Column]:
    """Map each range check to its failure condition on `element` and `normalized_value`."""
    element = F.col("element")
    value = F.col("normalized_value")
    below_minimum = tenths(value) < tenths(bounds.least_precipitation_mm)
    out_of_range = ~is_plausible_temperature(value, bounds)
    return {
        "temperature_range": element.isin(TEMPERATURE_ELEMENTS) & out_of_range,
        "non_negative_precipitation": element.isin(PRECIPITATION_ELEMENTS)
        & below_minimum,
    }
