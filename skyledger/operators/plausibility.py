"""Detect data quality issues in each station's time series that the source did not flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import tenths
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.relational import explode_matching_rules
from skyledger.operators.series import (
    TEMPERATURE_SERIES,
    station_date_window,
    consecutive_runs,
    value_on_adjacent_day,
    temperature_series,
)
from skyledger.schemas import STATION_DAY


def find_cross_measure_conflicts(
    days: DataFrame, warm_snow_c: float = 7.0
) -> DataFrame:
    """Return one row per station-day and violated cross-measure consistency rule."""
    measure_cols = ["tmax_c", "tmin_c", "tavg_c", "precipitation_mm", "snowfall_mm"]
    tmax, tmin, tavg, precipitation, snowfall = map(tenths, measure_cols)
    rules = {
        "tmin_above_tmax": tmin > tmax,
        "tavg_outside_range": (tavg > tmax) | (tavg < tmin),
        "warm_snow": (snowfall > 0) & (tmin >= tenths(warm_snow_c)),
        "snow_without_precipitation": (snowfall > 0) & (precipitation == 0),
    }
    return explode_matching_rules(days, rules, "rule_name").select(
        *STATION_DAY, "rule_name", *measure_cols
    )


def stuck_sensor_streaks(days: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with an identical high or low."""
    candidates = _mask_non_repeated_temperatures(days) if min_days > 1 else days
    return (
        consecutive_runs(temperature_series(candidates), ["measure_name", "value_c"])
        .filter(F.col("day_count") >= min_days)
        .select(
            "station_id",
            "measure_name",
            "start_date",
            "end_date",
            "day_count",
            "value_c",
        )
    )


def _mask_non_repeated_temperatures(days: DataFrame) -> DataFrame:
    """Null out highs and lows that match neither adjacent day, as they only form one-day runs."""

    def null_unless_repeated(measure: str) -> Column:
        adjacent_values = [
            value_on_adjacent_day(offset, measure, station_date_window())
            for offset in (-1, 1)
        ]
        return F.when(F.col(measure).isin(adjacent_values), F.col(measure)).alias(
            measure
        )

    days_with_temperature = days.dropna(how="all", subset=TEMPERATURE_SERIES)
    return days_with_temperature.select(
        *STATION_DAY, *map(null_unless_repeated, TEMPERATURE_SERIES)
    )


def find_temperature_spikes(days: DataFrame, threshold_c: float = 15.0) -> DataFrame:
    """Find highs and lows at least `threshold_c` above both adjacent days or below both."""
    window = station_date_window("measure_name")
    deltas = [tenths("value_c") - tenths(column) for column in ("previous_c", "next_c")]
    threshold = tenths(threshold_c)
    direction = first_matching_rule(
        {
            "up": (deltas[0] >= threshold) & (deltas[1] >= threshold),
            "down": (deltas[0] <= -threshold) & (deltas[1] <= -threshold),
        }
    )
    adjacent_cols = {
        "previous_c": value_on_adjacent_day(-1, "value_c", window),
        "next_c": value_on_adjacent_day(1, "value_c", window),
    }
    return (
        temperature_series(days)
        .withColumns(adjacent_cols)
        .select(
            *STATION_DAY,
            "measure_name",
            direction.alias("direction"),
            "value_c",
            *adjacent_cols,
        )
        .dropna(subset="direction")
    )


def find_climatological_outliers(
    history: DataFrame, max_score: float = 6.0, min_values: int = 25
) -> DataFrame:
    """Find highs and lows more than `max_score` median absolute deviations from the monthly median.

    Values are grouped by station, measure and calendar month across all years, so a group grows by
    at most 31 values a year. Medians are exact and computed in tenths so that a value exactly at
    the threshold is not reported.
    """
    window = Window.partitionBy("station_id", "measure_name", "calendar_month")
    deviation = tenths("value_c") - F.col("median")
    mad = F.col("mad")
    return (
        temperature_series(history)
        .withColumn("calendar_month", F.month("observation_date"))
        .withColumns(
            {
                "median": F.median(tenths("value_c")).over(window),
                "size": F.count("*").over(window),
            }
        )
        .filter(F.col("size") >= min_values)
        .withColumn("mad", F.median(F.abs(deviation)).over(window))
        .filter((mad > 0) & (F.abs(deviation) > max_score * mad))
        .select(
            *STATION_DAY,
            "measure_name",
            "value_c",
            (F.col("median") / 10).alias("median_c"),
            (mad / 10).alias("mad_c"),
            (deviation / mad).alias("score"),
        )
    )
