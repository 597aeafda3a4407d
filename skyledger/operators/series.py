"""Time-series operations on station-days: gaps, runs, rolling windows and climate normals.

These functions use windows partitioned by station. Their input has one row per station and day, so
partition size is bounded by the number of days, regardless of how many readings the station sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.dates import day_of_leap_year
from skyledger.functions.measures import is_plausible_temperature, tenths
from skyledger.operators.relational import unpivot_values
from skyledger.schemas import STATION_DAY

TEMPERATURE_SERIES = ["tmax_c", "tmin_c"]
WET_DAY_MM = 1.0
_DAYS_IN_LEAP_YEAR = 366


def station_date_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window per station and `keys`. Range frames count calendar days."""
    return Window.partitionBy("station_id", *keys).orderBy(
        F.unix_date("observation_date")
    )


def value_on_adjacent_day(offset: int, column: str, window: WindowSpec) -> Column:
    """Return the previous (-1) or next (1) calendar day's value, or null if that day has no row."""
    adjacent_date = F.lead("observation_date", offset).over(window)
    is_adjacent = F.datediff(adjacent_date, "observation_date") == offset
    return F.when(is_adjacent, F.lead(column, offset).over(window))


def temperature_series(days: DataFrame) -> DataFrame:
    """Unpivot the non-null highs and lows into `measure_name` and `value_c` columns."""
    values = {measure: F.col(measure) for measure in TEMPERATURE_SERIES}
    return unpivot_values(days, STATION_DAY, values, "measure_name", "value_c")


def consecutive_runs(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each run of consecutive dates per station and `keys` (gaps and islands)."""
    run_key = F.date_sub(
        "observation_date", F.row_number().over(station_date_window(*keys))
    )
    return (
        rows.withColumn("run", run_key)
        .groupBy("station_id", *keys, "run")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            *aggregates,
        )
        .drop("run")
    )


def find_reporting_gaps(days: DataFrame) -> DataFrame:
    """Find the missing date ranges between each station's first and last day."""
    next_date = F.lead("observation_date").over(station_date_window())
    return days.select(
        "station_id",
        F.date_add("observation_date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, "observation_date") - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def rolling_weather(days: DataFrame) -> DataFrame:
    """Compute trailing means and totals over calendar days, and the days since the last wet day."""
    window = station_date_window()
    window_7d = window.rangeBetween(-6, 0)
    window_30d = window.rangeBetween(-29, 0)
    wet_date = F.when(
        tenths("precipitation_mm") >= tenths(WET_DAY_MM), F.col("observation_date")
    )
    return days.select(
        *STATION_DAY,
        F.avg("tmax_c").over(window_7d).alias("mean_tmax_7d_c"),
        F.sum("precipitation_mm").over(window_30d).alias("precipitation_30d_mm"),
        F.count("precipitation_mm")
        .over(window_30d)
        .cast("int")
        .alias("precipitation_days_30d"),
        (F.col("tmax_c") - value_on_adjacent_day(-1, "tmax_c", window)).alias(
            "tmax_change_c"
        ),
        F.datediff("observation_date", F.max(wet_date).over(window)).alias(
            "days_since_wet"
        ),
    )


def weather_spells(
    days: DataFrame,
    hot_threshold_c: float = 30.0,
    cold_threshold_c: float = -15.0,
    min_wave_days: int = 3,
    min_dry_days: int = 10,
) -> DataFrame:
    """Find heat waves, cold waves and dry spells, each with its peak value."""
    precipitation = tenths("precipitation_mm")
    values = {
        "hot": F.when(tenths("tmax_c") >= tenths(hot_threshold_c), F.col("tmax_c")),
        "cold": F.when(tenths("tmin_c") <= tenths(cold_threshold_c), F.col("tmin_c")),
        "dry": F.when(
            (precipitation >= 0) & (precipitation < tenths(WET_DAY_MM)),
            F.col("precipitation_mm"),
        ),
    }
    spell_type = F.col("spell_type")
    peak = F.when(spell_type == "cold", F.min("value")).otherwise(F.max("value"))
    return (
        unpivot_values(days, STATION_DAY, values, "spell_type", "value")
        .transform(consecutive_runs, ["spell_type"], peak.alias("peak_value"))
        .filter(
            F.col("day_count")
            >= F.when(spell_type == "dry", min_dry_days).otherwise(min_wave_days)
        )
    )


def temperature_anomalies(
    history: DataFrame, half_width_days: int = 7, min_baseline_days: int = 20
) -> DataFrame:
    """Compare each plausible high with the station's mean for that time of year, over all years.

    The baseline window wraps around the year boundary. Days near the boundary are duplicated with
    their day of year shifted by a full year, so a single range window computes every baseline.
    """
    day_number = F.col("day_number")
    wrapped_day_numbers = (
        F.when(
            day_number <= half_width_days,
            F.array(day_number, day_number + _DAYS_IN_LEAP_YEAR),
        )
        .when(
            day_number > _DAYS_IN_LEAP_YEAR - half_width_days,
            F.array(day_number, day_number - _DAYS_IN_LEAP_YEAR),
        )
        .otherwise(F.array(day_number))
    )
    day_of_year_window = Window.partitionBy("station_id").orderBy("place")
    baseline_window = day_of_year_window.rangeBetween(-half_width_days, half_width_days)
    baseline_days = F.count("*").over(baseline_window).cast("int")
    normal = F.when(
        baseline_days >= min_baseline_days, F.avg("tmax_c").over(baseline_window)
    )
    return (
        history.filter(is_plausible_temperature("tmax_c"))
        .withColumn("day_number", day_of_leap_year())
        .withColumn("place", F.explode(wrapped_day_numbers))
        .withColumns({"baseline_days": baseline_days, "normal_tmax_c": normal})
        .filter(F.col("place") == day_number)
        .select(*STATION_DAY, "tmax_c", "baseline_days", "normal_tmax_c")
        .withColumn("anomaly_c", F.col("tmax_c") - F.col("normal_tmax_c"))
    )
