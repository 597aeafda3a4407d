"""Climate summaries of station-days: by month, city, region, grid cell and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import truncate_to_month
from skyledger.functions.measures import (
    MEASURES,
    midpoint_temperature,
    has_plausible_high_and_low,
    is_plausible_temperature,
    tenths,
)
from skyledger.functions.rules import first_matching_rule
from skyledger.functions.text import country_code
from skyledger.operators.joins import hint_broadcast, join_per_station
from skyledger.operators.relational import top_per_group
from skyledger.operators.series import WET_DAY_MM
from skyledger.schemas import CITY_DAY, STATION_DAY


def monthly_station_summary(days: DataFrame) -> DataFrame:
    """Compute means, extremes, totals and day counts per station and month, without filtering."""
    is_wet = tenths("precipitation_mm") >= tenths(WET_DAY_MM)
    return days.groupBy("station_id", truncate_to_month().alias("month")).agg(
        F.count("*").cast("int").alias("day_count"),
        F.avg("tmax_c").alias("mean_tmax_c"),
        F.avg("tmin_c").alias("mean_tmin_c"),
        F.avg("avg_wind_speed_ms").alias("mean_wind_ms"),
        F.max("tmax_c").alias("highest_tmax_c"),
        F.min("tmin_c").alias("lowest_tmin_c"),
        F.max("snow_depth_mm").alias("max_snow_depth_mm"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.sum("snowfall_mm").alias("total_snowfall_mm"),
        F.count_if(is_wet).cast("int").alias("wet_days"),
        F.count_if(F.col("tmin_c") < 0).cast("int").alias("frost_days"),
    )


def city_daily_weather(measures: DataFrame, target_stations: DataFrame) -> DataFrame:
    """Average station measures per city and day. A station counts once in each of its cities."""
    city_stations = (
        target_stations.select("city", "station_id").dropna(subset="city").distinct()
    )
    warmest_sort_key = F.when(
        F.col("tmax_c").isNotNull(), F.struct(-tenths("tmax_c"), "station_id")
    )
    return (
        join_per_station(measures, city_stations)
        .groupBy(CITY_DAY)
        .agg(
            F.count("*").alias("station_count"),
            *(F.avg(measure).alias(measure) for measure in MEASURES),
            F.min(warmest_sort_key)["station_id"].alias("warmest_station_id"),
        )
    )


def regional_rollup(
    days: DataFrame, sites: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute monthly means by province, by country and overall, weighting daily values equally.

    Sums and counts pre-aggregated per station and month roll up exactly and avoid a distinct count.
    """
    measures = ["tmax_c", "tmin_c", "precipitation_mm"]
    station_months = days.groupBy("station_id", truncate_to_month().alias("month")).agg(
        F.count("*").alias("days"),
        *(F.sum(m).alias(f"sum_{m}") for m in measures),
        *(F.count(m).alias(f"count_{m}") for m in measures),
    )
    group_cols = ["month", "country_code", "province"]
    level = first_matching_rule(
        {
            "all": F.grouping("country_code") == 1,
            "country": F.grouping("province") == 1,
        },
        otherwise="province",
    )
    aggregates = {
        "station_count": F.count("*"),
        "day_count": F.sum("days"),
        **{
            f"mean_{m}": F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}"))
            for m in measures
        },
    }
    country_names = countries.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )
    return (
        join_per_station(station_months, sites)
        .withColumn("country_code", country_code())
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("region_level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .join(hint_broadcast(country_names), "country_code", "left")
        .select(
            "month",
            "region_level",
            "country_code",
            "province",
            "country_name",
            *aggregates,
        )
    )


def gridded_monthly_temperature(
    days: DataFrame, sites: DataFrame, min_days: int = 15
) -> DataFrame:
    """Compute the mean temperature per one-degree cell and month, weighting stations equally."""
    station_months = (
        days.filter(has_plausible_high_and_low())
        .groupBy("station_id", truncate_to_month().alias("month"))
        .agg(F.count("*").alias("days"), F.avg(midpoint_temperature()).alias("mean_c"))
        .filter(F.col("days") >= min_days)
    )
    cell_lat = F.floor("latitude").cast("int").alias("cell_lat")
    cell_lon = F.floor("longitude").cast("int").alias("cell_lon")
    return (
        join_per_station(station_months, sites)
        .groupBy(cell_lat, cell_lon, "month")
        .agg(
            F.count("*").alias("station_count"),
            F.avg("mean_c").alias("mean_temperature_c"),
        )
    )


def degree_days(days: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days per station."""
    above_base = midpoint_temperature() - base_c
    station_months = (
        days.filter(has_plausible_high_and_low())
        .groupBy("station_id", truncate_to_month().alias("month"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.sum(F.greatest(F.lit(0.0), -above_base)).alias("heating_degree_days"),
            F.sum(F.greatest(F.lit(0.0), above_base)).alias("cooling_degree_days"),
        )
    )
    ytd_window = Window.partitionBy("station_id", F.year("month")).orderBy("month")
    return station_months.select(
        "*",
        F.sum("heating_degree_days").over(ytd_window).alias("heating_ytd"),
        F.sum("cooling_degree_days").over(ytd_window).alias("cooling_ytd"),
    )


def station_records(history: DataFrame) -> DataFrame:
    """Return each station's plausible extremes, with occurrence counts and first and last dates."""
    plausible_values = {
        "highest_tmax": F.when(is_plausible_temperature("tmax_c"), F.col("tmax_c")),
        "lowest_tmin": F.when(is_plausible_temperature("tmin_c"), F.col("tmin_c")),
        "most_precipitation": _null_if_negative("precipitation_mm"),
        "most_snowfall": _null_if_negative("snowfall_mm"),
        "deepest_snow": _null_if_negative("snow_depth_mm"),
        "strongest_wind": _null_if_negative("avg_wind_speed_ms"),
    }

    def compute_extreme(name: str) -> Column:
        extreme = F.min(name) if name == "lowest_tmin" else F.max(name)
        return extreme.over(Window.partitionBy("station_id")).alias(f"{name}_record")

    def summarize_record(name: str) -> Column:
        record_date = F.when(
            F.col(name) == F.col(f"{name}_record"), F.col("observation_date")
        )
        return F.struct(
            F.lit(name).alias("record_name"),
            F.max(f"{name}_record").alias("record_value"),
            F.min(record_date).alias("first_date"),
            F.max(record_date).alias("last_date"),
            F.count(record_date).cast("int").alias("times_reached"),
            F.count(name).cast("int").alias("days_compared"),
        )

    # Unpivot last, so the daily rows are sorted once and the aggregation has one group per station.
    return (
        history.select(
            *STATION_DAY,
            *(value.alias(name) for name, value in plausible_values.items()),
        )
        .select("*", *map(compute_extreme, plausible_values))
        .groupBy("station_id")
        .agg(F.array(*map(summarize_record, plausible_values)).alias("records"))
        .select("station_id", F.inline("records"))
        .filter(F.col("days_compared") > 0)
    )


def snow_season_summary(
    history: DataFrame, sites: DataFrame, min_cover_mm: float = 10.0
) -> DataFrame:
    """Summarize snowfall and snow cover per station and snow season.

    A season runs from July to June, or from January to December in the southern hemisphere.
    """
    obs_date = F.col("observation_date")
    last_july = F.add_months(F.trunc(F.add_months(obs_date, -6), "year"), 6)
    season_start = F.when(F.col("latitude") < 0, F.trunc(obs_date, "year")).otherwise(
        last_july
    )
    snowfall = _null_if_negative("snowfall_mm")
    depth = _null_if_negative("snow_depth_mm")
    snowfall_date = F.when(snowfall > 0, obs_date)
    return (
        history.filter(snowfall.isNotNull() | depth.isNotNull())
        .transform(join_per_station, sites, "left")
        .groupBy("station_id", season_start.alias("season_start"))
        .agg(
            F.sum(snowfall).alias("total_snowfall_mm"),
            F.max(depth).alias("max_depth_mm"),
            F.count(snowfall_date).cast("int").alias("snowfall_days"),
            F.min(snowfall_date).alias("first_snowfall"),
            F.max(snowfall_date).alias("last_snowfall"),
            F.count_if(tenths(depth) >= tenths(min_cover_mm))
            .cast("int")
            .alias("cover_days"),
        )
    )


def wettest_days_by_country(days: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the wettest station-days per country and year. Ties go to the earlier date, then id."""
    group_cols = {"country_code": country_code(), "year": F.year("observation_date")}
    precipitation_days = days.filter(F.col("precipitation_mm") > 0).withColumns(
        group_cols
    )
    order_by = [F.desc("precipitation_mm"), "observation_date", "station_id"]
    return top_per_group(
        precipitation_days, list(group_cols), order_by, top_n, "place"
    ).select(
        *group_cols,
        "place",
        "station_id",
        "city",
        "observation_date",
        "precipitation_mm",
    )


def _null_if_negative(measure: str) -> Column:
    return F.when(F.col(measure) >= 0, F.col(measure))
