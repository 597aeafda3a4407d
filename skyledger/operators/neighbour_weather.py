"""Outlier detection, correlation, gap filling and event clustering across neighbouring stations.

`neighbours` comes from `proximity.find_nearest_neighbours`, so it has few rows per station.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.dates import truncate_to_month
from skyledger.functions.measures import is_plausible_temperature, tenths
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.components import label_components
from skyledger.operators.joins import salted_join, hint_shuffle_join
from skyledger.operators.relational import computed_once
from skyledger.operators.series import station_date_window
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize

_STATION_MONTH_KEY = ["station_id", "month"]


def pair_neighbour_days(
    series: DataFrame, value_column: str, neighbours: DataFrame
) -> DataFrame:
    """Pair each daily value with every non-null `neighbour_value` for the same day.

    `value_column` holds a measure or a struct of measures. Each station-month is shuffled once per
    neighbour, so values are encoded as two-byte tenths wherever the encoding is lossless.
    """
    data_type = series.schema[value_column].dataType
    fields = data_type.names if isinstance(data_type, StructType) else []
    measures = [F.col(value_column)[field] for field in fields] or [F.col(value_column)]
    station_months = _pack_as_tenths(series, value_column, measures)

    def unpack_value(packed: Column, index: Column) -> Column:
        decoded_measures = [
            F.get(packed[f"tenths_{n}"], index) * 0.1 for n in range(len(measures))
        ]
        decoded_value = (
            F.struct(*decoded_measures) if fields else decoded_measures[0]
        ).cast(data_type)
        is_lossless = F.get(packed["fits"], index)
        exact_value = F.get(packed["exact"], index)
        return F.when(is_lossless, decoded_value).otherwise(exact_value)

    # Build the hash table on the unreplicated months to avoid sorting and spilling the larger side.
    neighbour_months = station_months.toDF("neighbour_id", "month", "theirs")
    neighbour_day_index = F.array_position("theirs.days", F.col("day")).cast("int") - 1
    return (
        station_months.join(
            hint_shuffle_join(neighbours.select("station_id", "neighbour_id")),
            "station_id",
        )
        .join(neighbour_months.hint("shuffle_hash"), ["neighbour_id", "month"])
        .select("*", F.posexplode("packed.days").alias("place", "day"))
        .filter(neighbour_day_index >= 0)
        .select(
            "station_id",
            "neighbour_id",
            F.date_add("month", "day").alias("observation_date"),
            unpack_value(F.col("packed"), F.col("place")).alias(value_column),
            unpack_value(F.col("theirs"), neighbour_day_index).alias("neighbour_value"),
        )
        .filter(F.col("neighbour_value").isNotNull())
    )


def _pack_as_tenths(
    series: DataFrame, value_column: str, measures: list[Column]
) -> DataFrame:
    """Encode each station-month as `packed` arrays: 0-based `days` and `tenths_<n>` per measure.

    `fits` flags the losslessly encoded values. The rest are stored unchanged in `exact`.
    """
    encoded_measures = [tenths(measure).try_cast("smallint") for measure in measures]
    round_trip_checks = (
        measure.eqNullSafe(encoded * 0.1)
        for measure, encoded in zip(measures, encoded_measures)
    )
    is_lossless = reduce(and_, round_trip_checks, F.col(value_column).isNotNull())
    field_names = [f"tenths_{n}" for n in range(len(measures))]
    entry = F.struct(
        (F.dayofmonth("observation_date") - 1).cast("tinyint").alias("days"),
        *(encoded.alias(name) for encoded, name in zip(encoded_measures, field_names)),
        is_lossless.alias("fits"),
        F.when(~is_lossless, F.col(value_column)).alias("exact"),
    )
    station_months = series.groupBy(
        "station_id", truncate_to_month().alias("month")
    ).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.bool_and(is_lossless).alias("all_fit"),
    )
    packed = F.struct(
        *(
            F.col("entries")[name].alias(name)
            for name in ["days", *field_names, "fits"]
        ),
        F.when(~F.col("all_fit"), F.col("entries.exact")).alias("exact"),
    )
    return materialize(
        station_months.select(*_STATION_MONTH_KEY, packed.alias("packed")),
        "station-months",
    )


def attach_neighbour_values(
    series: DataFrame, value_column: str, neighbours: DataFrame
) -> DataFrame:
    """Add `nearby`, an array of the neighbours' same-day `value` and `distance_m`, to each row."""
    station_months = _pack_by_month(series)
    neighbours_by_month = (
        _join_neighbour_months(
            station_months.select(_STATION_MONTH_KEY),
            station_months,
            value_column,
            neighbours,
        )
        .groupBy(_STATION_MONTH_KEY)
        .agg(F.collect_list(F.struct("distance_m", "their_days")).alias("gathered"))
    )

    def get_same_day_value(neighbour: Column) -> Column:
        neighbour_value = F.try_element_at(
            neighbour["their_days"], F.col("observation_date")
        )
        return F.struct(
            neighbour_value.alias("value"), neighbour["distance_m"].alias("distance_m")
        )

    neighbour_values = F.transform(
        F.coalesce("gathered", F.array()), get_same_day_value
    )
    non_null_values = F.filter(
        neighbour_values, lambda neighbour: neighbour["value"].isNotNull()
    )
    return (
        station_months.join(
            hint_shuffle_join(neighbours_by_month), _STATION_MONTH_KEY, "left"
        )
        .select("station_id", F.inline("days"), "gathered")
        .select(*series.columns, non_null_values.alias("nearby"))
    )


def _pack_by_month(series: DataFrame) -> DataFrame:
    """Pack daily rows by station and month, so neighbour joins shuffle about 30x fewer rows."""
    day_struct = F.struct(
        [column for column in series.columns if column != "station_id"]
    )
    grouped = series.groupBy("station_id", truncate_to_month().alias("month"))
    return materialize(
        grouped.agg(F.collect_list(day_struct).alias("days")), "station-months"
    )


def _join_neighbour_months(
    target_months: DataFrame,
    station_months: DataFrame,
    value_column: str,
    neighbours: DataFrame,
) -> DataFrame:
    """Join each target station-month to its neighbours, adding the date-to-value map `their_days`.

    Including the month in the join key limits skew when many stations share a neighbour.
    """
    values_by_date = F.map_from_arrays(
        "days.observation_date", f"days.{value_column}"
    ).alias("their_days")
    neighbour_months = station_months.select(
        F.col("station_id").alias("neighbour_id"), "month", values_by_date
    )
    pairs = target_months.join(hint_shuffle_join(neighbours), "station_id")
    return pairs.join(hint_shuffle_join(neighbour_months), ["neighbour_id", "month"])


def find_spatial_outliers(
    days: DataFrame,
    neighbours: DataFrame,
    threshold_c: float = 10.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return daily highs more than `threshold_c` from the neighbours' median high that day."""
    highs = days.select(*STATION_DAY, "tmax_c").dropna(subset="tmax_c")
    neighbour_count = F.size("others")
    lower = F.expr("others[(size(others) - 1) div 2]")
    upper = F.expr("others[size(others) div 2]")
    median_tenths = F.when(neighbour_count > 0, (tenths(lower) + tenths(upper)) / 2)
    difference_tenths = tenths("tmax_c") - median_tenths
    return (
        attach_neighbour_values(highs, "tmax_c", neighbours)
        .transform(computed_once, others=F.sort_array("nearby.value"))
        .filter(
            (neighbour_count >= min_neighbours)
            & (F.abs(difference_tenths) > tenths(threshold_c))
        )
        .select(
            *highs.columns,
            neighbour_count.alias("neighbour_count"),
            (median_tenths / 10).alias("neighbour_median_c"),
            (difference_tenths / 10).alias("difference_c"),
        )
    )


def neighbour_correlations(
    days: DataFrame, neighbours: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the correlation and mean differences of plausible highs for each neighbour pair."""
    highs = days.filter(is_plausible_temperature("tmax_c")).select(
        *STATION_DAY, "tmax_c"
    )
    tmax = F.col("tmax_c")
    neighbour_tmax = F.col("neighbour_value")
    both_vary = (F.min(tmax) < F.max(tmax)) & (
        F.min(neighbour_tmax) < F.max(neighbour_tmax)
    )
    # `corr` divides by zero for a constant series, which is an error in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop(tmax, neighbour_tmax),
        F.stddev_pop(tmax) * F.stddev_pop(neighbour_tmax),
    )
    return (
        pair_neighbour_days(highs, "tmax_c", neighbours)
        .groupBy("station_id", "neighbour_id")
        .agg(
            F.count(neighbour_tmax).cast("int").alias("shared_days"),
            F.when(both_vary, correlation).alias("correlation"),
            F.avg(tmax - neighbour_tmax).alias("mean_difference_c"),
            F.avg(F.abs(tmax - neighbour_tmax)).alias("mean_abs_difference_c"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def fill_temperature_gaps(
    days: DataFrame,
    neighbours: DataFrame,
    max_interpolated_days: int = 3,
    min_distance_m: int = 1000,
) -> DataFrame:
    """Impute missing daily highs between each station's first and last observed high.

    Short gaps are linearly interpolated in time. Longer gaps use the neighbours' observed highs,
    weighted by inverse squared distance. Imputed values are never used to impute other values.
    """
    dense_series = _interpolate_short_gaps(days, max_interpolated_days)

    def compute_weight(neighbour: Column) -> Column:
        return F.pow(F.greatest(neighbour["distance_m"], F.lit(min_distance_m)), -2)

    weighted_mean = F.try_divide(
        F.aggregate(
            "nearby", F.lit(0.0), lambda acc, x: acc + compute_weight(x) * x["value"]
        ),
        F.aggregate("nearby", F.lit(0.0), lambda acc, x: acc + compute_weight(x)),
    )
    filled_value = F.coalesce("observed_c", "bridged_c", weighted_mean)
    fill_method = first_matching_rule(
        {
            "observed": F.col("observed_c").isNotNull(),
            "interpolated": F.col("bridged_c").isNotNull(),
            "neighbours": F.col("tmax_c").isNotNull(),
        },
        otherwise="unfilled",
    )
    return (
        attach_neighbour_values(dense_series, "observed_c", neighbours)
        .withColumn("tmax_c", filled_value)
        .select(*STATION_DAY, "tmax_c", fill_method.alias("fill_method"))
    )


def _interpolate_short_gaps(days: DataFrame, max_interpolated_days: int) -> DataFrame:
    """Densify each station's `observed_c` series and interpolate short gaps into `bridged_c`."""
    tmax = F.col("tmax_c")
    day_offset = F.col("step")
    span = F.col("span")
    days_to_next = F.datediff(
        F.lead("observation_date").over(station_date_window()), "observation_date"
    )
    in_short_gap = (day_offset > 0) & (span - 1 <= max_interpolated_days)
    return (
        days.dropna(subset="tmax_c")
        .withColumns(
            {
                "span": F.coalesce(days_to_next, F.lit(1)),
                "next": F.lead(tmax).over(station_date_window()),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "station_id",
            F.date_add("observation_date", day_offset).alias("observation_date"),
            F.when(day_offset == 0, tmax).alias("observed_c"),
            F.when(
                in_short_gap, tmax + (F.col("next") - tmax) * day_offset / span
            ).alias("bridged_c"),
        )
    )


def heavy_rain_events(
    days: DataFrame, neighbours: DataFrame, threshold_mm: float = 20.0
) -> DataFrame:
    """Group heavy-rain station-days into events using connected components.

    Edges link rows at the same or neighbouring stations that are at most one day apart.
    """
    heavy_days = days.filter(tenths("precipitation_mm") >= tenths(threshold_mm))
    node_id = F.monotonically_increasing_id().alias("node")
    heavy_days = materialize(
        heavy_days.select(*STATION_DAY, "precipitation_mm", node_id), "heavy-rain"
    )

    src_nodes = heavy_days.select(*STATION_DAY, F.col("node").alias("a"))
    adjacent_dates = F.array(
        *(F.date_add("observation_date", offset) for offset in (-1, 0, 1))
    )
    neighbour_candidates = src_nodes.join(
        hint_shuffle_join(neighbours), "station_id"
    ).select(
        F.col("neighbour_id").alias("station_id"),
        F.explode(adjacent_dates).alias("observation_date"),
        "a",
    )
    next_day_candidates = src_nodes.withColumn(
        "observation_date", F.date_add("observation_date", 1)
    )
    dst_nodes = heavy_days.select(*STATION_DAY, F.col("node").alias("b"))
    # Salt the join: co-located stations share neighbours, whose station-days become hot keys.
    edges = salted_join(
        neighbour_candidates.unionByName(next_day_candidates),
        hint_shuffle_join(dst_nodes),
        STATION_DAY,
        ["a"],
    )

    sort_key = F.struct("observation_date", "station_id")
    return (
        label_components(heavy_days, edges)
        .groupBy("component")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.min_by("station_id", sort_key).alias("first_station_id"),
            F.max("observation_date").alias("end_date"),
            F.countDistinct("station_id").alias("station_count"),
            F.count("*").alias("day_count"),
            F.max("precipitation_mm").alias("peak_mm"),
            F.sum("precipitation_mm").alias("total_mm"),
        )
        .drop("component")
    )
