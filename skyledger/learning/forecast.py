"""Forecast tomorrow's high with one regression of the day-over-day change across all stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import season_angle
from skyledger.functions.measures import is_plausible_temperature
from skyledger.learning.linear import (
    clip_feature,
    fit_weights,
    build_least_squares_estimator,
    predict_linear,
)
from skyledger.operators.joins import join_per_station
from skyledger.operators.series import station_date_window, value_on_adjacent_day
from skyledger.schemas import STATION_DAY

_OUTPUT_COLUMNS = [*STATION_DAY, "actual_c", "previous_c"]
# If yesterday deviates from its weekly mean by more than this, a data error is the likelier cause.
_TYPICAL_CHANGE_C = 10.0


def build_forecast_examples(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Build an example for each plausible high whose previous day also has one.

    The features use only data available by the end of the previous day.
    """
    station_window = station_date_window()

    def trailing_mean(column: str, window_days: int) -> Column:
        # Spark recomputes a sliding frame for every row, but updates a running total incrementally.
        end_window, start_window = (
            station_window.rangeBetween(Window.unboundedPreceding, -n)
            for n in (1, window_days + 1)
        )
        total, count = F.sum(column), F.count(column)
        window_sum = total.over(end_window) - F.coalesce(
            total.over(start_window), F.lit(0.0)
        )
        return F.try_divide(
            window_sum, count.over(end_window) - count.over(start_window)
        )

    lag_columns = {
        "previous_c": value_on_adjacent_day(-1, "tmax_c", station_window),
        "previous_low": value_on_adjacent_day(-1, "low", station_window),
        "previous_rain": value_on_adjacent_day(-1, "precipitation_mm", station_window),
        "high_2d": trailing_mean("tmax_c", 2),
        "high_7d": trailing_mean("tmax_c", 7),
        "high_21d": trailing_mean("tmax_c", 21),
        "low_21d": trailing_mean("low", 21),
    }
    mean_reversion = {
        days: F.col(f"high_{days}d") - F.col("previous_c") for days in (2, 7, 21)
    }
    scaled_latitude = clip_feature(F.col("latitude") / 90, 1.0)
    features = {
        **{f"pull_to_{days}d_mean": delta for days, delta in mean_reversion.items()},
        "excess_swing": mean_reversion[7]
        - clip_feature(mean_reversion[7], _TYPICAL_CHANGE_C),
        "low_departure": clip_feature(
            F.col("previous_low") - F.col("low_21d"), _TYPICAL_CHANGE_C
        ),
        "was_wet": clip_feature((F.col("previous_rain") > 0).cast("double"), 1.0),
        "season_sin": scaled_latitude * F.sin(season_angle()),
        "season_cos": scaled_latitude * F.cos(season_angle()),
    }
    return (
        history.filter(is_plausible_temperature("tmax_c"))
        .withColumn("low", F.when(is_plausible_temperature("tmin_c"), F.col("tmin_c")))
        .withColumns(lag_columns)
        .dropna(subset="previous_c")
        .transform(join_per_station, stations, "left")
        .withColumns({"actual_c": F.col("tmax_c"), **features})
        .select(*_OUTPUT_COLUMNS, *features)
    )


def fit_forecast(examples: DataFrame, model_path: str) -> None:
    """Fit the day-over-day change on `build_forecast_examples` output, and save the model."""
    feature_columns = [
        column for column in examples.columns if column not in _OUTPUT_COLUMNS
    ]
    labelled = examples.withColumn("label", F.col("actual_c") - F.col("previous_c"))
    fit_weights(build_least_squares_estimator(), labelled, feature_columns, model_path)


def apply_forecast(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's actual and previous highs with the saved model's `predicted_c`."""
    predicted = F.col("previous_c") + predict_linear(examples.sparkSession, model_path)
    return examples.select(*_OUTPUT_COLUMNS, predicted.alias("predicted_c"))
