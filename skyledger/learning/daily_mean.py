"""Estimate the daily mean temperature where a station reports only a high and a low.

Temperatures stay near the daily low longer than near the high, so the midpoint overestimates the
mean. A regression learns that bias from the stations that do report a mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import season_angle
from skyledger.functions.measures import (
    midpoint_temperature,
    has_plausible_high_and_low,
    tenths,
)
from skyledger.learning.linear import (
    clip_feature,
    fit_weights,
    build_least_squares_estimator,
    predict_linear,
)
from skyledger.schemas import STATION_DAY

_OUTPUT_COLUMNS = [*STATION_DAY, "actual_c", "midpoint_c"]
# A wider daily range usually means a faulty high or low, and would dominate the fit.
_TYPICAL_RANGE_C = 20.0


def build_daily_mean_examples(station_days: DataFrame) -> DataFrame:
    """Build features for the days with a consistent high and low.

    `actual_c` is the reported mean if it lies between the two, and null otherwise.
    """
    high, low = tenths("tmax_c"), tenths("tmin_c")
    daily_range = clip_feature(F.col("tmax_c") - F.col("tmin_c"), _TYPICAL_RANGE_C)
    features = {
        "range": daily_range,
        "range_if_wet": F.when(F.col("precipitation_mm") > 0, daily_range).otherwise(
            0.0
        ),
        "range_season_sin": daily_range * F.sin(season_angle()),
        "range_season_cos": daily_range * F.cos(season_angle()),
    }
    actual = F.when(tenths("tavg_c").between(low, high), F.col("tavg_c"))
    return (
        station_days.filter(has_plausible_high_and_low() & (low <= high))
        .withColumns(
            {"actual_c": actual, "midpoint_c": midpoint_temperature(), **features}
        )
        .select(*_OUTPUT_COLUMNS, *features)
    )


def fit_daily_mean(examples: DataFrame, model_path: str) -> None:
    """Fit the mean's offset from the midpoint, and save the model.

    Days with a wide range are down-weighted because their offset has higher variance.
    """
    feature_columns = [
        column for column in examples.columns if column not in _OUTPUT_COLUMNS
    ]
    labelled = examples.dropna(subset="actual_c").withColumns(
        {
            "label": F.col("actual_c") - F.col("midpoint_c"),
            "weight": F.pow(F.col("range") + 2, -2),
        }
    )
    fit_weights(
        build_least_squares_estimator().setWeightCol("weight"),
        labelled,
        feature_columns,
        model_path,
    )


def predict_daily_mean(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict `estimated_c` with the saved model, keeping it separate from the observed means."""
    estimated = F.col("midpoint_c") + predict_linear(examples.sparkSession, model_path)
    return examples.select(*_OUTPUT_COLUMNS, estimated.alias("estimated_c"))
