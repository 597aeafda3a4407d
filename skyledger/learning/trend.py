"""Fit each station's seasonal curve and warming trend by ordinary least squares.

The fit needs only means and covariances, which are ordinary aggregates. The resulting 3x3 linear
system is solved in the same query, so no station's time series is ever collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import DAYS_PER_YEAR
from skyledger.functions.measures import is_plausible_temperature

_TERMS = ("cosine", "sine", "time")


def fit_seasonal_trend(
    history: DataFrame, origin: date = date(2024, 1, 1), min_days: int = 700
) -> DataFrame:
    """Fit high = level + trend t + c cos(2 pi t) + d sin(2 pi t), t in years from `origin`."""
    years = F.datediff("observation_date", F.lit(origin.isoformat())) / DAYS_PER_YEAR
    variables = {
        "cosine": F.cos(2 * math.pi * years),
        "sine": F.sin(2 * math.pi * years),
        "time": years,
        "value": F.col("tmax_c"),
    }
    pairs = combinations_with_replacement(sorted(variables), 2)
    moments = (
        history.filter(is_plausible_temperature("tmax_c"))
        .withColumns(variables)
        .groupBy("station_id")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs),
        )
        .filter(F.col("day_count") >= min_days)
    )

    # Cramer's rule: each slope is a ratio of determinants, with its term replaced by the response
    # variable in the numerator.
    slopes = {
        f"slope_{term}": F.try_divide(
            _determinant(["value" if other == term else other for other in _TERMS]),
            _determinant(_TERMS),
        )
        for term in _TERMS
    }
    mean_contribution = sum(
        F.col(f"slope_{term}") * F.col(f"mean_{term}") for term in _TERMS
    )
    explained_variance = sum(
        F.col(f"slope_{term}") * _covariance(term, "value") for term in _TERMS
    )
    return moments.withColumns(slopes).select(
        "station_id",
        "day_count",
        (F.col("mean_value") - mean_contribution).alias("level_c"),
        F.col("slope_time").alias("trend_c_per_year"),
        F.hypot("slope_cosine", "slope_sine").alias("amplitude_c"),
        F.sqrt(
            F.greatest(_covariance("value", "value") - explained_variance, F.lit(0.0))
        ).alias("rmse_c"),
    )


def _covariance(a: str, b: str) -> Column:
    return F.col(f"cov_{min(a, b)}_{max(a, b)}")


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between `_TERMS` and `columns`."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(t, col) for col in columns] for t in _TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
