"""Linear models: fitted by MLlib, stored as a table of weights, applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.relational import literal_rows
from skyledger.sources.tables import Table

_WEIGHTS_SCHEMA = "feature string, weight double"
_INTERCEPT = "(intercept)"


def build_least_squares_estimator() -> LinearRegression:
    """Build a single-pass regression with minimal regularization to handle collinear features."""
    return LinearRegression(solver="normal", regParam=1e-6)


def fit_weights(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_columns: Sequence[str],
    model_path: str,
) -> None:
    """Fit the estimator to `label` and save the weights. Empty input gives an all-zero model."""
    weights = []
    if not examples.isEmpty():
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(F.array(*feature_columns)))
        )
        weights = [
            (_INTERCEPT, model.intercept),
            *zip(feature_columns, map(float, model.coefficients)),
        ]
    spark = examples.sparkSession
    Table(spark, model_path, _WEIGHTS_SCHEMA).replace(
        literal_rows(spark, weights, _WEIGHTS_SCHEMA)
    )


def predict_linear(spark: SparkSession, model_path: str) -> Column:
    """Return the saved model's linear prediction as an expression over the feature columns."""
    weights = dict(Table(spark, model_path, _WEIGHTS_SCHEMA).read().collect())
    intercept = F.lit(weights.pop(_INTERCEPT, 0.0))
    return sum(
        (F.col(feature) * weight for feature, weight in weights.items()), intercept
    )


def clip_feature(value: Column, limit: float) -> Column:
    """Clip a feature to `[-limit, limit]`, replacing nulls with 0."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )
