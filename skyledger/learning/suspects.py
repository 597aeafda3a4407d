"""Score highs and lows for anomalies by learning which readings the source tends to flag.

The features use only values and dates. Quality flags serve only as labels.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import is_plausible_temperature
from skyledger.learning.linear import fit_weights, predict_linear
from skyledger.operators.joins import salted_join, build_sized_bloom_filter
from skyledger.operators.series import station_date_window, value_on_adjacent_day
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize

_EXAMPLE_COLUMNS = [*STATION_DAY, "element", "raw_value"]
_OUTPUT_COLUMNS = [*_EXAMPLE_COLUMNS, "is_flagged"]
_ELEMENTS = ["TMAX", "TMIN"]
_DEVIATION_THRESHOLDS_C = (5, 8, 11, 15)
_WINDOW_RADIUS_DAYS = 3


def suspect_examples(readings: DataFrame) -> DataFrame:
    """Deduplicate the highs and lows, and build binary features for each.

    `is_flagged` is true if any copy of the reading has a quality flag.
    """
    examples = (
        readings.filter(F.col("element").isin(_ELEMENTS) & (F.col("station_id") != ""))
        .dropna(subset="raw_value")
        .groupBy(_EXAMPLE_COLUMNS)
        .agg(F.bool_or(F.col("quality_flag").isNotNull()).alias("is_flagged"))
    )
    examples = materialize(examples, "temperature-readings")

    value = F.col("raw_value").cast("double")
    is_high = F.col("element") == "TMAX"
    context = F.col("own")
    other_extreme = F.col("other")
    deviation = F.abs(value - context["surrounding"])
    spike = F.least(F.abs(value - context["before"]), F.abs(value - context["after"]))
    features = {
        "impossible": ~is_plausible_temperature(value / 10),
        "crosses_other_extreme": F.when(is_high, value < other_extreme).otherwise(
            value > other_extreme
        ),
        "repeats_one_day": (value == context["before"]) | (value == context["after"]),
        "repeats_both_days": (value == context["before"]) & (value == context["after"]),
        **{
            f"departs_{threshold}c": deviation > threshold * 10
            for threshold in _DEVIATION_THRESHOLDS_C
        },
        **{
            f"leaps_{threshold}c": spike > threshold * 10
            for threshold in _DEVIATION_THRESHOLDS_C
        },
    }
    return (
        _with_context(examples)
        .withColumn("own", F.when(is_high, F.col("TMAX")).otherwise(F.col("TMIN")))
        .withColumn(
            "other", F.when(is_high, F.col("TMIN.today")).otherwise(F.col("TMAX.today"))
        )
        .select(
            *_OUTPUT_COLUMNS,
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in features.items()
            ),
        )
    )


def _is_plausible() -> Column:
    return is_plausible_temperature(F.col("raw_value") / 10)


def _with_context(examples: DataFrame) -> DataFrame:
    """Add the station-day context to each example.

    The number of plausible values per day is bounded, so they are collected into the context row
    and exploded without a join. Implausible values are unbounded, so they are joined to a context
    computed from only the surrounding days.
    """
    plausible = _daily_context(
        examples.filter(_is_plausible()).repartition("station_id")
    )
    plausible = plausible.select(*STATION_DAY, *_ELEMENTS, F.inline("plausible"))

    implausible = examples.filter(~_is_plausible())
    day = F.col("observation_date")
    window_dates = F.explode(
        F.array(
            *(day + n for n in range(-_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS + 1))
        )
    )
    nearby_examples = examples.filter(
        build_sized_bloom_filter(
            implausible.withColumn("observation_date", window_dates), STATION_DAY
        )
    )
    context = _daily_context(nearby_examples).drop("plausible")
    return plausible.unionByName(
        salted_join(implausible, context, STATION_DAY, ["element", "raw_value"])
    )


def _daily_context(examples: DataFrame) -> DataFrame:
    """Compute each element's mean for a station-day, its adjacent days and the rest of its week.

    The week is centred on the day. `plausible` lists the examples included in the day's means.
    """
    station_window = station_date_window()
    week_window = station_window.rangeBetween(-_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS)
    is_plausible = _is_plausible()

    def daily_mean(element: str) -> Column:
        return F.avg(
            F.when(is_plausible & (F.col("element") == element), F.col("raw_value"))
        )

    def build_context(element: str) -> Column:
        surrounding_mean = F.try_divide(
            F.sum(element).over(week_window) - F.coalesce(element, F.lit(0.0)),
            F.count(element).over(week_window) - F.col(element).isNotNull().cast("int"),
        )
        return F.struct(
            F.col(element).alias("today"),
            value_on_adjacent_day(-1, element, station_window).alias("before"),
            value_on_adjacent_day(1, element, station_window).alias("after"),
            surrounding_mean.alias("surrounding"),
        )

    plausible_examples = F.collect_list(
        F.when(is_plausible, F.struct("element", "raw_value", "is_flagged"))
    )
    daily_means = examples.groupBy(STATION_DAY).agg(
        plausible_examples.alias("plausible"),
        *(daily_mean(e).alias(e) for e in _ELEMENTS),
    )
    return daily_means.select(
        *STATION_DAY, "plausible", *(build_context(e).alias(e) for e in _ELEMENTS)
    )


def fit_suspect_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on `suspect_examples` output, and save the model.

    Examples with the same label and features are aggregated and weighted by count. The fit is the
    same, but the data is read once and the optimizer then iterates over a few hundred rows.
    """
    feature_columns = [
        column for column in examples.columns if column not in _OUTPUT_COLUMNS
    ]
    label = F.col("is_flagged").cast("double").alias("label")
    pattern_counts = materialize(
        examples.groupBy(label, *feature_columns).count(), "reading-patterns"
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-5, tol=1e-4
    )
    fit_weights(estimator, pattern_counts, feature_columns, model_path)


def score_suspects(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example with `score`, the predicted probability that the source flags it."""
    odds_against = F.exp(-predict_linear(examples.sparkSession, model_path))
    return examples.select(*_OUTPUT_COLUMNS, (1 / (1 + odds_against)).alias("score"))
