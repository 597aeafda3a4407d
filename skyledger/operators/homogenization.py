"""Detect and correct level shifts caused by relocating or replacing a station's thermometer.

The method follows Menne and Williams, "Homogenization of temperature series via pairwise
comparisons" (2009). Neighbours share the same weather signal, which cancels in their difference
series, so a step in that series is artificial. A step is attributed to a station when most of its
neighbours confirm it. Each detected shift splits the affected difference series into two segments,
and detection is repeated on only those series until no new shifts are found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import truncate_to_month
from skyledger.functions.measures import is_plausible_temperature
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.joins import join_lookup, build_bloom_filter, hint_shuffle_join
from skyledger.operators.neighbour_weather import pair_neighbour_days
from skyledger.operators.relational import first_per_group, unpivot_values
from skyledger.operators.series import TEMPERATURE_SERIES, temperature_series
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize

_SERIES_KEY = ["station_id", "measure_name"]
_PAIR_KEY = [*_SERIES_KEY, "neighbour_id"]
_SEGMENT_KEY = [*_PAIR_KEY, "own_shift", "their_shift"]
_SHIFT_KEY = [*_SERIES_KEY, "month"]
# Thermometer resolution is 0.1 degrees, so a lower standard deviation is due to chance.
_MIN_STDDEV_C = 0.1


@dataclass(frozen=True)
class ShiftThresholds:
    """Minimum thresholds for detecting a level shift."""

    min_t_statistic: float = 4.5
    min_shift_c: float = 0.5
    min_witnesses: int = 2
    min_months_each_side: int = 3
    min_days_per_month: int = 10


@dataclass(frozen=True)
class ShiftDetectionResult:
    """The detected `shifts`, and the series with enough neighbours and months to be `tested`.

    Each shift has a station, measure, first `month` at the new level, and magnitude `shift_c`. The
    magnitude is null if every neighbour shifted in the same month, leaving no stable reference.
    """

    shifts: DataFrame
    tested: DataFrame


def detect_level_shifts(
    history: DataFrame,
    neighbours: DataFrame,
    thresholds: ShiftThresholds = ShiftThresholds(),
) -> ShiftDetectionResult:
    """Detect level shifts in each series by comparing it with its neighbours."""
    differences = _monthly_differences(
        history, neighbours, thresholds.min_days_per_month
    )
    differences = materialize(differences, "pair-differences")
    pairs = materialize(differences.select(_PAIR_KEY).distinct(), "pairs")
    known_shifts = differences.select(_SHIFT_KEY).limit(0)
    pending_series = differences
    while True:
        new_shifts = materialize(
            _select_strongest_shifts(
                _segment_at_shifts(pending_series, known_shifts), thresholds
            ),
            "shifts",
        )
        if new_shifts.isEmpty():
            break
        known_shifts = materialize(known_shifts.unionByName(new_shifts), "known-shifts")
        affected_series = materialize(
            _affected_series(pairs, new_shifts), "affected-series"
        )
        pending_series = differences.filter(
            build_bloom_filter(affected_series, _SERIES_KEY)
        )

    shift_sizes = _estimate_shift_sizes(
        _segment_at_shifts(
            differences.filter(build_bloom_filter(known_shifts, _SERIES_KEY)),
            known_shifts,
        )
    )
    shifts = known_shifts.join(shift_sizes, _SHIFT_KEY, "left").fillna(
        {"neighbour_count": 0}
    )
    return ShiftDetectionResult(shifts, _testable_series(differences, thresholds))


def homogenize(history: DataFrame, detection: ShiftDetectionResult) -> DataFrame:
    """Adjust each daily high and low to the station's current level by adding `adjustment_c`.

    `status` is 'adjusted', 'unchanged' if there is no later shift, 'unsized' if a later shift has
    unknown magnitude, or 'untested' if the series was untestable. The last two have no adjustment.
    """
    sorted_shifts = F.sort_array(F.collect_list(F.struct("month", "shift_c")))
    shifts_by_series = detection.tested.withColumn("tested", F.lit(True)).join(
        detection.shifts.groupBy(_SERIES_KEY).agg(sorted_shifts.alias("shifts")),
        _SERIES_KEY,
        "left",
    )
    later_shifts = F.filter(
        "shifts", lambda shift: shift["month"] > F.col("observation_date")
    )
    total_adjustment = F.aggregate(
        "later", F.lit(0.0), lambda acc, shift: acc + shift["shift_c"]
    )
    status = first_matching_rule(
        {
            "untested": F.col("tested").isNull(),
            "unsized": F.col("adjustment_c").isNull(),
            "adjusted": F.size("later") > 0,
        },
        otherwise="unchanged",
    )
    return (
        temperature_series(history)
        .join(shifts_by_series, _SERIES_KEY, "left")
        .withColumn("later", F.coalesce(later_shifts, F.array()))
        .withColumn("adjustment_c", F.when(F.col("tested"), total_adjustment))
        .withColumns(
            {"adjusted_c": F.col("value_c") + F.col("adjustment_c"), "status": status}
        )
        .select(
            *STATION_DAY,
            "measure_name",
            "value_c",
            "adjustment_c",
            "adjusted_c",
            "status",
        )
    )


def _affected_series(pairs: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the series that have a new shift or use a shifted series as a neighbour."""
    shifted_neighbours = shifts.select(
        F.col("station_id").alias("neighbour_id"), "measure_name"
    )
    affected_pairs = pairs.join(
        shifted_neighbours, shifted_neighbours.columns, "left_semi"
    )
    return affected_pairs.select(_SERIES_KEY).union(shifts.select(_SERIES_KEY))


def _testable_series(differences: DataFrame, thresholds: ShiftThresholds) -> DataFrame:
    """Return the series with enough neighbours to confirm a shift in at least one month."""
    unsegmented = differences.withColumns(
        dict.fromkeys(["own_shift", "their_shift"], F.lit(0))
    )
    neighbour_counts = (
        _score_candidate_splits(unsegmented, thresholds.min_months_each_side)
        .groupBy(_SHIFT_KEY)
        .count()
    )
    return (
        neighbour_counts.filter(F.col("count") >= thresholds.min_witnesses)
        .select(_SERIES_KEY)
        .distinct()
    )


def _monthly_differences(
    history: DataFrame, neighbours: DataFrame, min_days: int
) -> DataFrame:
    """Average the daily differences per pair, measure and month, trimming the min and max."""
    plausible_measures = [
        F.when(is_plausible_temperature(m), F.col(m)).alias(m)
        for m in TEMPERATURE_SERIES
    ]
    series = history.dropna(how="all", subset=TEMPERATURE_SERIES).select(
        *STATION_DAY, F.struct(plausible_measures).alias("own")
    )
    trimmed_means = []
    for measure in TEMPERATURE_SERIES:
        diff = F.col("own")[measure] - F.col("neighbour_value")[measure]
        trimmed_mean = F.try_divide(
            F.sum(diff) - F.min(diff) - F.max(diff), F.count(diff) - 2
        )
        trimmed_means.append(
            F.when(F.count(diff) >= min_days, trimmed_mean).alias(measure)
        )
    pair_months = (
        pair_neighbour_days(series, "own", neighbours)
        .groupBy("station_id", "neighbour_id", truncate_to_month().alias("month"))
        .agg(*trimmed_means)
    )
    value_columns = {measure: F.col(measure) for measure in TEMPERATURE_SERIES}
    id_columns = ["station_id", "neighbour_id", "month"]
    return unpivot_values(
        pair_months, id_columns, value_columns, "measure_name", "difference"
    )


def _segment_at_shifts(differences: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add the latest known station shift and neighbour shift as of each month.

    Together they identify the month's segment within the pair's difference series.
    """
    station_shifts = shifts.groupBy(_SERIES_KEY).agg(
        F.collect_list("month").alias("shift_months")
    )
    latest_shift = F.array_max(
        F.filter("shift_months", lambda month: month <= F.col("month"))
    )
    neighbour_shifts = station_shifts.withColumnRenamed("station_id", "neighbour_id")
    return (
        join_lookup(
            differences,
            neighbour_shifts,
            ["neighbour_id", "measure_name"],
            ["station_id"],
            "left",
        )
        .withColumn("their_shift", latest_shift)
        .drop("shift_months")
        .join(hint_shuffle_join(station_shifts), _SERIES_KEY, "left")
        .withColumn("own_shift", latest_shift)
    )


def _select_strongest_shifts(
    segments: DataFrame, thresholds: ShiftThresholds
) -> DataFrame:
    """Return each series' most significant shift confirmed by a majority of neighbours, if any."""
    step, t = F.col("step"), F.col("t")
    is_significant = (F.abs(t) >= thresholds.min_t_statistic) & (
        F.abs(step) >= thresholds.min_shift_c
    )
    vote_count = F.greatest(
        F.count_if(is_significant & (t > 0)), F.count_if(is_significant & (t < 0))
    )
    confirmed = (
        _score_candidate_splits(segments, thresholds.min_months_each_side)
        .groupBy(_SHIFT_KEY)
        .agg(
            (
                (vote_count >= thresholds.min_witnesses)
                & (2 * vote_count > F.count("*"))
            ).alias("agreed"),
            F.abs(F.sum(t)).alias("evidence"),
        )
        .filter("agreed")
    )
    return first_per_group(
        confirmed, _SERIES_KEY, [F.desc("evidence"), "month"]
    ).select(_SHIFT_KEY)


def _score_candidate_splits(segments: DataFrame, min_months: int) -> DataFrame:
    """Compute `step` and the two-sample `t` statistic for a split before each segment month."""
    segment_window = Window.partitionBy(_SEGMENT_KEY)
    preceding_window = segment_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_total, n_before = F.col("size"), F.col("before")
    n_after = n_total - n_before
    n_effective = n_before * (n_total - n_before) / n_total
    step = (F.col("mean") - F.col("mean_before")) * n_total / n_after
    pooled_variance = (F.col("variance") * n_total - n_effective * F.pow("step", 2)) / (
        n_total - 2
    )
    pooled_stddev = F.sqrt(F.greatest(pooled_variance, F.lit(_MIN_STDDEV_C**2)))
    return (
        segments.select(
            *_SHIFT_KEY,
            F.count("*").over(segment_window).alias("size"),
            F.avg("difference").over(segment_window).alias("mean"),
            F.var_pop("difference").over(segment_window).alias("variance"),
            F.count("*").over(preceding_window).alias("before"),
            F.avg("difference").over(preceding_window).alias("mean_before"),
        )
        .filter(F.least(n_before, n_after) >= max(min_months, 2))
        .withColumn("step", step)
        .withColumn("t", F.col("step") * F.sqrt(n_effective) / pooled_stddev)
    )


def _estimate_shift_sizes(segments: DataFrame) -> DataFrame:
    """Estimate each shift as the median step between adjacent segments over stable neighbours."""
    segment_means = segments.groupBy(_SEGMENT_KEY).agg(
        F.min("month").alias("start"), F.avg("difference").alias("level")
    )
    pair_window = Window.partitionBy(_PAIR_KEY).orderBy("start")
    is_neighbour_stable = F.col("their_shift").eqNullSafe(
        F.lag("their_shift").over(pair_window)
    )
    step = F.when(
        is_neighbour_stable, F.col("level") - F.lag("level").over(pair_window)
    )
    return (
        segment_means.select(
            *_SERIES_KEY, F.col("own_shift").alias("month"), step.alias("step")
        )
        .dropna(subset="step")
        .groupBy(_SHIFT_KEY)
        .agg(
            F.median("step").alias("shift_c"),
            F.count("*").cast("int").alias("neighbour_count"),
        )
    )
