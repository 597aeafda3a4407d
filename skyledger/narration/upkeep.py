"""Deduplicate stored narratives and detect orphaned or stale ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_literal, utc_now
from skyledger.functions.measures import MEASURES
from skyledger.models import WeatherModels
from skyledger.narration.template import template_text
from skyledger.operators.joins import salted_join, hint_shuffle_join
from skyledger.operators.mart import daily_measures, station_days
from skyledger.operators.staging import filter_valid_readings
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize

_NARRATIVE_COLUMNS = ["city", *STATION_DAY, "narrative", "model_name", "generated_at"]


def classify_narratives(narratives: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Return each distinct stored row with its number of `copies` and its retention flags.

    `orphaned` marks keys with no matching station-day. `keeps` marks the latest row for every other
    key, with ties broken by model name, text and city. `right_city` is the corrected city.
    """
    age = timestamp_literal(utc_now()) - F.col("generated_at")
    sort_key = F.struct(age.alias("age"), "model_name", "narrative", "city")
    existing_days = hint_shuffle_join(
        daily_weather.select(*STATION_DAY, F.struct("city").alias("day"))
    )
    best_per_day = (
        narratives.groupBy(STATION_DAY)
        .agg(F.min(sort_key).alias("best"), F.min("city").alias("stored_city"))
        .join(existing_days, STATION_DAY, "left")
    )
    retention_columns = {
        "orphaned": F.col("day").isNull(),
        "keeps": F.col("day").isNotNull() & (sort_key == F.col("best")),
        "right_city": F.coalesce("day.city", "stored_city"),
    }
    return (
        salted_join(narratives, best_per_day, STATION_DAY, ["generated_at"])
        .withColumns(retention_columns)
        .groupBy(*_NARRATIVE_COLUMNS, *retention_columns)
        .agg(F.count("*").alias("copies"))
    )


def get_retained_narratives(classified: DataFrame) -> DataFrame:
    """Return the single retained narrative per matched station-day, with its city corrected."""
    return (
        classified.filter("keeps")
        .withColumn("city", F.col("right_city"))
        .select(_NARRATIVE_COLUMNS)
    )


def removed_narratives(classified: DataFrame) -> DataFrame:
    """Return the 'orphaned' and 'superseded' rows, each with the number of `copies` removed."""
    reason = F.when(F.col("orphaned"), "orphaned").otherwise("superseded")
    removed_count = F.col("copies") - F.col("keeps").cast("int")
    removed = classified.select(
        *_NARRATIVE_COLUMNS, reason.alias("reason"), removed_count.alias("copies")
    )
    return removed.filter(F.col("copies") > 0)


def find_stale_narratives(models: WeatherModels, narratives: DataFrame) -> DataFrame:
    """Return station-days whose measures changed after their latest narrative, with new text.

    The previous measures are rebuilt from the readings received by that time. Bulk-loaded readings
    have no `received_at` and are treated as having always been available.
    """
    last_generated = narratives.groupBy(STATION_DAY).agg(
        F.max("generated_at").alias("previous_generated_at"),
        F.min("city").alias("stored_city"),
    )
    is_late = F.coalesce(
        F.col("received_at") > F.col("previous_generated_at"), F.lit(False)
    )
    readings = (
        filter_valid_readings(models.in_window(models.received_readings))
        .transform(
            salted_join,
            last_generated.drop("stored_city"),
            STATION_DAY,
            ["received_at"],
        )
        .select(
            *STATION_DAY, "element", "raw_value", "quality_flag", is_late.alias("late")
        )
    )
    readings = materialize(readings, "narrated-readings")

    inventory = models.stg_inventory
    catalog = models.read("element_metadata")
    current = station_days(
        daily_measures(readings, inventory, catalog), models.int_target_stations
    )
    previous = daily_measures(readings.filter(~F.col("late")), inventory, catalog)
    previous = previous.select(*STATION_DAY, F.struct(MEASURES).alias("then"))
    changed_count = sum(
        (~F.col(m).eqNullSafe(F.col("then")[m])).cast("int") for m in MEASURES
    )
    return (
        current.join(hint_shuffle_join(previous), STATION_DAY, "left")
        .withColumn("changed_measures", changed_count)
        .filter(F.col("changed_measures") > 0)
        .join(hint_shuffle_join(last_generated), STATION_DAY)
        .select(
            F.coalesce("city", "stored_city").alias("city"),
            *STATION_DAY,
            "previous_generated_at",
            "changed_measures",
            template_text().alias("narrative"),
        )
    )
