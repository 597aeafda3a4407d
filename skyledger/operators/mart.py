"""The daily mart: one row per station and day, one column per element.

Multiple valid readings of an element resolve to their maximum. Days with only flagged readings are
omitted, and days whose valid readings populate no column have null measures.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import ELEMENT_COLUMNS
from skyledger.operators.enrichment import (
    attach_element_metadata,
    covering_ranges,
    within_inventory_years,
)
from skyledger.operators.joins import join_per_station
from skyledger.operators.relational import first_per_group
from skyledger.operators.staging import filter_valid_readings
from skyledger.schemas import MART_KEY, STATION_DAY

# Smaller than any 32-bit value. Distinguishes a null-valued reading from a missing reading.
_NULL_SENTINEL = -(2**32)


class ExtraElement(NamedTuple):
    """A catalog entry for an additional element, and the mart column it populates."""

    element: str
    description: str
    scale_factor: float
    unit: str
    column: str


def filter_quality_valid(enriched: DataFrame) -> DataFrame:
    """Keep the enriched readings that passed quality checks and are eligible for the mart."""
    return enriched.filter("is_quality_valid")


def daily_weather(
    enriched: DataFrame,
    *extra_aggs: Column,
    columns: Mapping[str, str] = ELEMENT_COLUMNS,
) -> DataFrame:
    """Pivot enriched readings into mart rows, adding any aggregates in `extra_aggs`.

    For unenriched readings, `daily_measures` produces the same values with a much smaller shuffle.
    """
    element = F.col("element")
    value = F.col("normalized_value")
    max_aggs = [
        F.max(F.when(element == code, value)).alias(name)
        for code, name in columns.items()
    ]
    return filter_quality_valid(enriched).groupBy(MART_KEY).agg(*max_aggs, *extra_aggs)


def daily_measures(
    readings: DataFrame,
    inventory: DataFrame,
    catalog: DataFrame,
    columns: Mapping[str, str] = ELEMENT_COLUMNS,
    with_arrival: bool = False,
) -> DataFrame:
    """Compute scaled measures for each station-day with a valid, inventory-covered reading.

    Readings are pivoted before any metadata join. Map-side aggregation collapses duplicates, after
    which a station's row count is bounded by the number of calendar days, avoiding skew. The result
    is partitioned by station, which downstream joins and windows reuse.

    `with_arrival` adds `last_received_at`, the latest `received_at` of the day's covered readings.
    """
    codes = list(columns)
    pivoted = _pivot_max_by_slot(filter_valid_readings(readings), codes, with_arrival)
    pivoted = pivoted.repartition("station_id")
    ranges = attach_element_metadata(covering_ranges(inventory), catalog)

    # For each inventory range, select its element's value from the station's pivoted daily rows.
    slot, value = F.col("slot"), F.col("value")
    slot_value = F.coalesce(
        *(F.when(slot == n, F.col(f"slot_{n}")) for n in range(1, len(codes) + 1))
    )
    was_reported = value.isNotNull() | (F.col("other_element") == F.col("element"))
    covered = (
        join_per_station(pivoted, ranges.withColumn("slot", _element_slot_index(codes)))
        .withColumn("value", slot_value)
        .filter(was_reported & within_inventory_years())
    )
    scaled_value = F.when(value != _NULL_SENTINEL, value * F.col("scale_factor"))
    value_exprs = {
        columns[code]: F.when(slot == n, scaled_value)
        for n, code in enumerate(codes, 1)
    }
    if with_arrival:
        arrival_times = (
            F.when(slot == n, F.col(f"arrival_{n}")) for n in range(len(codes) + 1)
        )
        value_exprs["last_received_at"] = F.coalesce(*arrival_times)
    return covered.groupBy(STATION_DAY).agg(
        *(F.max(v).alias(name) for name, v in value_exprs.items())
    )


def _element_slot_index(codes: list[str]) -> Column:
    """Return the element's 1-based index in `codes`, or 0 if it is not listed."""
    return F.array_position(F.lit(codes), F.col("element"))


def _pivot_max_by_slot(
    readings: DataFrame, codes: list[str], with_arrival: bool
) -> DataFrame:
    """Pivot to one row per station-day, with each code's maximum raw value in `slot_<n>`.

    Each `other_element` is kept as a separate row: it populates no column but can still produce a
    mart row for the day. `with_arrival` adds each slot's latest arrival time as `arrival_<n>`.
    """
    indexed_readings = readings.select(
        *STATION_DAY,
        F.when(~F.col("element").isin(codes), F.col("element")).alias("other_element"),
        _element_slot_index(codes).alias("slot"),
        F.coalesce("raw_value", F.lit(_NULL_SENTINEL)).alias("value"),
        *(["received_at"] if with_arrival else []),
    )
    arrival_slots = range(len(codes) + 1) if with_arrival else []
    slot, value = F.col("slot"), F.col("value")
    return indexed_readings.groupBy(*STATION_DAY, "other_element").agg(
        *(
            F.max(F.when(slot == n, value)).alias(f"slot_{n}")
            for n in range(1, len(codes) + 1)
        ),
        *(
            F.max(F.when(slot == n, F.col("received_at"))).alias(f"arrival_{n}")
            for n in arrival_slots
        ),
    )


def build_mart_rows(measures: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per day for each distinct target station, city and station name."""
    return _attach_station_identity(
        measures, targets.select("station_id", "city", "station_name").distinct()
    )


def station_days(measures: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per target station and day, using the city and name that sort first."""
    return _attach_station_identity(
        measures, first_per_group(targets, ["station_id"], _identity_order())
    )


def city_station_days(measures: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per target station, city and day, using the station name that sorts first."""
    return _attach_station_identity(
        measures, first_per_group(targets, ["station_id", "city"], _identity_order())
    )


def deduplicate_station_days(mart: DataFrame) -> DataFrame:
    """Deduplicate existing mart rows by station and day."""
    return first_per_group(mart, STATION_DAY, _identity_order())


def _identity_order() -> list[Column]:
    return [F.asc_nulls_last("city"), F.asc_nulls_last("station_name")]


def _attach_station_identity(measures: DataFrame, identities: DataFrame) -> DataFrame:
    value_columns = [column for column in measures.columns if column not in STATION_DAY]
    return join_per_station(measures, identities).select(*MART_KEY, *value_columns)
