"""Split raw tables into valid rows and quarantined rows that would fail a data quality check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_BOUNDS, ValueBounds
from skyledger.functions.measures import range_failure_conditions
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.checks import check_unique
from skyledger.operators.enrichment import normalize_units
from skyledger.operators.joins import join_lookup
from skyledger.operators.staging import stage_observations


class ScreeningResult(NamedTuple):
    """Valid rows (`kept`, input schema) and quarantined rows (`set_aside`).

    Each quarantined row has a `reason` and the original row as a JSON `record`.
    """

    kept: DataFrame
    set_aside: DataFrame


def screen_stations(stations: DataFrame) -> ScreeningResult:
    """Quarantine all rows with a duplicate station id, as the correct one cannot be determined."""
    rules = {"repeated_station_id": F.col("repeated")}
    return _screen(_flag_duplicate_ids(stations), stations.columns, rules)


def screen_configured_stations(configured_stations: DataFrame) -> ScreeningResult:
    """Quarantine rows with a null station id or city, and all rows with a duplicate station id."""
    rules = {
        "null_station_id": F.col("station_id").isNull(),
        "repeated_station_id": F.col("repeated"),
        "null_city": F.col("city").isNull(),
    }
    return _screen(
        _flag_duplicate_ids(configured_stations), configured_stations.columns, rules
    )


def screen_observations(
    raw_df: DataFrame, catalog: DataFrame, bounds: ValueBounds = DEFAULT_BOUNDS
) -> ScreeningResult:
    """Quarantine readings, flagged or not, that lack an element or value or are out of range."""
    readings = stage_observations(
        raw_df.withColumn("raw", F.struct(raw_df.columns)), "raw"
    )
    rules = {
        "null_element": F.col("element").isNull(),
        "null_value": F.col("raw_value").isNull(),
        **range_failure_conditions(bounds),
    }
    return _screen(
        normalize_units(readings, catalog), [f"raw.{c}" for c in raw_df.columns], rules
    )


def _flag_duplicate_ids(df: DataFrame) -> DataFrame:
    duplicate_ids = check_unique(df, "station_id").withColumn("repeated", F.lit(True))
    return join_lookup(df, duplicate_ids, ["station_id"], df.columns, "left")


def _screen(
    df: DataFrame, columns: Sequence[str], rules: Mapping[str, Column]
) -> ScreeningResult:
    checked_df = df.withColumn("reason", first_matching_rule(rules))
    record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    return ScreeningResult(
        kept=checked_df.filter(F.col("reason").isNull()).select(*columns),
        set_aside=checked_df.filter(F.col("reason").isNotNull()).select(
            "reason", record
        ),
    )
