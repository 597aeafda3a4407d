"""Audit readings and their metadata for dropped, conflicting, flagged or missing data.

Readings are pre-aggregated by station, element and period before being joined to metadata, so
high-volume stations do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config import DateWindow
from skyledger.functions.dates import day_bitmask_agg, truncate_to_month
from skyledger.functions.rules import first_matching_rule
from skyledger.functions.text import country_code
from skyledger.operators.enrichment import (
    attach_quality_issue,
    covering_ranges,
    within_inventory_years,
)
from skyledger.operators.joins import hint_broadcast, mark_matches, hint_shuffle_join
from skyledger.operators.proximity import has_usable_coordinates
from skyledger.operators.relational import explode_matching_rules, union_all
from skyledger.operators.staging import filter_valid_readings

_SERIES_KEY = ["station_id", "element"]


def dropped_reading_funnel(
    readings: DataFrame,
    configured_stations: DataFrame,
    stations: DataFrame,
    inventory: DataFrame,
    catalog: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Count readings per station by outcome: 'used' in the mart, or the first rule to drop them."""
    in_window = window.contains("observation_date")
    derived_columns = {
        "year_start": F.when(in_window, F.trunc("observation_date", "year")),
        "flagged": F.col("quality_flag").isNotNull(),
        "no_value": F.col("raw_value").isNull(),
    }
    counts = (
        readings.withColumns(derived_columns)
        .groupBy(*_SERIES_KEY, *derived_columns)
        .agg(F.count("*").alias("readings"))
        .transform(_mark_coverage, inventory, "year_start")
        .transform(mark_matches, hint_broadcast(catalog), ["element"], "catalogued")
        .transform(mark_matches, configured_stations, ["station_id"], "configured")
        .transform(mark_matches, stations, ["station_id"], "listed")
    )
    outcome = first_matching_rule(
        {
            "outside_window": F.col("year_start").isNull(),
            "not_configured": ~F.col("configured"),
            "not_listed": ~F.col("listed"),
            "no_inventory": ~F.col("declared"),
            "outside_years": ~F.col("covered"),
            "flagged": F.col("flagged"),
            "uncatalogued": ~F.col("catalogued"),
            "no_value": F.col("no_value"),
        },
        otherwise="used",
    )
    return counts.groupBy("station_id", outcome.alias("outcome")).agg(
        F.sum("readings").alias("reading_count")
    )


def _mark_coverage(counts: DataFrame, inventory: DataFrame, day: str) -> DataFrame:
    """Add `declared` (series is in the inventory) and `covered` (year of `day` is in range).

    The input rows must be distinct.
    """
    year_ranges = inventory.groupBy(*_SERIES_KEY, "first_year").agg(
        F.max("last_year").alias("last_year"), F.lit(True).alias("declared")
    )
    return (
        counts.join(year_ranges, _SERIES_KEY, "left")
        .groupBy(counts.columns)
        .agg(
            (F.count("declared") > 0).alias("declared"),
            (F.count_if(within_inventory_years(day)) > 0).alias("covered"),
        )
    )


def reconcile_inventory(
    readings: DataFrame, inventory: DataFrame, target_stations: DataFrame
) -> DataFrame:
    """Compare declared years to years with valid readings, per target station and element."""
    observed = (
        filter_valid_readings(readings)
        .groupBy(*_SERIES_KEY, truncate_to_month().alias("month"))
        .agg(F.bit_count(day_bitmask_agg()).alias("days"))
        .transform(_mark_coverage, inventory, "month")
        .groupBy(_SERIES_KEY)
        .agg(
            F.year(F.min("month")).alias("observed_first"),
            F.year(F.max("month")).alias("observed_last"),
            F.sum(F.when(~F.col("covered"), F.col("days"))).alias("uncovered_days"),
        )
    )
    declared = inventory.groupBy(_SERIES_KEY).agg(
        F.min("first_year").alias("declared_first"),
        F.max("last_year").alias("declared_last"),
        F.count("*").alias("inventory_rows"),
    )
    status = first_matching_rule(
        {
            "undeclared": F.col("inventory_rows").isNull(),
            "unobserved": F.col("observed_first").isNull(),
            "uncovered": F.col("uncovered_days") > 0,
        },
        otherwise="covered",
    )
    return (
        declared.join(observed, _SERIES_KEY, "full")
        .filter(F.col("element") != "")
        .join(target_stations, "station_id", "left_semi")
        .fillna({"uncovered_days": 0})
        .withColumn("status", status)
        .drop("inventory_rows")
    )


def monthly_completeness(
    readings: DataFrame,
    inventory: DataFrame,
    target_stations: DataFrame,
    catalog: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Count valid, unusable and missing days for each month a catalogued element is expected."""
    expected_months = (
        covering_ranges(inventory)
        .join(hint_broadcast(catalog), "element", "left_semi")
        .join(target_stations, "station_id", "left_semi")
        .withColumn("month", F.explode(window.months()))
        .filter(within_inventory_years("month"))
        .select(*_SERIES_KEY, "month")
        .distinct()
    )
    is_usable = F.col("quality_flag").isNull() & F.col("raw_value").isNotNull()
    reported = readings.groupBy(*_SERIES_KEY, truncate_to_month().alias("month")).agg(
        F.bit_count(day_bitmask_agg()).alias("reported_days"),
        F.bit_count(day_bitmask_agg(where=is_usable)).alias("valid_days"),
    )
    expected_days = F.dayofmonth(F.last_day("month"))
    return (
        expected_months.join(
            hint_shuffle_join(reported), [*_SERIES_KEY, "month"], "left"
        )
        .fillna({"reported_days": 0, "valid_days": 0})
        .select(
            *_SERIES_KEY,
            "month",
            expected_days.alias("expected_days"),
            "valid_days",
            (F.col("reported_days") - F.col("valid_days")).alias("unusable_days"),
            (expected_days - F.col("reported_days")).alias("missing_days"),
            (F.col("valid_days") / expected_days).alias("completeness"),
        )
    )


def find_conflicting_readings(received_readings: DataFrame) -> DataFrame:
    """Find station-days with conflicting valid values for the same element.

    `latest_differs` is true when the latest value is not the maximum.

    Nearly every key has one reading, so map-side aggregation would only waste memory. Instead, the
    readings are shuffled once and only the conflicting keys are aggregated.
    """
    key_columns = ["station_id", "observation_date", "element"]
    key_window = Window.partitionBy(key_columns)
    has_conflict = F.min("raw_value").over(key_window) < F.max("raw_value").over(
        key_window
    )
    value_counts = (
        filter_valid_readings(received_readings)
        .dropna(subset=["element", "raw_value"])
        .withColumn("is_disputed", has_conflict)
        .filter("is_disputed")
        .groupBy(*key_columns, "raw_value")
        .agg(
            F.count("*").alias("copies"), F.max("received_at").alias("last_received_at")
        )
    )
    summary = value_counts.groupBy(key_columns).agg(
        F.sum("copies").alias("reading_count"),
        F.count("*").alias("value_count"),
        F.min("raw_value").alias("min_value"),
        F.max("raw_value").alias("max_value"),
        F.max(F.struct("last_received_at", "raw_value"))["raw_value"].alias(
            "latest_value"
        ),
    )
    return summary.withColumn(
        "latest_differs", F.col("latest_value") < F.col("max_value")
    )


def quality_flag_summary(readings: DataFrame, flags: DataFrame) -> DataFrame:
    """Count readings and stations per quality flag, by year, element and source."""
    group_columns = ["year", "element", "source_flag"]
    counts = (
        readings.withColumn("year", F.year("observation_date"))
        .groupBy(*group_columns, "quality_flag")
        .agg(
            F.count("*").alias("reading_count"),
            F.countDistinct("station_id").alias("station_count"),
        )
    )
    share = F.col("reading_count") / F.sum("reading_count").over(
        Window.partitionBy(group_columns)
    )
    return attach_quality_issue(counts, flags).select(
        *group_columns,
        "quality_flag",
        "quality_issue",
        "reading_count",
        "station_count",
        share.alias("share"),
    )


def metadata_rule_violations(
    readings: DataFrame,
    configured_stations: DataFrame,
    stations: DataFrame,
    inventory: DataFrame,
    *,
    countries: DataFrame,
    catalog: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """Count violating rows per rule and station, using stricter rules than the quality gate."""
    unlisted = configured_stations.dropna(subset="station_id").join(
        stations, "station_id", "left_anti"
    )
    violations = [
        _station_violations(stations, countries),
        unlisted.withColumns(
            {"rule_name": F.lit("unlisted_station"), "rows": F.lit(1)}
        ),
        _inventory_violations(inventory),
        _reading_violations(readings, catalog, flags),
    ]
    return (
        union_all(df.select("rule_name", "station_id", "rows") for df in violations)
        .groupBy("rule_name", "station_id")
        .agg(F.sum("rows").alias("row_count"))
    )


def _station_violations(stations: DataFrame, countries: DataFrame) -> DataFrame:
    with_country = stations.withColumns(
        {"country_code": country_code(), "rows": F.lit(1)}
    )
    rules = {
        "bad_coordinates": ~has_usable_coordinates(),
        "unknown_country": ~F.col("known"),
    }
    marked = mark_matches(
        with_country, hint_broadcast(countries), ["country_code"], "known"
    )
    return explode_matching_rules(marked, rules, "rule_name")


def _inventory_violations(inventory: DataFrame) -> DataFrame:
    """Find invalid or overlapping year ranges, using an ordered window to avoid a self-join."""
    first_year = F.col("first_year")
    last_year = F.col("last_year")
    is_valid = F.col("good")
    year_ranges = (
        inventory.groupBy(*_SERIES_KEY, first_year, last_year)
        .agg(F.count("*").alias("rows"))
        .withColumn("good", F.coalesce(first_year <= last_year, F.lit(False)))
    )
    series_window = Window.partitionBy(*_SERIES_KEY, is_valid).orderBy(
        first_year, last_year
    )
    max_previous_end = F.max(last_year).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (
        (F.col("rows") > 1)
        | (max_previous_end >= first_year)
        | (F.lead(first_year).over(series_window) <= last_year)
    )
    rules = {
        "bad_year_range": ~is_valid,
        "overlapping_years": is_valid & F.col("overlaps"),
    }
    return explode_matching_rules(
        year_ranges.withColumn("overlaps", overlaps), rules, "rule_name"
    )


def _reading_violations(
    readings: DataFrame, catalog: DataFrame, flags: DataFrame
) -> DataFrame:
    counts = (
        readings.groupBy(*_SERIES_KEY, "quality_flag")
        .agg(F.count("*").alias("rows"))
        .transform(mark_matches, hint_broadcast(flags), ["quality_flag"], "known_flag")
        .transform(mark_matches, hint_broadcast(catalog), ["element"], "catalogued")
    )
    rules = {
        "unknown_quality_flag": F.col("quality_flag").isNotNull()
        & ~F.col("known_flag"),
        "no_unit": F.col("element").isNotNull() & ~F.col("catalogued"),
    }
    return explode_matching_rules(counts, rules, "rule_name")
