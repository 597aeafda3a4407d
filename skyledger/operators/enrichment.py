"""Enrichment: filter readings to the configured scope and join them to metadata.

Duplicate metadata keys cause these joins to fan out, which the uniqueness checks are meant to
detect. Station metadata grows with the network, so it is never broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import hint_broadcast, join_lookup

ENRICHED_COLUMNS = [
    "city",
    "station_id",
    "station_name",
    "observation_date",
    "element",
    "raw_value",
    "normalized_value",
    "unit",
    "element_description",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "observation_time",
    "quality_issue",
    "is_quality_valid",
]


def target_stations(configured_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Join configured stations to their metadata, dropping IDs missing from `stations`."""
    metadata_columns = [
        "station_name",
        "latitude",
        "longitude",
        "elevation",
        "province",
        "wmo_id",
    ]
    return configured_stations.join(stations, "station_id").select(
        "city", "station_id", *metadata_columns
    )


def station_elements(targets: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the elements each target station reports, with their first and last years."""
    return attach_station(inventory, targets).select(
        "city", "station_id", "station_name", "element", "first_year", "last_year"
    )


def attach_station(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter rows to the target stations and add `city` and `station_name`."""
    return rows.join(targets.select("station_id", "city", "station_name"), "station_id")


def match_inventory(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join readings to inventory ranges on station and element."""
    return join_lookup(
        readings, ranges, ["station_id", "element"], ["observation_date"]
    )


def within_inventory_years(date_column: str = "observation_date") -> Column:
    """Check that the year is between `first_year` and `last_year`. Null bounds never match."""
    return F.year(date_column).between(F.col("first_year"), F.col("last_year"))


def filter_inventory_years(matched: DataFrame) -> DataFrame:
    """Keep the joined rows whose inventory range covers the reading's year."""
    return matched.filter(within_inventory_years())


def covering_ranges(inventory: DataFrame) -> DataFrame:
    """Reduce the inventory to one range per station, element and first year, preserving coverage.

    This bounds the join fan-out per reading, regardless of duplicate inventory rows.
    """
    valid_ranges = inventory.filter(F.col("first_year") <= F.col("last_year"))
    return valid_ranges.groupBy("station_id", "element", "first_year").agg(
        F.max("last_year").alias("last_year")
    )


def attach_element_metadata(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `scale_factor`, `unit` and `element_description`; null for uncatalogued elements."""
    description = F.col("description").alias("element_description")
    lookup = catalog.select("element", "scale_factor", "unit", description)
    return rows.join(hint_broadcast(lookup), "element", "left")


def normalize_units(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the element's metadata and `normalized_value`, the raw value scaled to its unit."""
    scaled_value = F.col("raw_value") * F.col("scale_factor")
    return attach_element_metadata(readings, catalog).withColumn(
        "normalized_value", scaled_value
    )


def attach_quality_issue(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `quality_issue`, the quality flag's description; null for missing or unknown flags."""
    lookup = flags.select("quality_flag", F.col("description").alias("quality_issue"))
    return rows.join(hint_broadcast(lookup), "quality_flag", "left")


def flag_validity(readings: DataFrame) -> DataFrame:
    """Add `is_quality_valid`, indicating whether the quality flag is null."""
    return readings.withColumn("is_quality_valid", F.col("quality_flag").isNull())


def enrich_observations(
    readings: DataFrame,
    targets: DataFrame,
    elements: DataFrame,
    catalog: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """Enrich in-scope readings with station metadata, scaled value, unit and quality description.

    Flagged readings are retained. Stations are joined to their elements first, so the readings
    need only one join to station metadata.
    """
    scope = attach_station(elements.drop("city", "station_name"), targets)
    return enrich_in_scope(readings, scope, catalog, flags).select(ENRICHED_COLUMNS)


def build_scope_with_counts(targets: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return distinct pairs of target station and inventory range, with their fan-out in `copies`.

    `copies` is the number of enriched rows the pair produces per reading. A station that occurs n
    times counts n squared, because it is also duplicated in the station elements.
    """
    row_count = F.count("*")
    station_counts = targets.groupBy("station_id", "city", "station_name").agg(
        (row_count * F.sum(row_count).over(Window.partitionBy("station_id"))).alias(
            "pairings"
        )
    )
    range_counts = inventory.groupBy(
        "station_id", "element", "first_year", "last_year"
    ).count()
    scope = range_counts.join(station_counts, "station_id")
    return scope.withColumn("copies", F.col("count") * F.col("pairings")).drop(
        "count", "pairings"
    )


def enrich_in_scope(
    readings: DataFrame, scope: DataFrame, catalog: DataFrame, flags: DataFrame
) -> DataFrame:
    """Join each reading to every `scope` row that covers it; add element and quality metadata."""
    return (
        match_inventory(readings, scope)
        .transform(filter_inventory_years)
        .transform(normalize_units, catalog)
        .transform(attach_quality_issue, flags)
        .transform(flag_validity)
    )
