"""Upsert a delivery of corrections into stored readings, and diff two mart snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    day_bitmask_agg,
    bitmask_contains_day,
    truncate_to_month,
)
from skyledger.functions.measures import MEASURES
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.joins import (
    join_lookup,
    hint_shuffle_join,
    build_sized_bloom_filter,
)
from skyledger.operators.relational import first_per_group
from skyledger.schemas import MART_KEY, STATION_DAY

_MERGE_KEY = ["key_station", "obs_date", "key_element"]


def _add_merge_keys(observations: DataFrame) -> DataFrame:
    trimmed_keys = {
        "key_station": F.trim("station_id"),
        "key_element": F.trim("element"),
    }
    return observations.withColumns(
        {**trimmed_keys, "month": truncate_to_month("obs_date")}
    )


def _aggregate_days_by_month(df: DataFrame, month_key: list[str]) -> DataFrame:
    """Aggregate dates into a `days` bitmask per monthly key, reducing row count by up to 31x."""
    return df.groupBy(month_key).agg(day_bitmask_agg("obs_date").alias("days"))


def deduplicate_delivery(delivery: DataFrame) -> DataFrame:
    """Keep the last delivered row per station, day and element, regardless of quality flag."""
    sort_order = [F.desc("file_name"), F.desc("line_no")]
    latest_rows = first_per_group(_add_merge_keys(delivery), _MERGE_KEY, sort_order)
    return latest_rows.select(delivery.columns).drop("file_name", "line_no")


def build_merge_prefilter(delivery: DataFrame) -> Column:
    """Build a predicate for all stored rows `merge_readings` needs, with few false positives."""
    series_key = [F.trim("station_id"), F.trim("element")]
    # A very large delivery saturates the daily Bloom filter, but has far fewer monthly keys.
    month_filter = build_sized_bloom_filter(
        delivery, [*series_key, truncate_to_month("obs_date")]
    )
    return month_filter & build_sized_bloom_filter(delivery, [*series_key, "obs_date"])


def merge_readings(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert delivered rows, replacing all stored rows with the same station, day and element.

    Station ID and element are trimmed before matching. Delivered rows have `origin` set to
    'updated' if they replace stored rows, and 'inserted' otherwise.
    """
    target = _add_merge_keys(stored)
    source = _add_merge_keys(delivery)
    month_key = ["key_station", "key_element", "month"]
    is_matched = bitmask_contains_day("days", "obs_date")
    source_days = _aggregate_days_by_month(source, month_key)
    unchanged = join_lookup(
        target, source_days, month_key, ["obs_date"], "left"
    ).filter(~is_matched)
    upserts = source.join(
        hint_shuffle_join(_aggregate_days_by_month(target, month_key)),
        month_key,
        "left",
    )
    upserts = upserts.withColumn(
        "origin", F.when(is_matched, "updated").otherwise("inserted")
    )
    return unchanged.select(stored.columns).unionByName(upserts.select(stored.columns))


def get_affected_days(delivery: DataFrame) -> DataFrame:
    """Return the distinct `station_id` and `observation_date` pairs a delivery can affect."""
    return delivery.select(
        F.trim("station_id").alias("station_id"),
        F.col("obs_date").alias("observation_date"),
    ).distinct()


def filter_observations_by_days(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Filter raw observations to the given station-days."""
    month_key = ["key_station", "month"]
    target_days = days.select(STATION_DAY).toDF("key_station", "obs_date")
    target_days = target_days.withColumn("month", truncate_to_month("obs_date"))
    candidates = _add_merge_keys(raw).filter(
        build_sized_bloom_filter(target_days, ["key_station", "obs_date"])
    )
    matched = join_lookup(
        candidates,
        _aggregate_days_by_month(target_days, month_key),
        month_key,
        ["obs_date"],
    )
    return matched.filter(bitmask_contains_day("days", "obs_date")).select(raw.columns)


def diff_mart(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return changed mart rows with a `change_type` of 'inserted', 'updated' or 'deleted'.

    Deleted rows carry their old measures; all other rows carry the new ones. Keys and measures are
    compared as structs, which makes the comparison null-safe.
    """
    key = F.struct(MART_KEY).alias("key")
    before, after = F.col("before"), F.col("after")
    change_type = first_matching_rule(
        {
            "inserted": before.isNull(),
            "deleted": after.isNull(),
            "updated": before != after,
        }
    )
    return (
        old_mart.select(key, F.struct(MEASURES).alias("before"))
        .join(new_mart.select(key, F.struct(MEASURES).alias("after")), "key", "full")
        .withColumns({"change_type": change_type, "shown": F.coalesce(after, before)})
        .dropna(subset="change_type")
        .select("change_type", "key.*", "shown.*")
    )
