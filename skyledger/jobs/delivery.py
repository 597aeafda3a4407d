"""Apply a delivery of new, corrected and withdrawn readings to the stored readings and mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_WINDOW, DateWindow
from skyledger.functions.dates import timestamp_literal, utc_now, within_months
from skyledger.models import WeatherModels
from skyledger.operators import merging
from skyledger.operators.joins import (
    hint_shuffle_join,
    build_sized_bloom_filter,
    null_safe_anti_join,
)
from skyledger.schemas import MART_KEY, STATION_DAY
from skyledger.session import materialize
from skyledger.sources.observation_lines import (
    filter_lines_in_scope,
    loaded_rows,
    parse_lines,
    rejected_lines,
)
from skyledger.sources.warehouse import Warehouse


def upsert_readings(
    warehouse: Warehouse,
    lines: DataFrame,
    configured_stations: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert numbered station-file `lines` into `raw_observations`; return affected station-days.

    Malformed lines go to `rejected_lines`. Only the affected month partitions are rewritten, in one
    atomic commit. Unaffected readings are copied without a shuffle.
    """
    parsed = materialize(
        parse_lines(filter_lines_in_scope(lines, configured_stations), window),
        "parsed-lines",
    )
    warehouse.table("rejected_lines").append_unseen(
        rejected_lines(parsed).drop("line_no")
    )

    deduped = merging.deduplicate_delivery(loaded_rows(parsed, "file_name", "line_no"))
    deduped = deduped.withColumn("received_at", timestamp_literal(utc_now()))
    delivery = materialize(deduped, "delivery")

    readings = warehouse.table("raw_observations").ensure()
    months = readings.months_of(delivery)
    existing = readings.read(months)
    prefilter = merging.build_merge_prefilter(delivery)
    merged = readings.gathered(
        merging.merge_readings(existing.filter(prefilter), delivery)
    )
    readings.replace_months(
        existing.filter(~prefilter).unionByName(merged), months, gather=False
    )
    return merging.get_affected_days(delivery)


def refresh_mart(
    warehouse: Warehouse, models: WeatherModels, affected_days: DataFrame
) -> DataFrame:
    """Recompute the stored mart's rows for `affected_days` and return the changes.

    `models` must be built on the merged readings. Rows are diffed against the current mart, so a
    rerun completes an interrupted refresh. Unaffected days are copied without a shuffle.
    """
    mart = warehouse.table("mart_daily_weather")
    affected_days = materialize(affected_days, "touched-days")
    months = mart.months_of(affected_days)

    raw = models.read("raw_observations").filter(within_months(months, "obs_date"))
    raw = merging.filter_observations_by_days(raw, affected_days)
    new_rows = models.with_tables(raw_observations=raw).mart_daily_weather
    prefilter = build_sized_bloom_filter(affected_days, STATION_DAY)
    old_rows = (
        mart.read(months)
        .filter(prefilter)
        .join(hint_shuffle_join(affected_days), STATION_DAY, "left_semi")
    )
    changes = materialize(merging.diff_mart(old_rows, new_rows), "mart-changes")

    changed_months = mart.months_of(changes)
    existing = mart.read(changed_months)
    unchanged = null_safe_anti_join(existing.filter(prefilter), changes, MART_KEY)
    upserts = changes.filter(F.col("change_type") != "deleted").drop("change_type")
    merged = existing.filter(~prefilter).unionByName(
        mart.gathered(unchanged.unionByName(upserts))
    )
    mart.replace_months(merged, changed_months, gather=False)
    return changes
