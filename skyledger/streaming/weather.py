"""Incrementally update the mart, distinct readings, latest conditions and narratives.

`readings` is a stream from `feed.read_readings_stream`. `models` supplies the static metadata and
the date window; its own observations are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.dates import truncate_to_month
from skyledger.functions.measures import MEASURES
from skyledger.jobs.narrate import narrate_from_template
from skyledger.models import WeatherModels
from skyledger.operators import enrichment, mart
from skyledger.operators.joins import hint_broadcast, build_sized_bloom_filter
from skyledger.operators.relational import first_per_group
from skyledger.operators.staging import filter_valid_readings
from skyledger.schemas import MART_KEY, STATION_DAY
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feed import for_each_batch

_READINGS_PER_PIECE = 500_000


def maintain_daily_mart(
    readings: DataFrame, warehouse: Warehouse, models: WeatherModels
) -> DataStreamWriter:
    """Upsert the station-days of each batch into `live_daily_weather`.

    Every aggregate is a maximum, so merging a batch with the stored rows is idempotent and
    independent of arrival order. Only the batch's station-days are shuffled; other rows in the
    affected month partitions are rewritten without a shuffle.
    """
    table = warehouse.table("live_daily_weather").ensure()
    max_exprs = [
        F.max(column).alias(column) for column in (*MEASURES, "last_received_at")
    ]

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = materialize(_build_batch_mart(batch, models), "batch-days")
        months = table.months_of(updates)
        stored = table.read(months)
        is_late = _on_or_before_max_date(stored)
        might_match = build_sized_bloom_filter(updates.filter(is_late), STATION_DAY)
        merged = stored.filter(might_match).unionByName(updates.filter(is_late))
        merged = (
            merged.groupBy(MART_KEY)
            .agg(*max_exprs)
            .unionByName(updates.filter(~is_late))
        )
        output = stored.filter(~might_match).unionByName(table.gathered(merged))
        table.replace_months(output, months, gather=False)

    return for_each_batch(
        filter_valid_readings(models.in_window(readings)),
        warehouse,
        "daily_mart",
        write_batch,
    )


def _on_or_before_max_date(stored: DataFrame) -> Column:
    """Return a predicate for dates up to the latest in `stored`. Later rows cannot have a match."""
    epoch_day = F.unix_date("observation_date")
    (max_epoch_day,) = stored.agg(F.max(epoch_day)).first()
    return F.lit(False) if max_epoch_day is None else epoch_day <= max_epoch_day


def _build_batch_mart(batch: DataFrame, models: WeatherModels) -> DataFrame:
    readings = models.in_scope(batch)
    catalog = models.read("element_metadata")
    measures = mart.daily_measures(
        readings, models.stg_inventory, catalog, with_arrival=True
    )
    return mart.build_mart_rows(measures, models.int_target_stations)


def pass_distinct_readings(
    readings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate readings and append the new ones to `distinct_readings`.

    The table itself is the deduplication state, so duplicates are detected however late they are.
    Only the batch's month partitions are scanned, and only candidate matches in them are shuffled.
    The single shuffle is by month and hash bucket, so it also clusters rows for the output files.
    """
    table = warehouse.table("distinct_readings").ensure()

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        month_sizes = dict(batch.groupBy(truncate_to_month()).count().collect())
        if not month_sizes:
            return
        stored = table.read(month_sizes)
        might_match = build_sized_bloom_filter(
            batch.filter(_on_or_before_max_date(stored)), batch.columns
        )
        candidates = stored.filter(might_match).withColumn("seen", F.lit(True))
        bucket_counts = [
            math.ceil(size / _READINGS_PER_PIECE) for size in month_sizes.values()
        ]
        months = F.lit([month.isoformat() for month in month_sizes]).cast("array<date>")
        num_buckets = F.map_from_arrays(months, F.lit(bucket_counts))[
            truncate_to_month()
        ]
        partition_keys = {
            "month": truncate_to_month(),
            "piece": F.pmod(F.xxhash64(*batch.columns), num_buckets),
        }
        combined = batch.withColumn("seen", F.lit(False)).unionByName(candidates)
        combined = combined.withColumns(partition_keys).repartition(*partition_keys)
        deduplicated = first_per_group(
            combined, [*batch.columns, *partition_keys], [F.desc("seen")]
        )
        table.append(deduplicated.filter(~F.col("seen")), gather=False)

    return for_each_batch(
        readings.drop("received_at"), warehouse, "distinct_readings", write_batch
    )


def maintain_latest_conditions(
    readings: DataFrame, warehouse: Warehouse, catalog: DataFrame
) -> DataStreamWriter:
    """Upsert the latest valid value per station and catalogued element into `latest_conditions`.

    Readings are ordered by observation date, arrival time, then value, so a correction overwrites
    the current value but a late reading for an earlier date does not. The streaming state holds
    one row per station and element.
    """
    table = warehouse.table("latest_conditions").ensure()
    key_columns = ["station_id", "element"]
    latest_readings = (
        filter_valid_readings(readings)
        .filter((F.col("station_id") != "") & F.col("raw_value").isNotNull())
        .join(hint_broadcast(catalog), "element", "left_semi")
        .groupBy(key_columns)
        .agg(
            F.max(F.struct("observation_date", "received_at", "raw_value")).alias(
                "newest"
            )
        )
        .select(*key_columns, "newest.*")
    )

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        normalized = enrichment.normalize_units(
            materialize(updates, "batch-conditions"), catalog
        )
        table.upsert(normalized, key_columns)

    return for_each_batch(latest_readings, warehouse, "latest_conditions", write_batch)


def narrate_new_days(
    readings: DataFrame, warehouse: Warehouse, models: WeatherModels
) -> DataStreamWriter:
    """Append a template narrative for each station-day the first time it appears in a batch.

    Station-days that already have a narrative are skipped, so batch replays are idempotent.
    """
    warehouse.table("weather_narratives").ensure()

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        catalog = models.read("element_metadata")
        measures = mart.daily_measures(
            models.in_scope(batch), models.stg_inventory, catalog
        )
        station_days = mart.station_days(measures, models.int_target_stations)
        narrate_from_template(warehouse, materialize(station_days, "batch-days"))

    return for_each_batch(
        filter_valid_readings(models.in_window(readings)),
        warehouse,
        "narration",
        write_batch,
    )
