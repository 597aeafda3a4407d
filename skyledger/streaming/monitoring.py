"""Monitor feed health. `readings` is a stream from `feed.read_readings_stream`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.config import DEFAULT_BOUNDS, ValueBounds
from skyledger.functions.dates import hours_between
from skyledger.functions.measures import range_failure_conditions
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.enrichment import normalize_units
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feed import append_idempotent, for_each_batch


def monitor_feed_quality(
    readings: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame,
    bounds: ValueBounds = DEFAULT_BOUNDS,
    late_after_days: int = 7,
) -> DataStreamWriter:
    """Maintain counts of flagged, unusable, out-of-range and late readings in `feed_quality`.

    The streaming state holds running totals per arrival date and source. Upserting totals rather
    than increments prevents double counting when a batch is replayed.
    """
    table = warehouse.table("feed_quality").ensure()
    key_columns = ["arrival_date", "source_flag"]
    delay_days = F.datediff("arrival_date", "observation_date")
    is_unusable = F.col("element").isNull() | F.col("raw_value").isNull()
    totals = (
        normalize_units(readings, catalog)
        .withColumn("arrival_date", F.col("received_at").cast("date"))
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("reading_count"),
            F.count("quality_flag").alias("flagged_count"),
            F.count_if(is_unusable).alias("unusable_count"),
            F.count(first_matching_rule(range_failure_conditions(bounds))).alias(
                "out_of_range_count"
            ),
            F.count_if(delay_days > late_after_days).alias("late_count"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        table.upsert(materialize(updates, "batch-totals"), key_columns)

    return for_each_batch(totals, warehouse, "feed_quality", write_batch)


def watch_for_silences(
    readings: DataFrame,
    warehouse: Warehouse,
    configured: DataFrame,
    max_hours: int = 72,
) -> DataStreamWriter:
    """Record an alert when a configured station sends no readings for more than `max_hours`.

    Batches must arrive in `received_at` order. The latest arrival across all stations is used as
    the current time. Ongoing gaps are stored in `open_silences`, closed gaps in `ended_silences`.
    """
    arrivals_table = warehouse.table("last_arrivals").ensure()
    ended_table = warehouse.table("ended_silences").ensure()
    open_table = warehouse.table("open_silences").ensure()

    def filter_alerts(gaps: DataFrame) -> DataFrame:
        long_gaps = gaps.filter(F.col("silent_hours") > max_hours)
        return long_gaps.join(configured, "station_id", "left_semi")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spans = materialize(_active_spans(batch, max_hours), "batch-arrivals")
        spans = spans.unionByName(arrivals_table.read(), allowMissingColumns=True)
        # Write alerts first: they cannot be recomputed once `last_arrivals` has been updated.
        append_idempotent(
            ended_table, filter_alerts(_gaps_between_spans(spans)), batch_id
        )
        max_received_at = F.max("last_received_at").alias("last_received_at")
        last_arrivals = arrivals_table.replace(
            spans.groupBy("station_id").agg(max_received_at)
        )
        open_table.replace(filter_alerts(_ongoing_gaps(last_arrivals)))

    return for_each_batch(
        readings.select("station_id", "received_at"), warehouse, "silences", write_batch
    )


def _active_spans(batch: DataFrame, max_hours: int) -> DataFrame:
    """Return each station's first and last arrival per tumbling window of `max_hours`.

    A gap within a single window cannot exceed the alert threshold.
    """
    return batch.groupBy(
        "station_id", F.window("received_at", f"{max_hours} hours")
    ).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def _gaps_between_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("station_id").orderBy(
        "last_received_at", "first_received_at"
    )
    gap_start = F.lag("last_received_at").over(window)
    gap_end = F.col("first_received_at")
    hours = hours_between(gap_start, gap_end)
    return spans.withColumns(
        {"silent_since": gap_start, "resumed_at": gap_end, "silent_hours": hours}
    )


def _ongoing_gaps(last_arrivals: DataFrame) -> DataFrame:
    gap_start = F.col("last_received_at")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    hours = hours_between(gap_start, last_arrivals.agg(F.max(gap_start)).scalar())
    gap_columns = {
        "silent_since": gap_start,
        "resumed_at": null_timestamp,
        "silent_hours": hours,
    }
    return last_arrivals.withColumns(gap_columns)


def get_silence_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all recorded alerts. `resumed_at` is null for ongoing gaps."""
    return warehouse.read("ended_silences").unionByName(warehouse.read("open_silences"))
