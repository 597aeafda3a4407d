"""Archive-wide data profiles, each computed in a single pass with mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import truncate_to_month
from skyledger.operators.joins import hint_broadcast
from skyledger.operators.staging import filter_valid_readings

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def value_quantiles(
    readings: DataFrame, catalog: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles of the valid scaled values per element and month.

    Each quantile is an observed value with a rank error of at most group size / `accuracy`.
    Scaling preserves order, so quantiles are computed on raw values and scaled afterwards.
    """
    raw_quantiles = F.percentile_approx("raw_value", list(QUANTILES.values()), accuracy)
    scaled_quantiles = (
        F.col("raw")[i] * F.col("scale_factor") for i in range(len(QUANTILES))
    )
    return (
        filter_valid_readings(readings)
        .dropna(subset="raw_value")
        .groupBy("element", truncate_to_month().alias("month"))
        .agg(F.count("*").alias("reading_count"), raw_quantiles.alias("raw"))
        .join(hint_broadcast(catalog), "element")
        .select("element", "month", "reading_count", *scaled_quantiles)
        .toDF("element", "month", "reading_count", *QUANTILES)
    )


def coverage_sketches(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of reporting stations and station-dates per element and year.

    At the default precision a sketch takes at most 16 kB and has a standard error below 1%.
    """
    station_date_hash = F.xxhash64("station_id", "observation_date")
    return (
        filter_valid_readings(readings)
        .filter((F.col("station_id") != "") & F.col("element").isNotNull())
        .groupBy("element", F.year("observation_date").alias("year"))
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg(F.xxhash64("station_id"), precision_bits).alias(
                "stations"
            ),
            F.hll_sketch_agg(station_date_hash, precision_bits).alias("station_dates"),
        )
    )


def estimate_network_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-dates per element, by year and overall ('all')."""
    periods = F.array(F.format_string("%04d", "year"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("element", "period")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("station_dates")).alias(
                "approx_station_dates"
            ),
        )
    )


def frequent_values(
    readings: DataFrame, min_percent: float = 2.0, min_group_count: int = 200
) -> DataFrame:
    """Find values that make up at least `min_percent` of a source's readings for an element.

    Instrument values have low cardinality, so each task's partial aggregate is as small as a sketch
    would be, and `approx_count` is exact.
    """
    group_count = F.sum("approx_count").over(
        Window.partitionBy("source_flag", "element")
    )
    return (
        readings.dropna(subset=["element", "raw_value"])
        .groupBy("source_flag", "element", "raw_value")
        .agg(F.count("*").alias("approx_count"))
        .withColumn("group_count", group_count)
        .filter(F.col("group_count") >= min_group_count)
        .filter(F.col("approx_count") * 100 >= F.col("group_count") * min_percent)
        .select("source_flag", "element", "raw_value", "group_count", "approx_count")
    )
