"""Climate zones: k-means clusters of stations by mean temperature, variability and rainfall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    midpoint_temperature,
    has_plausible_high_and_low,
)
from skyledger.operators.relational import literal_rows
from skyledger.sources.tables import Table

CLIMATE_FEATURES = ["mean_temperature_c", "temperature_sd_c", "mean_precipitation_mm"]
# Each zone's standardized centre, with the means and standard deviations used for scaling.
_ZONES_SCHEMA = (
    "zone int, centre array<double>, means array<double>, spreads array<double>"
)
_MIN_STDDEV = 1e-9


def station_climates(station_days: DataFrame, min_days: int = 180) -> DataFrame:
    """Compute `CLIMATE_FEATURES` for each station.

    A station needs at least `min_days` days with plausible temperatures and precipitation.
    """
    return (
        station_days.filter(
            has_plausible_high_and_low() & (F.col("precipitation_mm") >= 0)
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("days"),
            F.avg(midpoint_temperature()).alias("mean_temperature_c"),
            F.stddev_pop(midpoint_temperature()).alias("temperature_sd_c"),
            F.avg("precipitation_mm").alias("mean_precipitation_mm"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def fit_zones(
    station_features: DataFrame, model_path: str, max_zones: int = 5, seed: int = 7
) -> None:
    """Cluster `station_climates` output into at most `max_zones` zones.

    Saves the cluster centres and the scaling parameters.
    """
    rows = []
    if not station_features.isEmpty():
        means, stddevs = station_features.agg(
            F.array(*map(F.avg, CLIMATE_FEATURES)),
            F.array(*map(F.stddev_pop, CLIMATE_FEATURES)),
        ).first()
        centres = _fit_cluster_centres(
            station_features,
            means,
            stddevs,
            KMeans(k=max_zones, seed=seed, maxIter=100),
        )
        rows = [(zone, centre, means, stddevs) for zone, centre in enumerate(centres)]
    spark = station_features.sparkSession
    Table(spark, model_path, _ZONES_SCHEMA).replace(
        literal_rows(spark, rows, _ZONES_SCHEMA)
    )


def _fit_cluster_centres(
    station_features: DataFrame,
    means: Sequence[float],
    stddevs: Sequence[float],
    k_means: KMeans,
) -> list[list[float]]:
    """Fit k-means on the standardized features, and return the centres, coldest first."""
    if max(stddevs) <= _MIN_STDDEV:
        # All stations have identical features, which MLlib's k-means cannot handle.
        return [[0.0] * len(CLIMATE_FEATURES)]
    feature_vector = array_to_vector(F.array(*_standardize_features(means, stddevs)))
    model = k_means.fit(station_features.select(feature_vector.alias("features")))
    return sorted(centre.tolist() for centre in model.clusterCenters())


def assign_zones(station_features: DataFrame, model_path: str) -> DataFrame:
    """Add the `zone` with the nearest saved centre. Also works for stations unseen in training."""
    candidates = []
    for row in (
        Table(station_features.sparkSession, model_path, _ZONES_SCHEMA).read().collect()
    ):
        features = _standardize_features(row.means, row.spreads)
        squared_distance = sum(
            F.pow(feature - centre, 2) for feature, centre in zip(features, row.centre)
        )
        candidates.append(
            F.struct(squared_distance.alias("distance"), F.lit(row.zone).alias("zone"))
        )
    nearest_zone = (
        F.array_min(F.array(*candidates))["zone"]
        if candidates
        else F.lit(None).cast("int")
    )
    return station_features.withColumn("zone", nearest_zone)


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (F.col(feature) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(CLIMATE_FEATURES, means, stddevs)
    ]
