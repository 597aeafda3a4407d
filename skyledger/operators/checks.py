"""The 27 data quality checks on the eight models, and the quality gate that enforces them.

Each `check_*` function returns the failing rows. `quality_report` only counts them, combining all
of a model's row-level checks into one filter that Spark can push down. If a model has a `copies`
column, each row is weighted by it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_BOUNDS, ValueBounds
from skyledger.functions.dates import (
    day_bitmask_agg,
    bitmask_contains_day,
    truncate_to_month,
)
from skyledger.functions.measures import range_failure_conditions
from skyledger.functions.rules import first_matching_rule
from skyledger.operators.enrichment import normalize_units
from skyledger.operators.relational import (
    literal_rows,
    explode_matching_rules,
    union_all,
)

# Non-nullable columns, by model.
REQUIRED_COLUMNS = {
    "stg_observations": ["station_id", "observation_date", "element"],
    "stg_stations": ["station_id"],
    "stg_inventory": ["station_id", "element"],
    "stg_configured_stations": ["city", "station_id"],
    "int_target_stations": ["city", "station_id", "station_name"],
    "int_station_elements": ["station_id", "element"],
    "int_weather_observations": [
        "city",
        "station_id",
        "observation_date",
        "element",
        "raw_value",
        "is_quality_valid",
    ],
    "mart_daily_weather": ["city", "station_id", "observation_date"],
}
UNIQUE_STATION_MODELS = [
    "stg_stations",
    "stg_configured_stations",
    "int_target_stations",
]
RANGE_CHECKED_MODEL = "int_weather_observations"


class QualityGateError(RuntimeError):
    """Raised when any data quality check fails. `failed` holds the failing report rows."""

    def __init__(self, failed: list[Row]) -> None:
        self.failed = failed
        descriptions = (
            f"{r.check_name} on {r.model_name}.{r.column_name} ({r.failures})"
            for r in failed
        )
        super().__init__(f"failed data checks: {', '.join(descriptions)}")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in `columns`, named in `column_name`. Empty strings pass."""
    return explode_matching_rules(
        df, {c: F.col(c).isNull() for c in columns}, "column_name"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of `column` with its `row_count`."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col(column).isNotNull() & (F.col("row_count") > 1))


def check_temperature_range(
    enriched: DataFrame, bounds: ValueBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return temperature readings outside the bounds, flagged or not."""
    return enriched.filter(range_failure_conditions(bounds)["temperature_range"])


def check_non_negative_precipitation(
    enriched: DataFrame, bounds: ValueBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return precipitation, snowfall and snow depth readings below the bound, flagged or not."""
    return enriched.filter(
        range_failure_conditions(bounds)["non_negative_precipitation"]
    )


def aggregate_readings_by_month(
    readings: DataFrame, catalog: DataFrame, bounds: ValueBounds
) -> DataFrame:
    """Aggregate readings by station, element, month, quality flag and violation type.

    `readings` is the group's row count, and `days` is its day bitmask from `day_bitmask_agg`.
    """
    violation = first_matching_rule(
        {"null": F.col("raw_value").isNull(), **range_failure_conditions(bounds)}
    )
    month = truncate_to_month().alias("observation_date")
    grouped = normalize_units(readings, catalog).groupBy(
        "station_id", "element", month, "quality_flag", violation.alias("offence")
    )
    return grouped.agg(
        F.min("raw_value").alias("raw_value"),
        F.count("*").alias("readings"),
        day_bitmask_agg().alias("days"),
    )


def explode_days(monthly_readings: DataFrame) -> DataFrame:
    """Explode the output of `aggregate_readings_by_month` into one row per day in its bitmask."""
    month_dates = F.sequence("observation_date", F.last_day("observation_date"))
    exploded = monthly_readings.withColumn("observation_date", F.explode(month_dates))
    return exploded.filter(bitmask_contains_day("days", "observation_date"))


def quality_report(
    models: Mapping[str, DataFrame], bounds: ValueBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`."""
    suites = list(_build_check_suites(models, bounds))
    violations = union_all(
        explode_matching_rules(df, conditions, "check").select(
            "check", _row_weight(df).alias("copies")
        )
        for df, conditions in suites
    )
    # Seed every check with a zero count so that passing checks still appear in the report.
    zero_counts = [(check, 0) for _, conditions in suites for check in conditions]
    name_parts = F.split("check", "/")
    return (
        literal_rows(
            violations.sparkSession, zero_counts, "check string, copies bigint"
        )
        .unionByName(violations)
        .groupBy("check")
        .agg(F.sum("copies").alias("failures"))
        .select(
            name_parts[0].alias("model_name"),
            name_parts[1].alias("check_name"),
            name_parts[2].alias("column_name"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def _build_check_suites(
    models: Mapping[str, DataFrame], bounds: ValueBounds
) -> Iterator[tuple[DataFrame, dict[str, Column]]]:
    """Yield each DataFrame to check with its failure conditions, keyed by 'model/check/column'."""
    for model, columns in REQUIRED_COLUMNS.items():
        conditions = {
            f"{model}/not_null/{column}": F.col(column).isNull() for column in columns
        }
        if model == RANGE_CHECKED_MODEL:
            for check, condition in range_failure_conditions(bounds).items():
                conditions[f"{model}/{check}/normalized_value"] = condition
        yield models[model], conditions
    for model in UNIQUE_STATION_MODELS:
        duplicates = check_unique(models[model], "station_id")
        yield duplicates, {f"{model}/unique/station_id": F.lit(True)}


def _row_weight(df: DataFrame) -> Column:
    return F.col("copies") if "copies" in df.columns else F.lit(1)


def require_passing(report: DataFrame) -> None:
    """Raise `QualityGateError` if any check in the report failed."""
    if failed := report.filter(~F.col("passed")).collect():
        raise QualityGateError(sorted(failed))


def required_value_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in required columns by model, column, station and month."""
    group_columns = ["model_name", "column_name", "station_id", "month"]

    def find_null_violations(model: str) -> DataFrame:
        null_rows = check_not_null(models[model], *REQUIRED_COLUMNS[model])
        month = (
            truncate_to_month()
            if "observation_date" in null_rows.columns
            else F.lit(None).cast("date")
        )
        annotated = null_rows.withColumns({"model_name": F.lit(model), "month": month})
        return annotated.select(*group_columns, _row_weight(null_rows).alias("copies"))

    violations = union_all(map(find_null_violations, REQUIRED_COLUMNS))
    return violations.groupBy(group_columns).agg(F.sum("copies").alias("row_count"))


def duplicate_station_ids(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate station IDs within each of the given models."""
    return union_all(
        check_unique(df, "station_id").select(F.lit(model).alias("model_name"), "*")
        for model, df in models.items()
    )


def out_of_range(
    readings: DataFrame, catalog: DataFrame, bounds: ValueBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Filter to the readings that would fail a range check, so only those need enrichment."""
    is_out_of_range = first_matching_rule(range_failure_conditions(bounds)).isNotNull()
    return (
        normalize_units(readings, catalog)
        .filter(is_out_of_range)
        .select(readings.columns)
    )


def value_range_violations(
    enriched: DataFrame, bounds: ValueBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return the enriched readings that fail a range check, with the check's name."""
    return explode_matching_rules(
        enriched, range_failure_conditions(bounds), "check_name"
    ).select(
        "check_name",
        "city",
        "station_id",
        "observation_date",
        "element",
        "raw_value",
        "normalized_value",
        "quality_flag",
        "quality_issue",
        "is_quality_valid",
    )
