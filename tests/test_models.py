"""Tests for the models and data quality checks on a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.config import DateWindow, ValueBounds
from skyledger.functions.measures import ELEMENT_COLUMNS, MEASURES
from skyledger.models import WeatherModels
from skyledger.operators import checks
from skyledger.operators.mart import ExtraElement, deduplicate_station_days
from skyledger.schemas import STATION_DAY
from skyledger.sources.catalogs import configured_stations
from tests.builders import (
    day,
    make_inventory_line,
    make_observation,
    collect_sorted_rows,
    make_station_line,
    write_archive,
)

ONE = "XX000000001"
TWO = "XX000000002"
THREE = "XX000000003"
UNLISTED = "XX000000009"
ALL_ELEMENT_VALUES = dict(zip(ELEMENT_COLUMNS, [-82, -174, -125, 0, 12, 150, 45]))


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> WeatherModels:
    archive_dir = write_archive(
        tmp_path_factory.mktemp("by-hand"),
        configured_stations=[
            ("Alpha", ONE),
            ("Alpha", TWO),
            ("Beta", THREE),
            ("Gamma", UNLISTED),
        ],
        station_lines=[make_station_line(s) for s in (ONE, TWO, THREE, "XX000000004")],
        inventory_lines=[
            *(
                make_inventory_line(ONE, element)
                for element in [*ALL_ELEMENT_VALUES, "WSFG"]
            ),
            make_inventory_line(TWO, "TMAX", "2024", "2024"),
            make_inventory_line(THREE, "TMAX", "2025", "2025"),
            make_inventory_line(THREE, "PRCP", "", "2025"),
        ],
        raw_observations=[
            make_observation(ONE, day(-1), "TMAX", 10),
            *(
                make_observation(ONE, day(0), element, value)
                for element, value in ALL_ELEMENT_VALUES.items()
            ),
            make_observation(ONE, day(1), "TMIN", -50),
            make_observation(ONE, day(1), "TMIN", -30),
            make_observation(ONE, day(2), "TMAX", 601, qflag="X"),
            make_observation(ONE, day(3), "WSFG", 200),
            make_observation(ONE, day(4), "PRCP", -5, qflag="Q"),
            make_observation(ONE, date(2024, 2, 29), "TMAX", 600, qflag=" "),
            make_observation(ONE, date(2025, 12, 31), "TMIN", -800),
            make_observation(TWO, day(0), "TMAX", -70),
            make_observation(TWO, day(0), "TMIN", -150),
            make_observation(TWO, date(2025, 1, 1), "TMAX", 20),
            make_observation(THREE, date(2024, 6, 1), "TMAX", 250),
            make_observation(THREE, date(2025, 6, 1), "TMAX", 255),
            make_observation(THREE, date(2025, 6, 1), "PRCP", 30),
            make_observation(UNLISTED, day(0), "TMAX", 0),
        ],
    )
    return WeatherModels.from_archive(spark, archive_dir)


def failures(models) -> list[tuple]:
    report_rows = checks.quality_report(models.by_name()).collect()
    assert len(report_rows) == 27
    assert collect_sorted_rows(checks.quality_report(models.for_counting())) == sorted(
        report_rows
    )
    return sorted(row[:4] for row in report_rows if not row.passed)


def test_mart_matches_expected_rows(models):
    assert collect_sorted_rows(models.mart_daily_weather, *STATION_DAY, *MEASURES) == [
        (
            ONE,
            day(0),
            -8.200000000000001,
            -17.400000000000002,
            -12.5,
            0.0,
            12.0,
            150.0,
            4.5,
        ),
        (ONE, day(1), None, -3.0, *[None] * 5),
        (ONE, day(3), *[None] * 7),
        (ONE, date(2024, 2, 29), 60.0, *[None] * 6),
        (ONE, date(2025, 12, 31), None, -80.0, *[None] * 5),
        (TWO, day(0), -7.0, *[None] * 6),
        (THREE, date(2025, 6, 1), 25.5, *[None] * 6),
    ]


def test_flagged_readings_are_retained_with_flag_description(models):
    enriched_df = models.int_weather_observations
    assert enriched_df.count() == 16
    flagged_df = enriched_df.filter(~F.col("is_quality_valid"))
    assert collect_sorted_rows(flagged_df, "quality_flag", "quality_issue") == [
        ("Q", None),
        ("X", "failed bounds check"),
    ]


def test_window_and_stations_are_configurable(spark, models):
    filtered_models = models.with_window(DateWindow(day(-1), day(0))).with_tables(
        configured_stations=configured_stations(spark, [("Elsewhere", ONE)])
    )
    assert collect_sorted_rows(
        filtered_models.mart_daily_weather, "city", "observation_date"
    ) == [
        ("Elsewhere", day(-1)),
        ("Elsewhere", day(0)),
    ]


def test_date_window_rejects_end_before_start():
    with pytest.raises(ValueError):
        DateWindow(day(1), day(0))


def test_republishing_replaces_views(spark, models):
    models.publish_views()
    models.with_window(DateWindow(day(0), day(0))).publish_views()
    assert spark.sql("SELECT count(*) FROM mart_daily_weather").first()[0] == 2


def test_extra_elements_add_columns_but_no_rows(models):
    gust_element = ExtraElement("WSFG", "Peak gust", 0.1, "m/s", "gust_ms")
    extended_df = models.extended_mart([gust_element])
    assert collect_sorted_rows(extended_df.drop("gust_ms")) == collect_sorted_rows(
        models.extended_mart([])
    )
    gusts_df = extended_df.dropna(subset="gust_ms")
    assert collect_sorted_rows(gusts_df, "observation_date", "gust_ms") == [
        (day(3), 20.0)
    ]
    with pytest.raises(ValueError):
        models.extended_mart([gust_element._replace(column="tmax_c")])


def test_flagged_readings_fail_range_checks(models):
    assert failures(models) == [
        (
            "int_weather_observations",
            "non_negative_precipitation",
            "normalized_value",
            1,
        ),
        ("int_weather_observations", "temperature_range", "normalized_value", 1),
    ]
    enriched_df = models.int_weather_observations
    assert collect_sorted_rows(
        checks.check_temperature_range(enriched_df), "raw_value"
    ) == [(601,)]
    assert collect_sorted_rows(
        checks.check_non_negative_precipitation(enriched_df), "raw_value"
    ) == [(-5,)]


def test_quality_gate_passes_only_when_all_values_are_within_bounds(models):
    with pytest.raises(checks.QualityGateError, match="temperature_range"):
        checks.require_passing(checks.quality_report(models.by_name()))
    relaxed_bounds = ValueBounds(
        highest_temperature_c=60.1, least_precipitation_mm=-0.5
    )
    checks.require_passing(checks.quality_report(models.by_name(), relaxed_bounds))


def test_duplicate_configured_station_fans_out_readings_and_fails_checks(spark, models):
    stations_df = configured_stations(spark, [("Alpha", TWO), (None, TWO)])
    fanout_models = models.with_tables(configured_stations=stations_df)
    assert failures(fanout_models) == [
        ("int_target_stations", "not_null", "city", 1),
        ("int_target_stations", "unique", "station_id", 1),
        ("int_weather_observations", "not_null", "city", 2),
        ("mart_daily_weather", "not_null", "city", 1),
        ("stg_configured_stations", "not_null", "city", 1),
        ("stg_configured_stations", "unique", "station_id", 1),
    ]
    assert collect_sorted_rows(fanout_models.station_days, "city") == [("Alpha",)]
    assert collect_sorted_rows(
        deduplicate_station_days(fanout_models.mart_daily_weather)
    ) == collect_sorted_rows(fanout_models.station_days)


def test_checks_count_billions_of_duplicates_without_materializing_them(spark, models):
    duplicate_count = 100_000
    stations_df = spark.range(duplicate_count).selectExpr(
        "string(null) AS city", f"'{TWO}' AS station_id"
    )
    counting_models = models.with_tables(configured_stations=stations_df).for_counting()
    violations = collect_sorted_rows(
        checks.required_value_violations(counting_models), "model_name", "row_count"
    )
    assert dict(violations)["int_weather_observations"] == duplicate_count**2
