"""Test the boundary conditions of each query against small, hand-calculated examples."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from skyledger.plans import climate, narratives, quality, spatial, steps
from tests.builders import (
    day,
    make_inventory_line,
    make_observation,
    collect_sorted_rows,
    make_station_line,
    write_archive,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on readings, generating matching station config, metadata and inventory."""

    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    def run_query(query, readings, *columns, **table_overrides):
        stations = sorted({row[0] for row in readings})
        metadata = {
            "configured_stations": [("Alpha", station) for station in stations],
            "station_lines": [make_station_line(station) for station in stations],
            "inventory_lines": [
                make_inventory_line(*key) for key in {(r[0], r[2]) for r in readings}
            ],
        }
        archive_dir = write_archive(
            tmp_path, raw_observations=readings, **metadata | table_overrides
        )
        return [
            tuple(map(round_if_float, row))
            for row in collect_sorted_rows(query(spark, archive_dir), *columns)
        ]

    return run_query


def make_daily_observations(element, values, station="XX1", start=0):
    """Build observations for consecutive days, skipping days whose value is None."""
    daily_values = enumerate(values, start)
    return [
        make_observation(station, day(n), element, value)
        for n, value in daily_values
        if value is not None
    ]


def test_spike_requires_fifteen_degree_difference_from_both_adjacent_days(run):
    readings = make_daily_observations(
        "TMAX", [-174, -24, -174, -25, -174, None, 300, 0]
    )
    actual = run(quality.temperature_spikes, readings, "observation_date", "direction")
    assert actual == [(day(1), "up")]


def test_climatological_outlier_exceeds_six_deviations(run):
    values = [100] + [97, 103] * 11 + [118, 81]
    readings = make_daily_observations("TMAX", values) + make_daily_observations(
        "TMAX", values[1:], "XX2"
    )
    assert run(quality.climatological_outliers, readings) == [
        ("XX1", day(24), "tmax_c", 8.1, 10.0, 0.3, round(-19 / 3, 9))
    ]


def test_anomaly_baseline_wraps_around_year_boundary(run):
    december_readings = make_daily_observations(
        "TMAX", [500] + [0] * 7, start=-8
    ) + make_daily_observations("TMAX", [0] * 7, start=-372)
    readings = (
        december_readings
        + make_daily_observations("TMAX", [0] * 5, start=-365)
        + make_daily_observations("TMAX", [200])
    )
    assert run(climate.temperature_anomalies, readings) == [
        ("XX1", day(0), 20.0, 20, 1.0, 19.0)
    ]


def test_three_day_gaps_are_interpolated_and_longer_gaps_filled_from_neighbours(run):
    station_readings = make_daily_observations(
        "TMAX", [0, None, None, None, 40, None, None, None, None, 90]
    )
    actual = run(
        spatial.fill_temperature_gaps,
        station_readings + make_daily_observations("TMAX", [77], "XX2", start=6),
    )
    assert [row[2:] for row in actual[1:9]] == [
        *((value, "interpolated") for value in (1.0, 2.0, 3.0)),
        (4.0, "observed"),
        (None, "unfilled"),
        (7.7, "neighbours"),
        (None, "unfilled"),
        (None, "unfilled"),
    ]


def test_southern_hemisphere_snow_season_is_calendar_year(run):
    readings = [
        row
        for s in ("XX1", "XX2")
        for row in make_daily_observations("SNOW", [5, 7, -1], s, start=181)
    ]
    station_lines = [
        make_station_line("XX1"),
        make_station_line("XX2", latitude="-45.0"),
    ]
    assert [
        row[:3]
        for row in run(
            climate.snow_season_summary, readings, station_lines=station_lines
        )
    ] == [
        ("XX1", date(2023, 7, 1), 5.0),
        ("XX1", date(2024, 7, 1), 7.0),
        ("XX2", date(2024, 1, 1), 12.0),
    ]


def test_reporting_gap_includes_days_with_only_flagged_readings(run):
    readings = make_daily_observations("TMAX", [1, None, None, 1, 1]) + [
        make_observation("XX1", day(2), "TMAX", 1, "X")
    ]
    assert run(quality.reporting_gaps, readings) == [("XX1", day(1), day(2), 2)]


def test_stuck_sensor_requires_five_consecutive_days(run):
    readings = make_daily_observations("TMIN", [7] * 4 + [None] + [7] * 5 + [8] * 4)
    assert run(quality.stuck_sensor_streaks, readings) == [
        ("XX1", "tmin_c", day(5), day(9), 5, 0.7)
    ]


def test_spells_use_inclusive_thresholds_and_span_year_boundary(run):
    readings = make_daily_observations("TMAX", [300, 310, 300, 299, 300, 300], start=-1)
    readings += make_daily_observations("TMIN", [-150] * 3) + make_daily_observations(
        "PRCP", [9] * 10 + [10] + [0] * 9
    )
    assert [row[1:] for row in run(climate.weather_spells, readings)] == [
        ("cold", day(0), day(2), 3, -15.0),
        ("dry", day(0), day(9), 10, 0.9),
        ("hot", day(-1), day(1), 3, 31.0),
    ]


def test_rolling_windows_use_calendar_days(run):
    readings = make_daily_observations("TMAX", [100, *[None] * 5, 200, 400])
    readings += make_daily_observations("PRCP", [10, *[None] * 28, 9, 0])
    assert [row[1:] for row in run(climate.rolling_weather, readings)] == [
        (day(0), 10.0, 1.0, 1, None, 0),
        (day(6), 15.0, 1.0, 1, None, 6),
        (day(7), 30.0, 1.0, 1, 20.0, 7),
        (day(29), None, 1.9, 2, None, 29),
        (day(30), None, 0.9, 2, None, 30),
    ]


def test_degree_days_accumulate_within_each_year(run):
    temperatures_by_day = {0: (100, 0), 1: (601, 0), 31: (300, 100), 366: (180, 160)}
    readings = [
        make_observation("XX1", day(n), element, value)
        for n, temperatures in temperatures_by_day.items()
        for element, value in zip(("TMAX", "TMIN"), temperatures)
    ]
    assert [row[1:] for row in run(climate.degree_days, readings)] == [
        (day(0), 1, 13.0, 0.0, 13.0, 0.0),
        (day(31), 1, 0.0, 2.0, 13.0, 2.0),
        (day(366), 1, 1.0, 0.0, 1.0, 0.0),
    ]


def test_cross_measure_rules_allow_equal_temperatures_and_flag_snow_at_seven_degrees(
    run,
):
    readings = (
        make_daily_observations("TMAX", [70, 68])
        + make_daily_observations("TMIN", [70, 69])
        + make_daily_observations("TAVG", [70])
    )
    readings += make_daily_observations("SNOW", [1, 1]) + make_daily_observations(
        "PRCP", [None, 0]
    )
    assert run(
        quality.cross_measure_conflicts, readings, "observation_date", "rule_name"
    ) == [
        (day(0), "warm_snow"),
        (day(1), "snow_without_precipitation"),
        (day(1), "tmin_above_tmax"),
    ]


def test_station_records_ignore_impossible_values_and_count_ties(run):
    readings = make_daily_observations(
        "TMAX", [600, 601, 10, 600], start=-2
    ) + make_daily_observations("PRCP", [0, -1])
    assert [row[1:] for row in run(climate.station_records, readings)] == [
        ("highest_tmax", 60.0, day(-2), day(1), 2, 3),
        ("most_precipitation", 0.0, day(0), day(0), 1, 1),
    ]


def test_wet_day_requires_one_mm_and_frost_day_requires_tmin_below_zero(run):
    readings = make_daily_observations("PRCP", [10, 9]) + make_daily_observations(
        "TMIN", [0, -1, -2]
    )
    columns = (
        "day_count",
        "wet_days",
        "frost_days",
        "total_precipitation_mm",
        "total_snowfall_mm",
    )
    assert run(climate.monthly_station_summary, readings, *columns) == [
        (3, 1, 2, 1.9, None)
    ]


def test_completeness_distinguishes_unusable_from_missing_days(run):
    unusable_readings = [
        make_observation("XX1", day(32), "TMAX", 1, "X"),
        make_observation("XX1", day(33), "TMAX", None),
    ]
    actual = run(
        quality.monthly_completeness,
        make_daily_observations("TMAX", [1], start=31) * 2 + unusable_readings,
    )
    assert len(actual) == 24
    assert [row[3:7] for row in actual[:2]] == [(31, 0, 0, 31), (29, 1, 2, 26)]


def test_spatial_outlier_differs_by_more_than_ten_degrees(run):
    readings = make_daily_observations(
        "TMAX", [174, 175, 400]
    ) + make_daily_observations("TMAX", [74, 74], "XX2")
    readings += make_daily_observations(
        "TMAX", [74] * 3, "XX3"
    ) + make_daily_observations("TMAX", [74] * 3, "XX4")
    assert run(spatial.spatial_outliers, readings) == [
        ("XX1", day(1), 17.5, 3, 7.4, 10.1)
    ]


def test_rain_events_merge_only_across_adjacent_days(run):
    readings = make_daily_observations(
        "PRCP", [200, 199, 300, 199, 250]
    ) + make_daily_observations("PRCP", [0, 200], "XX2")
    assert run(spatial.heavy_rain_events, readings) == [
        (day(0), "XX1", day(2), 2, 3, 30.0, 70.0),
        (day(4), "XX1", day(4), 1, 1, 25.0, 25.0),
    ]


def test_conflicting_readings_report_latest_value_even_when_smallest(run):
    correction = make_observation(
        "XX1", day(0), "TMAX", 3, received_at=datetime(2024, 2, 1)
    )
    readings = make_daily_observations("TMAX", [5, 5]) * 2 + [
        correction,
        make_observation("XX1", day(1), "TMAX", 9, "X"),
    ]
    actual = run(quality.conflicting_readings, readings)
    assert actual == [("XX1", day(0), "TMAX", 3, 2, 3, 5, 3, True)]


def test_frequent_value_requires_two_percent_of_at_least_200_readings(run):
    values = [-1] * 4 + list(range(196))
    readings = make_daily_observations("TMAX", values) + make_daily_observations(
        "TMIN", values[:-1]
    )
    assert run(climate.approx_frequent_values, readings) == [("C", "TMAX", -1, 200, 4)]


def test_inventory_range_with_missing_year_covers_no_readings(run):
    readings = make_daily_observations("TMAX", [1, 1], start=-1)
    inventory = [make_inventory_line("XX1", "TMAX", "")]
    assert run(
        steps.match_inventory, readings, "covers", inventory_lines=inventory
    ) == [(False,)]
    assert run(quality.dropped_reading_funnel, readings, inventory_lines=inventory) == [
        ("XX1", "outside_window", 1),
        ("XX1", "outside_years", 1),
    ]


def test_stored_narrative_suppresses_other_stations_in_same_city(run):
    readings = make_daily_observations("TMAX", [1, 1]) + make_daily_observations(
        "TMAX", [1, 1], "XX2"
    )
    stored_narratives = [
        ("Alpha", "XX1", day(0), "Made up for the test.", "m", datetime(2024, 2, 1))
    ] * 2
    actual = run(
        narratives.narrative_coverage, readings, weather_narratives=stored_narratives
    )
    assert actual == [("Alpha", day(0), 4, 1, 1, 2, 0.25)]


def test_rule_audit_counts_whole_words_and_sentence_terminators(run):
    sample_texts = [
        "It was 1.5 °C. Nancy was brainstorming!",
        "FOG. Not, available. A. B.",
        "One.",
    ]
    stored_narratives = [
        (city, "XX1", day(0), text, "m", datetime(2024, 2, 1))
        for city, text in zip(["Alpha", "Alpha", "alpha"], sample_texts)
    ]
    actual = run(
        narratives.narrative_rule_audit,
        make_daily_observations("TMAX", [1]),
        weather_narratives=stored_narratives,
    )
    assert actual == [("m", 3, 2, 1, 1, 1)]
