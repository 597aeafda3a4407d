"""Tests that level shifts injected into synthetic series are detected, estimated and corrected."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from skyledger.operators.homogenization import (
    ShiftThresholds,
    homogenize,
    detect_level_shifts,
)
from skyledger.plans import spatial
from skyledger.session import materialize
from tests.builders import (
    day,
    make_inventory_line,
    make_mart_df,
    make_observation,
    make_station_line,
    write_archive,
)

STATIONS = [f"XX{number}" for number in range(6)]
DATES = [day(offset) for offset in range(-730, 731)]
INJECTED_SHIFTS = {
    ("XX0", "tmax_c", date(2023, 3, 1)): 1.5,
    ("XX0", "tmax_c", date(2024, 9, 1)): -2.5,
    ("XX1", "tmin_c", date(2024, 2, 1)): -1.2,
}


def get_cumulative_shift(station_id: str, measure: str, as_of_date: date) -> float:
    series_key = (station_id, measure)
    return sum(
        shift
        for key, shift in INJECTED_SHIFTS.items()
        if key[:2] == series_key and key[2] <= as_of_date
    )


@pytest.fixture(scope="module")
def history(spark):
    rng = np.random.default_rng(11)
    # All stations also warm abruptly in 2025. This is real weather and must not be adjusted.
    regional_temps = [
        rng.normal(10, 4) + 3 * (obs_date.year == 2025) for obs_date in DATES
    ]
    rows = [
        {
            "station_id": station,
            "observation_date": obs_date,
            "tmax_c": regional_temp
            + rng.normal(5, 0.8)
            + get_cumulative_shift(station, "tmax_c", obs_date),
            "tmin_c": regional_temp
            + rng.normal(-5, 0.8)
            + get_cumulative_shift(station, "tmin_c", obs_date),
        }
        for station in [*STATIONS, "ALONE"]
        for obs_date, regional_temp in zip(DATES, regional_temps)
        if rng.random() > 0.1
    ]
    rows[100]["tmax_c"], rows[200]["tmax_c"], rows[300]["tmin_c"] = -999.9, 55.0, None
    return materialize(make_mart_df(spark, rows), "history")


@pytest.fixture(scope="module")
def search(spark, history):
    pairs = [(a, b) for a in STATIONS for b in STATIONS if a != b]
    neighbours_df = spark.createDataFrame(
        pairs, "station_id string, neighbour_id string"
    )
    return detect_level_shifts(history, neighbours_df)


def test_detects_exactly_the_injected_shifts(search):
    detected_shifts = {row[:3]: row.shift_c for row in search.shifts.collect()}
    assert detected_shifts == pytest.approx(INJECTED_SHIFTS, abs=0.2)


def test_adjusts_earlier_values_to_current_level(history, search):
    adjusted_rows = homogenize(history, search).collect()
    assert len(adjusted_rows) == 2 * history.count() - 1
    for row in adjusted_rows:
        series_key = (row.station_id, row.measure_name)
        expected = get_cumulative_shift(*series_key, date.max) - get_cumulative_shift(
            *series_key, row.observation_date
        )
        if row.station_id == "ALONE":
            assert (row.status, row.adjustment_c, row.adjusted_c) == (
                "untested",
                None,
                None,
            )
        else:
            assert abs(row.adjusted_c - row.value_c - expected) <= (
                0.3 if expected else 0
            )
            assert row.status == ("adjusted" if expected else "unchanged")


def test_shift_without_stable_neighbour_is_reported_as_unsized(spark):
    shift_date = date(2024, 7, 1)
    shift_by_station = {"XX0": 3.0, "XX1": 0.0}
    rows = [
        {
            "station_id": station,
            "observation_date": day(n),
            "tmax_c": shift * (day(n) >= shift_date),
        }
        for station, shift in shift_by_station.items()
        for n in range(366)
    ]
    history_df = materialize(make_mart_df(spark, rows), "history")
    neighbours_df = spark.createDataFrame(
        [("XX0", "XX1"), ("XX1", "XX0")], ["station_id", "neighbour_id"]
    )
    detection = detect_level_shifts(
        history_df, neighbours_df, ShiftThresholds(min_witnesses=1)
    )
    assert sorted(detection.shifts.collect()) == [
        (s, "tmax_c", shift_date, None, 0) for s in shift_by_station
    ]
    status_counts_df = (
        homogenize(history_df, detection).groupBy("status", "adjustment_c").count()
    )
    assert set(status_counts_df.collect()) == {
        ("unsized", None, 364),
        ("unchanged", 0.0, 368),
    }


def test_corrects_shift_injected_into_raw_observations(spark, tmp_path):
    rng = np.random.default_rng(12)
    shift_date = date(2025, 1, 1)
    archive_dir = write_archive(
        tmp_path,
        configured_stations=[("Alpha", station) for station in STATIONS],
        station_lines=[make_station_line(station) for station in STATIONS],
        inventory_lines=[make_inventory_line(station, "TMAX") for station in STATIONS],
        raw_observations=[
            make_observation(
                s, obs_date, "TMAX", round(rng.normal(120 if is_shifted else 100, 5))
            )
            for s in STATIONS
            for obs_date in DATES
            for is_shifted in [s == "XX3" and obs_date >= shift_date]
        ],
    )
    (shift,) = spatial.station_level_shifts(spark, archive_dir).collect()
    assert shift == ("XX3", "tmax_c", shift_date, pytest.approx(2.0, abs=0.1), 5)
    adjusted_df = spatial.homogenize_station_series(spark, archive_dir)
    station_means_df = adjusted_df.groupBy("station_id").avg("adjusted_c")
    expected = dict.fromkeys(STATIONS, 10.0) | {"XX3": 12.0}
    assert dict(station_means_df.collect()) == pytest.approx(expected, abs=0.15)
