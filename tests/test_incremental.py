"""Tests that incremental loads and backfills match a full rebuild, even after an interruption."""

from __future__ import annotations

from datetime import date

import pytest

from skyledger.config import DateWindow
from skyledger.jobs.delivery import refresh_mart, upsert_readings
from skyledger.jobs.load import to_storage_schema
from skyledger.jobs.mart import backfill_history, months_of_years, store_mart
from skyledger.models import WeatherModels
from skyledger.schemas import OBSERVATION_FIELDS
from tests.builders import (
    day,
    make_inventory_line,
    make_observation,
    collect_sorted_rows,
    make_station_line,
    write_archive,
)
from tests.comparison import capture_shuffle_row_counts
from tests.interruptions import stopped_before_changing

DELIVERY_LINES = [
    "XX1,20240101,TMAX,1,,,C,",
    "XX1 ,20240101,TMAX,2,,,C,",
    "XX1,20240102,TMAX,20,,X,C,",
    "XX1,20240103,TMAX,30,,,C,",
    "XX1,20240104,TMAX,40,,,C,",
    "XX1,not a date",
]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> WeatherModels:
    archive_dir = write_archive(
        tmp_path_factory.mktemp("incremental"),
        configured_stations=[(None, "XX1")],
        station_lines=[make_station_line("XX1")],
        inventory_lines=[make_inventory_line("XX1", "TMAX", "2021")],
        raw_observations=[
            *(make_observation("XX1", day(0), "TMAX", value) for value in (10, 11)),
            make_observation("XX1", day(1), "TMAX", 20),
            make_observation("XX1", day(2), "TMAX", 30),
            *(
                make_observation("XX1", date(year, 6, 1), "TMAX", 50)
                for year in (2020, 2022, 2024, 2026)
            ),
        ],
        observation_lines=[
            ("XX1.csv.gz", line_no, line)
            for line_no, line in enumerate(DELIVERY_LINES, 1)
        ],
    )
    return WeatherModels.from_archive(spark, archive_dir)


@pytest.fixture
def deliver(warehouse, models):
    warehouse.table("raw_observations").replace(
        to_storage_schema(models.read("raw_observations"))
    )
    store_mart(warehouse, models)

    def run_incremental_load() -> list[tuple]:
        lines_df = models.read("observation_lines")
        affected_keys_df = upsert_readings(
            warehouse, lines_df, models.stg_configured_stations
        )
        merged_models = models.with_tables(
            raw_observations=warehouse.read("raw_observations")
        )
        changes_df = refresh_mart(warehouse, merged_models, affected_keys_df)
        assert collect_sorted_rows(
            warehouse.read("mart_daily_weather")
        ) == collect_sorted_rows(merged_models.mart_daily_weather)
        return collect_sorted_rows(
            changes_df, "observation_date", "change_type", "tmax_c"
        )

    return run_incremental_load


EXPECTED_CHANGES = [
    (day(0), "updated", 0.2),
    (day(1), "deleted", 2.0),
    (day(3), "inserted", 4.0),
]


def test_incremental_load_is_idempotent_and_skips_unaffected_partitions(
    warehouse, deliver
):
    tables = [
        warehouse.table(name) for name in ("raw_observations", "mart_daily_weather")
    ]
    june_partitions = [table.folders([date(2024, 6, 1)]) for table in tables]
    assert deliver() == EXPECTED_CHANGES
    merged_rows = collect_sorted_rows(tables[0].read(), *OBSERVATION_FIELDS)
    assert deliver() == []
    assert collect_sorted_rows(tables[0].read(), *OBSERVATION_FIELDS) == merged_rows
    assert [table.folders([date(2024, 6, 1)]) for table in tables] == june_partitions
    assert collect_sorted_rows(warehouse.read("rejected_lines")) == [
        ("XX1.csv.gz", DELIVERY_LINES[-1], "bad_date")
    ]


@pytest.mark.parametrize("stopped_at", ["raw_observations", "mart_daily_weather"])
def test_interrupted_incremental_load_recovers_without_data_loss(
    warehouse, deliver, stopped_at
):
    rows_before = collect_sorted_rows(warehouse.read(stopped_at))
    with stopped_before_changing(stopped_at):
        deliver()
    assert collect_sorted_rows(warehouse.read(stopped_at)) == rows_before
    assert deliver() == EXPECTED_CHANGES


def test_backfill_resumes_and_skips_stored_years(warehouse, models):
    table = warehouse.table("mart_daily_weather")
    store_mart(warehouse, models)
    existing_partitions = table.folders()
    assert backfill_history(warehouse, models, max_years=1) == [2020]
    assert backfill_history(warehouse, models) == [2022, 2026]
    assert backfill_history(warehouse, models) == []
    assert table.folders(months_of_years([2024, 2025])) == existing_partitions
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        models.with_window(None).mart_daily_weather
    )


def test_backfill_includes_year_partially_covered_by_window(warehouse, models):
    store_mart(
        warehouse, models.with_window(DateWindow(date(2020, 1, 1), date(2024, 3, 1)))
    )
    assert backfill_history(warehouse, models, years_per_save=1) == [2024, 2026]


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> WeatherModels:
    """Build 40 stations with 30 days of TMAX readings and a delivery that corrects one reading."""
    stations = [f"XX{number}" for number in range(40)]
    archive_dir = write_archive(
        tmp_path_factory.mktemp("network"),
        configured_stations=[("Alpha", station) for station in stations],
        station_lines=[make_station_line(station) for station in stations],
        inventory_lines=[make_inventory_line(station, "TMAX") for station in stations],
        raw_observations=[
            make_observation(s, day(n), "TMAX", 10) for s in stations for n in range(30)
        ],
        observation_lines=[("XX1.csv.gz", 1, "XX1,20240101,TMAX,20,,,C,")],
    )
    return WeatherModels.from_archive(spark, archive_dir)


def test_mart_refresh_shuffles_only_affected_stations(spark, warehouse, network):
    store_mart(warehouse, network)
    affected_keys_df = spark.createDataFrame(
        [("XX1", day(0))], "station_id string, observation_date date"
    )
    updated_df = network.read("raw_observations").replace(10, 20, "obs_value")
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        refresh_mart(
            warehouse,
            network.with_tables(raw_observations=updated_df),
            affected_keys_df,
        )
    assert collect_sorted_rows(warehouse.read("mart_daily_weather"), "tmax_c") == [
        (1.0,)
    ] * 1199 + [(2.0,)]
    assert max(shuffle_row_counts) < 100


def test_upsert_shuffles_only_delivered_series(spark, warehouse, network):
    warehouse.table("raw_observations").replace(
        to_storage_schema(network.read("raw_observations"))
    )
    lines_df = network.read("observation_lines")
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        upsert_readings(warehouse, lines_df, network.stg_configured_stations)
    merged_rows = collect_sorted_rows(
        warehouse.read("raw_observations"), "obs_value", "origin"
    )
    assert merged_rows == [(10, "kept")] * 1199 + [(20, "updated")]
    assert max(shuffle_row_counts) < 400
