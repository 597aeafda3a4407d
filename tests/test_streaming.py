"""Test that streaming jobs are idempotent when a micro-batch fails midway and is replayed."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from skyledger import schemas
from skyledger.models import WeatherModels
from skyledger.schemas import STATION_DAY
from skyledger.streaming import monitoring, weather
from skyledger.streaming.feed import (
    read_readings_stream,
    for_each_batch,
    run_until_idle,
)
from skyledger.streaming.station_files import load_station_files
from tests.builders import (
    day,
    make_inventory_line,
    make_observation,
    collect_sorted_rows,
    make_station_line,
    write_archive,
    write_landing,
)
from tests.comparison import capture_shuffle_row_counts
from tests.interruptions import stopped_before_changing

START = datetime(2024, 1, 20)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


FIRST_BATCH = [
    make_observation("XX1", day(18), "TMAX", 50, received_at=hours_after_start(0)),
    make_observation("XX2", day(18), "TMAX", 70, received_at=hours_after_start(0)),
    make_observation("XX1", day(19), "TMAX", 60, received_at=hours_after_start(72)),
]
SECOND_BATCH = [
    make_observation("XX1 ", day(18), "TMAX", 50, received_at=hours_after_start(150)),
    make_observation("XX1", day(18), "TMIN", 10, received_at=hours_after_start(150)),
    make_observation("XX1", day(19), "TMAX", 55, received_at=hours_after_start(151)),
    make_observation("XX1", day(0), "TMAX", 900, received_at=hours_after_start(152)),
]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> WeatherModels:
    archive_dir = write_archive(
        tmp_path_factory.mktemp("static"),
        configured_stations=[("Alpha", "XX1"), (None, "XX2")],
        station_lines=[make_station_line("XX1"), make_station_line("XX2")],
        inventory_lines=[
            make_inventory_line(s, e) for s in ("XX1", "XX2") for e in ("TMAX", "TMIN")
        ],
    )
    return WeatherModels.from_archive(spark, archive_dir)


@pytest.fixture
def feed_with_a_replay(spark, warehouse, tmp_path, monkeypatch):
    """Run a job on two batches, failing the second after it is saved so Spark replays it."""

    def failing_for_each_batch(stream, warehouse, name, save):
        def save_then_fail(batch_df, batch_id):
            save(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return for_each_batch(stream, warehouse, name, save_then_fail)

    def run_with_replay(job, *args):
        def write_and_process_batch(rows):
            raw_df = spark.createDataFrame(rows, schemas.RAW_OBSERVATIONS)
            raw_df.coalesce(1).write.mode("append").parquet(str(tmp_path))
            run_until_idle(
                job(read_readings_stream(spark, str(tmp_path)), warehouse, *args)
            )

        write_and_process_batch(FIRST_BATCH)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(f"{job.__module__}.for_each_batch", failing_for_each_batch)
            write_and_process_batch(SECOND_BATCH)
        write_and_process_batch([])

    return run_with_replay


def test_live_mart_keeps_maximum_values_across_batches(
    warehouse, models, feed_with_a_replay
):
    feed_with_a_replay(weather.maintain_daily_mart, models)
    columns = [*STATION_DAY, "tmax_c", "tmin_c", "last_received_at"]
    assert collect_sorted_rows(warehouse.read("live_daily_weather"), *columns) == [
        ("XX1", day(0), 90.0, None, hours_after_start(152)),
        ("XX1", day(18), 5.0, 1.0, hours_after_start(150)),
        ("XX1", day(19), 6.0, None, hours_after_start(151)),
        ("XX2", day(18), 7.0, None, hours_after_start(0)),
    ]


def test_resent_readings_are_deduplicated(warehouse, feed_with_a_replay):
    feed_with_a_replay(weather.pass_distinct_readings)
    values = collect_sorted_rows(warehouse.read("distinct_readings"), "raw_value")
    assert values == [(10,), (50,), (55,), (60,), (70,), (900,)]


def test_latest_conditions_apply_corrections_and_ignore_older_dates(
    warehouse, models, feed_with_a_replay
):
    feed_with_a_replay(
        weather.maintain_latest_conditions, models.read("element_metadata")
    )
    assert collect_sorted_rows(warehouse.read("latest_conditions")) == [
        ("XX1", "TMAX", day(19), hours_after_start(151), 5.5, "C"),
        ("XX1", "TMIN", day(18), hours_after_start(150), 1.0, "C"),
        ("XX2", "TMAX", day(18), hours_after_start(0), 7.0, "C"),
    ]


def test_daily_narrative_is_generated_once_from_initial_readings(
    warehouse, models, feed_with_a_replay
):
    feed_with_a_replay(weather.narrate_new_days, models)
    template = (
        "This is the daily report for Alpha. The station recorded a high of {} °C."
    )
    assert collect_sorted_rows(
        warehouse.read("weather_narratives"), "observation_date", "narrative"
    ) == [
        (day(offset), template.format(high))
        for offset, high in [(0, 90.0), (18, 5.0), (19, 6.0)]
    ]


def test_feed_quality_monitor_does_not_double_count(
    warehouse, models, feed_with_a_replay
):
    feed_with_a_replay(monitoring.monitor_feed_quality, models.read("element_metadata"))
    assert collect_sorted_rows(warehouse.read("feed_quality")) == [
        (day(19), "C", 2, 0, 0, 0, 0, 1),
        (day(22), "C", 1, 0, 0, 0, 0, 3),
        (day(25), "C", 4, 0, 0, 1, 1, 25),
    ]


def test_silent_stations_are_detected_across_batches(
    warehouse, models, feed_with_a_replay
):
    feed_with_a_replay(monitoring.watch_for_silences, models.stg_configured_stations)
    assert collect_sorted_rows(monitoring.get_silence_alerts(warehouse)) == [
        ("XX1", hours_after_start(72), hours_after_start(150), 78.0),
        ("XX2", hours_after_start(0), None, 152.0),
    ]


def test_file_is_loaded_exactly_once_after_batch_failure(warehouse, models, tmp_path):
    def write_and_load_files(files):
        landing_dir = write_landing(tmp_path, files)
        run_until_idle(
            load_station_files(warehouse, landing_dir, models.stg_configured_stations)
        )

    write_and_load_files(
        {"XX1.csv.gz": ["XX1,20240101,TMAX,1,,,,", "XX1,20200101,TMAX,2,,,,"]}
    )
    with stopped_before_changing("loaded_files"):
        write_and_load_files(
            {"XX2.csv.gz": ["XX2,20240102,TMAX,3,,,,", "a made-up bad line"]}
        )
    write_and_load_files({"XX3.csv.gz": ["XX3,20240102,TMAX,4,,,,"]})
    assert collect_sorted_rows(warehouse.read("raw_observations"), "obs_value") == [
        (1,),
        (3,),
    ]
    assert warehouse.read("rejected_lines").count() == 1
    assert collect_sorted_rows(warehouse.read("loaded_files")) == [
        ("XX1.csv.gz", 1, 0, 1, day(0), day(0)),
        ("XX2.csv.gz", 1, 1, 0, day(1), day(1)),
    ]


def backdate_files_one_year(directory: Path, pattern: str) -> None:
    for file in directory.glob(pattern):
        os.utime(file, (0, file.stat().st_mtime - 365 * 86_400))


def test_loads_backdated_file_and_skips_corrupt_file_of_unconfigured_station(
    warehouse, models, tmp_path
):
    for station in ("XX1", "XX2"):
        landing_dir = write_landing(
            tmp_path, {f"{station}.csv.gz": [f"{station},20240101,TMAX,1,,,,"]}
        )
        backdate_files_one_year(tmp_path, "XX2*")
        (tmp_path / f"{station}9.csv.gz").write_bytes(
            b"made up for the test, and not gzip"
        )
        run_until_idle(
            load_station_files(warehouse, landing_dir, models.stg_configured_stations)
        )
    assert collect_sorted_rows(warehouse.read("raw_observations"), "station_id") == [
        ("XX1",),
        ("XX2",),
    ]


@pytest.mark.parametrize("table", ["live_daily_weather", "distinct_readings"])
def test_late_batch_with_old_mtime_is_processed_without_shuffling_stored_rows(
    spark, warehouse, models, tmp_path, table
):
    def write_batch(rows):
        raw_df = spark.createDataFrame(rows, schemas.RAW_OBSERVATIONS)
        raw_df.coalesce(1).write.mode("append").parquet(str(tmp_path))

    def process_pending_batches():
        readings_df = read_readings_stream(spark, str(tmp_path))
        if table == "distinct_readings":
            return run_until_idle(
                weather.pass_distinct_readings(readings_df, warehouse)
            )
        return run_until_idle(
            weather.maintain_daily_mart(readings_df, warehouse, models)
        )

    write_batch(
        [
            make_observation(station, day(n), "TMAX", 1)
            for station in ("XX1", "XX2")
            for n in range(180)
        ]
    )
    process_pending_batches()
    write_batch([make_observation("XX1", day(n), "TMAX", 2) for n in range(0, 181, 30)])
    backdate_files_one_year(tmp_path, "*.parquet")
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        process_pending_batches()
    assert warehouse.read(table).count() == {"distinct_readings": 367}.get(table, 361)
    assert max(shuffle_rows) <= 32


def test_live_mart_aggregates_readings_by_day_before_shuffle(
    spark, warehouse, models, tmp_path
):
    rows = [
        make_observation("XX1", day(0), "TMAX", n, received_at=hours_after_start(n))
        for n in range(201)
    ]
    rows.append(
        make_observation("XX1", day(0), "PRCP", 5, received_at=hours_after_start(999))
    )
    raw_df = spark.createDataFrame(rows, schemas.RAW_OBSERVATIONS)
    raw_df.coalesce(1).write.mode("append").parquet(str(tmp_path))
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        readings_df = read_readings_stream(spark, str(tmp_path))
        run_until_idle(weather.maintain_daily_mart(readings_df, warehouse, models))
    columns = ["tmax_c", "precipitation_mm", "last_received_at"]
    assert collect_sorted_rows(warehouse.read("live_daily_weather"), *columns) == [
        (20.0, None, hours_after_start(200))
    ]
    assert max(shuffle_rows) < 20


def test_distinct_readings_are_shuffled_once(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(weather, "_READINGS_PER_PIECE", 50, raising=False)
    rows = [make_observation("XX1", day(n % 60), "TMAX", n) for n in range(600)]
    raw_df = spark.createDataFrame(rows + rows[:10], schemas.RAW_OBSERVATIONS)
    raw_df.coalesce(1).write.mode("append").parquet(str(tmp_path))
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        readings_df = read_readings_stream(spark, str(tmp_path))
        run_until_idle(weather.pass_distinct_readings(readings_df, warehouse))
    assert collect_sorted_rows(warehouse.read("distinct_readings"), "raw_value") == [
        (n,) for n in range(600)
    ]
    assert sum(shuffle_rows) < 700
