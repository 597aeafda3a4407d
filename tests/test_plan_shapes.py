"""Physical plan regression tests for the properties that keep queries fast on large data."""

from __future__ import annotations

import re

import pytest

from skyledger import schemas
from skyledger.config import DateWindow
from skyledger.functions.measures import MEASURES
from skyledger.jobs.load import to_storage_schema
from skyledger.learning.suspects import suspect_examples
from skyledger.models import WeatherModels
from skyledger.operators import plausibility, summaries
from skyledger.operators.checks import REQUIRED_COLUMNS, check_not_null
from skyledger.operators.neighbour_weather import pair_neighbour_days
from skyledger.plans import climate, narratives, quality
from skyledger.session import session_setting
from tests.builders import (
    day,
    make_inventory_line,
    make_observation,
    collect_sorted_rows,
    make_station_line,
    write_archive,
)
from tests.comparison import get_physical_plan, capture_shuffle_row_counts, stage_totals

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
PER_STATION_QUERIES = [
    climate.monthly_station_summary,
    climate.temperature_anomalies,
    climate.rolling_weather,
    climate.weather_spells,
    climate.degree_days,
    climate.station_records,
    climate.snow_season_summary,
    quality.reporting_gaps,
    quality.stuck_sensor_streaks,
    quality.temperature_spikes,
    quality.climatological_outliers,
    narratives.template_narratives,
]


def get_operators_above_scan(plan: str) -> list[str]:
    """Return operator names from the plan root to the readings scan, excluding projections."""
    names = re.findall(r"^[ :+*-]*([A-Za-z]+)", plan, re.MULTILINE)
    return [name for name in names[: names.index("Scan")] if name != "Project"]


def test_mart_prunes_scan_and_broadcasts_only_catalog(spark, small_dir):
    plan = get_physical_plan(
        WeatherModels.from_archive(spark, small_dir).mart_daily_weather
    )
    assert (
        "GreaterThanOrEqual(obs_date,2024-01-01), LessThanOrEqual(obs_date,2025-12-31)"
        in plan
    )
    assert (
        "<station_id:string,obs_date:date,element:string,obs_value:bigint,qflag:string>"
        in plan
    )
    assert "BroadcastHashJoin" not in get_operators_above_scan(plan)


@pytest.mark.parametrize("query", PER_STATION_QUERIES)
def test_per_station_queries_add_no_shuffle_after_mart(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir)).partition("===== Subqueries")[0]
    operators = get_operators_above_scan(plan)
    assert operators.count("Exchange") == 2
    assert operators[-3:] == ["Exchange", "HashAggregate", "Filter"]
    assert plan.count("raw_observations.parquet") == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    operators = get_operators_above_scan(
        get_physical_plan(climate.wettest_days_by_country(spark, small_dir))
    )
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_checks_shuffle_only_invalid_mart_rows(spark, small_dir):
    mart_df = WeatherModels.from_archive(spark, small_dir).for_counting()[
        "mart_daily_weather"
    ]
    violations_df = check_not_null(mart_df, *REQUIRED_COLUMNS["mart_daily_weather"])
    operators = get_operators_above_scan(get_physical_plan(violations_df))
    assert "Filter" not in operators[: operators.index("Exchange")]
    assert operators[-5:-2] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_views_are_lazy_and_push_down_date_filters(spark, small_dir):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        with capture_shuffle_row_counts(spark) as shuffle_rows:
            WeatherModels.from_archive(spark, small_dir).publish_views()
        day_df = spark.table("int_weather_observations").filter(
            "observation_date = '2024-03-05'"
        )
        assert (
            shuffle_rows == []
            and "EqualTo(obs_date,2024-03-05)" in get_physical_plan(day_df)
        )
        assert all(small_dir in file for file in day_df.inputFiles())


@pytest.mark.parametrize("model", ["mart_daily_weather", "int_weather_observations"])
def test_small_scope_shuffles_only_configured_stations(spark, tmp_path, model):
    stations = [f"XX{number}" for number in range(100)]
    archive_dir = write_archive(
        tmp_path,
        configured_stations=[("Alpha", station) for station in stations[:5]],
        station_lines=[make_station_line(station) for station in stations],
        inventory_lines=[make_inventory_line(station, "TMAX") for station in stations],
        raw_observations=[
            make_observation(s, day(n), "TMAX", n) for s in stations for n in range(60)
        ],
    )
    with session_setting(
        spark, BROADCAST_THRESHOLD_KEY, "-1"
    ), capture_shuffle_row_counts(spark) as shuffle_rows:
        assert (
            len(
                getattr(WeatherModels.from_archive(spark, archive_dir), model).collect()
            )
            == 300
        )
    assert max(shuffle_rows) == 300


def test_date_window_prunes_warehouse_month_partitions(spark, warehouse):
    rows = [make_observation("XX1", day(30 * n), "TMAX", n) for n in range(-3, 9)]
    raw_df = spark.createDataFrame(rows, schemas.RAW_OBSERVATIONS)
    warehouse.table("raw_observations").replace(to_storage_schema(raw_df))
    models = WeatherModels.from_warehouse(warehouse, DateWindow(day(10), day(70)))
    listed_months = {
        re.search("month=(.{7})", file)[1]
        for file in models.stg_observations.inputFiles()
    }
    assert listed_months == {"2024-01", "2024-03"}
    assert (models.stg_observations.count(), models.readings.count()) == (2, 12)


@pytest.mark.parametrize(
    "query", [quality.conflicting_readings, climate.approx_frequent_values]
)
def test_aggregations_scan_readings_once(spark, small_dir, query):
    assert (
        get_physical_plan(query(spark, small_dir)).count("raw_observations.parquet")
        == 1
    )


def test_replies_are_parsed_once_and_validated_without_shuffle(spark, small_dir):
    plan = get_physical_plan(narratives.rejected_model_replies(spark, small_dir))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def measure_memory_per_station_day(spark, operator) -> float:
    """Return one task's peak memory growth in bytes per station-day when no value repeats."""

    def measure_peak_memory(row_count: int) -> int:
        daily_df = spark.range(row_count, numPartitions=1).selectExpr(
            "string(id div 500) AS station_id",
            "date_add(DATE '2024-01-01', int(id % 500)) AS observation_date",
            *(f"id % 500 / 10 AS {measure}" for measure in MEASURES),
        )
        with stage_totals(spark, "peakExecutionMemory") as stage_peak_bytes:
            operator(daily_df).collect()
        return max(stage_peak_bytes)

    return (measure_peak_memory(330_000) - measure_peak_memory(30_000)) / 300_000


def test_streaks_keep_no_state_for_non_repeating_values(spark):
    assert (
        measure_memory_per_station_day(spark, plausibility.stuck_sensor_streaks) < 200
    )


def test_suspect_examples_shuffle_each_reading_twice(spark, tmp_path):
    rows = [
        make_observation("XX1", day(n), e, 100)
        for n in range(500)
        for e in ("TMAX", "TMIN")
    ]
    rows.append(make_observation("XX1", day(502), "TMAX", 999))
    archive_dir = write_archive(tmp_path, raw_observations=rows)
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        examples_df = suspect_examples(
            WeatherModels.from_archive(spark, archive_dir).readings
        )
        actual = collect_sorted_rows(
            examples_df, "raw_value", "impossible", "departs_15c"
        )
    assert actual == [(100, 0, 0)] * 1000 + [(999, 1, 1)]
    assert sum(shuffle_rows) < 2200


@pytest.fixture
def unnarrated_dir(spark, tmp_path) -> str:
    """Write an archive with one station, 600 days of TMAX readings and no narratives."""
    return write_archive(
        tmp_path,
        configured_stations=[("Alpha", "XX1")],
        station_lines=[make_station_line("XX1")],
        inventory_lines=[make_inventory_line("XX1", "TMAX")],
        raw_observations=[
            make_observation("XX1", day(n), "TMAX", n) for n in range(600)
        ],
    )


def test_reports_shuffle_daily_rows_at_most_once_after_mart(spark, unnarrated_dir):
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        reports_df = narratives.checked_daily_reports(spark, unnarrated_dir)
    assert collect_sorted_rows(reports_df, "origin") == [("filled",)] * 600
    assert shuffle_rows.count(600) <= 3


def test_new_narratives_are_stored_without_another_shuffle(spark, unnarrated_dir):
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        appended_df = narratives.narrate_pending_days(spark, unnarrated_dir)
    assert appended_df.count() == 600
    # The last rows to be shuffled are the six requests.
    assert [count for count in shuffle_rows if count][-1] == 6


def test_station_records_keep_no_state_for_non_extreme_values(spark):
    assert measure_memory_per_station_day(spark, summaries.station_records) < 200


def test_neighbour_pairing_shuffle_is_compact_and_lossless(spark):
    series_df = spark.range(11 * 1500).selectExpr(
        "string(id div 1500) AS station_id",
        "date_add(DATE '2020-01-01', int(id % 1500)) AS observation_date",
        "CASE id WHEN 7 THEN pi() WHEN 40 THEN 1e9 WHEN 70 THEN NULL"
        " ELSE pmod(hash(id), 600) * 0.1D END AS value",
    )
    series_df = series_df.filter("hash(station_id, observation_date) % 50 != 0")
    ids_df = series_df.select("station_id").distinct()
    neighbours_df = ids_df.crossJoin(ids_df.toDF("neighbour_id")).filter(
        "station_id != neighbour_id"
    )
    with stage_totals(spark, "shuffle.write.bytesWritten") as shuffle_bytes:
        paired_df = pair_neighbour_days(series_df, "value", neighbours_df)
        actual = collect_sorted_rows(paired_df)
    neighbour_values_df = series_df.dropna().toDF(
        "neighbour_id", "observation_date", "neighbour_value"
    )
    expected_df = series_df.join(neighbours_df, "station_id").join(
        neighbour_values_df, ["neighbour_id", "observation_date"]
    )
    assert actual == collect_sorted_rows(expected_df, *paired_df.columns)
    assert max(shuffle_bytes) < 3 * len(actual)


def test_conflicting_readings_use_one_shuffle(spark, tmp_path):
    rows = [make_observation("XX1", day(n), "TMAX", 1) for n in range(100)]
    rows += [
        make_observation("XX1", day(0), "TMAX", 2),
        make_observation("XX1", day(1), "TMAX", 1),
    ]
    archive_dir = write_archive(tmp_path, raw_observations=rows)
    with capture_shuffle_row_counts(spark) as shuffle_rows:
        actual = collect_sorted_rows(quality.conflicting_readings(spark, archive_dir))
    assert actual == [("XX1", day(0), "TMAX", 2, 2, 1, 2, 2, False)]
    assert sum(shuffle_rows) == len(rows)


def test_neighbour_pairing_uses_hash_join_to_avoid_sorting_replicated_months(spark):
    schema = "station_id string, observation_date date, value double"
    series_df = spark.createDataFrame(
        [("XX1", day(0), 1.0), ("XX2", day(0), 2.0)], schema
    )
    neighbours_df = spark.createDataFrame(
        [("XX1", "XX2")], "station_id string, neighbour_id string"
    )
    plan = get_physical_plan(pair_neighbour_days(series_df, "value", neighbours_df))
    assert re.search(r"\w+Join.*", plan)[0].startswith(
        "ShuffledHashJoin Inner BuildRight"
    )
