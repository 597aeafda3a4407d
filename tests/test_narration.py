"""Tests for prompts, narrative text and the narration job. Faulty models are test doubles."""

from __future__ import annotations

import json
import os
import re
import tracemalloc
from pathlib import Path

import pytest

from skyledger.functions.dates import utc_now
from skyledger.functions.measures import MEASURES, DISPLAY_UNITS
from skyledger.plans import narratives, streams
from skyledger.schemas import STATION_DAY
from skyledger.session import materialize
from tests.builders import (
    day,
    make_mart_df,
    collect_sorted_rows,
)
from tests.comparison import run_partial_sql


def get_expected_rows(query_name: str, data_dir: str) -> list[dict]:
    return run_partial_sql(query_name, data_dir).to_pylist()


def index_by_station_day(rows) -> dict:
    rows_by_key = {(row["station_id"], row["observation_date"]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_narrative_matches_record(text: str, record: dict) -> None:
    actual_values = re.findall(r"-?\d+\.\d (?:°C|mm|m/s)", text)
    expected_values = [
        f"{record[m]:.1f} {DISPLAY_UNITS[m]}" for m in MEASURES if record[m] is not None
    ]
    assert actual_values == expected_values
    assert (record["city"] or record["station_id"]) in text
    assert len(re.findall(r"[.!?](?:\s|$)", text)) in (2, 3)
    assert not re.search(r"(?i)\b(null|nan|missing|sun\w*|cloud\w*|storm\w*)\b", text)


def assert_each_day_narrated_once(warehouse, days_df) -> None:
    stored_df = warehouse.read("weather_narratives")
    assert collect_sorted_rows(stored_df, *STATION_DAY) == collect_sorted_rows(
        days_df, *STATION_DAY
    )


@pytest.fixture(scope="module")
def days(spark):
    rows = ({"observation_date": day(n), "tmax_c": float(n)} for n in range(25, 35))
    return materialize(make_mart_df(spark, rows), "days")


def test_templates_state_each_measure_once(spark, awkward_dir):
    expected = index_by_station_day(get_expected_rows("station_days", awkward_dir))
    actual = index_by_station_day(
        narratives.template_narratives(spark, awkward_dir).collect()
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert_narrative_matches_record(row.narrative, expected[key])
        assert row.measure_count == sum(expected[key][m] is not None for m in MEASURES)


def test_stub_model_narrates_entire_backlog(spark, awkward_dir):
    started_at = utc_now()
    actual = index_by_station_day(
        narratives.narrate_pending_days(spark, awkward_dir).collect()
    )
    expected = index_by_station_day(get_expected_rows("narration_backlog", awkward_dir))
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert_narrative_matches_record(row.narrative, expected[key])
        assert (row.city, row.model_name) == (expected[key]["city"], "stand-in")
        assert started_at <= row.generated_at <= utc_now()


def test_stream_narrates_entire_backlog(spark, awkward_dir):
    result_df = streams.stream_narrate_new_days(spark, awkward_dir)
    expected_rows = get_expected_rows("narration_backlog", awkward_dir)
    assert collect_sorted_rows(result_df, "city", *STATION_DAY, "model_name") == sorted(
        (row["city"], row["station_id"], row["observation_date"], "template")
        for row in expected_rows
    )


def make_requests_df(spark, count: int):
    key_expr = "named_struct('city', 'Alpha', 'station_id', 'XX1', 'observation_date', '2024-01-01')"
    select_exprs = [
        "id AS call_id",
        f"array({key_expr}) AS requested",
        "'[]' AS prompt",
    ]
    return spark.range(count, numPartitions=1).selectExpr(*select_exprs)
