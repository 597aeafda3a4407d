"""Test that running pipeline steps as separate CLI commands cannot bypass the quality gate.

The out-of-range temperatures are synthetic test data.
"""

from __future__ import annotations

import pytest

from skyledger.__main__ import main
from skyledger.jobs.gate import UncheckedMartError, checked_station_days
from skyledger.sources.catalogs import element_catalog
from tests.builders import (
    day,
    make_inventory_line,
    collect_sorted_rows,
    make_station_line,
    write_landing,
)
from tests.interruptions import stopped_before_changing

LANDING_FILES = {
    "stations.txt": [make_station_line("XX1")],
    "inventory.txt": [make_inventory_line("XX1", "TMAX")],
    "countries.txt": ["XX Exampleland"],
    "XX1.csv.gz": ["XX1,20100101,TMAX,999,,,C,", "XX1,20240101,TMAX,50,,,C,"],
}


@pytest.fixture
def landing(tmp_path) -> str:
    return write_landing(tmp_path / "landing", LANDING_FILES)


@pytest.fixture
def command(spark, warehouse, landing, tmp_path, monkeypatch):
    """Return a CLI runner for a warehouse that has been loaded, built and validated."""
    monkeypatch.setattr("skyledger.__main__.build_session", lambda: spark)

    def run_cli(*args) -> int:
        return main([*map(str, args), "--warehouse", warehouse.root])

    stations_path = tmp_path / "scope.csv"
    stations_path.write_text("city,station_id\nAlpha,XX1\n")
    assert run_cli("load", "--landing", landing, "--stations", stations_path) == 0
    assert not warehouse.table("mart_daily_weather").exists()
    assert run_cli("build") == 0
    return run_cli


def test_invalid_delivery_fails_quality_gate_until_quarantined(
    warehouse, command, tmp_path
):
    invalid_landing = write_landing(
        tmp_path / "bad", {"XX1.csv.gz": ["XX1,20240102,TMAX,999,,,C,"]}
    )
    with stopped_before_changing("quality_report"):
        command("deliver", "--landing", invalid_landing)
    with pytest.raises(UncheckedMartError):
        checked_station_days(warehouse)
    assert command("narrate") == 1

    assert command("deliver", "--landing", invalid_landing) == 1
    assert command("narrate") == 1
    assert not warehouse.table("model_replies").exists()

    assert command("build", "--quarantine") == 0
    assert collect_sorted_rows(checked_station_days(warehouse), "observation_date") == [
        (day(0),)
    ]


def test_narration_excludes_invalid_history_outside_validated_window(
    warehouse, command, landing
):
    assert command("backfill", "--landing", landing) == 1
    assert command("narrate") == 1
    assert warehouse.read("mart_daily_weather").count() == 2

    assert command("deliver", "--landing", landing) == 0
    assert collect_sorted_rows(checked_station_days(warehouse), "observation_date") == [
        (day(0),)
    ]


def test_sql_command_can_query_models_and_stored_tables(spark, command, tmp_path):
    assert command("consolidate") == 0
    assert command("narrate") == 0
    statement = """
        SELECT raw_value, tmax_c, model_name
        FROM int_weather_observations
        JOIN mart_daily_weather USING (station_id, observation_date)
        JOIN weather_narratives USING (station_id, observation_date)
    """
    assert command("sql", statement, "--output", tmp_path / "result") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (50, 5.0, "stand-in")
    ]


def test_sql_command_works_without_loaded_files(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr("skyledger.__main__.build_session", lambda: spark)
    warehouse.table("element_metadata").replace(element_catalog(spark))
    statement = "SELECT unit FROM element_metadata WHERE element = 'AWND'"
    assert main(["sql", statement, "--warehouse", warehouse.root]) == 0
    assert "m/s" in capsys.readouterr().out
