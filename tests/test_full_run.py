"""Test end-to-end pipeline runs through the library API and the CLI."""

from __future__ import annotations

import json

import pytest

from skyledger.__main__ import main
from skyledger.jobs.full_run import run_all
from skyledger.jobs.load import LoadRequest
from skyledger.operators.checks import QualityGateError
from skyledger.plans.runs import full_run_gated
from skyledger.sources.catalogs import configured_stations
from skyledger.sources.warehouse import TABLES
from tests.builders import (
    make_inventory_line,
    collect_sorted_rows,
    make_station_line,
    write_landing,
)
from tests.interruptions import stopped_before_changing

CLEAN_FILES = {
    "stations.txt": [make_station_line("XX1")],
    "inventory.txt": [
        make_inventory_line(station, "TMAX") for station in ("XX1", "XX2")
    ],
    "countries.txt": ["XX Exampleland"],
    "XX1.csv.gz": [
        f"XX1,{date},TMAX,50,,,C," for date in (20100101, 20240101, 20240102)
    ],
}
DIRTY_FILES = CLEAN_FILES | {
    "stations.txt": [make_station_line(station) for station in ("XX1", "XX2", "XX2")],
    "XX2.csv.gz": ["XX2,20240101,TMAX,50,,,C,", "XX1,20240103,TMAX,601,,X,C,"],
}


@pytest.fixture
def dirty_request(spark, tmp_path) -> LoadRequest:
    stations_df = configured_stations(
        spark, [("Alpha", "XX1"), ("Beta", "XX2"), ("Gamma", None)]
    )
    return LoadRequest(write_landing(tmp_path, DIRTY_FILES), stations_df)


def read_run_steps(warehouse) -> list[tuple]:
    return [row[2:] for row in collect_sorted_rows(warehouse.read("run_steps"))]


def test_failed_checks_skip_narration_but_keep_mart(spark, warehouse, dirty_request):
    with pytest.raises(QualityGateError):
        run_all(warehouse, dirty_request)
    assert read_run_steps(warehouse) == [
        ("ok", 1),
        ("ok", 4),
        ("ok", 3),
        ("failed", 4),
        ("skipped", 0),
    ]
    assert warehouse.read("quality_report").count() == 27
    mart_df = warehouse.read("mart_daily_weather")
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(
        spark.table("mart_daily_weather")
    )
    assert not warehouse.table("model_replies").exists()


def test_quarantine_passes_quality_gate_and_rerun_is_idempotent(
    warehouse, dirty_request
):
    with stopped_before_changing("mart_daily_weather"):
        run_all(warehouse, dirty_request, quarantine=True)
    assert read_run_steps(warehouse) == [
        ("ok", 1),
        ("ok", 4),
        ("failed", 0),
        ("skipped", 0),
        ("skipped", 0),
    ]

    assert run_all(warehouse, dirty_request, quarantine=True).saved == 2
    quarantined_rows = collect_sorted_rows(warehouse.read("quarantined_rows"))
    assert [
        (*table_and_reason, json.loads(record)["station_id"])
        for *table_and_reason, record in quarantined_rows
    ] == [
        ("configured_stations", "null_station_id", None),
        ("raw_observations", "temperature_range", "XX1"),
        *[("raw_stations", "repeated_station_id", "XX2")] * 2,
    ]

    def snapshot_tables():
        table_names = [
            name
            for name in TABLES
            if name != "run_steps" and warehouse.table(name).exists()
        ]
        return {name: collect_sorted_rows(warehouse.read(name)) for name in table_names}

    before = snapshot_tables()
    assert run_all(warehouse, dirty_request, quarantine=True).sent == 0
    assert snapshot_tables() == before


def test_cli_end_to_end_from_fetch_to_correction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.__main__.build_session", lambda: spark)
    source_dir = tmp_path / "source"
    write_landing(
        source_dir, {f"net-{name}": lines for name, lines in CLEAN_FILES.items()}
    )
    write_landing(source_dir / "by_station", CLEAN_FILES)
    (tmp_path / "scope.csv").write_text("city,station_id\nAlpha,XX1\nBeta,XX2\n")

    def run_cli(*args) -> int:
        return main([*map(str, args), "--warehouse", warehouse.root])

    load_args = [
        "--landing",
        tmp_path / "landing",
        "--stations",
        tmp_path / "scope.csv",
    ]
    load_args += ["--base-url", source_dir.as_uri(), "--metadata-prefix", "net-"]
    assert run_cli("run", *load_args, "--strict") == 1
    assert run_cli("run", *load_args, "--max-records", 1) == 0
    assert read_run_steps(warehouse) == [
        ("ok", 2),
        ("ok", 2),
        ("ok", 2),
        ("ok", 0),
        ("ok", 1),
    ]

    corrections_dir = write_landing(
        tmp_path / "later", {"XX1.csv.gz": ["XX1,20240102,TMAX,15,,,C,"]}
    )
    assert run_cli("narrate") == 0
    assert run_cli("deliver", "--landing", corrections_dir) == 0
    assert run_cli("backfill", "--landing", tmp_path / "landing") == 0
    assert run_cli("compact") == 0
    assert collect_sorted_rows(warehouse.read("mart_daily_weather"), "tmax_c") == [
        (1.5,),
        (5.0,),
        (5.0,),
    ]
    narratives = collect_sorted_rows(
        warehouse.read("weather_narratives"), "observation_date", "narrative"
    )
    assert [text.rpartition(" of ")[2] for _, text in narratives] == [
        "5.0 °C.",
        "1.5 °C.",
    ]
