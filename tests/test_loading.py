"""Tests for fetching and loading files on disk. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import io
from dataclasses import replace
from pathlib import Path
from urllib.response import addinfourl

import pytest
from pyspark.errors import AnalysisException

from skyledger import schemas
from skyledger.jobs.load import (
    LoadRequest,
    StrictLoadError,
    load_observations,
    load_raw_layer,
)
from skyledger.models import WeatherModels
from skyledger.operators.joins import MAX_CODES
from skyledger.operators.relational import literal_rows
from skyledger.schemas import OBSERVATION_FIELDS
from skyledger.session import scratch_root
from skyledger.sources.catalogs import configured_stations
from skyledger.sources.fetch import fetch_files
from skyledger.sources.fixed_width import STATIONS
from skyledger.sources.landing import (
    list_landed_files,
    missing_source_files,
    scan_station_lines,
)
from skyledger.sources.restore import write_station_files
from skyledger.sources.warehouse import MixedLoadError
from skyledger.sources.web import RetryPolicy
from tests.builders import (
    day,
    make_inventory_line,
    collect_sorted_rows,
    make_station_line,
    write_landing,
)
from tests.interruptions import stopped_before_changing

VALID_LINE = "XX1,20240101,TMAX,5,,,C,0700"
METADATA_FILES = {
    "stations.txt": [make_station_line("XX1"), ""],
    "inventory.txt": [make_inventory_line("XX1", "TMAX")],
    "countries.txt": ["XX Exampleland"],
}


@pytest.fixture
def request_for(spark, tmp_path):
    def make_request(
        files, stations=("XX1",), folder="landing", **options
    ) -> LoadRequest:
        stations_df = configured_stations(
            spark, [("Alpha", station) for station in stations]
        )
        return LoadRequest(
            write_landing(tmp_path / folder, files), stations_df, **options
        )

    return make_request


def test_lenient_load_quarantines_bad_lines_and_reads_each_file_once(
    warehouse, request_for
):
    bad_date_line = "XX1,20240230,TMAX,5,,,,"
    bad_value_line = "XX1,20240102,TMAX,x"
    lines = [
        VALID_LINE,
        VALID_LINE + "\r",
        "",
        bad_date_line,
        bad_value_line,
        "XX1,20200101,x",
    ]
    files = {"XX1.csv.gz": lines, "XX3.csv.gz": [VALID_LINE], "XX1.csv": [VALID_LINE]}
    request = request_for(files, stations=["XX1", "XX1", "XX2"])
    for _ in range(2):
        load_observations(warehouse, request)
        stored_rows = collect_sorted_rows(
            warehouse.read("raw_observations"), *OBSERVATION_FIELDS
        )
        assert stored_rows == [("XX1", day(0), "TMAX", 5, None, None, "C", "0700")] * 2
        assert collect_sorted_rows(warehouse.read("rejected_lines")) == [
            ("XX1.csv.gz", bad_value_line, "bad_value"),
            ("XX1.csv.gz", bad_date_line, "bad_date"),
        ]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (
            {"XX1.csv.gz": [VALID_LINE, VALID_LINE, "XX1,20240102,TMAX,5,"]},
            "too_few_fields in XX1.csv.gz",
        ),
        ({"XX2.csv.gz": [VALID_LINE]}, "XX1.csv.gz has not landed"),
    ],
)
def test_failed_strict_load_preserves_existing_table(
    warehouse, request_for, files, complaint
):
    load_observations(
        warehouse,
        request_for({"XX1.csv.gz": [VALID_LINE, "XX1,20200101"]}, strict=True),
    )
    with pytest.raises(StrictLoadError, match=complaint):
        load_observations(warehouse, request_for(files, folder="later", strict=True))
    assert warehouse.read("raw_observations").count() == 1


@pytest.mark.parametrize(("scope", "loaded"), [(5, 1), (6000, 24)])
def test_load_reads_exactly_the_configured_station_files(
    warehouse, request_for, scope, loaded
):
    files = {f"XX{number}.csv.gz": [VALID_LINE] for number in range(0, 7000, 250)}
    request = request_for(
        files, stations=[f"XX{number}" for number in range(scope)] + ["X" * 300]
    )
    Path(request.landing, "XX9999.csv.gz").write_bytes(b"this is not gzip")
    load_observations(warehouse, request)
    assert warehouse.read("raw_observations").count() == loaded


@pytest.mark.parametrize(
    "contents", [b"this is not gzip", gzip.compress(VALID_LINE.encode())[:-9]]
)
def test_load_fails_on_corrupt_file_for_configured_station(
    warehouse, request_for, contents
):
    request = request_for({})
    Path(request.landing, "XX1.csv.gz").write_bytes(contents)
    with pytest.raises(Exception, match="XX1.csv.gz cannot be read"):
        load_observations(warehouse, request)


def test_load_writes_observations_once(spark, warehouse, request_for):
    paths_before = set(Path(scratch_root(spark)).iterdir())
    load_observations(warehouse, request_for({"XX1.csv.gz": ["\ufeff" + VALID_LINE]}))
    assert set(Path(scratch_root(spark)).iterdir()) - paths_before == {
        Path(warehouse.root)
    }
    assert len(list(Path(warehouse.root, "raw_observations").rglob("*.parquet"))) == 1
    assert collect_sorted_rows(warehouse.read("raw_observations"), "station_id") == [
        ("XX1",)
    ]


def test_partially_loaded_raw_layer_is_rejected_until_reloaded(warehouse, request_for):
    request = request_for({"XX1.csv.gz": [VALID_LINE], **METADATA_FILES})
    load_raw_layer(warehouse, request)
    with stopped_before_changing("raw_inventory"):
        load_raw_layer(warehouse, request)
    with pytest.raises(MixedLoadError):
        WeatherModels.from_warehouse(warehouse)
    load_raw_layer(warehouse, request)
    load_observations(warehouse, request)
    assert WeatherModels.from_warehouse(warehouse).stg_observations.count() == 1


def test_rejects_lookup_too_large_to_broadcast(spark, request_for):
    request_for({}, catalog=spark.range(MAX_CODES))
    with pytest.raises(ValueError, match="at most"):
        request_for({}, catalog=spark.range(MAX_CODES + 1))


def test_strict_load_accepts_zero_byte_file(warehouse, request_for):
    request = request_for({}, strict=True)
    Path(request.landing, "XX1.csv.gz").touch()
    load_observations(warehouse, request)
    assert warehouse.read("raw_observations").isEmpty()


def test_raw_layer_is_preserved_when_metadata_file_is_missing(warehouse, request_for):
    load_raw_layer(
        warehouse, request_for({"XX1.csv.gz": [VALID_LINE], **METADATA_FILES})
    )
    reload_request = request_for(
        {"XX1.csv.gz": [VALID_LINE] * 3, "stations.txt": []}, folder="later"
    )
    with pytest.raises(AnalysisException):
        load_raw_layer(warehouse, reload_request)
    tables = [
        "raw_observations",
        "raw_stations",
        "element_metadata",
        "quality_flag_metadata",
    ]
    assert [warehouse.read(table).count() for table in tables] == [1, 2, 7, 14]


def test_raw_layer_is_preserved_when_metadata_file_is_corrupt(warehouse, request_for):
    load_raw_layer(
        warehouse, request_for({"XX1.csv.gz": [VALID_LINE], **METADATA_FILES})
    )
    gzip_spec = replace(STATIONS, file_name="stations.txt.gz")
    reload_request = request_for(
        {"XX1.csv.gz": [VALID_LINE] * 3}, folder="later", metadata=[gzip_spec]
    )
    Path(reload_request.landing, gzip_spec.file_name).write_bytes(b"this is not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_raw_layer(warehouse, reload_request)
    assert warehouse.read("raw_observations").count() == 1


def test_restored_files_round_trip_with_their_names_and_line_numbers(spark, tmp_path):
    file_names = ["XX1.csv.gz", "../up.csv.gz", ".csv.gz", "_a b+c%41:é.csv.gz"]
    lines = sorted(
        (name, n, f"line {n} é" * (n % 3)) for name in file_names for n in range(1, 24)
    )
    landing_dir = tmp_path / "a landing"
    lines_df = spark.createDataFrame(lines, schemas.OBSERVATION_LINES).repartition(5)
    assert write_station_files(lines_df, str(landing_dir), lines_per_block=5) == len(
        file_names
    )
    assert [path.name for path in tmp_path.iterdir()] == [landing_dir.name]
    decompressed_lines = (
        gzip.decompress((landing_dir / "XX1.csv.gz").read_bytes()).decode().splitlines()
    )
    assert decompressed_lines == [
        line for name, _, line in lines if name == "XX1.csv.gz"
    ]
    assert (
        collect_sorted_rows(
            scan_station_lines(
                lines_df.select("file_name").distinct(), str(landing_dir)
            )
        )
        == lines
    )


def test_fetch_downloads_available_files_and_reports_failures(spark, tmp_path):
    source_dir = Path(write_landing(tmp_path / "source", METADATA_FILES))
    write_landing(
        source_dir / "by_station",
        {"XX1.csv.gz": [VALID_LINE], "XX 2.csv.gz": [VALID_LINE]},
    )
    landing_dir = write_landing(
        tmp_path / "landing", {"countries.txt": ["kept as it is"]}
    )
    stations_df = configured_stations(
        spark, [("Alpha", "XX1"), ("Alpha", "XX 2"), ("Beta", "XX3")]
    )

    def get_missing_files():
        return missing_source_files(
            stations_df,
            list_landed_files(stations_df, landing_dir),
            source_dir.as_uri(),
        )

    failed_df = fetch_files(get_missing_files(), landing_dir).dropna(
        subset="error_text"
    )
    assert collect_sorted_rows(failed_df, "file_name") == [
        ("XX3.csv.gz",),
        ("readme.txt",),
    ]
    assert collect_sorted_rows(get_missing_files(), "file_name") == collect_sorted_rows(
        failed_df, "file_name"
    )
    assert (
        gzip.decompress(Path(landing_dir, "XX1.csv.gz").read_bytes()).decode()
        == f"{VALID_LINE}\n"
    )
    assert Path(landing_dir, "countries.txt").read_text() == "kept as it is\n"


def test_truncated_download_leaves_no_file(spark, tmp_path):
    def open_truncated_response(url, timeout):
        return addinfourl(io.BytesIO(b"half"), {"Content-Length": "8"}, url)

    file_row = ("a.txt", "https://archive.example/a.txt")
    pending_df = literal_rows(spark, [file_row], "file_name string, url string")
    result = fetch_files(
        pending_df,
        str(tmp_path),
        retry=RetryPolicy(2, 0),
        opener=open_truncated_response,
    ).first()
    assert "IncompleteRead" in result.error_text
    assert list(tmp_path.iterdir()) == []
