"""Command-line interface: `python -m skyledger <command> --warehouse <folder> ...`."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from skyledger.config import DEFAULT_WINDOW, DateWindow
from skyledger.jobs.delivery import refresh_mart, upsert_readings
from skyledger.jobs.full_run import run_all, quarantine_invalid_rows
from skyledger.jobs.gate import UncheckedMartError, check_mart, checked_station_days
from skyledger.jobs.load import LoadRequest, StrictLoadError, load_raw_layer
from skyledger.jobs.mart import backfill_history, store_mart, with_landed_history
from skyledger.jobs.narrate import NarrationSettings, narrate_pending
from skyledger.jobs.narrative_upkeep import (
    deduplicate_narratives,
    publish_daily_reports,
    refresh_stale_narratives,
)
from skyledger.models import WeatherModels
from skyledger.narration.hosted import HostedModel
from skyledger.operators.checks import QualityGateError
from skyledger.operators.mart import deduplicate_station_days
from skyledger.session import build_session
from skyledger.sources.catalogs import read_configured_stations
from skyledger.sources.fetch import fetch_files
from skyledger.sources.fixed_width import METADATA_FILES
from skyledger.sources.landing import (
    list_landed_files,
    missing_source_files,
    scan_station_lines,
)
from skyledger.sources.observation_lines import station_file_names
from skyledger.sources.warehouse import MixedLoadError, Warehouse

log = logging.getLogger("skyledger")


def run(warehouse: Warehouse, args: Namespace) -> None:
    """Fetch and load the source files, build and validate the mart, and generate narratives."""
    request = _prepare_load_request(warehouse.spark, args)
    try:
        run_all(
            warehouse,
            request,
            quarantine=args.quarantine,
            narration=_build_narration_settings(args),
        )
    finally:
        warehouse.read("run_steps").orderBy("step_no").show()


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Fetch the source files and overwrite the raw tables, leaving the mart unchanged."""
    load_raw_layer(warehouse, _prepare_load_request(warehouse.spark, args))
    log.info("%d observations loaded", warehouse.read("raw_observations").count())


def build(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the mart from the stored raw tables and validate it."""
    models = _apply_quarantine(warehouse, _build_models(warehouse, args), args)
    log.info("%d mart rows stored", store_mart(warehouse, models).count())
    check_mart(warehouse, models)


def narrate(warehouse: Warehouse, args: Namespace) -> None:
    """Generate narratives for pending station-days, provided the mart has passed its checks."""
    narrate_pending(
        warehouse, checked_station_days(warehouse), _build_narration_settings(args)
    )


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Publish each station-day with one validated narrative, and quarantine invalid ones."""
    models = _apply_quarantine(warehouse, _build_models(warehouse, args), args)
    narratives = warehouse.table("weather_narratives").ensure().read()
    log.info(
        "%d reports published",
        publish_daily_reports(warehouse, models, narratives).count(),
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query over the stored tables and, once files have been loaded, the models."""
    if warehouse.table("raw_stations").exists():
        _build_models(warehouse, args).publish_views()
    # Register the warehouse views last so that the stored mart overrides the computed one.
    warehouse.publish_views()
    result = warehouse.spark.sql(args.statement)
    if args.output is None:
        result.show(args.rows, truncate=False)
    else:
        result.write.parquet(args.output)


def deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Merge corrected station files into the mart, validate it, and regenerate stale narratives."""
    warehouse.require_whole_loads()
    configured_stations = warehouse.read("configured_stations")
    lines = scan_station_lines(station_file_names(configured_stations), args.landing)
    affected_days = upsert_readings(
        warehouse, lines, configured_stations, _get_date_window(args)
    )
    models = _apply_quarantine(warehouse, _build_models(warehouse, args), args)
    log.info(
        "%d mart rows changed", refresh_mart(warehouse, models, affected_days).count()
    )
    check_mart(warehouse, models)
    warehouse.table("weather_narratives").ensure()
    log.info(
        "%d narratives rewritten", refresh_stale_narratives(warehouse, models).count()
    )


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the mart with every year in the landed station files and validate it."""
    models = with_landed_history(_build_models(warehouse, args), args.landing)
    models = _apply_quarantine(warehouse, models, args)
    log.info("years added: %s", backfill_history(warehouse, models))
    check_mart(warehouse, models.with_window(None))


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate narratives to one per station-day in the mart, storing the rest separately."""
    station_days = deduplicate_station_days(warehouse.read("mart_daily_weather"))
    log.info(
        "%d narratives kept", deduplicate_narratives(warehouse, station_days).count()
    )


def consolidate(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files left by appends to the stored tables, without changing any rows."""
    for name, table in warehouse.stored_tables().items():
        initial_folder_count = len(table.folders())
        table.consolidate()
        log.info(
            "%s: from %d to %d folders",
            name,
            initial_folder_count,
            len(table.folders()),
        )


def _prepare_load_request(spark: SparkSession, args: Namespace) -> LoadRequest:
    """Build a load request from the CLI arguments. Fetch missing files if `--base-url` is set."""
    prefix = args.metadata_prefix
    request = LoadRequest(
        args.landing,
        read_configured_stations(spark, args.stations),
        _get_date_window(args),
        args.strict,
        metadata=[
            replace(file, file_name=prefix + file.file_name) for file in METADATA_FILES
        ],
    )
    if args.base_url:
        landed = list_landed_files(
            request.configured, request.landing, request.metadata
        )
        missing = missing_source_files(
            request.configured, landed, args.base_url, request.metadata
        )
        failed = fetch_files(missing, request.landing).dropna(subset="error_text")
        if example := failed.first():
            log.warning(
                "%d files could not be fetched, such as %s", failed.count(), example
            )
    return request


def _get_date_window(args: Namespace) -> DateWindow:
    return DateWindow(args.start, args.end)


def _build_models(warehouse: Warehouse, args: Namespace) -> WeatherModels:
    return WeatherModels.from_warehouse(warehouse, _get_date_window(args))


def _apply_quarantine(
    warehouse: Warehouse, models: WeatherModels, args: Namespace
) -> WeatherModels:
    return quarantine_invalid_rows(warehouse, models) if args.quarantine else models


def _build_narration_settings(args: Namespace) -> NarrationSettings:
    if args.model_url is None:
        return NarrationSettings(max_records=args.max_records)
    model = HostedModel(args.model_name, args.model_url, args.key_variable)
    return NarrationSettings(
        model, max_concurrency=args.max_concurrency, max_records=args.max_records
    )


def _build_parser() -> ArgumentParser:
    dates = ArgumentParser(add_help=False)
    dates.add_argument("--start", type=date.fromisoformat, default=DEFAULT_WINDOW.start)
    dates.add_argument("--end", type=date.fromisoformat, default=DEFAULT_WINDOW.end)

    scope = ArgumentParser(add_help=False, parents=[dates])
    scope.add_argument(
        "--quarantine", action="store_true", help="set rows that fail a check aside"
    )

    landing = ArgumentParser(add_help=False)
    landing.add_argument("--landing", required=True, help="folder of the source files")

    source = ArgumentParser(add_help=False)
    source.add_argument(
        "--stations", required=True, help="CSV with the header city,station_id"
    )
    source.add_argument(
        "--base-url", help="fetch missing files from this address first"
    )
    source.add_argument(
        "--metadata-prefix", default="", help="precedes stations.txt and so on"
    )
    source.add_argument(
        "--strict", action="store_true", help="fail on a bad line or absent file"
    )

    model = ArgumentParser(add_help=False)
    model.add_argument(
        "--model-url", help="chat-completions endpoint; default: offline stand-in"
    )
    model.add_argument("--model-name", help="the hosted model to ask")
    model.add_argument(
        "--key-variable", help="variable that holds the API key on the executors"
    )
    model.add_argument(
        "--max-concurrency", type=int, default=8, help="hosted calls in flight"
    )
    model.add_argument(
        "--max-records", type=int, help="narrate only this many of the oldest days"
    )

    query = ArgumentParser(add_help=False)
    query.add_argument("statement", help="the query, in Spark SQL")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")

    parser = ArgumentParser(prog="skyledger")
    subparsers = parser.add_subparsers(required=True)
    for command, parents in {
        run: [landing, source, scope, model],
        load: [landing, source, dates],
        build: [scope],
        narrate: [model],
        report: [scope],
        sql: [query, dates],
        deliver: [landing, scope],
        backfill: [landing, scope],
        compact: [],
        consolidate: [],
    }.items():
        subparser = subparsers.add_parser(
            command.__name__, parents=parents, help=command.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the quality gate fails or a load is incomplete."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "model_url", None) and not args.model_name:
        parser.error("--model-url needs --model-name")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(Warehouse(build_session(), args.warehouse), args)
    except (
        MixedLoadError,
        QualityGateError,
        StrictLoadError,
        UncheckedMartError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
