"""End-to-end pipeline from landed files to narratives: ingest, load, transform, check, narrate."""

from __future__ import annotations

from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.config import DEFAULT_BOUNDS, ValueBounds
from skyledger.jobs.gate import check_mart, checked_station_days
from skyledger.jobs.load import LoadRequest, load_raw_layer
from skyledger.jobs.mart import store_mart
from skyledger.jobs.narrate import NarrationReport, NarrationSettings, narrate_pending
from skyledger.models import WeatherModels
from skyledger.operators import quarantine as screens
from skyledger.operators.checks import QualityGateError
from skyledger.operators.relational import literal_rows, union_all
from skyledger.sources.landing import list_landed_files, missing_source_files
from skyledger.sources.warehouse import Warehouse

STEPS = ["ingest", "load", "transform", "check", "narrate"]


def run_all(
    warehouse: Warehouse,
    request: LoadRequest,
    *,
    listing: DataFrame | None = None,
    quarantine: bool = False,
    bounds: ValueBounds = DEFAULT_BOUNDS,
    narration: NarrationSettings = NarrationSettings(),
) -> NarrationReport:
    """Run the five steps in order, raising on the first failure.

    Failed quality checks raise `QualityGateError`: the mart is stored and readable, but no model
    is called. With `quarantine`, rows that would fail a check are quarantined first. `listing` is
    an optional precomputed list of landed files, used instead of listing the landing directory.

    On success or failure, `run_steps` records each step's status and count: missing files,
    observations loaded, mart rows, failed checks and narratives appended.
    """
    step_counts: list[int] = []
    failed_checks = 0
    try:
        if listing is None:
            listing = list_landed_files(
                request.configured, request.landing, request.metadata
            )
        missing = missing_source_files(
            request.configured, listing, metadata=request.metadata
        )
        step_counts.append(missing.count())

        load_raw_layer(warehouse, request)
        step_counts.append(warehouse.read("raw_observations").count())

        models = WeatherModels.from_warehouse(warehouse, request.window)
        if quarantine:
            models = quarantine_invalid_rows(warehouse, models, bounds)
        models.publish_views()
        step_counts.append(store_mart(warehouse, models).count())

        check_mart(warehouse, models, bounds)
        step_counts.append(0)

        narration_report = narrate_pending(
            warehouse, checked_station_days(warehouse), narration
        )
        step_counts.append(narration_report.saved)
        return narration_report
    except QualityGateError as error:
        failed_checks = len(error.failed)
        raise
    finally:
        _record_steps(warehouse, step_counts, failed_checks)


def quarantine_invalid_rows(
    warehouse: Warehouse, models: WeatherModels, bounds: ValueBounds = DEFAULT_BOUNDS
) -> WeatherModels:
    """Write invalid raw rows to `quarantined_rows` and return models that exclude them.

    The raw tables are not modified, so a row is included again once the underlying issue is fixed.
    """
    read = models.read
    results = {
        "raw_stations": screens.screen_stations(read("raw_stations")),
        "configured_stations": screens.screen_configured_stations(
            read("configured_stations")
        ),
        "raw_observations": screens.screen_observations(
            read("raw_observations"), read("element_metadata"), bounds
        ),
    }
    invalid_dfs = (
        r.set_aside.withColumn("source", F.lit(name)) for name, r in results.items()
    )
    warehouse.table("quarantined_rows").replace(union_all(invalid_dfs))
    return models.with_tables(**{name: result.kept for name, result in results.items()})


def _record_steps(
    warehouse: Warehouse, step_counts: list[int], failed_checks: int
) -> None:
    """Write `run_steps`, marking steps with a count ok, the next failed and the rest skipped."""
    outcomes = chain(
        (("ok", count) for count in step_counts),
        [("failed", failed_checks)],
        repeat(("skipped", 0)),
    )
    rows = [(step_no, step, *next(outcomes)) for step_no, step in enumerate(STEPS, 1)]
    warehouse.table("run_steps").replace(
        literal_rows(warehouse.spark, rows, schemas.RUN_STEPS)
    )
