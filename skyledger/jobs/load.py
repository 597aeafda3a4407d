"""Load landed files into the raw layer as a full refresh."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_WINDOW, DateWindow
from skyledger.functions.dates import truncate_to_month
from skyledger.operators.joins import MAX_CODES, null_safe_anti_join
from skyledger.schemas import OBSERVATION_FIELDS
from skyledger.sources.archive import Archive
from skyledger.sources.catalogs import element_catalog, quality_flag_catalog
from skyledger.sources.fixed_width import METADATA_FILES, FixedWidthFile
from skyledger.sources.folders import Folder
from skyledger.sources.landing import (
    list_landed_files,
    scan_metadata,
    scan_observations,
)
from skyledger.sources.observation_lines import station_file_names
from skyledger.sources.restore import restore_landing
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


class StrictLoadError(RuntimeError):
    """A strict load found a malformed line or a missing station file. No table was changed."""


@dataclass(frozen=True)
class LoadRequest:
    """A request to load the `configured` stations' files from `landing`, for dates in `window`.

    `catalog` and `flags` override the built-in lookup tables. By default, missing files are skipped
    and malformed lines are quarantined. A `strict` load fails fast on either.
    """

    landing: str
    configured: DataFrame
    window: DateWindow = DEFAULT_WINDOW
    strict: bool = False
    catalog: DataFrame | None = None
    flags: DataFrame | None = None
    metadata: Sequence[FixedWidthFile] = METADATA_FILES

    def __post_init__(self) -> None:
        for lookup in (self.catalog, self.flags):
            if lookup is not None and not lookup.offset(MAX_CODES).isEmpty():
                raise ValueError(
                    f"a lookup is broadcast, and may have at most {MAX_CODES} rows"
                )

    @classmethod
    def from_archive(
        cls, archive: Archive, metadata: Sequence[FixedWidthFile] = METADATA_FILES
    ) -> LoadRequest:
        """Restore an archive's source files and build a request with its stations and lookups."""
        return cls(
            restore_landing(archive, metadata),
            archive.read("configured_stations"),
            catalog=archive.read("element_metadata"),
            flags=archive.read("quality_flag_metadata"),
            metadata=metadata,
        )


def to_storage_schema(observations: DataFrame) -> DataFrame:
    """Add the audit columns required by the `raw_observations` schema.

    Station files have no arrival timestamp, so `received_at` defaults to null.
    `origin` is 'kept' until a delivery replaces the row.
    """
    if "received_at" not in observations.columns:
        observations = observations.withColumn(
            "received_at", F.lit(None).cast("timestamp_ntz")
        )
    return observations.withColumn("origin", F.lit("kept"))


def load_observations(
    warehouse: Warehouse, request: LoadRequest, **others: DataFrame
) -> None:
    """Overwrite `raw_observations` and any `others`. Malformed lines go to `rejected_lines`.

    Files are decompressed once and their readings written once, directly to the table's directory.
    """
    if request.strict:
        landed = list_landed_files(request.configured, request.landing)
        missing = null_safe_anti_join(
            station_file_names(request.configured), landed, ["file_name"]
        )
        if file := missing.first():
            raise StrictLoadError(f"the station file {file.file_name} has not landed")

    parsed = scan_observations(request.landing, request.configured, request.window)
    partition_paths, rejected = _stage_lines(
        warehouse.table("raw_observations"), parsed
    )
    if request.strict and (rejection := rejected.first()):
        raise StrictLoadError(
            f"{rejection.reason} in {rejection.file_name}: {rejection.line!r}"
        )
    warehouse.replace_all(
        {**others, "rejected_lines": rejected}, raw_observations=partition_paths
    )


def load_raw_layer(warehouse: Warehouse, request: LoadRequest) -> None:
    """Overwrite the observations, metadata, configured stations and both lookup tables.

    No table changes if any input is unreadable. The models reject a partially committed load.
    """
    spark = warehouse.spark
    catalog = request.catalog
    flags = request.flags
    load_observations(
        warehouse,
        request,
        **{
            f.raw_table: scan_metadata(spark, request.landing, f)
            for f in request.metadata
        },
        configured_stations=request.configured,
        element_metadata=element_catalog(spark) if catalog is None else catalog,
        quality_flag_metadata=quality_flag_catalog(spark) if flags is None else flags,
    )


def _stage_lines(table: Table, parsed: DataFrame) -> tuple[list[str], DataFrame]:
    """Stage readings by month and rejects separately; return month partition paths and rejects."""
    outcome = F.col("outcome")
    write_dir = f"write-{uuid.uuid4().hex}"
    is_valid = outcome == "loaded"
    target = f"{table.path}/{write_dir}"
    rejection = F.struct("file_name", "line", outcome.alias("reason"))
    staged = parsed.filter(outcome != "outside_window").select(
        *OBSERVATION_FIELDS,
        F.when(~is_valid, rejection).alias("fault"),
        F.when(is_valid, truncate_to_month("obs_date").cast("string"))
        .otherwise("none")
        .alias("month"),
    )
    to_storage_schema(staged).hint("rebalance", "month").write.partitionBy(
        "month"
    ).parquet(target)

    rejected_partition = "month=none"
    Folder(table.spark, f"{target}/{rejected_partition}").ensure()
    partitions = [
        f for f in Folder(table.spark, target).names() if f.startswith("month=")
    ]
    rejected = table.spark.read.schema(staged.select("fault").schema).parquet(
        f"{target}/{rejected_partition}"
    )
    return [
        f"{write_dir}/{p}" for p in partitions if p != rejected_partition
    ], rejected.select("fault.*")
