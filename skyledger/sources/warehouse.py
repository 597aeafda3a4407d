"""The warehouse: a root folder containing all tables maintained by the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.session import new_scratch_path, session_setting
from skyledger.sources.tables import MAX_CONCURRENT_WRITERS_CONF, Table

# Each table's schema and the date column used for monthly partitioning (None if unpartitioned).
TABLES = {
    "raw_observations": (schemas.STORED_OBSERVATIONS, "obs_date"),
    "raw_stations": (schemas.RAW_STATIONS, None),
    "raw_inventory": (schemas.RAW_INVENTORY, None),
    "raw_countries": (schemas.RAW_COUNTRIES, None),
    "configured_stations": (schemas.CONFIGURED_STATIONS, None),
    "element_metadata": (schemas.ELEMENT_METADATA, None),
    "quality_flag_metadata": (schemas.QUALITY_FLAG_METADATA, None),
    "rejected_lines": (schemas.REJECTED_LINES, None),
    "quarantined_rows": (schemas.QUARANTINED_ROWS, None),
    "mart_daily_weather": (schemas.MART, "observation_date"),
    "quality_report": (schemas.QUALITY_REPORT, None),
    "run_steps": (schemas.RUN_STEPS, None),
    "coverage_sketches": (schemas.COVERAGE_SKETCHES, None),
    "weather_narratives": (schemas.NARRATIVES, "observation_date"),
    "model_replies": (schemas.MODEL_REPLIES, None),
    "rejected_replies": (schemas.REJECTED_REPLIES, None),
    "removed_narratives": (schemas.REMOVED_NARRATIVES, None),
    "withheld_narratives": (schemas.WITHHELD_NARRATIVES, None),
    "daily_reports": (schemas.DAILY_REPORTS, "observation_date"),
    "loaded_files": (schemas.LOADED_FILES, None),
    "live_daily_weather": (schemas.LIVE_MART, "observation_date"),
    "distinct_readings": (schemas.READINGS, "observation_date"),
    "feed_quality": (schemas.FEED_QUALITY, None),
    "latest_conditions": (schemas.LATEST_CONDITIONS, None),
    "last_arrivals": (schemas.LAST_ARRIVALS, None),
    "ended_silences": (schemas.SILENCES, None),
    "open_silences": (schemas.SILENCES, None),
}
# Raw layer tables and their entity key columns.
RAW_LAYER = {
    "raw_observations": "station_id",
    "raw_stations": "station_id",
    "raw_inventory": "station_id",
    "raw_countries": "country_code",
    "configured_stations": "station_id",
    "element_metadata": "element",
    "quality_flag_metadata": "quality_flag",
}


class MixedLoadError(RuntimeError):
    """Raised when raw tables come from different loads because the last load was interrupted."""


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables in `TABLES` under `root`, which all executors must be able to reach."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to a table, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{name}", *TABLES[name])

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def stored_tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        return {name: table for name in TABLES if (table := self.table(name)).exists()}

    def publish_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary view."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)

    def replace_all(
        self, dataframes: Mapping[str, DataFrame], **staged: list[str]
    ) -> None:
        """Overwrite tables with the given `dataframes` or with previously `staged` folders.

        Nothing is committed unless all writes succeed. Tables are then committed one at a time,
        each with load metadata that lets `require_whole_loads` detect a partial load.
        """
        inherit_job_group = inheritable_thread_target(self.spark)
        # The threads share the session, so the config must stay set until all writes finish.
        with session_setting(
            self.spark, *MAX_CONCURRENT_WRITERS_CONF
        ), ThreadPoolExecutor(len(TABLES)) as pool:
            futures = {
                name: pool.submit(inherit_job_group(self.table(name).stage), df)
                for name, df in dataframes.items()
            }
        staged |= {name: future.result() for name, future in futures.items()}
        load_no = 1 + max(
            self.table(name).progress().get("load_no", 0) for name in staged
        )
        for name, folders in staged.items():
            self.table(name).publish(folders, load_no=load_no, loaded_with=list(staged))

    def require_whole_loads(self) -> None:
        """Raise `MixedLoadError` if a load committed only some of its raw tables."""
        progress_by_table = {name: self.table(name).progress() for name in RAW_LAYER}
        for name, progress in progress_by_table.items():
            for other in progress_by_table.keys() & progress.get("loaded_with", []):
                if (
                    progress_by_table[other].get("load_no", progress["load_no"])
                    < progress["load_no"]
                ):
                    raise MixedLoadError(
                        f"{other} is from an earlier load than {name}; load again"
                    )
