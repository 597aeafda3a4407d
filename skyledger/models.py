"""Layered weather models, defined lazily over any source of raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.config import DEFAULT_BOUNDS, DEFAULT_WINDOW, DateWindow, ValueBounds
from skyledger.functions.measures import ELEMENT_COLUMNS
from skyledger.operators import checks, enrichment, mart, proximity, staging
from skyledger.operators.joins import build_bloom_filter
from skyledger.operators.relational import literal_rows
from skyledger.sources.archive import Archive
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# Maps each model published as a SQL view to its layer.
MODEL_LAYERS = {
    "stg_observations": "staging",
    "stg_stations": "staging",
    "stg_inventory": "staging",
    "stg_configured_stations": "staging",
    "int_target_stations": "intermediate",
    "int_station_elements": "intermediate",
    "int_weather_observations": "intermediate",
    "mart_daily_weather": "mart",
}


@dataclass(frozen=True)
class WeatherModels:
    """Staging, intermediate and mart models. No readings are scanned until a model is used.

    `read` returns a raw table by name, like `Archive.read` or `Warehouse.read`. Stations and
    elements are driven entirely by those tables, so adding one needs no code change. A `window` of
    None means all dates. If `monthly_table` holds the observations, only the month partitions in
    the window are listed.
    """

    read: Callable[[str], DataFrame]
    window: DateWindow | None = DEFAULT_WINDOW
    monthly_table: Table | None = None

    @classmethod
    def from_archive(cls, spark: SparkSession, folder: str) -> WeatherModels:
        """Build the models from a folder of archived tables."""
        return cls(Archive(spark, folder).read)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, window: DateWindow | None = DEFAULT_WINDOW
    ) -> WeatherModels:
        """Build the models from a warehouse.

        Raises `MixedLoadError` if its last load was interrupted.
        """
        warehouse.require_whole_loads()
        return cls(warehouse.read, window, warehouse.table("raw_observations"))

    def with_tables(self, **tables: DataFrame) -> WeatherModels:
        """Return a copy that overrides the given raw tables, such as `configured_stations`."""
        return replace(
            self,
            read=lambda name: tables[name] if name in tables else self.read(name),
            monthly_table=None if "raw_observations" in tables else self.monthly_table,
        )

    def with_window(self, window: DateWindow | None) -> WeatherModels:
        """Return a copy with a different date window."""
        return replace(self, window=window)

    def by_name(self, names: Iterable[str] = MODEL_LAYERS) -> dict[str, DataFrame]:
        """Return the requested models keyed by name. Defaults to all eight published models."""
        return {name: getattr(self, name) for name in names}

    def for_counting(
        self, stored_mart: DataFrame | None = None, bounds: ValueBounds = DEFAULT_BOUNDS
    ) -> dict[str, DataFrame]:
        """Return the eight models with enriched rows pre-aggregated for data quality checks.

        Rows that every check treats the same are collapsed into one row with a `copies` count.
        Readings and metadata are both aggregated before the join, which keeps shuffles small and
        stops duplicates on either side from slowing the checks. Without a `stored_mart`, the mart
        keys are derived from the aggregated rows, and only keys that fail a check are shuffled.
        """
        catalog = self.read("element_metadata")
        flags = self.read("quality_flag_metadata")
        monthly_readings = checks.aggregate_readings_by_month(
            self.in_scope(self.stg_observations), catalog, bounds
        )
        scope = enrichment.build_scope_with_counts(
            self.int_target_stations, self.stg_inventory
        )
        aggregated = enrichment.enrich_in_scope(monthly_readings, scope, catalog, flags)
        aggregated = aggregated.withColumn(
            "copies", F.col("copies") * F.col("readings")
        )
        if stored_mart is None:
            days = checks.explode_days(mart.filter_quality_valid(aggregated))
            stored_mart = days.select(schemas.MART_KEY).distinct()
        overrides = {
            "int_weather_observations": aggregated,
            "mart_daily_weather": stored_mart,
        }
        return (
            self.by_name(name for name in MODEL_LAYERS if name not in overrides)
            | overrides
        )

    def publish_views(self) -> None:
        """Register the eight models as temp views, replacing any existing definitions."""
        for name, model in self.by_name().items():
            model.createOrReplaceTempView(name)

    def in_window(self, readings: DataFrame) -> DataFrame:
        """Filter `readings` to the date window, if one is set."""
        if self.window is None:
            return readings
        return staging.filter_date_window(readings, self.window, "observation_date")

    def in_scope(self, readings: DataFrame) -> DataFrame:
        """Pre-filter `readings` to the configured stations before any shuffle.

        Uses a Bloom filter, so a few false positives may remain.
        """
        return readings.filter(
            build_bloom_filter(self.stg_configured_stations, ["station_id"])
        )

    def enrich(self, readings: DataFrame) -> DataFrame:
        """Return the in-scope `readings` enriched with station, element and flag metadata."""
        return enrichment.enrich_observations(
            self.in_scope(readings),
            self.int_target_stations,
            self.int_station_elements,
            self.read("element_metadata"),
            self.read("quality_flag_metadata"),
        )

    @cached_property
    def readings(self) -> DataFrame:
        """Cleaned readings for all stations and dates."""
        return staging.stage_observations(self.read("raw_observations"))

    @cached_property
    def received_readings(self) -> DataFrame:
        """`readings` with the `received_at` arrival timestamp."""
        return staging.stage_observations(self.read("raw_observations"), "received_at")

    @cached_property
    def stg_observations(self) -> DataFrame:
        """Cleaned readings within the date window."""
        if self.monthly_table is None or self.window is None:
            return self.in_window(self.readings)
        raw = self.monthly_table.read(self.window.month_starts())
        return self.in_window(staging.stage_observations(raw))

    @cached_property
    def stg_stations(self) -> DataFrame:
        """The station list with typed columns."""
        return staging.stage_stations(self.read("raw_stations"))

    @cached_property
    def stg_inventory(self) -> DataFrame:
        """The inventory with typed columns."""
        return staging.stage_inventory(self.read("raw_inventory"))

    @cached_property
    def stg_configured_stations(self) -> DataFrame:
        """The stations configured as in scope."""
        return staging.stage_configured_stations(self.read("configured_stations"))

    @cached_property
    def int_target_stations(self) -> DataFrame:
        """Configured stations that also appear in the station list."""
        return enrichment.target_stations(
            self.stg_configured_stations, self.stg_stations
        )

    @cached_property
    def int_station_elements(self) -> DataFrame:
        """The inventory of the target stations."""
        return enrichment.station_elements(self.int_target_stations, self.stg_inventory)

    @cached_property
    def int_weather_observations(self) -> DataFrame:
        """In-scope readings enriched with metadata, including quality-flagged readings."""
        return self.enrich(self.stg_observations)

    @cached_property
    def daily_measures(self) -> DataFrame:
        """The seven measures by station and day, before they are joined to the target stations."""
        readings = self.in_scope(self.stg_observations)
        catalog = self.read("element_metadata")
        return mart.daily_measures(readings, self.stg_inventory, catalog)

    @cached_property
    def mart_daily_weather(self) -> DataFrame:
        """One row per city, station, station name and day."""
        return mart.build_mart_rows(self.daily_measures, self.int_target_stations)

    @cached_property
    def station_days(self) -> DataFrame:
        """The mart deduplicated to one row per station and day."""
        return mart.station_days(self.daily_measures, self.int_target_stations)

    @cached_property
    def history_days(self) -> DataFrame:
        """Station-days for the full history, ignoring the date window."""
        return self.with_window(None).station_days

    @cached_property
    def sites(self) -> DataFrame:
        """One location per listed station with valid coordinates."""
        return proximity.sites(self.stg_stations)

    @cached_property
    def neighbours(self) -> DataFrame:
        """Each target station's nearest neighbours among the target stations."""
        target_sites = self.sites.join(
            self.stg_configured_stations, "station_id", "left_semi"
        )
        return proximity.find_nearest_neighbours(target_sites)

    def extended_mart(self, extras: Sequence[mart.ExtraElement]) -> DataFrame:
        """Build the mart with an additional column for each extra catalog entry."""
        columns = ELEMENT_COLUMNS | {extra.element: extra.column for extra in extras}
        if len(set(columns.values())) < len(ELEMENT_COLUMNS) + len(extras):
            raise ValueError(
                "every extra entry needs an element and a column of its own"
            )
        base_catalog = self.read("element_metadata")
        entries = [(e.element, e.description, e.scale_factor, e.unit) for e in extras]
        catalog = base_catalog.filter(
            ~F.col("element").isin([e.element for e in extras])
        ).unionByName(
            literal_rows(base_catalog.sparkSession, entries, schemas.ELEMENT_METADATA)
        )
        readings = self.in_scope(self.stg_observations)
        measures = mart.daily_measures(readings, self.stg_inventory, catalog, columns)
        return mart.build_mart_rows(measures, self.int_target_stations)
