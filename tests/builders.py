"""Helpers for building small test datasets."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.archive import ARCHIVE_SCHEMAS
from skyledger.sources.catalogs import ELEMENTS, QUALITY_FLAGS


def write_archive(folder: Path, base: str | None = None, **rows: list) -> str:
    """Write all archive tables, adding `rows` to the `base` archive or the built-in lookups."""
    if base is None:
        rows = {
            "element_metadata": ELEMENTS,
            "quality_flag_metadata": QUALITY_FLAGS,
            **rows,
        }
    for name, ddl in ARCHIVE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        values = ([row] if isinstance(row, str) else row for row in rows.get(name, []))
        records = [dict(zip(schema.names, row, strict=True)) for row in values]
        table = pa.Table.from_pylist(records, schema)
        if base is not None:
            table = pa.concat_tables([pq.read_table(f"{base}/{name}.parquet"), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_landing(folder: Path, files: dict[str, list[str]]) -> str:
    """Write text files to `folder`, compressing those whose names end in `.gz`."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        data = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(folder)


def make_station_line(
    station_id: str, latitude="45.0", longitude="7.0", name="FIELD", state=""
) -> str:
    return f"{station_id:<11} {latitude:>8} {longitude:>9}  100.0 {state:<2} {name}"


def make_inventory_line(
    station_id: str, element: str, first_year="2000", last_year="2030"
) -> str:
    return f"{station_id:<11} {'45.0':>8} {'7.0':>9} {element:<4} {first_year:>4} {last_year:>4}"


def day(offset: int) -> date:
    """Return the date `offset` days after the start of the default window."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_observation(
    station_id, obs_date, element, value, qflag=None, received_at=None
) -> tuple:
    """Build a raw observation. `received_at` defaults to noon on the observation date."""
    noon = datetime(obs_date.year, obs_date.month, obs_date.day, 12)
    return (
        station_id,
        obs_date,
        element,
        value,
        None,
        qflag,
        "C",
        None,
        received_at or noon,
    )


def make_reply_text(*items: tuple) -> str:
    """Build a well-formed JSON reply from (city, station ID, date string, narrative) tuples."""
    fields = ["city", "station_id", "observation_date", "narrative"]
    return json.dumps({"narratives": [dict(zip(fields, item)) for item in items]})


def make_mart_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a mart DataFrame with default city and station fields. Omitted measures are null."""
    defaults = {"city": "Alpha", "station_id": "XX1", "station_name": "FIELD"}
    return spark.createDataFrame([defaults | row for row in rows], schemas.MART)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
