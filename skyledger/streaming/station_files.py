"""Incrementally ingest station files from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.config import DEFAULT_WINDOW, DateWindow
from skyledger.jobs.load import to_storage_schema
from skyledger.session import materialize
from skyledger.sources import observation_lines as rules
from skyledger.sources.landing import read_station_file_stream, scan_station_lines
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feed import append_idempotent, file_stream, for_each_batch


def load_station_files(
    warehouse: Warehouse,
    landing_dir: str,
    configured: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataStreamWriter:
    """Append each new file's readings to `raw_observations`, exactly once.

    Malformed lines are written to `rejected_lines` and per-file load summaries to `loaded_files`.
    Files for unconfigured stations are never opened.
    """

    def write_batch(files: DataFrame, batch_id: int) -> None:
        configured_files = files.join(
            rules.station_file_names(configured), "file_name", "left_semi"
        )
        lines = scan_station_lines(configured_files, landing_dir).drop("line_no")
        parsed = materialize(rules.parse_lines(lines, window), "parsed-lines")
        outputs = {
            "raw_observations": to_storage_schema(rules.loaded_rows(parsed)),
            "rejected_lines": rules.rejected_lines(parsed),
            "loaded_files": rules.summarize_file_loads(parsed),
        }
        for table_name, df in outputs.items():
            append_idempotent(warehouse.table(table_name), df, batch_id)

    stream = read_station_file_stream(file_stream(warehouse.spark), landing_dir)
    return for_each_batch(stream, warehouse, "station_files", write_batch)
