"""Check for required source files in the landing folder and read them.

The folder contains one `<station_id>.csv.gz` per station, plus the fixed-width metadata files. A
metadata file may also be a folder of part files with the same name.
"""

from __future__ import annotations

import gzip
import re
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger import schemas
from skyledger.config import DEFAULT_BASE_URL, DateWindow
from skyledger.operators.joins import hint_shuffle_join
from skyledger.operators.relational import literal_rows
from skyledger.session import shuffle_partitions
from skyledger.sources.fixed_width import METADATA_FILES, FixedWidthFile
from skyledger.sources.folders import Folder, TaskFolder
from skyledger.sources.observation_lines import (
    STATION_FILE_SUFFIX,
    parse_lines,
    station_file_names,
)

# The source's format documentation is stored with the data, but never parsed.
README_FILE = "readme.txt"
_DECOMPRESSED_CHUNK_BYTES = 4 * 2**20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def encode_file_name(file_name: str) -> str:
    """Percent-encode characters that could allow path traversal, break Hadoop or hide the file.

    File names are derived from input data. Names that are already safe are unchanged.
    """
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(file_name, safe="")
    )


def _percent_decode(text: Column) -> Column:
    plus_escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(plus_escaped), text)


def _scanned_file_name() -> Column:
    """Decode the scanned file name, reversing Spark's URI encoding and then `encode_file_name`."""
    encoded = F.col("_metadata.file_name")
    decoded = _percent_decode(_percent_decode(encoded))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def list_landed_files(
    configured_df: DataFrame,
    landing_path: str,
    metadata: Sequence[FixedWidthFile] = METADATA_FILES,
) -> DataFrame:
    """Return the `file_name` of each required file that exists, including empty files.

    Existence checks are distributed across tasks to avoid holding a full folder listing in memory.
    """
    uri = Folder(configured_df.sparkSession, landing_path).ensure().uri

    def filter_landed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _filter_existing_files(batch, TaskFolder(uri))

    required_df = _repartition_files(_required_files(configured_df, metadata))
    return required_df.mapInArrow(filter_landed, required_df.schema)


def missing_source_files(
    configured_df: DataFrame,
    landed_df: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
    metadata: Sequence[FixedWidthFile] = METADATA_FILES,
) -> DataFrame:
    """Return the `file_name`, `kind` and `url` of each required file missing from `landed_df`."""
    url = F.concat(F.lit(base_url.rstrip("/")), "folder", "file_name")
    return (
        _required_files(configured_df, metadata)
        .join(hint_shuffle_join(landed_df), "file_name", "left_anti")
        .select("file_name", "kind", url.alias("url"))
    )


def _required_files(
    configured_df: DataFrame, metadata: Sequence[FixedWidthFile]
) -> DataFrame:
    names = [file.file_name for file in metadata] + [README_FILE]
    metadata_df = literal_rows(
        configured_df.sparkSession,
        [(name, "metadata", "/") for name in names],
        "file_name string, kind string, folder string",
    )
    station_columns = {"kind": F.lit("observations"), "folder": F.lit("/by_station/")}
    return (
        station_file_names(configured_df)
        .withColumns(station_columns)
        .unionByName(metadata_df)
    )


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Spread file names over a fixed number of partitions. By size alone, Spark would use one."""
    num_partitions = shuffle_partitions(files_df.sparkSession)
    return files_df.select("file_name").repartition(
        num_partitions, F.xxhash64("file_name")
    )


def _filter_existing_files(batch: pa.RecordBatch, folder: TaskFolder) -> pa.RecordBatch:
    names = [encode_file_name(name) for name in batch["file_name"].to_pylist()]
    return batch.filter(pa.array(folder.existing(names), pa.bool_()))


def scan_metadata(
    spark: SparkSession, landing_path: str, file: FixedWidthFile
) -> DataFrame:
    """Read a landed station list, inventory or country list and parse it into string columns."""
    reader = spark.read.schema(schemas.TEXT_LINES)
    return file.cut(reader.text(f"{landing_path}/{file.file_name}", lineSep="\n"))


def read_station_file_stream(reader: DataStreamReader, landing_path: str) -> DataFrame:
    """Stream the `file_name` of each station file as it lands, without opening the file."""
    # The second pattern matches the file of a station with an empty ID.
    glob_pattern = f"{{*{STATION_FILE_SUFFIX},{encode_file_name(STATION_FILE_SUFFIX)}}}"
    file_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob_pattern)
    )
    return file_reader.load(landing_path).select(_scanned_file_name())


def scan_station_lines(files_df: DataFrame, landing_path: str) -> DataFrame:
    """Read the listed files into rows of `file_name`, `line_no` (1-based) and `line`.

    Only the listed files are opened. Missing files are skipped and corrupt files raise an error.
    The format has no quoting, and reading whole lines preserves malformed ones for quarantine.

    Gzip is not splittable, so each task only decompresses its files in chunks. The lines are then
    rebalanced so that a large station file does not skew downstream stages.
    """
    uri = Folder(files_df.sparkSession, landing_path).uri

    def decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(uri)
        for batch in batches:
            for name in _filter_existing_files(batch, folder)["file_name"].to_pylist():
                try:
                    yield from _read_numbered_lines(folder, name)
                except (OSError, EOFError, zlib.error) as error:
                    raise OSError(f"the station file {name} cannot be read") from error

    lines_df = _repartition_files(files_df).mapInArrow(
        decompress_files, schemas.OBSERVATION_LINES
    )
    return lines_df.hint("rebalance")


def _read_numbered_lines(folder: TaskFolder, name: str) -> Iterator[pa.RecordBatch]:
    with folder.open(encode_file_name(name)) as compressed, gzip.open(
        compressed
    ) as stream:
        chunk, line_no = (
            stream.read(_DECOMPRESSED_CHUNK_BYTES).removeprefix(BOM_UTF8),
            1,
        )
        while chunk:
            lines = pa.array((chunk + stream.readline()).splitlines(), pa.binary())
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(name, len(lines)),
                    "line_no": np.arange(line_no, line_no + len(lines)),
                    "line": lines.view(pa.string()),
                }
            )
            chunk, line_no = stream.read(_DECOMPRESSED_CHUNK_BYTES), line_no + len(
                lines
            )


def scan_observations(
    landing_path: str, configured_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Parse the configured stations' files, reading each file once."""
    lines_df = scan_station_lines(station_file_names(configured_df), landing_path)
    return parse_lines(lines_df.drop("line_no"), window)
