"""Restore a landing folder or warehouse tables from an archive, so that jobs can run on them."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import (
    SMALL_ARROW_BATCH_CONF,
    new_scratch_path,
    session_setting,
    shuffle_partitions,
)
from skyledger.sources.archive import Archive
from skyledger.sources.fixed_width import METADATA_FILES, FixedWidthFile
from skyledger.sources.folders import Folder, TaskFolder
from skyledger.sources.landing import encode_file_name
from skyledger.sources.warehouse import Warehouse

LINES_PER_BLOCK = 20_000


def restore_warehouse(archive: Archive, *table_names: str) -> Warehouse:
    """Create a new warehouse with copies of the given archived tables."""
    warehouse = Warehouse.fresh(archive.spark)
    warehouse.replace_all({name: archive.read(name) for name in table_names})
    return warehouse


def restore_landing(
    archive: Archive, metadata: Iterable[FixedWidthFile] = METADATA_FILES
) -> str:
    """Write the archived station and `metadata` files to a new folder and return its path."""
    landing_path = restore_metadata(archive, metadata)
    write_station_files(archive.read("observation_lines"), landing_path)
    return landing_path


def restore_metadata(archive: Archive, metadata: Iterable[FixedWidthFile]) -> str:
    """Write the given archived fixed-width files to a new folder and return its path."""
    landing_path = new_scratch_path(archive.spark, "landing")
    for file in metadata:
        archive.read(file.line_table).write.text(f"{landing_path}/{file.file_name}")
    return landing_path


def write_station_files(
    lines_df: DataFrame, landing_path: str, lines_per_block: int = LINES_PER_BLOCK
) -> int:
    """Write one gzip file per `file_name`, ordered by `line_no`, and return the file count.

    Gzip streams can be concatenated, so blocks of lines are sorted and compressed in parallel.
    The task that writes a file only has to append the compressed blocks.
    """
    uri = Folder(lines_df.sparkSession, landing_path).ensure().uri

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    text = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
    block_no = F.floor(F.col("line_no") / lines_per_block).alias("block_no")
    blocks_df = lines_df.groupBy("file_name", block_no).agg(
        text.cast("binary").alias("block")
    )
    written_df = (
        blocks_df.mapInArrow(_compress_blocks, blocks_df.schema)
        .repartition(shuffle_partitions(lines_df.sparkSession), "file_name")
        .sortWithinPartitions("file_name", "block_no")
        .mapInArrow(lambda batches: _write_files(batches, uri), "file_name string")
    )
    with session_setting(lines_df.sparkSession, *SMALL_ARROW_BATCH_CONF):
        return written_df.count()


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [
            gzip.compress(block, 6, mtime=0) for block in batch["block"].to_pylist()
        ]
        yield pa.record_batch(
            [batch["file_name"], batch["block_no"], blocks], schema=batch.schema
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    blocks = (block for batch in batches for block in batch.to_pylist())
    for file_name, file_blocks in groupby(blocks, key=itemgetter("file_name")):
        with folder.create(encode_file_name(file_name)) as stream:
            for block in file_blocks:
                stream.write(block["block"])
        yield pa.record_batch({"file_name": [file_name]})
