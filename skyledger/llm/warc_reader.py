"""Splittable WARC reader that stays parallel even on a few very large files.

A task that starts mid-file cannot distinguish a real record from a payload that looks like one,
such as a nested WARC file. True boundaries are found by following the record chain from offset 0:

1. Each task finds the candidate records in its split and the offset where each one's successor
   would start, then follows those pointers until they exit the split.
2. Pointer jumping across splits finds the offsets reachable from the start of the file. The number
   of steps is logarithmic in the split count of the largest file.
3. Each split is read from the single offset where the true chain enters it.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.scratch import ScratchSpace, materialize
from skyledger.llm.warc_writer import PAGE_ID_HEADER
from skyledger.operators.joins import salted_join
from skyledger.session import shuffle_partitions
from skyledger.sources.folders import Folder, TaskFolder

RECORD_SCHEMA = "file string, offset long, headers map<string,string>, http_head binary, payload binary"
_ARROW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_MAX_LINE_BYTES, _MAX_RECORD_BYTES = 2**24, 2**30
_BYTES_PER_TASK = 128 * 2**20


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 * 2**20
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files in `folder`, using `RECORD_SCHEMA`.

    Header names are lowercased. Each content block is split into `http_head` (empty unless the
    block is an HTTP message) and `payload`. Compressed files must have one gzip member per record.
    If the record chain breaks before the end of a file, the read fails with the file name and offset.
    """
    uri = Folder(spark, folder).uri
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    files = reader.load(folder).select(
        name.alias("file"), F.col("length").alias("size")
    )
    splits_per_file = F.ceil(F.col("size") / split_bytes)
    max_splits, total_splits = files.agg(
        F.max(splits_per_file), F.sum(splits_per_file)
    ).first()
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    num_partitions = max(
        shuffle_partitions(spark), (total_splits or 0) * split_bytes // _BYTES_PER_TASK
    )
    splits = files.filter("size > 0").withColumn("offset", starts)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, start in _open_archives(uri, batches):
            yield archive.candidates(start, start + split_bytes)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, entry_offset in _open_archives(uri, batches):
            yield archive.records(
                entry_offset, (entry_offset // split_bytes + 1) * split_bytes
            )

    with ScratchSpace(spark) as scratch:
        candidates = splits.repartition(num_partitions, "file", "offset").mapInArrow(
            find_candidates, "file string, offset long, successor long, exit long"
        )
        exits = _reachable_exits(
            scratch.store(candidates, "warc-candidates"), max_splits or 1, scratch
        )
        entries = exits.join(files, "file").unionByName(
            files.withColumn("offset", F.lit(0))
        )
        entries = materialize(entries.filter("offset < size"), "warc-entries")
    return entries.repartition(num_partitions, "file", "offset").mapInArrow(
        read_records, RECORD_SCHEMA
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index response and revisit records with their page id, full payload size and SHA-1 digest.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the page id of
    a revisit's original response), `url`, `file` and `offset`. Sizes and digests are computed from
    the bytes read. A revisit inherits them from its response, or gets nulls if that is missing.
    """
    headers = F.col("headers")
    page_metadata = F.struct(
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    captures = records.select(
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        headers["warc-target-uri"].alias("url"),
        page_metadata.alias("own"),
        "file",
        "offset",
    )
    captures = materialize(
        captures.filter("record_type IN ('response', 'revisit')"), "warc-index"
    )
    is_response = F.col("record_type") == "response"
    originals = captures.filter(is_response).groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = originals.agg(F.max("own").alias("original"))
    salt_columns = ["file", "offset"]
    revisits = salted_join(
        captures.filter(~is_response), originals, ["original_id"], salt_columns, "left"
    )
    payload_metadata = F.when(is_response, F.col("own")).otherwise(F.col("original"))
    return revisits.unionByName(
        captures.filter(is_response), allowMissingColumns=True
    ).select(
        "own.page_id",
        payload_metadata["payload_bytes"].alias("payload_bytes"),
        payload_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
        *salt_columns,
    )


def _reachable_exits(
    candidates: DataFrame, max_splits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the `file` and `offset` of each split exit reachable from the start of its file."""
    exits = candidates.select("file", F.col("exit").alias("offset"))
    reached = candidates.filter("offset = 0").select(
        "file", F.col("exit").alias("offset")
    )
    jumps = candidates.join(exits.distinct(), ["file", "offset"]).select(
        "file", "offset", "exit"
    )
    # Before step n, `reached` holds the first 2**n exits of a chain and each jump advances 2**n.
    for remaining_steps in reversed(range((max_splits - 1).bit_length())):
        newly_reached = reached.join(jumps, ["file", "offset"]).select("file", "exit")
        reached = scratch.store(reached.union(newly_reached), "warc-reached")
        if remaining_steps:
            next_jumps = jumps.toDF("file", "exit", "next_exit")
            doubled = jumps.join(next_jumps, ["file", "exit"]).select(
                "file", "offset", "next_exit"
            )
            jumps = scratch.store(doubled.toDF(*jumps.columns), "warc-jumps")
    return reached


def _open_archives(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[_WarcFile, int]]:
    folder = TaskFolder(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(row["file"]) as stream:
            yield _WarcFile(row["file"], row["size"], stream), row["offset"]


class _WarcFile:
    """An open WARC file. Reading at an offset where no complete record starts raises ValueError."""

    def __init__(self, name: str, size: int, stream: BinaryIO) -> None:
        self._name = name
        self._size = size
        self._stream = stream
        self._magic = _GZIP_MAGIC if name.endswith(".gz") else _WARC_MAGIC

    def candidates(self, start: int, end: int) -> pa.RecordBatch:
        """Find the candidate records in a split, with their successor and chain exit offsets."""
        self._stream.seek(start)
        data = self._stream.read(end - start + len(self._magic) - 1)
        pointers = []
        for match in re.finditer(re.escape(self._magic), data):
            try:
                *_, successor = self._record(start + match.start(), with_block=False)
            except ValueError:
                continue
            pointers.append((start + match.start(), successor))
        offsets, successors = np.array(pointers, np.int64).reshape(-1, 2).T
        next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        last_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            last_idx = last_idx[last_idx]
        file_names = pa.repeat(self._name, len(offsets))
        columns = {
            "offset": offsets,
            "successor": successors,
            "exit": successors[last_idx],
        }
        return pa.record_batch({"file": file_names, **columns})

    def records(self, offset: int, end: int) -> pa.RecordBatch:
        """Read consecutive records from `offset` through the last one that starts before `end`."""
        rows = []
        while offset < min(end, self._size):
            try:
                headers, block, successor = self._record(offset, with_block=True)
            except ValueError as error:
                raise ValueError(
                    f"{self._name} is damaged at byte {offset}: {error}"
                ) from error
            http_head = b""
            if headers.get("content-type", "").startswith("application/http"):
                http_head = b"".join(block.partition(_BLANK_LINE)[:2])
            rows.append(
                (
                    self._name,
                    offset,
                    list(headers.items()),
                    http_head,
                    block[len(http_head) :],
                )
            )
            offset = successor
        return pa.record_batch(list(zip(*rows)), schema=_ARROW_RECORD_SCHEMA)

    def _record(
        self, offset: int, with_block: bool
    ) -> tuple[dict[str, str], bytes, int]:
        self._stream.seek(offset)
        if self._magic == _WARC_MAGIC:
            return (
                *_parse_record(self._stream, self._size, with_block),
                self._stream.tell(),
            )
        member, successor = self._inflate()
        member_stream = io.BytesIO(member)
        headers, block = _parse_record(member_stream, len(member), with_block)
        if member_stream.tell() != len(member):
            raise ValueError("a gzip member holds more than one record")
        return headers, block, successor

    def _inflate(self) -> tuple[bytearray, int]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        member = bytearray()
        while not decompressor.eof:
            data = self._stream.read(4096)
            try:
                member += decompressor.decompress(data)
            except zlib.error as error:
                raise ValueError(str(error)) from error
            matches_magic = _WARC_MAGIC.startswith(member[: len(_WARC_MAGIC)])
            if not data or not matches_magic or len(member) > _MAX_RECORD_BYTES:
                raise ValueError("the gzip member is cut short or holds no record")
        return member, self._stream.tell() - len(decompressor.unused_data)


def _parse_record(
    stream: BinaryIO, size: int, with_block: bool
) -> tuple[dict[str, str], bytes]:
    """Parse a record's headers and block from the current position of a `size`-byte stream."""
    if stream.readline(16) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise ValueError("no WARC version line")
    headers: dict[str, str] = {}
    name = None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t\r\n")
        elif ":" in line and line.endswith("\r\n"):
            name, value = line.split(":", 1)
            name = name.lower()
            headers[name] = value.strip(" \t\r\n")
        else:
            raise ValueError("a header line is malformed")
    length = int(headers.get("content-length", -1))
    end = stream.tell() + length
    if length < 0 or end > size:
        raise ValueError("the content length is absent or leads beyond the end")
    block = stream.read(length) if with_block else b""
    stream.seek(end)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("no blank lines follow the block")
    return headers, block
