"""WARC 1.1 (ISO 28500) writer for web pages, with payload deduplication."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_now
from skyledger.llm.scratch import ScratchSpace, materialize
from skyledger.operators.joins import with_group_totals
from skyledger.sources.folders import Folder, TaskFolder

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "WARC-Page-ID"
_HTTP_HEAD_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Characters that would terminate a header value or be trimmed from it.
_UNSAFE_IN_URI = " \t\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    compress: bool = True,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest page id is
    written as a response and the rest as revisits of it. With `compress`, each record is its own
    gzip member. Returns one row per `file` with its `records` and `bytes` counts. Files are written
    atomically, and task retries are idempotent.

    A null html becomes an empty payload, and a null url becomes `about:blank`. A page with a null
    id is always a response. Duplicate rows are all written and share a record id. Other columns are
    ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder).ensure()
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri
    suffix = ".warc.gz" if compress else ".warc"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if compress:
            records = (
                gzip.compress(record, compresslevel=1, mtime=0) for record in records
            )
        record = next(records, None)
        for file_index in count():
            if record is None:
                return
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}{suffix}"
            )
            n_records = n_bytes = 0
            with TaskFolder(uri).create(name) as stream:
                while record is not None and n_bytes < max_file_bytes:
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    record = next(records, None)
            yield pa.record_batch(
                {"file": [name], "records": [n_records], "bytes": [n_bytes]}
            )

    with ScratchSpace(spark) as scratch:
        captures = _build_captures(pages)
        revisits = scratch.store(
            _find_revisits(captures, min_revisit_bytes, scratch), "revisits"
        )
        records = captures.join(revisits, ["page_id", "digest"], "left")
        records = records.select(
            "record_id", _record(captured_at or utc_now()).alias("record")
        )
        files = records.sortWithinPartitions("record_id").mapInArrow(
            write_files, "file string, records long, bytes long"
        )
        return materialize(files, "warc-files")


def _build_captures(pages: DataFrame) -> DataFrame:
    uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for char in _UNSAFE_IN_URI:
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"), uri.alias("uri"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    # Use a name-based UUID so a revisit can reference its response before that is written.
    name_hash = F.md5(F.concat_ws(" ", "page_id", "uri", "digest"))
    uuid = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn(
        "record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))
    )


def _find_revisits(
    captures: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find the `original` record for each duplicate page, shuffling digests instead of payloads."""
    eligible = captures.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = scratch.store(eligible.drop("payload"), "payload-digests")
    original = F.max(F.struct("page_id", "record_id", "uri"))
    with_original = with_group_totals(
        digests, ["digest"], ["page_id"], original=original
    )
    revisits = with_original.filter(F.col("page_id") < F.col("original.page_id"))
    return revisits.select("page_id", "digest", "original").distinct()


def _record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    http_head = F.format_string(_HTTP_HEAD_TEMPLATE, F.length("payload")).cast("binary")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_header = _format_warc_header(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("uri"),
            PAGE_ID_HEADER: F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.col("original.record_id"),
            "WARC-Refers-To-Target-URI": F.col("original.uri"),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_head) + F.length(body),
        }
    )
    return F.concat(warc_header.cast("binary"), http_head, body, F.lit(b"\r\n\r\n"))


def _format_warc_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header: the version line, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
