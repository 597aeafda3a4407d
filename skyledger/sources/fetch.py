"""Download missing source files to the landing folder in parallel on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from http.client import HTTPException, IncompleteRead
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.session import materialize
from skyledger.sources.folders import Folder, TaskFolder
from skyledger.sources.landing import encode_file_name
from skyledger.sources.web import Opener, RetryPolicy

_CHUNK_BYTES = 2**20
_FETCH_RESULT_SCHEMA = "file_name string, size_bytes bigint, error_text string"
_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {"file_name": "string", "size_bytes": "int64", "error_text": "string"}
)


def fetch_files(
    missing_df: DataFrame,
    landing_path: str,
    max_concurrency: int = 8,
    timeout_s: float = 60.0,
    retry: RetryPolicy = RetryPolicy(),
    opener: Opener = urlopen,
) -> DataFrame:
    """Download the files from `landing.missing_source_files`, at most `max_concurrency` at a time.

    Returns each `file_name` with `size_bytes` on success or `error_text` on failure. Writes are
    atomic, so a failed download stays missing and is retried on the next run.
    """
    uri = Folder(missing_df.sparkSession, landing_path).ensure().uri

    def download_file(folder: TaskFolder, file_name: str, url: str) -> int:
        encoded_url = url.removesuffix(file_name) + quote(file_name, safe="")
        with opener(encoded_url, timeout=timeout_s) as response:
            with folder.create(encode_file_name(file_name)) as stream:
                size = 0
                while chunk := response.read(_CHUNK_BYTES):
                    size += stream.write(chunk)
                expected_size = int(response.headers.get("Content-Length", size))
                if size < expected_size:
                    raise IncompleteRead(b"", expected_size - size)
        return size

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            try:
                file["size_bytes"] = retry.run(partial(download_file, folder, **file))
            except (OSError, HTTPException) as error:
                file["error_text"] = f"{type(error).__name__}: {error}"
            yield pa.RecordBatch.from_pylist([file], _FETCH_RESULT_ARROW_SCHEMA)

    requests_df = missing_df.select("file_name", "url").repartition(
        max_concurrency, "file_name"
    )
    return materialize(
        requests_df.mapInArrow(download_partition, _FETCH_RESULT_SCHEMA), "fetched"
    )
