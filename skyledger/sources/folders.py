"""Folder utilities for any file system that Spark can access."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20
_MAX_NAME_LENGTH = 255


class Folder:
    """Driver-side folder access using the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with mount points resolved. The folder must exist."""
        return self._fs.resolvePath(self._path).toUri().toASCIIString()

    def ensure(self) -> Folder:
        """Create the folder if it does not exist."""
        if not self._fs.exists(self._path):
            self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def contains(self, name: str) -> bool:
        """Return whether the folder exists and contains the named entry."""
        return self._fs.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_path = self._path_type(self._path, _temp_file_name())
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_type(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class TaskFolder:
    """Executor-side folder access for Python tasks that address files by exact name.

    Uses PyArrow with credentials from the executor's environment.
    """

    def __init__(self, uri: str) -> None:
        self._fs, self._path = arrow_fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )

    def subfolder(self, name: str) -> TaskFolder:
        """Return a subfolder, creating it if it does not exist."""
        child = copy(self)
        child._path = f"{self._path}/{name}"
        self._fs.create_dir(child._path)
        return child

    def finished_files(self, name: str) -> list[str]:
        """List a subfolder's completed files as paths for `open`, or just `name` if it is a file."""
        if self.existing([name])[0]:
            return [name]
        entries = self._fs.get_file_info(arrow_fs.FileSelector(f"{self._path}/{name}"))
        return [
            f"{name}/{e.base_name}" for e in entries if not e.base_name.startswith(".")
        ]

    def existing(self, names: Sequence[str]) -> list[bool]:
        """Return whether each named file exists, without listing the folder."""
        paths = {
            name: f"{self._path}/{name}"
            for name in names
            if len(name) <= _MAX_NAME_LENGTH
        }
        file_infos = dict(zip(paths, self._fs.get_file_info(list(paths.values()))))
        return [name in file_infos and file_infos[name].is_file for name in names]

    def open(self, name: str) -> BinaryIO:
        """Open a file for random-access reading."""
        return io.BufferedReader(
            self._fs.open_input_file(f"{self._path}/{name}"), _BUFFER_BYTES
        )

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Write to a hidden temporary file and rename it to `name` on success.

        This prevents a failed or retried task from exposing a partial file to readers.
        """
        temp_path = f"{self._path}/{_temp_file_name()}"
        stream = self._fs.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except Exception:
            self._fs.delete_file(temp_path)
            raise
        self._fs.move(temp_path, f"{self._path}/{name}")


def _temp_file_name() -> str:
    """Return a unique file name with a leading dot so that Spark's readers skip it."""
    return f".{uuid.uuid4().hex}.draft"
