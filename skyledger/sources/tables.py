"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses data. Here every
write goes to a new folder and is committed by a small version file that lists the current folders.
Nothing is deleted or modified in place. Each table supports only one writer at a time.

    <table>/write-<id>/[month=<first day>/]part-*.parquet
    <table>/_versions/<number>.json
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.dates import truncate_to_month
from skyledger.operators.joins import null_safe_anti_join
from skyledger.operators.relational import literal_rows
from skyledger.session import COMPRESSION, session_setting
from skyledger.sources.folders import Folder

# Maximum month partitions a task writes concurrently. Spark only sorts rows beyond this limit.
MAX_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "100")


class _Version(NamedTuple):
    number: int
    folders: list[str]
    progress: dict[str, Any]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, partitioned by the month of `date_column` if one is set.

    Writes accept `progress` keyword arguments that are committed atomically with the data. A
    restarted job can use this metadata to determine exactly where to resume.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version, even if it is empty."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata committed since the table was last replaced."""
        return self._current().progress

    def folders(self, months: Collection[date] | None = None) -> list[str]:
        """Return the current data paths for any Parquet reader, optionally limited to `months`."""
        current = self._current().folders
        return [
            f"{self.path}/{f}"
            for f in current
            if months is None or _parse_partition_month(f) in months
        ]

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to `months`. Later commits do not affect it."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._scan(self.folders(months))

    def read_except(self, folders: Collection[str]) -> DataFrame:
        """Read the rows written since the snapshot that consisted of `folders`."""
        return self._scan(sorted(set(self.folders()) - set(folders)))

    def months_of(self, rows: DataFrame) -> set[date]:
        """Collect the month partitions of `rows`. The result is small: one value per month."""
        return {
            month
            for (month,) in rows.select(truncate_to_month(self.date_column))
            .distinct()
            .collect()
        }

    def ensure(self) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish([])
        return self

    def replace(self, rows: DataFrame, **progress: Any) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        base, staged = self._current(), self.stage(rows)
        self._commit(base, staged, progress)
        return self.read()

    def append(
        self, rows: DataFrame, gather: bool = True, **progress: Any
    ) -> DataFrame:
        """Append `rows` and return the appended rows, read back from storage."""
        base = self._current()
        staged = self.stage(rows) if gather else self.stage_in_place(rows)
        self._commit(base, base.folders + staged, base.progress | progress)
        return self._scan([f"{self.path}/{folder}" for folder in staged])

    def append_unseen(self, rows: DataFrame) -> None:
        """Append only the rows not already in the table, so that reruns are idempotent."""
        self.append(null_safe_anti_join(rows, self._scan(self.folders()), rows.columns))

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[date],
        gather: bool = True,
        **progress: Any,
    ) -> None:
        """Overwrite the partitions for `months` with `rows`, leaving other partitions untouched."""
        base = self._current()
        staged = self.stage(rows) if gather else self.stage_in_place(rows)
        if unexpected_months := {
            _parse_partition_month(folder) for folder in staged
        } - set(months):
            raise ValueError(
                f"rows of {min(unexpected_months):%Y-%m} lie outside the months to replace"
            )
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_month(folder) not in months
        ]
        self._commit(base, retained + staged, base.progress | progress)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows`, replacing all stored rows that match on `keys` using null-safe equality.

        For a partitioned table, `keys` must include the date column, and only affected partitions
        are rewritten. `rows` is evaluated more than once, so it should be cheap to compute.
        """
        months = self.months_of(rows) if self.date_column else None
        unmatched_df = null_safe_anti_join(self._scan(self.folders(months)), rows, keys)
        merged_df = unmatched_df.unionByName(rows.select(unmatched_df.columns))
        if months is None:
            self.replace(merged_df, **self.progress())
        else:
            self.replace_months(merged_df, months)

    def consolidate(self) -> None:
        """Compact the small files created by appends, preserving rows and progress metadata.

        Partitions that are already in a single folder are not rewritten.
        """
        current = self._current()
        if self.date_column is None:
            if len(current.folders) > 1:
                self.replace(self.read().hint("rebalance"), **current.progress)
            return
        folder_counts = Counter(map(_parse_partition_month, current.folders))
        if fragmented_months := {
            month for month, count in folder_counts.items() if count > 1
        }:
            self.replace_months(self.read(fragmented_months), fragmented_months)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` by month to avoid small files while splitting large months across tasks."""
        if self.date_column is None:
            return rows
        monthly_df = rows.select(StructType.fromDDL(self.schema).names)
        monthly_df = monthly_df.withColumn("month", truncate_to_month(self.date_column))
        return monthly_df.hint("rebalance", "month").drop("month")

    def stage(self, rows: DataFrame) -> list[str]:
        """Write `rows` without committing them and return the staged folders for `publish`."""
        return self.stage_in_place(self.gathered(rows))

    def stage_in_place(self, rows: DataFrame) -> list[str]:
        """Stage `rows` without a shuffle. Each task writes one file per month in its partition.

        Use this when the rows are already clustered by month or the input partitions are large.
        """
        name = f"write-{uuid.uuid4().hex}"
        target = f"{self.path}/{name}"
        schema = StructType.fromDDL(self.schema)
        rows = rows.select(schema.names).to(schema)
        if self.date_column is None:
            rows.write.parquet(target, compression=COMPRESSION)
            return [name]
        monthly_df = rows.withColumn("month", truncate_to_month(self.date_column))
        with session_setting(rows.sparkSession, *MAX_CONCURRENT_WRITERS_CONF):
            monthly_df.write.partitionBy("month").parquet(
                target, compression=COMPRESSION
            )
        return [
            f"{name}/{n}"
            for n in Folder(self.spark, target).names()
            if n.startswith("month=")
        ]

    def publish(self, folders: list[str], **progress: Any) -> None:
        """Commit staged folders, replacing the table's contents."""
        self._commit(self._current(), folders, progress)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _current(self) -> _Version:
        """Find the latest version by exponential search, as streaming creates too many to list."""
        versions, number, step = self._versions(), 0, 1
        while step > 0:
            if versions.contains(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return _Version(0, [], {})
        return _Version(**json.loads(versions.read_text(_version_file(number))))

    def _commit(
        self, base: _Version, folders: list[str], progress: dict[str, Any]
    ) -> None:
        version = _Version(base.number + 1, folders, progress)
        self._versions().create_text(
            _version_file(version.number), json.dumps(version._asdict())
        )


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("month=")[2])
