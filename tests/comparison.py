"""Helpers for inspecting Spark plans and metrics, and comparing results against DuckDB."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.equivalent_sql import equivalent_sql
from skyledger.sources.archive import ARCHIVE_SCHEMAS


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the archive tables registered as views."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def run_partial_sql(name: str, data_dir: str) -> pa.Table:
    """Run reference SQL that specifies only part of the named query's output."""
    return run_sql(equivalent_sql(f"partial/{name}"), data_dir)


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ in the ninth decimal."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-12, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"first difference in {name}: {actual_row} instead of {expected_row}"
            )


def capture_shuffle_row_counts(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Capture the shuffle records written per stage. The list is populated on context exit."""
    return stage_totals(spark, "shuffle.write.recordsWritten")


@contextmanager
def stage_totals(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list of per-stage totals for a task metric, populated from the event log on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    totals = []
    conf = jvm.org.apache.spark.SparkConf(False).set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        event_log = b"".join(
            file.read_bytes() for file in Path(log_dir).rglob("events_*")
        )
    for event in map(json.loads, event_log.splitlines()):
        if event["Event"] == "SparkListenerStageCompleted":
            metrics = {
                m["Name"]: m["Value"] for m in event["Stage Info"]["Accumulables"]
            }
            totals.append(metrics.get(f"internal.metrics.{metric}", 0))
