"""Test that table writes are atomic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.operators.relational import literal_rows
from skyledger.sources.tables import Table
from tests.builders import collect_sorted_rows

SCHEMA = "name string, day date, amount int"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
ROWS = [("a", JANUARY, 1), ("b", FEBRUARY, 2), (None, FEBRUARY, 3)]


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_rows(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, frame, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, "day")
    table.replace(frame(*ROWS), step=1)
    return table


def test_reading_missing_table_raises_until_created(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.ensure().read().dtypes == [
        ("name", "string"),
        ("day", "date"),
        ("amount", "int"),
    ]
    assert table.read().isEmpty()


def test_ensure_keeps_existing_rows(table):
    assert collect_sorted_rows(table.ensure().read()) == ROWS


def test_replace_overwrites_table_and_preserves_reader_snapshots(table, frame):
    snapshot_df = table.read()
    assert collect_sorted_rows(table.replace(frame(("c", MARCH, 4)))) == [
        ("c", MARCH, 4)
    ]
    assert table.progress() == {}
    assert collect_sorted_rows(snapshot_df) == ROWS


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("amount", F.raise_error("stop").cast("int"))
    with pytest.raises(PySparkException):
        table.replace(failing_df, step=2)
    assert (collect_sorted_rows(table.read()), table.progress()) == (ROWS, {"step": 1})


def test_append_returns_new_rows_and_commits_progress(table, frame):
    assert collect_sorted_rows(table.append(frame(("a", JANUARY, 1)), batch=7)) == [
        ("a", JANUARY, 1)
    ]
    assert (table.read().count(), table.progress()) == (4, {"step": 1, "batch": 7})


def test_append_unseen_skips_stored_rows(table, frame):
    table.append_unseen(frame(*ROWS, ("c", MARCH, 4)))
    assert table.read().count() == 4


def test_replace_months_can_clear_partition_without_affecting_others(table, frame):
    january_dirs = table.folders([JANUARY])
    table.replace_months(frame(), [FEBRUARY])
    assert table.folders() == january_dirs
    with pytest.raises(ValueError):
        table.replace_months(frame(("c", MARCH, 4)), [FEBRUARY])


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(table, frame):
    january_dirs = table.folders([JANUARY])
    table.upsert(frame((None, FEBRUARY, 9), ("c", MARCH, 4)), ["name", "day"])
    assert collect_sorted_rows(table.read()) == [
        *ROWS[:2],
        ("c", MARCH, 4),
        (None, FEBRUARY, 9),
    ]
    assert table.folders([JANUARY]) == january_dirs


def test_consolidate_compacts_only_fragmented_partitions(table, frame):
    table.append(frame(("b", FEBRUARY, 2)), batch=7)
    january_dirs = table.folders([JANUARY])
    rows = collect_sorted_rows(table.read())
    table.consolidate()
    assert (table.folders([JANUARY]), len(table.folders([FEBRUARY]))) == (
        january_dirs,
        1,
    )
    assert (collect_sorted_rows(table.read()), table.progress()) == (
        rows,
        {"step": 1, "batch": 7},
    )

    version = table.version()
    table.consolidate()
    assert table.version() == version


def test_consolidate_compacts_unpartitioned_table_into_one_directory(
    spark, frame, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA)
    for batch_id, row in enumerate(ROWS):
        table.append(frame(row), batch=batch_id)
    table.consolidate()
    assert len(table.folders()) == 1
    assert (collect_sorted_rows(table.read()), table.progress()) == (ROWS, {"batch": 2})


def test_resolves_latest_version_across_many_commits(table):
    for number in range(20):
        table.publish([], number=number)
        assert table.progress() == {"number": number}


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_concurrent_write_conflict_raises_instead_of_losing_rows(
    table, frame, monkeypatch, change
):
    original_stage = Table.stage

    def stage_after_concurrent_commit(self, rows):
        self.publish([])
        return original_stage(self, rows)

    monkeypatch.setattr(Table, "stage", stage_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        change(table, frame(("c", MARCH, 4)))
