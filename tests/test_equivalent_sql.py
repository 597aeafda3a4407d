"""Test that every query with a SQL equivalent returns exactly the same rows as that SQL."""

from __future__ import annotations

from importlib.resources import files

import pytest

from skyledger import plans
from skyledger.plans.__main__ import all_queries, main
from skyledger.plans.equivalent_sql import equivalent_sql, has_equivalent_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if has_equivalent_sql(name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(equivalent_sql(name), awkward_dir)
    )


def test_every_sql_file_belongs_to_a_query():
    sql_names = {
        file.name.removesuffix(".sql") for file in (files(plans) / "sql").iterdir()
    }
    assert sql_names == {*QUERIES, "shared_models", "partial"}


def test_query_runs_from_cli(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.plans.__main__.build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    main(["target_stations", small_dir, "--output", output_path])
    expected = run_sql(equivalent_sql("target_stations"), small_dir)
    assert_same_rows(spark.read.parquet(output_path), expected)
