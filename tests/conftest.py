"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.builders import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


def _get_sample_archive_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to an archive of about ten stations."""
    return _get_sample_archive_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir(spark, tmp_path_factory) -> str:
    """Path to an archive of about eighty stations, enough for training, plus the edge-case rows."""
    base = _get_sample_archive_path("sf0.01")
    return write_archive(tmp_path_factory.mktemp("medium"), base=base, **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory) -> str:
    """Path to a copy of the small archive extended with edge-case rows for every rule."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), base=small_dir, **EDGE_CASE_ROWS
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)
