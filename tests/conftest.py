"""Shared Spark session and warehouse fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallywatch.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_warehouse
from tests.plans import LARGE_SCALE_SETTINGS, changed_settings, record_writes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone far from UTC that observes DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with record_writes():
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the generated warehouses for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Build a small edge-case warehouse: nulls, duplicates, ties, hot keys and boundary values."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Build a warehouse whose tables have no rows."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path_factory):
    """Return a factory that builds a warehouse from per-table rows; omitted tables are empty."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def large_scale_plans(configure):
    configure(LARGE_SCALE_SETTINGS)
