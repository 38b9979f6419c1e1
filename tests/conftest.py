"""Shared fixtures: the Spark session, sample tables and generated data directories."""

import os
from pathlib import Path

import pytest

from lockstep.scratch import Scratch
from lockstep.session import get_session
from lockstep.sources.warehouse import Warehouse
from lockstep.streaming.sinks import session_settings
from tests.folders import generate_edge_case_tables, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Four threads, with one retry per task to mimic a cluster.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A half-hour offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table query plans by disabling auto-broadcast and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield
