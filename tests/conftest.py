"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shrinkfit.session import build_session
from tests import awkward_data


def get_table_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def no_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so jobs take their large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the folder holding the service's tables at the smallest scale factor."""
    return get_table_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return get_table_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def untrained_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of the edge-case tables with the training tables left empty."""
    edge_case_tables = awkward_data.tables()
    empty_tables = {
        name: edge_case_tables[name].slice(0, 0) for name in ("ratings", "lineitem")
    }
    return awkward_data.write(
        tmp_path_factory.mktemp("untrained"), edge_case_tables | empty_tables
    )
