"""Shared Spark session and registry fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from packhouse import build_session
from packhouse.operators.skew import GROUP_LIMIT_SETTING
from tests import samples
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats any key with more than a few rows as a hot key."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "12")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), samples.make_edge_case_registry(seed=1)
    )


@pytest.fixture(scope="session")
def contested_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("contested"), samples.make_conflicting_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def science_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("science"), samples.make_science_registry()
    )
