"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from trialworks.session import session_builder
from trialworks.sources.folders import cleanup_workspace

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn768m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use an unusual time zone to verify that results do not depend on it.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_workspace(session)
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to a dataset large enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output directory path that does not exist yet."""
    return str(tmp_path / "output")
