"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closequarters.session import build_session
from tests import fleets
from tests.side_by_side import pytest_pyfunc_call, start_marked_tests
from tests.stops import stopped

__all__ = ["pytest_pyfunc_call", "start_marked_tests", "stopped"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root folder of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def month_dir(data_root) -> str:
    """A one-month dataset of typical traffic, including dirty records."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small edge-case dataset with boundary values, duplicates and tracks that cross midnight."""
    return fleets.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folders(month_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    """The paths of the one-month, edge-case and empty datasets, keyed by name."""
    empty_dir = fleets.write_tables(tmp_path_factory.mktemp("empty"))
    return {"month": month_dir, "awkward": awkward_dir, "empty": empty_dir}
