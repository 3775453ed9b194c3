"""Shared fixtures for the Spark session and study datasets."""

import os

import pytest

from cohortlens.session import build_session
from tests import awkward_study, worked_example


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a generated study with 400 samples."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small study with many nulls, duplicates, ragged rows and malformed strings."""
    return awkward_study.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def example(tmp_path_factory):
    """Return the paths of a matrix file and a catalog file with hand-computed expected results."""
    return worked_example.write(tmp_path_factory.mktemp("example"))
