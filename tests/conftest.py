"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest

from gradmart.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.cluster import large_data_paths
from tests.support import get_sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request):
    """Provide sample tables with default settings, or edge-case tables with large-data code paths forced."""
    if request.param == "awkward":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(f"{request.param}_dir")
