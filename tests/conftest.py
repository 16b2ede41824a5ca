"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import nullcontext

import pytest

from basketloom.session import build_session
from tests import made_up
from tests.limits import lowered_size_limits


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small synthetic edge-case tables with nulls, ties, duplicates and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request, spark):
    """Run a test once with the default limits and once with `lowered_size_limits`."""
    with lowered_size_limits(spark) if request.param == "huge" else nullcontext():
        yield
