import os
from pathlib import Path

import pytest

from tests import odd_fleet
from tests.support import LARGE_SCALE_CONF, session_settings
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose accidental conversion of the timezone-naive report timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with enough reports to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_fleet.write(tmp_path_factory.mktemp("odd-fleet"))


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["plain", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")
