from __future__ import annotations

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forgepulse.layout import Layout
from forgepulse.session import local_session
from tests import awkward
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session whose time zone differs from the system time zone.

    Both zones have DST transitions within the test data. Results must not depend on either zone.
    """
    os.environ["TZ"] = "Europe/Berlin"
    time.tzset()
    root = tmp_path_factory.mktemp("spark")
    session = local_session(
        min(os.cpu_count(), 8),
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_snapshot_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_snapshot() -> str:
    return _get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def layout(tmp_path: Path) -> Layout:
    return Layout.under(str(tmp_path / "a deployment"))
