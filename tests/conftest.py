"""Shared Spark session and source directory fixtures."""

import os
from pathlib import Path

import pytest

from scorebook.session import create_session
from scorebook.sinks.warehouse import AUDIT, TARGET_VIEW
from tests.messy_league import write_messy_league
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def unclaimed_schemas(request):
    """Drop the target view from the shared catalog, so each test starts as if no target had published to it."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").sql(
            f"DROP VIEW IF EXISTS {AUDIT}.{TARGET_VIEW}"
        )


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sets sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_league(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_league(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_league(tmp_path_factory) -> str:
    return write_messy_league(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_league(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(tmp_path):
    """Return a factory that writes the given tables to a new source directory and returns its path."""
    return lambda **tables: write_sources(
        tmp_path / f"sources-{len(list(tmp_path.iterdir()))}", **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
