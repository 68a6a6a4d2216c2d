from __future__ import annotations

import os

import pytest

from tests.odd_dataset import write_edge_case_dataset
from tickloom.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual offset to check that results are in UTC regardless of session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
