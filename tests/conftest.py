from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder, large_data_paths


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with DST and a large UTC offset to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
