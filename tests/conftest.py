from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stormgrid.session import build_session
from stormgrid.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import CLUSTER_LIKE_CONF, sample_data_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data_dir()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each input dataset's directory, using cluster-like config for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)
