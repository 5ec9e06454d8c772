import os

import pytest

from platbook.operators import components, quantiles, similarity, sizing
from platbook.pages import captures
from platbook.session import build_session, default_settings
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small tables to use the query plans chosen for very large ones."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(sizing, "LEAST_TASK_BYTES", 64)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    monkeypatch.setattr(captures, "BROADCAST_URLS", 0)
    monkeypatch.setattr(quantiles, "DIRECT_ROWS", 0)
    monkeypatch.setattr(similarity, "CROWDED_SEGMENT", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def as_if_midsized(spark, monkeypatch):
    """Treat tables as too large to broadcast, while still allowing Bloom filters of their keys to be broadcast."""
    monkeypatch.setattr(sizing.SizedFrame, "fits_broadcast", lambda table: False)
    monkeypatch.setattr(captures, "BROADCAST_URLS", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over the input datasets. The edge-case tables contain hot keys and use the large-table plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
