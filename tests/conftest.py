import os

import pytest

from foreblock.session import build_session, temporary_settings
from tests import made_up
from tests.support import TINY_SHARDS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the generated dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the small edge-case dataset from :mod:`tests.made_up` and return its directory."""
    return made_up.write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_shards(spark):
    """Lower the size limits so small tables exercise the code paths for skewed keys and large models."""
    with temporary_settings(spark, TINY_SHARDS):
        yield


@pytest.fixture(params=["ordinary", "split"])
def any_shards(request):
    """Parametrize a test over the default limits and :func:`tiny_shards`."""
    if request.param == "split":
        request.getfixturevalue("tiny_shards")
